"""Features of the quality classifier against n-grams listed one by one. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from bazaar.llm.quality_classifier import features, shape, word_number
from bazaar.llm.texts import WordNumbers


def test_every_word_ngram_has_its_own_feature():
    texts = ["good dog barks", "evil cat sleeps", "", "dog good", "one", "good dog barks at good dog"]
    index, owner, value = features(texts, WordNumbers(word_number))
    got = [index[owner == i].tolist() for i in range(len(texts))]
    listed = []
    for text in texts:
        words = text.split()
        grams = [tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        listed.append(grams)
    of_words = [found[:len(grams)] for found, grams in zip(got, listed)]
    names = {gram: number for grams, numbers in zip(listed, of_words) for gram, number in zip(grams, numbers)}
    assert len(set(names.values())) == len(names)
    assert all(numbers == [names[g] for g in grams] for grams, numbers in zip(listed, of_words))
    assert got[0][6:] == got[1][6:]  # their words have the same shapes
    assert [len(found) for found in got] == [2 * len(grams) for grams in listed]
    assert np.allclose(value, [1 / len(texts[i].split()) for i in owner])


def test_shape_covers_the_whole_word():
    assert shape(b"a" * 5000 + b"#1") != shape(b"a" * 5000 + b"1#")
    assert word_number(b"a" * 5000 + b"#") & 0x3FFFFFFF != word_number(b"a" * 5001) & 0x3FFFFFFF
