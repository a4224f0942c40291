"""Spelling variants against comparing all pairs of words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from bazaar.llm import spelling_variants
from bazaar.llm.spelling_variants import count_words, group_variants


def plain_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in counts if plain_edit(a, b)] for a in counts}
    form = {}
    for word, own in near.items():
        best = min(own, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_words_are_counted_with_their_dropped_letters(spark):
    texts = [None, "", "Straße STRASSE straße", "don't æon×÷ÿ İstanbul x1y", "é" * 70_000, "日本 word word", "word", "word"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(i, "several words again", 2) for i in range(100, 300)],
                                 "doc_id bigint, text string, word int")
    want = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            check = zlib.crc32(f"{row.doc_id}:{run}".encode())
            want[run if check % 97 else run[:check % len(run)] + run[check % len(run) + 1:]] += 1
    assert {r.word: r.n for r in count_words(docs).collect()} == want
    assert any(word in want for word in ("everal", "severa", "word", "agai", "gain")) and count_words(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_words", [2048, 3])
def test_forms_and_roots_equal_comparing_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    pick = random.Random(4)
    counts = {"".join(pick.choices("aenér", k=pick.randint(4, 6))): pick.choice([3, 3, 4, 6, 9, 40, 90]) for _ in range(250)}
    counts |= {"a" * n: 3 * 2 ** n for n in range(5, 16)}  # a long chain of forms
    counts |= {"b" * 5000 + end: n for end, n in (("", 3), ("c", 7), ("dd", 9))} | {"alone": 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)
    assert {tuple(r) for r in group_variants(words).collect()} == plain_groups(counts)
    assert group_variants(words.limit(0)).count() == 0
