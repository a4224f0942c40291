"""Row-wise text operators against plain reference code. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bazaar.llm.byte_pairs import SPLIT, encode_and_decode, piece_encoder, read_ranks
from bazaar.llm.packing import pack, piece_lengths
from bazaar.llm.quality_classifier import score_quality, train_quality_model
from bazaar.llm.quality_rules import judge, statistics, train_rules

ODD = [None, "", " ", "a", "  two  spaces \n\n tab\t end  ", "aaaa" * 500, "x" * 70_000, "naïve café — 日本語 １２ ½ 😀", "don't\r\n it's",
       "same text", "same text", "<|endoftext|> <b>|#$</b>", "a b  c\x1c d"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(ODD)] + [(None, "no key", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, SCORE string, n_words int")


def test_encoder_equals_reference(ranks, reference):
    encode = piece_encoder(ranks)

    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.text(st.sampled_from("ab thein\n\t'slé日0½.#   "), max_size=60), min_size=1, max_size=5))
    def same(texts):
        ids, ends = encode(texts)
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [reference.encode_ordinary(t) for t in texts]
    same()


def test_round_trip(docs, reference):
    got = {(r.doc_id): r for r in encode_and_decode(docs, reference._mergeable_ranks).collect()}
    for i, text in enumerate(ODD):
        ids = np.array(reference.encode_ordinary(text or ""), "<u4")
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_and_decode(docs.limit(0), reference._mergeable_ranks).count() == 0


def test_packed_pieces_restore_every_document(docs, reference):
    pieces = pack(docs, reference._mergeable_ranks, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces) and {p.offset for p in pieces} == {0}
    for i, text in enumerate(ODD):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*reference.encode_ordinary(text or ""), 1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and len(p.ids) == 4 * p.length for p in pieces)
    assert piece_lengths(2048 * 2 + 5) == [2048, 2048, 4, 1]


def brute_statistics(text: str) -> tuple[int, ...]:
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search("[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab \n\t#é \x1c"), max_size=80))
def test_rule_statistics(text):
    assert statistics(text)[:5] == brute_statistics(text)


def labelled_rows(spark, n=400):
    random = np.random.default_rng(1)
    syllables = ["ba", "ter", "lo", "min", "sa", "ru", "den", "ka"]
    word = lambda: "".join(random.choice(syllables, random.integers(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(random.integers(60, 150))]
        good = i % 4 > 0
        rows.append((i, " ".join(words if good else [w + "###" for w in words]), int(good)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int")


def test_quality_scores_on_held_out_rows(spark, docs):
    rows = labelled_rows(spark)
    model = train_quality_model(rows.where("doc_id < 200"))
    got = score_quality(rows.where("doc_id >= 200"), model).collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.97
    odd = score_quality(docs, model).collect()
    assert len(odd) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(docs.limit(0), model).count() == 0
    assert {r.score for r in score_quality(docs, train_quality_model(rows.limit(0))).collect()} == {0.5}


def test_rules_keep_good_rows(spark, docs):
    rows = labelled_rows(spark)
    forest = train_rules(rows.where("doc_id < 200"))
    got = judge(rows.where("doc_id >= 200"), forest).collect()
    assert np.mean([r.kept for r in got if r.quality]) > 0.95
    assert np.mean([r.kept for r in got if not r.quality]) < 0.1
    assert not any(r.kept for r in judge(docs, forest).collect())  # all are shorter than 50 words
    assert train_rules(rows.limit(0)) is None and judge(rows, None).where("kept").count() == 400


def test_folds_follow_the_checksum(spark):
    from bazaar.llm.texts import fold
    got = spark.range(50).select("id", fold("id", 7).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 7 for r in got)
