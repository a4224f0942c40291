"""Token alignment against a plain walk over byte ranges. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from bazaar.llm.byte_pairs import read_ranks
from bazaar.llm.token_alignment import align_texts, piece_bytes

from conftest import most_rows_in_a_group

TEXTS = [None, "", " ", "a", "The quick brown fox", "The quick brown fox", "  edge  spaces \n\t end ", "naïve café — 日本語 １２ ½ 😀",
         "<|endoftext|> </s> <0x41> <unk>", "a▁b c", "lost ▁ piece", "tab\there x\x1cy z", "q" * 3000, "unbelievable misalignments\r\n again"]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), file.read()


def plain_alignment(ranks, model):
    """Groups and links of every text, found token by token."""
    first = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    a_bytes, b_bytes = {rank: token for token, rank in ranks.items()}, piece_bytes(second)
    out = []
    for text in TEXTS:
        whole = f" {text or ''}".encode()
        a, b = first.encode(f" {text or ''}", add_special_tokens=False).ids, second.encode(text or "")
        spans = []
        for ids, tokens in ((a, a_bytes), (b, b_bytes)):
            end = 0
            spans.append([(i, end, end := end + len(tokens[i])) for i in ids])
        if not text or any(b"".join(tokens[i] for i in ids) != whole for ids, tokens in ((a, a_bytes), (b, b_bytes))):
            spans = [[], []]
        links = [(i, j) for i, start, end in spans[0] for j, s, e in spans[1] if s < end and start < e]
        ends = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
        groups = [[[i for i, _, end in side if start < end <= stop] for side in spans] for start, stop in zip([0, *ends], ends)]
        out.append((len(spans[0]), len(spans[1]), groups, links))
    return out


def test_counts_links_and_groups_equal_a_plain_walk(spark, vocabularies):
    rows = [(i, text, i, "clash") for i, text in enumerate(TEXTS)] + [(None, "no key", None, None)]
    docs = spark.createDataFrame(rows[:-1], "doc_id bigint, text string, n_a int, PAIRS string").repartition(3)
    got = {r.doc_id: r for r in align_texts(docs, *vocabularies).collect()}
    want = plain_alignment(*vocabularies)
    linked = Counter(link for *_, links in want for link in links)
    most = Counter()
    for (_, b), n in linked.items():
        most[b] = max(most[b], n)
    assert len(got) == len(TEXTS) and sum(n_a > 0 for n_a, *_ in want) == 10
    for i, (n_a, n_b, groups, links) in enumerate(want):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert got[i].asDict() == {
            "doc_id": i, "n_a": n_a, "n_b": n_b, "n_groups": len(groups), "n_links": len(links),
            "n_best": sum(linked[x] == most[x[1]] for x in links), "count_sum": sum(linked[x] for x in links),
            "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if n_a else ""}, TEXTS[i]


def test_null_keys_and_empty_tables(spark, vocabularies):
    docs = spark.createDataFrame([(None, "no key"), (None, None)], "doc_id bigint, text string")
    assert sorted(r.n_a for r in align_texts(docs, *vocabularies).collect()) == [0, 2]
    assert align_texts(docs.limit(0), *vocabularies).count() == 0


def test_each_block_is_written_and_read_on_its_own(spark, vocabularies):
    texts = ["word " * 500_000 + str(i) for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    assert most_rows_in_a_group(align_texts(docs, *vocabularies), "aligned-texts") == 1
