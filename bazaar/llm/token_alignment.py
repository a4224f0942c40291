"""Aligning the tokens that two tokenizers cut the same texts into.

Both tokenizers cut a text's bytes (with a space in front). Offsets where tokens of both end separate
groups; a link joins a token of the first (A) with each token of the second (B) that it overlaps.
A precomputed array maps each A id to the B id of the same bytes. Links of such pairs, most of them,
are counted in one vector as long as the vocabulary. Only the pairs of other links are shuffled,
once per block of texts. What is broadcast is bounded by the vocabularies.

No token of either vocabulary crosses a single space between other characters. So texts are cut there,
and each distinct piece of a block is aligned once.

Null and empty texts, and texts that a tokenizer doesn't give back byte for byte, have no tokens:
zeros and an empty digest. Repeated texts and keys count as often as they stand there, an empty table
gives an empty result, and other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from bazaar.llm.byte_pairs import BETWEEN_WORDS, SPLIT
from bazaar.llm.texts import blocks
from bazaar.session import stored_copy

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
# What is kept of a block: its pairs and how often each is linked, the links (as places among the pairs) of
# its distinct pieces, and the pieces of its texts.
ARRAYS = {"pairs": np.int64, "times": np.int64, "links": np.int32, "piece_ends": np.int64, "pieces": np.int32, "text_ends": np.int64}


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of consecutive stretches of values, given where each ends."""
    return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a piece vocabulary stands for."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


class Aligner:
    """The two tokenizers and the map from A ids to B ids of the same bytes (-1: none)."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = piece_bytes(self.second)
        same = {token: i for i, token in enumerate(self.b_bytes)}
        self.same = np.array([same.get(token, -1) for token in self.a_bytes])
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))
        # Ids as text: an A id before "," or "|", then a B id before "," or ";".
        self.written = [b"%d%c" % (i, mark) for tokens, marks in ((self.a_bytes, b",|"), (self.b_bytes, b",;"))
                        for i in range(len(tokens)) for mark in marks]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids, or none if one loses bytes."""
        a, b, whole = self.first.encode_ordinary(" " + text), self.second.encode(text), (" " + text).encode()
        exact = b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if exact else ([], [])

    def encode_all(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer all ids in order and how many belong to each text.

        The texts before the first with outer white space are encoded together, joined by single spaces.
        """
        plain = next((i for i, text in enumerate(texts) if not text or text != text.strip()), len(texts))
        joined = self.encode(" ".join(texts[:plain])) if plain else ([], [])
        if not joined[0]:
            plain = 0
        ends = np.cumsum([len(text.encode()) + 1 for text in texts[:plain]], dtype=np.int64)
        single = [self.encode(text) for text in texts[plain:]]
        found = []
        for side, sizes in enumerate((self.a_sizes, self.b_sizes)):
            ids = np.array(joined[side], np.int64)
            counts = np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends, "right"), prepend=0)
            found.append((np.concatenate([ids, *(np.array(x[side], np.int64) for x in single)]),
                          np.concatenate([counts, np.array([len(x[side]) for x in single], np.int64)])))
        return found

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[bytes], np.ndarray]:
        """Counts and written groups per text, and all links in order as A id * size of B + B id."""
        (a, n_a), (b, n_b) = self.encode_all(texts)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.zeros((2, (a_ends[-1] if len(a) else 0) + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        cuts = np.flatnonzero(ends.any(axis=0))  # between two cuts lies exactly one link
        ends = ends[:, cuts]
        both = ends.all(axis=0)
        links = a[np.cumsum(ends[0]) - ends[0]] * len(self.b_bytes) + b[np.cumsum(ends[1]) - ends[1]]
        text_links = np.searchsorted(cuts, np.append(0, a_ends)[np.cumsum(n_a)], "right")
        groups = np.append(0, np.cumsum(both))
        counts = (n_a, n_b, np.diff(groups[text_links], prepend=0), np.diff(text_links, prepend=0))

        # Write the groups: the A ids of a group go before its B ids.
        a_group, b_group = groups[:-1][ends[0]], groups[:-1][ends[1]]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 2 * a + both[ends[0]]
        order[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = 2 * (len(self.a_bytes) + b) + both[ends[1]]
        written = list(map(self.written.__getitem__, order.tolist()))
        stops = np.cumsum(n_a + n_b).tolist()
        return dict(zip(COUNTS, counts)), [b"".join(written[start:stop]) for start, stop in zip([0, *stops], stops)], links


def align_block(aligner: Aligner, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[str]]:
    """The values of ARRAYS, counts per text, and the digests of the texts' written groups."""
    cut = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
    distinct = sorted(set(chain.from_iterable(cut)), key=lambda piece: piece != piece.strip() or not piece or "▁" in piece)
    numbers = dict(zip(distinct, range(len(distinct))))
    found = [list(map(numbers.__getitem__, own)) for own in cut]
    counts, written, links = aligner.align(distinct)
    lost = set(np.flatnonzero(counts["n_a"] == 0).tolist())
    if lost:
        found = [[] if lost.intersection(own) else own for own in found]
    digests = [hashlib.sha256(b"".join(map(written.__getitem__, own))[:-1]).hexdigest() if own else "" for own in found]
    text_ends = np.cumsum(list(map(len, found)), dtype=np.int64)
    pieces = np.fromiter(chain.from_iterable(found), np.int32, text_ends[-1])
    pairs, links = np.unique(links, return_inverse=True)
    uses = np.repeat(np.bincount(pieces, minlength=len(numbers)), counts["n_links"])
    times = np.bincount(links, uses, len(pairs))
    arrays = (pairs, times, links, np.cumsum(counts["n_links"]), pieces, text_ends)
    return ([values.astype(kind) for values, kind in zip(arrays, ARRAYS.values())],
            [sums(counts[name][pieces], text_ends) for name in COUNTS], digests)


def align_texts(docs: DataFrame, ranks: dict[bytes, int], model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key, token counts of both tokenizers, groups, links, ``n_best`` (links whose pair is the
    most frequent one of its B id in all texts), ``count_sum`` (how often the links' pairs are linked in
    all texts, summed) and the digest of the written groups.

    ``ranks`` is the vocabulary of A, ``model`` the model file of B.
    """
    spark = docs.sparkSession
    aligner = Aligner(ranks, model)
    same, size = aligner.same, len(aligner.b_bytes)
    vocabularies = spark.sparkContext.broadcast((ranks, model))  # under 2 MB
    counts = StructType.fromDDL(", ".join(f"{name} bigint" for name in COUNTS))
    row = StructType([docs.schema[key], *counts, *StructType.fromDDL("groups_sha256 string")])
    result = StructType([*row.fields[:-1], *StructType.fromDDL("n_best bigint, count_sum bigint"), row.fields[-1]])
    aligned = StructType.fromDDL(", ".join(f"{name} binary" for name in ARRAYS)).add("texts", ArrayType(row))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Aligner(*vocabularies.value)
        for block in blocks(batches, "__text"):
            arrays, counts, digests = align_block(own, [t or "" for t in block.column("__text").to_pylist()])
            rows = pa.StructArray.from_arrays([block.column(0), *map(pa.array, counts), pa.array(digests)], names=row.names)
            yield pa.RecordBatch.from_arrays([*(pa.array([x.tobytes()], pa.binary()) for x in arrays),
                                              pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], names=aligned.names)

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for block, pairs, times in zip(*(batch.column(i).to_pylist() for i in range(3))):
                yield block, np.frombuffer(pairs, np.int64), np.frombuffer(times, np.int64)

    def count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(same), np.int64)
        for _, pairs, times in pair_counts(batches):
            regular = same[pairs // size] == pairs % size
            total[pairs[regular] // size] += times[regular]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["a", "times"])

    def other_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, pairs, times in pair_counts(batches):
            other = same[pairs // size] != pairs % size
            yield pa.RecordBatch.from_arrays([pa.array(np.full(other.sum(), block)), pa.array(pairs[other]), pa.array(times[other])],
                                             names=["block", "pair", "times"])

    stored = stored_copy(docs.select(key, F.col(text).alias("__text")).mapInArrow(align, aligned)
                         .withColumn("block", F.monotonically_increasing_id()), "aligned-texts", "zstd", large_rows=True)
    counted = stored.select("block", "pairs", "times")
    regular = np.zeros(len(same), np.int64)
    for a, times in counted.mapInArrow(count_same, "a bigint, times bigint").groupBy("a").agg(F.sum("times")).collect():
        regular[a] = times  # one row per A id at most
    others = counted.mapInArrow(other_pairs, "block bigint, pair bigint, times bigint")
    totals = stored_copy(others.groupBy("pair").agg(F.sum("times").alias("total")), "token-pairs")
    best = np.zeros(size, np.int64)
    np.maximum.at(best, same[same >= 0], regular[same >= 0])
    for b, most in totals.groupBy(F.col("pair") % size).agg(F.max("total")).collect():
        best[b] = max(best[b], most)  # one row per B id at most
    found = spark.sparkContext.broadcast((regular, best))

    def score(block: pa.Table, looked_up: pa.Table) -> pa.Table:
        regular, best = found.value
        arrays = {name: np.frombuffer(block[name][0].as_py(), kind) for name, kind in ARRAYS.items()}
        a, b = arrays["pairs"] // size, arrays["pairs"] % size
        total = np.where(same[a] == b, regular[a], 0)
        total[np.searchsorted(arrays["pairs"], looked_up["pair"].to_numpy())] = looked_up["total"].to_numpy()
        scores = [sums(sums(values[arrays["links"]], arrays["piece_ends"])[arrays["pieces"]], arrays["text_ends"])
                  for values in (total == best[b], total)]
        rows = block["texts"].combine_chunks().flatten()
        return pa.Table.from_arrays([*(rows.field(i) for i in range(5)), *map(pa.array, scores), rows.field(5)], names=result.names)

    looked_up = others.select("block", "pair").join(totals, "pair")
    return stored.groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(score, result)
