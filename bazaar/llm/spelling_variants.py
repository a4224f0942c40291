"""Grouping words that differ by one letter under their most frequent form.

Words are packed into blocks of equal length and equal numbers of letters of a few classes. One edit
changes the length by at most one and moves at most one letter between classes, so a block meets only
the few neighbouring ones. There the product of the blocks' letter-count matrices gives all squared
distances; pairs at a distance of two at most are then compared letter by letter.

A word's form is its near word of largest count if that has at least twice the word's own count. Forms
at least double in count, so following them ends soon at the root.

Null and empty texts hold no words. Equal texts count as often as they stand there. An empty table
gives an empty result, and other columns of the input are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.texts import blocks
from bazaar.session import stored_copy

# Letters are the bytes of ISO 8859-1: a to z and all characters from U+00C0 to U+00FF.
LETTER_RUN = re.compile(rb"[a-z\xc0-\xff]+")
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
# Classes of about equal weight in European languages; all letters not named here are the last class.
CLASSES = [b"ae", b"inr", b"tos", b"hlcu"]
MOST_WORDS = 300_000
BLOCK_WORDS = 2048


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", dropped: int = 97) -> DataFrame:
    """``word`` and ``n``: how often each lower-cased run of letters occurs in all texts.

    To study misspellings, one run in ``dropped`` per text (chosen by the checksum of key and run) loses a letter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def words() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in total], pa.string()),
                                               pa.array(list(total.values()), pa.int64())], names=["word", "n"])
        for block in blocks(batches, "__text"):
            for key, text in zip(block.column(0).to_pylist(), block.column(1).to_pylist()):
                own = Counter(LETTER_RUN.findall((text or "").encode("latin-1", "replace").lower()))
                start = zlib.crc32(f"{key}:".encode())
                for word, n in own.items():
                    check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                    if check % dropped == 0:
                        at = check % len(word)
                        word = word[:at] + word[at + 1:]
                    total[word] += n
            if len(total) > MOST_WORDS:
                yield words()
                total.clear()
        yield words()

    found = docs.select(F.col(key).cast("string").alias("__key"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    return found.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def class_counts(word: str) -> list:
    """Columns: how many letters of each class ``word`` has."""
    named = [F.length(word) - F.length(F.translate(word, letters.decode(), "")) for letters in CLASSES]
    return [*named, F.length(word) - sum(named[1:], named[0])]


def partners(cell: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The cell itself and those that one more letter, or a letter moved to an earlier class, leads to."""
    def moved(more: int, less: int | None) -> tuple[int, ...]:
        return tuple(n + (i == more) - (i == less) for i, n in enumerate(cell))
    places = range(len(cell))
    return [cell, *(moved(i, None) for i in places), *(moved(i, j) for i in places for j in places if i < j and cell[j])]


def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of words that stand together and have the same cell."""
    for batch in batches:
        cells = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2, batch.num_columns)], axis=1)
        new = np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *new.tolist()], [*new.tolist(), batch.num_rows]):
            for at in range(start, end, BLOCK_WORDS):
                part, cell = batch.slice(at, min(BLOCK_WORDS, end - at)), tuple(cells[at].tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(cell)]), pa.array([list(map(str, partners(cell)))]), pa.array([sum(cell)], pa.int64()),
                     pa.array(["".join(part.column(0).to_pylist()).encode("latin-1")]), pa.array([part.column(1).to_numpy().tobytes()])],
                    names=["cell", "partners", "length", "letters", "counts"])


PACKED = "cell string, partners array<string>, length bigint, letters binary, counts binary"


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word (a row of character codes); exact in the type chosen."""
    places = np.searchsorted(LETTERS, words) + len(LETTERS) * np.arange(len(words))[:, None]
    counts = np.bincount(places.ravel(), minlength=len(words) * len(LETTERS)).reshape(len(words), -1)
    return counts.astype(np.float32 if words.shape[1] < 2048 else np.float64)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words in each row differ by one replaced letter or, if ``long`` has one more, one inserted."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    before = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= size


def near_words(left: np.ndarray, right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words at one edit; of a block with itself each pair once."""
    a, b = letter_counts(left), letter_counts(right)
    squared = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T)
    i, j = np.nonzero(squared <= 2)
    if same:
        i, j = i[i < j], j[i < j]
    step = max(1, 4_000_000 // right.shape[1])
    close = [one_edit(left[i[at:at + step]], right[j[at:at + step]]) for at in range(0, len(i), step)]
    close = np.concatenate(close) if close else np.zeros(0, bool)
    return i[close], j[close]


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the words of each pair of blocks their near words in the other."""
    for batch in batches:
        for row in range(batch.num_rows):
            own = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            words = [np.frombuffer(own[f"{side}letters"], np.uint8).reshape(-1, own[f"{side}length"]) for side in ("", "other_")]
            counts = [np.frombuffer(own[f"{side}counts"], np.int64) for side in ("", "other_")]
            places = near_words(*words, own["id"] == own["other_id"])
            texts = [np.array([w.tobytes().decode("latin-1") for w in side[at]], object) for side, at in zip(words, places)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(texts), pa.string()), pa.array(np.concatenate(texts[::-1]), pa.string()),
                 pa.array(np.concatenate([counts[1][places[1]], counts[0][places[0]]]))], names=["word", "near", "near_n"])


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every ordered pair of distinct words (with counts ``n``) that one edit separates."""
    cells = words.select("word", "n", *(c.alias(f"c{i}") for i, c in enumerate(class_counts("word"))))
    names = cells.columns[2:]
    packed = cells.repartitionByRange(*names, "word").sortWithinPartitions(*names).mapInArrow(pack_words, PACKED)
    packed = stored_copy(packed.withColumn("id", F.monotonically_increasing_id()), "word-blocks")
    others = packed.drop("partners").withColumnsRenamed({c: f"other_{c}" for c in packed.columns})
    met = packed.withColumn("other_cell", F.explode("partners")).drop("partners").join(others, "other_cell")
    return met.where("cell <> other_cell or id <= other_id").mapInArrow(compare, "word string, near string, near_n bigint")


def group_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """Each word with its ``form``, ``root``, count ``n``, number of near words and the form's count."""
    best = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    taken = -F.col("best.n") >= factor * F.col("n")
    known = stored_copy(words.join(best, "word", "left").select(
        "word", F.when(taken, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(taken, -F.col("best.n")).alias("form_n")), "word-forms")
    # Each round doubles the steps that "root" is ahead of a word.
    ahead = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored_copy(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                     F.col("next").isNotNull().alias("moved")), "word-roots")
        if ahead.where("moved").isEmpty():
            break
        ahead = ahead.drop("moved")
    return known.join(ahead.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
