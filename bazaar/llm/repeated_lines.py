"""Removing runs of lines that an earlier document, or an earlier part of the same one, already has.

Every stretch of lines that holds at least ``min_words`` words is hashed, and winnowing keeps the
smallest hash of each window as a fingerprint: a line of that many words is a window by itself, so
it always keeps its own. Shorter lines also keep the stretches that begin and end with them, so each
is found with its neighbours wherever these were seen first. Fingerprints are joined with the earliest place that has the same one
(smallest key, then line), matches are extended both ways while lines stay equal, and the later
copies are deleted.

Every copy but the first of a line with ``min_words`` words goes. Shorter lines go only as part of
a repeated run; of a passage that repeats itself at once, the first ``min_words`` words stay. Blank lines go with a deleted line before them. Null texts stay null. Rows with a null
key are left as they are. Rows that share a key are treated alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.texts import blocks

ANCHORS = "print bigint, key bigint, first int, last int, before array<bigint>, after array<bigint>"


def line_hash(line: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(line, digest_size=8).digest(), "little", signed=True)


def lines_of(text: str) -> list[bytes]:
    """The lines that hold a word, without white space at their ends."""
    return [line for line in map(bytes.strip, text.encode("utf-8", "replace").split(b"\n")) if line]


def fingerprints(lines: list[bytes], min_words: int) -> list[tuple[int, int, int, list[int], list[int]]]:
    """(hash, first line, last line, hashes before, hashes after) of each selected stretch."""
    words = [len(line.split()) for line in lines]
    hashes = [line_hash(line) for line in lines]
    grams: list[tuple[int, int]] = []
    end = total = 0
    for start, own in enumerate(words):
        while end < len(lines) and total < min_words:
            total += words[end]
            end += 1
        if total < min_words:
            break
        grams.append((hashes[start] if end == start + 1 else line_hash(np.array(hashes[start:end]).tobytes()), end))
        total -= own
    chosen = {min(range(start, min(end, len(grams))), key=lambda i: (grams[i][0], -i)) for start, (_, end) in enumerate(grams)}
    found = {(i, grams[i][1]): grams[i][0] for i in chosen}
    for i, total in enumerate(words):
        if total < min_words:
            if i < len(grams):
                found[i, grams[i][1]] = grams[i][0]
            start = i
            while start and total < min_words:
                start -= 1
                total += words[start]
            if total >= min_words:
                found[start, i + 1] = line_hash(np.array(hashes[start:i + 1]).tobytes())
    near = 2 * min_words
    return [(own, start, end - 1, hashes[max(0, start - near):start][::-1], hashes[end:end + near])
            for (start, end), own in sorted(found.items())]


def anchors(docs: DataFrame, text: str, key: str, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows = [(found[0], key, *found[1:]) for key, text in zip(*(block.column(c).to_pylist() for c in ("key", "text")))
                    for found in fingerprints(lines_of(text), min_words)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                    names=["print", "key", "first", "last", "before", "after"])

    return docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).where("key is not null and text is not null").mapInArrow(run, ANCHORS)


def repeated_runs(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 5) -> DataFrame:
    """Runs to delete: ``key``, the first and last of its lines with words (from 0), and the place of the earliest copy."""
    found = anchors(docs, text, key, min_words)
    earliest = (found.groupBy("print").agg(F.min(F.struct("key", "first", "before", "after")).alias("source"), F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))
    equal = "coalesce(nullif(array_position(zip_with({0}, source.{0}, (x, y) -> x <=> y), false), 0) - 1, size({0}))"
    free = "if(key = source.key, source.first + last - first + 1, 0)"  # behind the earliest copy
    return (found.join(earliest, "print").where("struct(key, first) > struct(source.key, source.first)")
            .select("key", F.expr(f"greatest(first - {equal.format('before')}, {free})").cast("int").alias("first"),
                    F.expr(f"last + {equal.format('after')}").cast("int").alias("last"),
                    F.col("source.key").alias("source_key"), F.col("source.first").alias("source_first")))


def without_lines(text: str, runs: list[dict[str, int]]) -> str:
    """The text without the lines (counted among those with words) that lie in the runs."""
    lines = text.split("\n")
    blank = np.array([not line.encode("utf-8", "replace").strip() for line in lines])
    number = np.maximum(np.cumsum(~blank) - 1, 0)
    marks = np.zeros(len(lines) + 1, np.int64)
    for run in runs:
        marks[run["first"]] += 1
        marks[run["last"] + 1] -= 1
    gone = (np.cumsum(marks) > 0)[number]
    return "\n".join(line for line, out in zip(lines, gone) if not out)


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 5,
                        sources: bool = False) -> DataFrame:
    """``docs`` with the repeated runs cut out of ``text``; all rows and columns stay.

    With ``sources`` the keys of the documents that keep the runs follow as ``source_ids``.
    """
    runs = (repeated_runs(docs, text, key, min_words).groupBy("key")
            .agg(F.collect_set(F.struct("first", "last")).alias("__runs"),  # at most a few per line of one text
                 F.array_sort(F.collect_set("source_key")).alias("__sources")).withColumnRenamed("key", "__key"))
    names = [*docs.columns, *["source_ids"] * sources]
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            texts = [without_lines(t, cut) if cut and t is not None else t
                     for t, cut in zip(block.column(text).to_pylist(), block.column("__runs").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == at else block.column(i) for i in range(len(names))], names=names)

    both = docs.join(runs, F.col(key) == F.col("__key"), "left").withColumn("__sources", F.coalesce("__sources", F.array().cast("array<bigint>")))
    both = both.select(*(F.col(f"`{c}`") for c in docs.columns), *[F.col("__sources").alias("source_ids")] * sources, "__runs")
    return both.mapInArrow(run, both.drop("__runs").schema)
