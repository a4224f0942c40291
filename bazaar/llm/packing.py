"""Packing token sequences for training without padding and without mixing documents.

Each document's ids are split into pieces whose lengths are powers of two: as many of the longest
length as fit, then one per set bit of the rest. Every piece is a training sequence of its own,
so none crosses documents. Pieces are stored in one folder per length, so that batches are drawn from
pieces of equal length. Null and empty
texts hold the closing id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.llm.byte_pairs import SPLIT
from bazaar.llm.texts import blocks
from bazaar.session import fresh_location


def piece_lengths(total: int, longest: int = 2048) -> list[int]:
    """The power-of-two lengths, longest first, that add up to ``total``."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(docs: DataFrame, ranks: dict[bytes, int], closing_id: int = 1, longest: int = 2048,
         text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece: the document's key, ``start`` among its ids, ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, and the sequence it fills (``sequence_id``, ``offset`` 0).

    ``longest`` is a power of two. Every file that the result reads holds pieces of one length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary, under 1 MB
    schema = StructType([docs.schema[key], *StructType.fromDDL("start bigint, length bigint, ids binary, doc_tokens bigint")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        for block in blocks(batches, "__text"):
            owner, starts, lengths, pieces, totals = [], [], [], [], []
            for row, text in enumerate(block.column("__text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), closing_id).astype("<u4").tobytes()
                total, start = len(ids) // 4, 0
                for length in piece_lengths(total, longest):
                    owner.append(row)
                    starts.append(start)
                    lengths.append(length)
                    pieces.append(ids[4 * start:4 * (start + length)])
                    totals.append(total)
                    start += length
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(pa.array(owner, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())], names=schema.names)

    folder = fresh_location(docs.sparkSession, "sequences")
    write_buckets(docs.select(key, F.col(text).alias("__text")).mapInArrow(run, schema), folder)
    return (docs.sparkSession.read.schema(schema).parquet(folder).select(*schema.names)
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")}))


def write_buckets(pieces: DataFrame, folder: str) -> None:
    """Store pieces in one folder per length, from which batches of equal sequences are read."""
    pieces.write.partitionBy("length").parquet(folder, compression="zstd")
