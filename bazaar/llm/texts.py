"""Running a text function over every row of a table, in blocks of bounded size.

Words are the maximal runs of characters other than space and the five ASCII controls
tab to carriage return, which is what ``bytes.split`` separates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARROW_TYPES = {"boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(),
               "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
BLOCK_BYTES = 4_000_000

Fields = Sequence[tuple[str, str]]


def blocks(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``most_bytes`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, text: str, fields: Fields,
              prepare: Callable[[], Callable[[list[str]], Sequence]], keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns that a Python function makes from whole texts.

    ``prepare`` runs once per task and returns the function; that takes a list of texts
    (null as empty) and returns one sequence of values per field. ``keep`` names the input
    columns to carry along (all by default); an input column named like a new one is replaced.
    """
    new = {name.lower() for name, _ in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    made = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in fields))
    schema = StructType([*(df.schema[c] for c in kept), *made])
    names = [*kept, *(name for name, _ in fields)]
    kinds = [ARROW_TYPES[kind] for _, kind in fields]
    source = "__text"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for block in blocks(batches, source):
            found = function([t or "" for t in block.column(source).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*(block.column(i) for i in range(len(kept))),
                 *(pa.array(values, kind) for values, kind in zip(found, kinds))], names=names)

    return df.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias(source)).mapInArrow(run, schema)


def fold(key: str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds`` - 1, from the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def word_hash(word: bytes) -> int:
    """A repeatable 62-bit hash."""
    return xxhash.xxh3_64_intdigest(word) >> 2


class WordNumbers(dict):
    """Maps words to numbers by a function, remembering up to ``most`` of them."""

    def __init__(self, number: Callable[[bytes], int], most: int = 400_000):
        super().__init__()
        self.number, self.most = number, most

    def __missing__(self, word: bytes) -> int:
        value = self.number(word)
        if len(word) < 100:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the finaliser of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
