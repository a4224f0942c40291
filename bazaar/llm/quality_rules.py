"""Document filtering by rule statistics judged with an isolation forest.

Fixed rules first reject texts that are too short or mostly repeated. The rest is judged by an
isolation forest over the same statistics: random splits isolate unusual texts after few steps,
so short paths mark anomalies. A statistic enters the forest as its distance from the range that
nearly all labelled good rows keep to, so ordinary variation isolates nobody.

Every labelled row is learnt from: usual ranges, the rows in each leaf and the path length below which
a text is rejected are counted over all of them, in one grouped pass each. Bad rows weigh less where
they are many, as anomalies must be rare to be isolated. The path length chosen is the one that
separates the labelled rows best while rejecting at most a stated share of good ones.

Null texts count as empty; they have no words and fail the base rules. Without labelled rows of
both kinds no threshold can be calibrated, and the fixed rules alone decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.llm.texts import ARROW_TYPES, map_texts
from bazaar.session import stored_copy

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["n_upper", "n_marks", "n_adjacent"]
VERDICTS = [*((name, "bigint") for name in STATISTICS), ("base_failed", "boolean"), ("kept", "boolean"), ("path_length", "double")]
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\r\x0b\x0c"
UPPER_AND_MARKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!?,.;:", b"A" * 26 + b"!" * 6)

TREES, DEPTH = 64, 9
EXPECTED = 256  # path lengths are those of trees that hold this many rows
STEPS, SPAN = 10_000, 10_000_000  # values are counted in steps of a ten-thousandth of their logarithm


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside three-word windows that occur at least twice, and words equal to the one before."""
    if len(words) < 2:
        return 0, 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    adjacent = int((ids[1:] == ids[:-1]).sum())
    if len(words) < 4 or len(numbers) == len(words):
        return 0, adjacent
    size = len(numbers)
    if size < 1 << 20:
        windows = (ids[:-2] * size + ids[1:-1]) * size + ids[2:]
    else:
        pairs = np.unique(ids[:-1] * size + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] * size + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(words), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        twice[starts + shift] = True
    return int(twice.sum()), adjacent


def statistics(text: str) -> tuple[int, ...]:
    """The values of STATISTICS and SHARES for one text."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0, 0, sum(map(text.count, SYMBOLS)), 0, 0, 0, 0, 0)
    repeated, adjacent = repeated_words(words)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    classes = raw.translate(UPPER_AND_MARKS)
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, classes.count(b"A"), classes.count(b"!"), adjacent)


def shares(stats: np.ndarray) -> np.ndarray:
    """Forest features from a row of statistics each: everything per word or per character."""
    words = np.maximum(stats[:, :1], 1)
    chars = np.maximum(stats[:, 1:2], 1)
    return np.hstack([chars / words, stats[:, 2:3] / words, stats[:, 3:5] / words, stats[:, 5:6] / chars, stats[:, 6:8] / words])


def outside(rows: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How far each value lies below or above its usual range, on a logarithmic scale."""
    low, high = usual
    return np.log1p(np.maximum(np.maximum(low - rows, rows - high), 0) / (high - low + 0.02))


@dataclass(frozen=True)
class IsolationForest:
    """Complete trees as arrays: node ``n`` sends rows whose ``feature`` is at least ``value`` to node 2n + 1,
    others to 2n. With them the path length of each leaf, the usual range of each statistic, and the path
    length below which a text is rejected."""

    feature: np.ndarray
    value: np.ndarray
    usual: np.ndarray
    path: np.ndarray | None = None
    threshold: float = 0.0

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree; leaves are numbered through all trees."""
        rows = outside(rows, self.usual)
        found = np.zeros((len(rows), TREES), np.int64)  # rows within all usual ranges always go left
        unusual = np.flatnonzero(rows.any(axis=1))
        node, trees = np.ones((len(unusual), TREES), np.int64), np.arange(TREES)
        for _ in range(DEPTH):
            node = 2 * node + (rows[unusual[:, None], self.feature[trees, node]] >= self.value[trees, node])
        found[unusual] = node - (1 << DEPTH)
        return found + (trees << DEPTH)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row, in hundredths of a step."""
        return np.round(self.path[self.leaves(rows)].mean(axis=1), 2)


def unsuccessful_search(n: np.ndarray) -> np.ndarray:
    """Mean depth that ``n`` rows left in one leaf would still need."""
    n = np.maximum(n, 2)
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(usual: np.ndarray, highest: np.ndarray, seed: int = 11) -> IsolationForest:
    """Trees that split at random between 0 and the ``highest`` distance of each statistic from its usual range."""
    random, trees = np.random.default_rng(seed), np.arange(TREES)
    feature, value = np.zeros((TREES, 1 << DEPTH), np.int64), np.zeros((TREES, 1 << DEPTH))
    low = np.zeros((TREES, 2 << DEPTH, len(highest)))
    high = low + highest
    for node in range(1, 1 << DEPTH):
        own = random.choice(np.flatnonzero(highest), TREES)
        top = high[trees, node, own]
        at = top - (top - low[trees, node, own]) * random.random(TREES)
        feature[:, node], value[:, node] = own, at
        for child in (2 * node, 2 * node + 1):
            low[:, child], high[:, child] = low[:, node], high[:, node]
        high[trees, 2 * node, own] = low[trees, 2 * node + 1, own] = at
    return IsolationForest(feature, value, usual)


def leaf_paths(weights: np.ndarray) -> np.ndarray:
    """Path length of each leaf: the level from which on fewer than two of EXPECTED rows are left, or
    the depth and what the leaf's rows would still need."""
    sizes = weights.reshape(TREES, -1) * (EXPECTED * TREES / weights.sum())
    path = DEPTH + unsuccessful_search(sizes)
    for level in range(DEPTH, -1, -1):
        alone = sizes.reshape(TREES, 1 << level, -1).sum(axis=2) < 2
        path[np.repeat(alone, 1 << (DEPTH - level), axis=1)] = level
    return path.ravel()


def statistics_of(batch: pa.RecordBatch) -> np.ndarray:
    """The columns that ``measure`` has made, a row per text."""
    return np.stack([batch.column(name).to_numpy() for name in STATISTICS + SHARES], axis=1)


def count_places(measured: DataFrame, places: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Three rows: each place that ``places`` gives to labelled rows, and how many good and bad ones have it.

    Rows that fail the base rules are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = statistics_of(batch)
            judged = ~failed(stats)
            good = batch.column("y").to_numpy()[judged] == 1
            found = places(shares(stats[judged].astype(float)))
            distinct, index = np.unique(found, return_inverse=True)
            index = index.reshape(found.shape)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), *(pa.array(np.bincount(index[own].ravel(), minlength=len(distinct)))
                                                                    for own in (good, ~good))], names=["place", "good", "bad"])

    counts = measured.mapInArrow(count, "place bigint, good bigint, bad bigint").groupBy("place").agg(F.sum("good"), F.sum("bad"))
    return counts.toPandas().sort_values("place").to_numpy(np.int64).T  # bounded by the number of places


def usual_ranges(places: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range that nearly all good rows keep to, widened by half, and how far the furthest row lies outside, per statistic."""
    ranges, extremes = [], []
    for own in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places // SPAN)) + 1):
        values, below = np.expm1(places[own] % SPAN / STEPS), np.cumsum(good[own])
        ranges.append(values[np.searchsorted(below, np.array([0.001, 0.999]) * below[-1])])
        extremes.append(values[[0, -1]])
    low, high = np.array(ranges).T
    margin = (high - low) / 4  # few labelled rows show less than the whole range
    usual = np.stack([low - margin, high + margin])
    return usual, outside(np.array(extremes).T, usual).max(axis=0)


def best_threshold(paths: np.ndarray, good: np.ndarray, bad: np.ndarray, most_good_rejected: float) -> float:
    """The path length that separates good and bad rows best, given how many have each length."""
    lost, caught = ((np.cumsum(n) - n) / n.sum() for n in (good, bad))
    best = np.argmax(np.where(lost <= most_good_rejected, caught - lost, -1))
    return float((paths[best] + (paths[best - 1] if best else 0)) / 2)


def train_rules(labelled: DataFrame, text: str = "text", label: str = "quality", most_good_rejected: float = 0.02,
                bad_share: float = 0.03) -> IsolationForest | None:
    """Learn from all labelled texts that pass the base rules; None unless both labels occur among them."""
    return train_on_statistics(measure(labelled.where(F.col(label).isNotNull()), text, keep=[label]), label, most_good_rejected, bad_share)


def train_on_statistics(measured: DataFrame, label: str = "quality", most_good_rejected: float = 0.02,
                        bad_share: float = 0.03) -> IsolationForest | None:
    """As ``train_rules``, from rows that ``measure`` has made, so that no text needs to travel to its label."""
    measured = stored_copy(measured.where(F.col(label).isNotNull()).select(F.col(label).cast("int").alias("y"), *STATISTICS, *SHARES), "labelled-statistics")
    places, good, bad = count_places(
        measured, lambda rows: np.round(np.log1p(rows) * STEPS).astype(np.int64) + np.arange(rows.shape[1]) * SPAN)
    if not good.any() or not bad.any():
        return None
    usual, highest = usual_ranges(places, good)
    forest = grow_forest(usual, highest if highest.any() else np.ones(len(highest)))
    leaf_weights = np.zeros(TREES << DEPTH)
    leaves, good, bad = count_places(measured, forest.leaves)
    leaf_weights[leaves] = good + bad * min(1.0, bad_share * good.sum() / bad.sum())
    forest = replace(forest, path=leaf_paths(leaf_weights))
    paths, good, bad = count_places(measured, lambda rows: np.round(forest.path_lengths(rows) * 100).astype(np.int64))
    return replace(forest, threshold=best_threshold(paths / 100, good, bad, most_good_rejected))


def failed(stats: np.ndarray) -> np.ndarray:
    """Base rules: fewer than 50 words, or over half of the words in repeated windows."""
    return (stats[:, 0] < 50) | (100 * stats[:, 4] > 50 * stats[:, 0])


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the statistics of each whole text."""
    def prepare():
        return lambda texts: list(np.array([statistics(t) for t in texts], np.int64).T)
    return map_texts(docs, text, [(c, "bigint") for c in STATISTICS + SHARES], prepare, keep)


def verdicts(stats: np.ndarray, forest: IsolationForest | None) -> list[np.ndarray]:
    """The values of VERDICTS for a row of statistics each."""
    bad = failed(stats)
    paths = np.zeros(len(stats)) if forest is None else forest.path_lengths(shares(stats.astype(float)))
    return [*stats[:, :5].T, bad, ~bad & (paths >= (forest.threshold if forest else 0.0)), paths]


def judge(docs: DataFrame, forest: IsolationForest | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with STATISTICS, ``base_failed``, ``kept`` and the mean ``path_length``."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)  # trees of fixed size

    def prepare():
        return lambda texts: verdicts(np.array([statistics(t) for t in texts], np.int64), shared.value)
    return map_texts(docs, text, VERDICTS, prepare, keep)


def judge_statistics(measured: DataFrame, forest: IsolationForest | None, key: str = "doc_id") -> DataFrame:
    """As ``judge``, for rows that ``measure`` has made; of the other columns only ``key`` stays."""
    shared = measured.sparkSession.sparkContext.broadcast(forest)  # trees of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = [pa.array(values, ARROW_TYPES[kind]) for values, (_, kind) in zip(verdicts(statistics_of(batch), shared.value), VERDICTS)]
                yield pa.RecordBatch.from_arrays([batch.column(key), *made], names=[key, *(name for name, _ in VERDICTS)])

    schema = StructType([measured.schema[key], *StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in VERDICTS))])
    return measured.select(key, *STATISTICS, *SHARES).mapInArrow(run, schema)
