"""Dealing records into shards of near-equal bytes through fixed virtual slots.

A record's key hashes into one of a few thousand slots, for good. Bytes are summed per slot, and
a small versioned table maps slots to shards. Rebalancing edits that table, so only the records
of moved slots change their shard. Everything that reaches the driver is one row per slot.

Records with a null key share one slot; null texts have no bytes besides the fixed overhead.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.session import list_names

SLOTS = 8192
Loads = dict[int, tuple[int, int]]


def with_slots(docs: DataFrame, key: str = "doc_id", text: str = "text", overhead: int = 16, slots: int = SLOTS) -> DataFrame:
    """Key, ``size`` in bytes, ``text_crc32`` and ``virtual_slot`` of each record."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(F.col(key), (F.octet_length(data) + overhead).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"),
                       F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_loads(records: DataFrame) -> Loads:
    """Bytes and records of each slot in use."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()  # one row per slot
    return {slot: (size, count) for slot, size, count in rows}


def assign(loads: Loads, shards: int) -> dict[int, int]:
    """A first map: slots in falling order of bytes, each to the shard with the fewest so far."""
    queue = [(0, shard) for shard in range(shards)]
    chosen = {}
    for slot, (size, _) in sorted(loads.items(), key=lambda item: (-item[1][0], item[0])):
        total, shard = heapq.heappop(queue)
        chosen[slot] = shard
        heapq.heappush(queue, (total + size, shard))
    return chosen


def rebalance(current: dict[int, int], loads: Loads, shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map for new loads or more shards, moving slots only from the fullest to the emptiest shard.

    Stops when they differ by at most ``tolerance`` of the mean or no move would narrow the gap.
    New slots go to the emptiest shard.
    """
    chosen = {slot: current[slot] for slot in loads if slot in current and current[slot] < shards}
    totals = [0] * shards
    own: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in chosen.items():
        totals[shard] += loads[slot][0]
        own[shard].append(slot)
    for slot in sorted(loads.keys() - chosen.keys(), key=lambda s: (-loads[s][0], s)):
        shard = min(range(shards), key=totals.__getitem__)
        chosen[slot] = shard
        totals[shard] += loads[slot][0]
        own[shard].append(slot)
    mean = sum(totals) / shards
    while True:
        full, empty = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[full] - totals[empty]
        fitting = [slot for slot in own[full] if 0 < loads[slot][0] < gap]
        if gap <= tolerance * mean or not fitting:
            return chosen
        slot = min(fitting, key=lambda s: (abs(gap / 2 - loads[s][0]), s))
        own[full].remove(slot)
        own[empty].append(slot)
        chosen[slot] = empty
        totals[full] -= loads[slot][0]
        totals[empty] += loads[slot][0]


def store_map(spark: SparkSession, chosen: dict[int, int], loads: Loads, folder: str) -> int:
    """Write a map as the next version below ``folder`` and return its number.

    Also stored is where each slot's records begin within their shard.
    """
    begins: dict[int, int] = {}
    rows = []
    for slot, shard in sorted(chosen.items()):
        rows.append((slot, shard, begins.get(shard, 0)))
        begins[shard] = begins.get(shard, 0) + loads[slot][1]
    version = 1 + max((int(name.removeprefix("version-")) for name in list_names(spark, folder)), default=0)
    spark.createDataFrame(rows, "virtual_slot int, shard int, begins bigint").coalesce(1).write.parquet(f"{folder}/version-{version}")
    return version


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version-{version}")


def place(records: DataFrame, slot_map: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each record's ``shard`` and its place there (``slot``, gapless from 0)."""
    within = Window.partitionBy("virtual_slot").orderBy(key, "text_crc32")
    return (records.withColumn("row", F.row_number().over(within))
            .join(F.broadcast(slot_map), "virtual_slot")  # a row per slot
            .withColumn("slot", F.col("begins") + F.col("row") - 1).drop("row", "begins"))
