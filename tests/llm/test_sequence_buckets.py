"""Grouping of packed pieces by length."""

from __future__ import annotations

from pyspark.sql import functions as F

from bazaar.llm.packing import pack


def test_every_file_holds_pieces_of_one_length(spark):
    docs = spark.createDataFrame([(i, "x" * i) for i in range(90)], "doc_id bigint, text string").repartition(3)
    ranks = {bytes([i]): i for i in range(256)}
    pieces = pack(docs, ranks, longest=32)
    files = pieces.groupBy(F.input_file_name()).agg(F.count_distinct("length").alias("lengths"), F.sum("length").alias("ids")).collect()
    assert {r.lengths for r in files} == {1} and sum(r.ids for r in files) == sum(range(1, 91))
    assert pack(docs.limit(0), ranks).count() == 0
