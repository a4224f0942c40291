"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, sf_dir): the documents its predecessor kept, and the folder of the
tables, from which labels are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.near_duplicates import drop_near_duplicates
from bazaar.llm.packing import pack
from bazaar.llm.quality_classifier import score_quality, train_quality_model
from bazaar.llm.quality_rules import judge, measure, train_on_statistics
from bazaar.llm.queries import labelled, table, vocabulary
from bazaar.llm.repeated_lines import drop_repeated_lines
from bazaar.llm.texts import fold
from bazaar.session import stored_copy


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, train_quality_model(labelled(docs.select("doc_id", "text"), sf_dir)))
    return scored.where("predicted = 1").select(*docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and are no outliers in the rules' statistics.

    The rules are calibrated on all labelled documents, as ``docs`` may hold no bad ones any more.
    """
    measured = measure(table(spark, sf_dir, "documents").where(fold("doc_id", 3) != 1), keep=["doc_id"])
    return judge(docs, train_on_statistics(labelled(measured, sf_dir))).where("kept").select(*docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths with their token ids."""
    return pack(docs, vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("line dedup", drop_lines_seen_before),
    ("near-copy dedup", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
