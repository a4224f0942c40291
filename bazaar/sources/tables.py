"""Scans of the tables a run reads.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Feed scans capture the name of the file each row came from at the scan itself, via the
hidden ``_metadata.file_name`` column, because a file name looked up after a shuffle is
lost. The name without its folder is kept, so lineage does not change when the landing
area moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.cleaning import LINEAGE_FILE


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Plain scan of one table."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan of a raw feed with the source file of every row as ``source_file_name``."""
    df = spark.read.parquet(table_path(root, name))
    return df.withColumn(LINEAGE_FILE, F.col("_metadata.file_name"))
