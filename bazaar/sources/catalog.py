"""Catalog tables and views of the warehouse: typed raw tables, published models.

Raw tables declare ``VARCHAR(n)`` for text with a declared length, every value is
checked against it, and a table holding a longer value fails its load as a whole (the
job's output is never committed). Models are published as temporary views or replaced
as stored tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.cleaning import LINEAGE_FILE, LINEAGE_TIME, FeedSpec

TOO_LONG = "is longer than the declared"

SQL_TYPES = {"text": "STRING", "lower": "STRING", "upper": "STRING", "normalize": "STRING", "int": "INT",
             "decimal": "DECIMAL(12,2)", "timestamp": "TIMESTAMP_NTZ"}


def raw_table_ddl(table: str, spec: FeedSpec, limits: dict[str, int]) -> str:
    """``CREATE TABLE IF NOT EXISTS`` statement of a feed's typed raw table."""
    cols = []
    for name, rule in spec.columns:
        sql_type = f"VARCHAR({limits[name]})" if name in limits else SQL_TYPES[rule]
        cols.append(f"`{name}` {sql_type}")
    cols.append(f"`{LINEAGE_TIME}` TIMESTAMP_NTZ")
    cols.append(f"`{LINEAGE_FILE}` VARCHAR({limits.get(LINEAGE_FILE, 1000)})" if LINEAGE_FILE in limits
                else f"`{LINEAGE_FILE}` STRING")
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)}) USING parquet OPTIONS (compression 'zstd')"


def create_schema(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if it is absent (optionally at a given location)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def truncate(spark: SparkSession, table: str) -> None:
    spark.sql(f"TRUNCATE TABLE {table}")


def load_full_refresh(df: DataFrame, table: str, limits: dict[str, int]) -> None:
    """Replace a raw table's rows with ``df`` (columns matched by name, cast by the table).

    A text longer than its limit fails the load, also where only spaces exceed it, which
    Spark's own check would cut.
    """
    target = df.sparkSession.table(table)
    checked = {c: F.when(F.char_length(c) > n, F.raise_error(F.lit(f"{c} {TOO_LONG} {n}"))).otherwise(F.col(c))
               for c, n in limits.items() if c in df.columns}
    df.withColumns(checked).select(target.columns).write.insertInto(table, overwrite=True)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model for SQL use without storing rows."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, table: str, compression: str = "zstd") -> DataFrame:
    """Replace a stored table (``database.name``) wholly with ``df`` and return it.

    The new rows are written to a folder of their own below the database before the table is pointed
    there, so a stopped rebuild leaves the old table as it was, and ``df`` may read the table it replaces.
    Earlier copies stay on disk for queries that still read them.
    """
    spark = df.sparkSession
    database, name = table.split(".")
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder, compression=compression)
    if spark.catalog.tableExists(table) and spark.table(table).schema == spark.read.parquet(folder).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # external: only its name goes, no file
        spark.catalog.createTable(table, path=folder, source="parquet")
    return spark.table(table)


def load_with_quarantine(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """Replace a raw table's rows with those of ``df`` whose texts all fit, and return the stored others.

    Rows with a longer text go whole and unchanged to the table ``<table>_quarantine``, also
    replaced. ``df`` should be a stored table, as it is read twice.
    """
    fits = F.lit(True)
    for column, most in limits.items():
        if column in df.columns:
            fits &= F.coalesce(F.char_length(column) <= most, F.lit(True))
    set_aside = materialize_table(df.where(~fits), f"{table}_quarantine")
    load_full_refresh(df.where(fits), table, limits)
    return set_aside
