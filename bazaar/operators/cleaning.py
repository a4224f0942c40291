"""Rule-driven cleaning of text feeds into typed tables.

A feed is described by a :class:`FeedSpec`: its output columns, the value rule of each
column, and an ordered list of row steps (required columns, non-negative measures,
inclusive ranges, one row per key). :func:`clean` turns any all-text DataFrame into the
typed table; :func:`rejection_counts` reports how many rows each step removed.

Deduplication keeps a repeatable survivor: the row that sorts first by the remaining
columns, ascending with NULLs last. It is computed as a ``min`` aggregate over a packed
struct, so Spark combines rows map-side before the shuffle and a key that holds a large
share of the rows never gathers in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, TimestampNTZType

from bazaar.functions.casts import (
    decimal_sql,
    int_sql,
    normalize_sql,
    quote,
    sql_string,
    timestamp_sql,
    trim_sql,
)

LINEAGE_TIME = "ingestion_timestamp"
LINEAGE_FILE = "source_file_name"

# Value rules: name -> (SQL of the rule over the raw text, Spark type of the result).
# Every rule first trims U+0020 spaces from both ends.
RULES = {
    "text": (lambda x: trim_sql(x), StringType()),
    "lower": (lambda x: f"lower({trim_sql(x)})", StringType()),
    "upper": (lambda x: f"upper({trim_sql(x)})", StringType()),
    "normalize": (normalize_sql, StringType()),
    "int": (lambda x: int_sql(trim_sql(x)), IntegerType()),
    "decimal": (lambda x: decimal_sql(trim_sql(x)), DecimalType(12, 2)),
    "timestamp": (lambda x: timestamp_sql(trim_sql(x)), TimestampNTZType()),
}


@dataclass(frozen=True)
class Required:
    """Drop rows with NULL in any listed column ('' is a value and stays)."""
    columns: tuple[str, ...]
    reason: str = "required_null"

    def keep_sql(self) -> str:
        return " AND ".join(f"{quote(c)} IS NOT NULL" for c in self.columns)

    def keep(self) -> Column:
        return F.expr(self.keep_sql())


@dataclass(frozen=True)
class NonNegative:
    """Drop rows with a negative value in any listed column; NULL and 0 stay."""
    columns: tuple[str, ...]
    reason: str = "negative_value"

    def keep_sql(self) -> str:
        return " AND ".join(f"coalesce({quote(c)} >= 0, true)" for c in self.columns)

    def keep(self) -> Column:
        return F.expr(self.keep_sql())


@dataclass(frozen=True)
class Between:
    """Keep rows whose value lies in [low, high]; NULL is dropped."""
    column: str
    low: int
    high: int
    reason: str = "score_out_of_range"

    def keep_sql(self) -> str:
        return f"coalesce({quote(self.column)} BETWEEN {self.low} AND {self.high}, false)"

    def keep(self) -> Column:
        return F.expr(self.keep_sql())


@dataclass(frozen=True)
class Dedupe:
    """Keep one row per key: the first by the remaining columns, ascending, NULLs last."""
    keys: tuple[str, ...]
    reason: str = "duplicate_key"


@dataclass(frozen=True)
class FeedSpec:
    """Declarative description of one feed's cleaner."""
    name: str
    columns: tuple[tuple[str, str], ...]
    steps: tuple[object, ...]
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def output_columns(self) -> list[str]:
        return self.names + [LINEAGE_TIME, LINEAGE_FILE]

    @property
    def reasons(self) -> list[str]:
        seen: list[str] = []
        for step in self.steps:
            if step.reason not in seen:
                seen.append(step.reason)
        return seen

    @property
    def dedupe_keys(self) -> tuple[str, ...]:
        for step in self.steps:
            if isinstance(step, Dedupe):
                return step.keys
        return ()


def standardize_names(df: DataFrame) -> DataFrame:
    """Strip edge spaces from column names and lower-case them; inner spaces stay."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim U+0020 spaces from both ends of every string column in one projection."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.selectExpr(*[f"{trim_sql(quote(c))} AS {quote(c)}" if c in string_cols else quote(c)
                           for c in df.columns])


def keep_first(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[str] | None = None) -> DataFrame:
    """One row per key: the row sorting first by ``order`` (default: the other columns), NULLs last.

    Implemented as ``min`` over a struct of (is-null flag, value) pairs, so the survivor
    does not depend on partitioning and the aggregation is combined before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    payload = [c for c in rest if c not in order]
    fields = [f"named_struct('n', {quote(c)} IS NULL, 'v', {quote(c)}) AS o{i}" for i, c in enumerate(order)]
    fields += [f"{quote(c)} AS p{i}" for i, c in enumerate(payload)]
    packed = F.expr(f"min(struct({', '.join(fields)}))").alias("_first")
    agg = df.groupBy(*keys).agg(packed)
    out = {c: quote(c) for c in keys}
    out.update({c: f"_first.o{i}.v AS {quote(c)}" for i, c in enumerate(order)})
    out.update({c: f"_first.p{i} AS {quote(c)}" for i, c in enumerate(payload)})
    return agg.selectExpr(*[out[c] for c in df.columns])


def typed_feed(df: DataFrame, spec: FeedSpec, run_ts: dt.datetime | None,
               run_ts_column: str | None = None) -> DataFrame:
    """Names standardized, values trimmed and converted, lineage attached; no rows removed.

    A column the feed lacks becomes a typed NULL column so the output schema is fixed.
    The source file name is taken from a ``source_file_name`` column captured at the
    scan when there is one. ``run_ts_column`` takes the load time from a column of the
    feed instead of the ``run_ts`` parameter (archived extracts carry their own).
    """
    df = standardize_names(df)
    present = set(df.columns)
    cols = []
    for name, rule in spec.columns:
        build, dtype = RULES[rule]
        if name in present:
            cols.append(f"CAST({build(f'CAST({quote(name)} AS STRING)')} AS {dtype.simpleString()}) AS {quote(name)}")
        else:
            cols.append(f"CAST(NULL AS {dtype.simpleString()}) AS {quote(name)}")
    if run_ts_column is not None:
        cols.append(f"CAST({quote(run_ts_column)} AS TIMESTAMP_NTZ) AS {LINEAGE_TIME}")
    else:
        cols.append(f"CAST({sql_string(run_ts.isoformat(sep=' '))} AS TIMESTAMP_NTZ) AS {LINEAGE_TIME}")
    if LINEAGE_FILE in present:
        cols.append(f"CAST({quote(LINEAGE_FILE)} AS STRING) AS {LINEAGE_FILE}")
    else:
        cols.append(f"CAST(NULL AS STRING) AS {LINEAGE_FILE}")
    return df.selectExpr(*cols)


def apply_steps(typed: DataFrame, spec: FeedSpec) -> DataFrame:
    out = typed
    for step in spec.steps:
        if isinstance(step, Dedupe):
            out = keep_first(out, step.keys)
        else:
            out = out.where(step.keep())
    return out


def clean(df: DataFrame, spec: FeedSpec, run_ts: dt.datetime) -> DataFrame:
    """Clean an all-text feed by its spec: typed columns, row steps in order, lineage."""
    return apply_steps(typed_feed(df, spec, run_ts), spec).select(spec.output_columns)


def rejection_counts(df: DataFrame, spec: FeedSpec, run_ts: dt.datetime) -> DataFrame:
    """Rows removed per step, each row counted under the first step that removes it.

    Returns ``reason, rejected_rows`` with one row per distinct reason of the spec,
    zero counts included. Filter steps before a dedupe are evaluated in one pass that
    tags each row with its first failing reason; the dedupe step counts the rows that
    are not survivors (rows minus distinct keys); later steps run on the survivors.
    """
    spark = df.sparkSession
    current = typed_feed(df, spec, run_ts).withColumn("_reason", F.lit(None).cast("string"))
    parts: list[DataFrame] = []
    for step in spec.steps:
        if isinstance(step, Dedupe):
            parts.append(current.where(F.col("_reason").isNotNull()).groupBy("_reason").count())
            live = current.where(F.col("_reason").isNull()).drop("_reason")
            key = F.struct(*[F.col(k) for k in step.keys])
            parts.append(live.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("count"))
                         .select(F.lit(step.reason).alias("_reason"), "count"))
            current = keep_first(live, step.keys).withColumn("_reason", F.lit(None).cast("string"))
        else:
            current = current.withColumn(
                "_reason", F.coalesce(F.col("_reason"), F.when(~step.keep(), F.lit(step.reason)))
            )
    parts.append(current.where(F.col("_reason").isNotNull()).groupBy("_reason").count())
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.groupBy("_reason").agg(F.sum("count").alias("n"))
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(spec.reasons)], "reason string, ord int")
    return (reasons.join(counts, reasons.reason == counts._reason, "left")
            .select("reason", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rejected_rows")))
