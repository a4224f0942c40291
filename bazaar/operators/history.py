"""Type 2 slowly changing history over full extracts.

History rows carry the key, the tracked columns, any carried columns (lineage) and a
validity interval ``[valid_from, valid_to)``; an open version has ``valid_to`` NULL.
Validity is load time: an extract loaded at ``run_ts`` opens and closes versions at
``run_ts``.

Two ways to build it, which give the same rows:

* :func:`scd2_apply` applies one full extract to stored history (the daily step).
* :func:`scd2_replay` rebuilds history from many archived extracts in one pass, treating
  each version as an "island" of consecutive runs with equal tracked values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def zoneless(at: dt.datetime) -> Column:
    """A timestamp without a zone; built from text, so neither Python's nor the session's zone shifts it."""
    return F.lit(at.isoformat(sep=" ")).cast(TimestampNTZType())


def _differs(left: list[Column], right: list[Column]) -> Column:
    """NULL-safe inequality of two column lists (NULL equals NULL, differs from a value)."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def scd2_apply(history: DataFrame, extract: DataFrame, keys: list[str], tracked: list[str],
               run_ts: dt.datetime) -> DataFrame:
    """Apply a full extract to history.

    Per key: no open version but in the extract -> open one at ``run_ts``; open and
    equal -> keep the stored row (old lineage too); open and different -> close at
    ``run_ts`` and open a new version; open but absent -> close at ``run_ts``. Closed
    rows never change, so applying the same extract twice changes nothing.

    The extract must hold each key once and no NULL key; a change at or before the
    stored version's start is rejected. Both checks fail the job lazily through
    ``raise_error`` instead of a separate pass.
    """
    carried = [c for c in extract.columns if c not in keys and c not in tracked]
    values = tracked + carried
    ts = zoneless(run_ts)

    closed = history.where(F.col(VALID_TO).isNotNull())
    opened = history.where(F.col(VALID_TO).isNull()).select(
        *keys, *[F.col(c).alias(f"o_{c}") for c in values], F.col(VALID_FROM).alias("o_from"),
        F.lit(True).alias("o_present"))

    ext = (extract.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("_n"),
                F.min(F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c)
                                 for c in values])).alias("_row")))
    bad_key = F.lit(False)
    for k in keys:
        bad_key = bad_key | F.col(k).isNull()
    ext = ext.select(
        *keys,
        *[F.col(f"_row.{c}.v").alias(f"e_{c}") for c in values],
        F.when(bad_key | (F.col("_n") > 1),
               F.raise_error(F.lit("extract holds a NULL or repeated key"))).otherwise(F.lit(True)).alias("e_present"),
    )

    joined = opened.join(ext, keys, "full")
    o_here = F.coalesce(F.col("o_present"), F.lit(False))
    e_here = F.coalesce(F.col("e_present"), F.lit(False))
    changed = o_here & e_here & _differs([F.col(f"o_{c}") for c in tracked], [F.col(f"e_{c}") for c in tracked])
    close_old = o_here & (~e_here | changed)
    guard = F.when(close_old & (F.col("o_from") >= ts),
                   F.raise_error(F.lit("run_ts is not after the stored version it would close")))
    old_row = F.when(o_here, F.struct(
        *[F.col(k).alias(k) for k in keys],
        *[F.col(f"o_{c}").alias(c) for c in values],
        F.col("o_from").alias(VALID_FROM),
        F.coalesce(guard, F.when(close_old, ts)).cast(TimestampNTZType()).alias(VALID_TO),
    ))
    new_row = F.when(e_here & (~o_here | changed), F.struct(
        *[F.col(k).alias(k) for k in keys],
        *[F.col(f"e_{c}").alias(c) for c in values],
        ts.alias(VALID_FROM),
        F.lit(None).cast(TimestampNTZType()).alias(VALID_TO),
    ))
    rows = joined.select(F.inline(F.filter(F.array(old_row, new_row), lambda r: r.isNotNull())))
    columns = keys + values + [VALID_FROM, VALID_TO]
    return closed.select(columns).unionByName(rows.select(columns))


def scd2_replay(loads: DataFrame, keys: list[str], tracked: list[str], run_col: str,
                extracts: DataFrame | None = None) -> DataFrame:
    """History after applying every run in ascending ``run_col`` order.

    ``loads`` holds one row per key and run (each run a full extract). A version is a
    maximal stretch of consecutive runs in which the key is present with equal tracked
    values; it starts at its first run and ends at the run after its last one, or stays
    open when that last one is the latest run. The per-key window spans at most one row
    per run, and the run list (one row per load) is the only broadcast side.

    ``extracts`` (default: ``loads``) holds rows of every run that took place. A run of which
    no row is left in ``loads`` is an extract without accounts: it closes all open versions.
    """
    carried = [c for c in loads.columns if c not in keys and c not in tracked and c != run_col]
    runs = ((loads if extracts is None else extracts).select(F.col(run_col).alias("_run_at")).where("_run_at IS NOT NULL").distinct()
            .select("_run_at", F.row_number().over(Window.orderBy("_run_at")).alias("_idx")))
    indexed = loads.join(F.broadcast(runs), loads[run_col] == runs["_run_at"]).drop("_run_at")
    w = Window.partitionBy(*keys).orderBy("_idx")
    prev = [F.lag(c).over(w) for c in tracked]
    starts = (F.lag("_idx").over(w).isNull()
              | (F.lag("_idx").over(w) != F.col("_idx") - 1)
              | _differs(prev, [F.col(c) for c in tracked]))
    marked = indexed.withColumn("_start", starts.cast("int"))
    marked = marked.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    values = tracked + carried
    islands = marked.groupBy(*keys, "_version").agg(
        F.min_by(F.struct(*[F.col(c) for c in values], F.col(run_col).alias("_from")), F.col("_idx")).alias("_first"),
        F.max("_idx").alias("_last"),
    )
    ends = runs.select(F.col("_idx").alias("_end_idx"), F.col("_run_at").alias("_end"))
    closed = islands.join(F.broadcast(ends), islands["_last"] + 1 == ends["_end_idx"], "left")
    return closed.select(
        *keys,
        *[F.col(f"_first.{c}").alias(c) for c in values],
        F.col("_first._from").cast(TimestampNTZType()).alias(VALID_FROM),
        F.col("_end").cast(TimestampNTZType()).alias(VALID_TO),
    )


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The version of each key valid at ``instant`` (keys without one are absent)."""
    ts = zoneless(instant)
    return history.where((F.col(VALID_FROM) <= ts) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > ts)))


def integrity_problems(history: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose history breaks the versioning laws: ``keys, problem, versions``.

    many_open: more than one open row. empty_interval: a row ending at or before its
    start. overlap: two non-empty intervals sharing an instant, found by comparing each
    row's start with the latest end among the key's earlier-starting rows (a window
    over one key's versions, not a pairwise join).
    """
    far = zoneless(dt.datetime(9999, 12, 31))
    end = F.coalesce(F.col(VALID_TO), far)
    nonempty = history.where(F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.col(VALID_FROM)))
    w = Window.partitionBy(*keys).orderBy(VALID_FROM, VALID_TO).rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (nonempty.withColumn("_prev_end", F.max(end).over(w))
                .groupBy(*keys).agg(F.max((F.col(VALID_FROM) < F.col("_prev_end")).cast("int")).alias("overlap")))
    per_key = history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(VALID_TO).isNull()).alias("open_rows"),
        F.count_if(F.col(VALID_TO) <= F.col(VALID_FROM)).alias("empty_rows"),
    )
    flagged = per_key.join(overlaps, keys, "left")
    problems = F.filter(F.array(
        F.when(F.col("open_rows") > 1, F.lit("many_open")),
        F.when(F.col("empty_rows") > 0, F.lit("empty_interval")),
        F.when(F.coalesce(F.col("overlap"), F.lit(0)) > 0, F.lit("overlap")),
    ), lambda p: p.isNotNull())
    return flagged.select(*keys, F.explode(problems).alias("problem"), F.col("versions").cast("bigint"))
