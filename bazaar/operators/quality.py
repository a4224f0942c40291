"""Data assertions as queries: a rule passes when it finds no failing rows.

* not_null: rows whose column is NULL. All not_null rules of one table are counted in a
  single aggregation pass.
* unique: distinct non-NULL values that occur more than once.
* relationships: child rows whose non-NULL value has no equal parent value.

Rules of the same kind are evaluated together: each rule's values are tagged with the
rule's number and unioned, so all unique rules share one aggregation and all
relationship rules another, instead of one shuffle per rule.
Values are compared as text, which is exact for the key types involved (text ids,
integer keys, dates).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_NULL, UNIQUE, RELATIONSHIPS = "not_null", "unique", "relationships"
SHARING = 4  # rules that share one shuffle of their parent's values


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    check: str
    parent_model: str | None = None
    parent_column: str | None = None

    @property
    def parent(self) -> str | None:
        return f"{self.parent_model}.{self.parent_column}" if self.parent_model else None


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tagged(df: DataFrame, rule_id: int, column: str) -> DataFrame:
    return (df.select(F.lit(rule_id).alias("_rule"), F.col(column).cast("string").alias("_v"))
            .where(F.col("_v").isNotNull()))


def _rule_table(spark: SparkSession, rules: list[tuple[int, Rule]]) -> DataFrame:
    rows = [(i, r.model, r.column, r.check, r.parent) for i, r in rules]
    return spark.createDataFrame(rows, "_rule int, model string, column_name string, check_name string, parent string")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, failures`` for each column: rows where it is NULL (one pass)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("failures"))
                      for i, c in enumerate(columns)])
    return agg.select(F.inline(pairs))


def repeated_values(models: dict[str, DataFrame], rules: list[tuple[int, Rule]]) -> DataFrame:
    """``_rule, value, occurrences`` for every non-NULL value occurring more than once."""
    values = _union([_tagged(models[r.model], i, r.column) for i, r in rules])
    return (values.groupBy("_rule", "_v").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .where(F.col("occurrences") > 1).select("_rule", F.col("_v").alias("value"), "occurrences"))


def orphan_values(models: dict[str, DataFrame], rules: list[tuple[int, Rule]]) -> DataFrame:
    """``_rule, value, child_rows`` for every non-NULL child value that matches no parent value.

    Child and parent values meet in one aggregation, so a value that most rows hold (a common status,
    a busy day) is counted before the shuffle. Up to SHARING rules with the same parent column share its
    values, which are then shuffled once for all of them.
    """
    by_parent: dict[tuple[str, str], list[tuple[int, Rule]]] = {}
    for i, r in rules:
        by_parent.setdefault((r.parent_model, r.parent_column), []).append((i, r))
    shares = [(parent, own[at:at + SHARING]) for parent, own in by_parent.items() for at in range(0, len(own), SHARING)]
    parts = []
    for share, ((model, column), own) in enumerate(shares):
        parts.append(_tagged(models[model], share, column).withColumn("_place", F.lit(-1)))
        parts += [_tagged(models[r.model], share, r.column).withColumn("_place", F.lit(place)) for place, (_, r) in enumerate(own)]
    values = _union(parts).withColumnRenamed("_rule", "_share").groupBy("_share", "_v").agg(
        F.bool_or(F.col("_place") == -1).alias("_found"),
        *[F.count_if(F.col("_place") == place).alias(f"_n{place}") for place in range(SHARING)])
    numbers = F.array(*[F.array(*[F.lit(i) for i, _ in own]) for _, own in shares])
    counts = F.array(*[f"_n{place}" for place in range(SHARING)])
    orphans = values.where("NOT _found").select("_share", "_v", F.posexplode(counts).alias("_place", "child_rows")).where("child_rows > 0")
    return orphans.select(numbers[F.col("_share")][F.col("_place")].alias("_rule"), F.col("_v").alias("value"), "child_rows")


def per_rule_counts(spark: SparkSession, rules: list[tuple[int, Rule]], failing: DataFrame,
                    name: str, counted: Column | None = None) -> DataFrame:
    """One row per rule with its number of failing values, or the sum of ``counted`` over them (zero included)."""
    counts = failing.groupBy("_rule").agg(F.sum(F.lit(1) if counted is None else counted).cast("bigint").alias(name))
    return (_rule_table(spark, rules).join(counts, "_rule", "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint"))))


def evaluate(models: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """``model, column_name, check_name, failures, passed`` for every rule."""
    spark = next(iter(models.values())).sparkSession
    numbered = list(enumerate(rules))
    parts: list[DataFrame] = []
    by_model: dict[str, list[str]] = {}
    for _, r in numbered:
        if r.check == NOT_NULL:
            by_model.setdefault(r.model, []).append(r.column)
    for model, columns in by_model.items():
        parts.append(null_counts(models[model], columns)
                     .select(F.lit(model).alias("model"), "column_name",
                             F.lit(NOT_NULL).alias("check_name"), "failures"))
    unique = [(i, r) for i, r in numbered if r.check == UNIQUE]
    if unique:
        parts.append(per_rule_counts(spark, unique, repeated_values(models, unique), "failures")
                     .select("model", "column_name", "check_name", "failures"))
    related = [(i, r) for i, r in numbered if r.check == RELATIONSHIPS]
    if related:
        parts.append(per_rule_counts(spark, related, orphan_values(models, related), "failures", F.col("child_rows"))
                     .select("model", "column_name", "check_name", "failures"))
    return _union(parts).withColumn("passed", F.col("failures") == 0)
