"""Left lookups from facts to dimensions and parents.

Every lookup is a left equi-join on a natural key: unmatched rows survive with NULLs and
a NULL key never matches. No side is hinted for broadcast; Catalyst and adaptive
execution pick a broadcast when the measured size of the dimension is under the
session threshold and a shuffle join (with skew splitting) otherwise, so a dimension
that grows with the data never has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(child: DataFrame, parent: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Add ``columns`` of the parent row with the same ``keys`` (NULLs when there is none).

    The parent must hold each key at most once, so rows are never repeated.
    """
    return child.join(parent.select(*keys, *columns), keys, "left")


def lookup_key(fact: DataFrame, dim: DataFrame, natural: str, surrogate: str,
               fact_column: str | None = None) -> DataFrame:
    """Add the dimension's surrogate key for the fact's natural key (NULL when unmatched)."""
    fact_column = fact_column or natural
    d = dim.select(F.col(natural).alias("_nk"), F.col(surrogate).alias(surrogate))
    return fact.join(d, fact[fact_column] == d["_nk"], "left").drop("_nk")


def lookup_current(fact: DataFrame, dim: DataFrame, natural: str, surrogate: str,
                   current_flag: str = "is_current") -> DataFrame:
    """Surrogate key of the current version of a history dimension; the flag filter is
    applied to the dimension before the join, so unmatched facts survive."""
    return lookup_key(fact, dim.where(F.col(current_flag)), natural, surrogate)
