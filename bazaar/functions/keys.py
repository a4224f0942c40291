"""Hashed keys and integer date keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.casts import quote

# Text that stands for NULL inside a surrogate key, so that NULL and '' hash differently.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text (the form hashed into keys)."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def surrogate_key(*fields: Column | str) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-', NULL fields replaced by a marker.

    Column names are turned into one SQL expression; Column arguments are combined with
    the DataFrame API.
    """
    if all(isinstance(f, str) for f in fields):
        parts = [f"coalesce(CAST({quote(f)} AS STRING), '{NULL_KEY_TEXT}')" for f in fields]
        return F.expr(f"md5(concat_ws('-', {', '.join(parts)}))")
    parts = [F.coalesce(_col(f).cast("string"), F.lit(NULL_KEY_TEXT)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def attribute_hash(*fields: Column | str) -> Column:
    """Lower-case hex MD5 of the fields joined by '|', each NULL taken as ''."""
    if all(isinstance(f, str) for f in fields):
        parts = [f"coalesce(CAST({quote(f)} AS STRING), '')" for f in fields]
        return F.expr(f"md5(concat_ws('|', {', '.join(parts)}))")
    return F.md5(F.concat_ws("|", *[F.coalesce(_col(f).cast("string"), F.lit("")) for f in fields]))


def date_key(c: Column | str) -> Column:
    """``YYYYMMDD`` integer of a timestamp's or date's calendar day; NULL stays NULL."""
    if isinstance(c, str):
        q = quote(c)
        return F.expr(f"CAST(year({q}) * 10000 + month({q}) * 100 + dayofmonth({q}) AS INT)")
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
