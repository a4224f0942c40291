"""Null-on-error parsing of feed text.

Feeds arrive as text. Every parser here returns NULL for text it does not accept
instead of failing the job, and each accepts exactly one documented form, so the
result does not depend on ANSI mode or on how lenient Spark's own casts are.

The rules are written as Spark SQL expressions over a column name (``*_sql``) and
wrapped as Columns; a wide projection of many rules is then one ``selectExpr`` call,
parsed inside the JVM, instead of hundreds of small expression-building calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and an optional '.' fraction that is cut off. Patterns end
# in \z, not $, because $ would also match before a trailing line break.
INT_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Plain decimal text, optionally with an exponent; no spaces, commas or words.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The one accepted timestamp layout: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Whitespace that normalized text collapses: space, tab, LF, VT, FF, CR. A single space already is what
# it becomes, so it doesn't match: most texts then need no replacement.
WHITESPACE_RUN = "[ \t\n\u000b\u000c\r]{2,}|[\t\n\u000b\u000c\r]"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Python string as a Spark SQL string literal."""
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 32:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def trim_sql(x: str) -> str:
    """Remove leading and trailing U+0020 spaces only; tabs and line breaks stay."""
    return f"trim({x})"


def normalize_sql(x: str) -> str:
    """Trim spaces, then turn every whitespace run into one space (edge tabs leave a space)."""
    return f"regexp_replace(trim({x}), {sql_string(WHITESPACE_RUN)}, ' ')"


def int_sql(x: str) -> str:
    """Integer part of signed decimal text ('1.5' -> 1, '01' -> 1); anything else or overflow -> NULL."""
    return (f"CASE WHEN {x} RLIKE {sql_string(INT_TEXT)} "
            f"THEN try_cast(substring_index({x}, '.', 1) AS INT) END")


def decimal_sql(x: str, precision: int = 12, scale: int = 2) -> str:
    """Decimal text (exponent allowed) rounded half up; bad text or overflow -> NULL."""
    return f"CASE WHEN {x} RLIKE {sql_string(DECIMAL_TEXT)} THEN try_cast({x} AS DECIMAL({precision},{scale})) END"


def timestamp_sql(x: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` naming a real date and time -> timestamp_ntz, else NULL.

    The pattern fixes the layout, in which Spark's cast accepts real dates and times only
    (February 30, hour 24 and second 60 give NULL).
    """
    return f"CASE WHEN {x} RLIKE {sql_string(TIMESTAMP_TEXT)} THEN try_cast({x} AS TIMESTAMP_NTZ) END"


def _wrap(builder, c: str | Column, *args) -> Column:
    if isinstance(c, Column):
        raise TypeError("pass the column name; these rules are built as SQL expressions")
    return F.expr(builder(quote(c), *args))


def trim_spaces(c: str) -> Column:
    return _wrap(trim_sql, c)


def normalize_text(c: str) -> Column:
    return _wrap(normalize_sql, c)


def cast_string(c: str) -> Column:
    return F.col(c).cast("string")


def cast_int(c: str) -> Column:
    return _wrap(int_sql, c)


def cast_decimal(c: str, precision: int = 12, scale: int = 2) -> Column:
    return _wrap(decimal_sql, c, precision, scale)


def parse_timestamp(c: str) -> Column:
    return _wrap(timestamp_sql, c)
