"""Column -> Column building blocks: typed parsing of feed text, keys and calendar parts."""

from bazaar.functions.casts import (
    cast_decimal,
    cast_int,
    cast_string,
    normalize_text,
    parse_timestamp,
    trim_spaces,
)
from bazaar.functions.keys import attribute_hash, date_key, surrogate_key, timestamp_text
from bazaar.functions.calendar import calendar_columns, date_spine

__all__ = [
    "attribute_hash",
    "calendar_columns",
    "cast_decimal",
    "cast_int",
    "cast_string",
    "date_key",
    "date_spine",
    "normalize_text",
    "parse_timestamp",
    "surrogate_key",
    "timestamp_text",
    "trim_spaces",
]
