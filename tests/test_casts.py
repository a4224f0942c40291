"""Value rules of the cleaners on hand-made dirty text (made up for the test)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from bazaar.operators.cleaning import standardize_names
from bazaar.functions.casts import WHITESPACE_RUN, cast_decimal, cast_int, int_sql, normalize_text, parse_timestamp, timestamp_sql, trim_spaces


def _one(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_int_rule(spark):
    got = _one(spark, cast_int, ["abc", "1.5", "225.0", "01", "+7", "-0", "2.", "x1", "1e2", "99999999999",
                                 " 2", "3\n", None, ""])
    assert got == [None, 1, 225, 1, 7, 0, 2, None, None, None, None, None, None, None]


def test_decimal_rule(spark):
    got = _one(spark, cast_decimal, ["1.005", "12345678901", "19,90", "1e3", "abc", "-1.00", "0", ".5",
                                     "9999999999.994", "9999999999.995", "1.5\t", None])
    assert got == [Decimal("1.01"), None, None, Decimal("1000.00"), None, Decimal("-1.00"), Decimal("0.00"),
                   Decimal("0.50"), Decimal("9999999999.99"), None, None, None]


def test_timestamp_rule(spark):
    got = _one(spark, parse_timestamp, ["2018-01-02 03:04:05", "2018-01-02", "2018-02-30 00:00:00",
                                        "2018-01-02T03:04:05", "02/01/2018 03:04:05", "2018-13-02 00:00:00",
                                        "2018-01-02 03:04:60", "2018-01-02 24:00:00", "2018-01-02 03:04:05\n",
                                        "2016-02-29 23:59:59"])
    assert got == [dt.datetime(2018, 1, 2, 3, 4, 5), None, None, None, None, None, None, None, None,
                   dt.datetime(2016, 2, 29, 23, 59, 59)]


def test_text_rules(spark):
    assert _one(spark, normalize_text, ["  sao   paulo ", "\ta  b\n", "x\r\ny", "é  ü 😀", None]) == [
        "sao paulo", " a b ", "x y", "é ü 😀", None]
    assert _one(spark, trim_spaces, ["  a\t ", " ", "\tb"]) == ["a\t", "", "\tb"]


def test_header_names(spark):
    df = spark.createDataFrame([("1", "2")], "` Customer_ID ` string, `seller_state ` string")
    assert standardize_names(df).columns == ["customer_id", "seller_state"]


def test_a_timestamp_is_matched_once_and_cast_once():
    assert timestamp_sql("`s`").count("`s`") == 2


def test_single_spaces_are_left_alone():
    assert re.findall(WHITESPACE_RUN, "a text as most are") == []
    assert re.findall(WHITESPACE_RUN, "a  b\tc") == ["  ", "\t"]


def test_an_integer_is_matched_by_one_pattern():
    sql = int_sql("`s`")
    assert sql.count("RLIKE") == 1 and "regexp" not in sql
