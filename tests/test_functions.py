import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from labtrail.functions import (
    MISSING_TOKENS, normalize_header_name, null_missing, parse_number, parse_timestamp,
    written_date,
)
from labtrail.functions.text import fold_python, fold_text


def values(spark, items, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    got = values(spark, list(MISSING_TOKENS) + [" NA", "na", "NONE", "x", None], null_missing)
    assert got[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert got[len(MISSING_TOKENS):] == [" NA", "na", "NONE", "x", None]


@pytest.mark.parametrize("text, expected", [
    ("5.0", 5.0), (" 7.10 ", 7.1), ("1e3", 1000.0), ("-2.5E-1", -0.25), (".5", 0.5),
    ("1.", 1.0), ("+3", 3.0), ("inf", math.inf), ("-Infinity", -math.inf), ("INF", math.inf),
    ("<5", None), (">1000", None), ("98.6F", None), ("5,2", None), ("5d", None),
    ("NaN", None), ("nan", None), ("-", None), ("positive", None), ("", None), (None, None),
    ("1 000", None), ("0x10", None),
])
def test_parse_number(spark, text, expected):
    assert values(spark, [text], parse_number) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("2024-01-01 08:00:00", dt.datetime(2024, 1, 1, 8)),
    ("2024-01-01T08:00:05.123456Z", dt.datetime(2024, 1, 1, 8, 0, 5, 123456)),
    ("2024-01-01 08:00", dt.datetime(2024, 1, 1, 8)),
    ("2024-01-01", dt.datetime(2024, 1, 1)),
    (" 2024-01-01 08:00:00 ", dt.datetime(2024, 1, 1, 8)),
    ("2024-01-01 08:00:00+01:00", dt.datetime(2024, 1, 1, 7)),
    ("2024-01-01T00:30:00-02:00", dt.datetime(2024, 1, 1, 2, 30)),
    ("2024-02-30 09:00:00", None), ("2024-01-01 24:00:00", None), ("08:00", None),
    ("31/12/2024 10:00", None), ("not-a-time", None), ("TBC", None), (None, None),
])
def test_parse_timestamp_utc(spark, text, expected):
    got = values(spark, [text], parse_timestamp)[0]
    assert (got.replace(tzinfo=None) if got else None) == expected


def test_written_date_ignores_offset(spark):
    df = spark.createDataFrame([("2024-01-01T00:30:00+01:00",), ("bad",), (None,)], "t string")
    rows = df.select(written_date(F.col("t"), parse_timestamp(F.col("t")))).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 1, 1), None, None]


def test_header_names():
    assert normalize_header_name(" Lab Result ID ") == "lab_result_id"
    assert normalize_header_name("Result  Value") == "result__value"
    assert normalize_header_name("Unit (SI)") == "unit_(si)"
    assert normalize_header_name(normalize_header_name("Test Type")) == "test_type"


def test_fold(spark):
    names = ["CBC", "cbc", "CBC ", "CBC ", " Troponin  I", "troponin i", "Ｔｓｈ", None]
    got = values(spark, names, fold_text)
    assert got == [fold_python(n) for n in names]
    assert got[:4] == ["cbc"] * 4 and got[4] == got[5] == "troponin i" and got[6] == "tsh"


def test_offset_without_seconds(spark):
    rows = [("2024-01-01 08:00Z",), ("2024-01-01T08:00+01:00",), ("2024-01-01 08:00-02:30",), ("2024-01-01 08:00:05Z",)]
    found = spark.createDataFrame(rows, "t string").select(parse_timestamp("t").cast("string")).collect()
    assert [r[0] for r in found] == [
        "2024-01-01 08:00:00", "2024-01-01 07:00:00", "2024-01-01 10:30:00", "2024-01-01 08:00:05"]


def test_each_cell_is_matched_once(spark):
    rows = spark.createDataFrame([(" 2024-01-01T23:30-02:00\t", "\n1.5 ")], "t string, v string")
    typed = rows.select(parse_timestamp("t").cast("string"), written_date("t", parse_timestamp("t")), parse_number("v"))
    assert tuple(typed.first()) == ("2024-01-02 01:30:00", dt.date(2024, 1, 1), 1.5)
    assert "regexp_extract" not in typed._jdf.queryExecution().toString()
