"""Column expressions on small hand-built rows, including odd ones."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.functions import (
    decade_floor,
    decade_label,
    decade_trunc,
    first_item,
    non_empty,
    rounded_mean,
    split_words,
    text_to_count,
    text_to_number,
)


def test_first_item_untrimmed(spark):
    rows = [("剧情/爱情",), ("/动作",), ("",), (None,), (" 喜剧 /剧情",), ("纪录片",)]
    df = spark.createDataFrame(rows, "g string")
    got = [r[0] for r in df.select(first_item("g")).collect()]
    assert got == ["剧情", "", "", None, " 喜剧 ", "纪录片"]


def test_non_empty_keeps_blanks(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), (" ",)], "g string")
    assert [r[0] for r in df.select(non_empty("g")).collect()] == [True, False, False, True]


def test_decade_forms_differ_below_zero(spark):
    df = spark.createDataFrame([(1994.0,), (-15.0,), (-1.0,), (0.0,), (None,), (2020.0,)], "y double")
    out = df.select(
        decade_floor("y").alias("f"), decade_trunc("y").alias("t"), decade_label("y").alias("l")
    )
    assert dict(out.dtypes) == {"f": "bigint", "t": "int", "l": "string"}
    got = [tuple(r) for r in out.collect()]
    assert got == [
        (1990, 1990, "1990s"),
        (-20, -10, "-20s"),
        (-10, 0, "-10s"),
        (0, 0, "0s"),
        (None, None, None),
        (2020, 2020, "2020s"),
    ]


def test_decade_trunc_of_nan_is_null(spark):
    df = spark.createDataFrame([(float("nan"),)], "y double")
    assert df.select(decade_trunc("y")).first()[0] is None


@pytest.mark.parametrize(
    "text",
    [
        "a b  c",
        "　开头　结尾　",
        "tab\tsep\nline\r\nbreak",
        "no break and thin",
        "",
        "   ",
        "one",
        "Café Café 😀 ！",
        "x\x1cy\x1dz\x1ew\x1fv\x85u t s r q p",
    ],
)
def test_split_words_matches_python_split(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(split_words("t")).first()[0] == text.split()


def test_split_words_of_null_is_empty(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(split_words("t")).first()[0] == []


def test_text_to_number(spark):
    rows = ["1994", "1994.0", " 1994 ", "0", "未知", "", None, "nan", "NaN", "NA", "1.2万", ".5", "-3"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(text_to_number("t")).collect()]
    want = [1994.0, 1994.0, 1994.0, 0.0, None, None, None, "nan", "nan", None, None, 0.5, -3.0]
    for g, w in zip(got, want):
        if w == "nan":
            assert g is not None and math.isnan(g)
        else:
            assert g == w


def test_text_to_count_truncates_fraction(spark):
    rows = ["2313", "2313.0", " 17 ", "1.2万", "", None, "nan", "123456789012345"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(text_to_count("t")).collect()]
    assert got == [2313, 2313, 17, None, None, None, None, 123456789012345]


def test_counts_in_ten_thousands_are_exact(spark):
    want = {
        "1.2万": 12000, " 15.3万 ": 153000, "3万": 30000, ".00019万": 1, "-1.23456万": -12345, "1.万": 10000,
        "万": None, "1.2 万": None, "1.2万万": None, "万1": None, "2313.0": 2313, "nan": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in want], "t string")
    got = {r[0]: r[1] for r in df.select("t", text_to_count("t", ten_thousands=True)).collect()}
    assert got == want


def test_rounded_mean_rounds_exact_ties_up(spark):
    # 8.07 and 8.08 average to exactly 8.075, which a float mean may round either way.
    df = spark.createDataFrame([(8.07,), (8.08,), (None,), (float("nan"),)], "r double")
    got = df.agg(rounded_mean("r").alias("m"), F.count("*").alias("n")).first()
    assert got["m"] == 8.08
    assert got["n"] == 4


def test_rounded_mean_of_no_values_is_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "r double")
    assert df.agg(rounded_mean("r")).first()[0] is None
