"""Deviation rules, capture alignment and text shortening."""

import pytest
from pyspark.sql import functions as F

from regexmine.functions import columns as C

SCHEMA = ("a_m boolean, b_m boolean, a_c array<string>, b_c array<string>, "
          "a_e string, b_e string, expected boolean")
ROWS = [
    (False, None, None, None, None, None, True),
    (True, True, [None, "b"], ["", "b"], None, None, True),
    (True, True, [None, "b"], [None, "b"], None, None, False),
    (True, True, ["a"], ["a"], None, "boom", True),
    (None, None, None, None, "one text", "another text", False),
    (True, True, ["a"], ["a"], None, None, False),
]


def test_deviation_rules(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = df.select(C.deviates("a_m", "b_m", "a_c", "b_c", "a_e", "b_e").alias("d"),
                    "expected").collect()
    assert [r["d"] for r in out] == [r["expected"] for r in out]


def test_alignment(spark):
    df = spark.createDataFrame(
        [(["a", "b"], ["ab", "a", "b"]), (["aa"], ["aa"]), (None, ["x", "y"]),
         ([], ["whole"])], "a array<string>, b array<string>")
    got = [r["x"] for r in df.select(C.align_captures("a", "b").alias("x")).collect()]
    assert got == [["a", "b"], ["aa"], ["x", "y"], []]


@pytest.mark.parametrize("text,width,expected", [
    ("abc", 4, "abc"), ("abcd", 4, "ab ... 0 chars ... cd"),
    ("abcdefghij", 5, "ab ... 6 chars ... ij"), ("a", 4, "a"), (None, 4, None),
    ("é" * 100, 80, "é" * 40 + " ... 20 chars ... " + "é" * 40),
])
def test_shrink(spark, text, width, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(C.shrink_text("t", width).alias("s")).first()["s"] == expected


def test_padded_base64(spark):
    df = spark.createDataFrame([("YWFh",), ("YQ==",), ("YQ",), ("!!!!",), ("",), ("Y===",),
                                ("YQ==YWFh",)], "s string")
    got = [r["ok"] for r in df.select(C.is_padded_base64("s").alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_content_id_is_stable(spark):
    df = spark.createDataFrame([("", "a+")], "f string, p string")
    a = df.select(C.content_id("f", "p").alias("i")).first()["i"]
    b = df.select(C.content_id(F.col("f"), F.col("p")).alias("i")).first()["i"]
    assert a == b and len(a) == 32
