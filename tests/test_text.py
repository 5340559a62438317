"""Tokenising, counting and parsing landed text lines, with odd lines."""

from __future__ import annotations


from cellar.functions.columns import java_split
from cellar.plans.text import delimited_cells


def lines(spark, values, path="wc/a.txt"):
    return spark.createDataFrame([(path, i, v) for i, v in enumerate(values)], "path string, line_no bigint, value string")


def test_java_split_rules(spark):
    cases = {"": [""], ", , ": [], "a, , b": ["a", "", "b"], "a, b, ": ["a", "b"], "x,, y": ["x,", "y"],
             ", a": ["", "a"], "a,b": ["a,b"], " kafka": [" kafka"]}
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", java_split("v", ", ").alias("t"))
    assert {r["v"]: list(r["t"]) for r in df.collect()} == cases


def test_delimited_import_last_line_wins(spark):
    df = lines(spark, ["k1,Ann,F,1,a@x", "k1,Bob,M,2,", "k2,too,few", ",empty,key,x,y", "k3,a,b,c,d,e"], "import/a")
    cells, bad = delimited_cells(df, "HBASE_ROW_KEY,cf:name,cf:gender,cf:phone,cf:mail", ",", "s", "t", 1)
    got = {(bytes(r["row"]), bytes(r["qualifier"])): bytes(r["value"]) for r in cells.collect()}
    assert got == {(b"k1", b"name"): b"Bob", (b"k1", b"gender"): b"M", (b"k1", b"phone"): b"2",
                   (b"k1", b"mail"): b""}
    assert bad.count() == 3
