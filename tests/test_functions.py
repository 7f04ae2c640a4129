from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from changeyard.functions import keys as ks
from changeyard.functions import text as tx
from changeyard.layout import Layout
from changeyard.operators.records import normalize

CLEANSE_CASES = [
    # (input, cleanse_whitespace, cleanse_cell)
    (None, None, None),
    ('""', "", ""),
    (' "a b" ', "a b", "a b"),
    ('" a "', "a", "a"),
    ("\t x\x0cy \r", "xy", "xy"),
    ("\x0ba\x0b", "a", "a"),
    ("\x01 a \x02", "\x01 a \x02", "a"),
    ("\xa0a\xa0", "\xa0a\xa0", "\xa0a\xa0"),
    ("  ", "", ""),
    ("in side", "in side", "in side"),
    # One of these separators at the very end stays, and the space before it goes.
    ("a \u2028", "a\u2028", "a\u2028"),
    ('" a \t\x85"', "a\x85", "a\x85"),
    ("a b\r\n\u2029", "a b\u2029", "a b\u2029"),
    (" \u2028", "\u2028", "\u2028"),
    ("a \u2028 ", "a \u2028", "a \u2028"),
    ("a \u2028\u2028", "a \u2028\u2028", "a \u2028\u2028"),
    ("a\x01\u2028", "a\x01\u2028", "a\x01\u2028"),
    ("a" + " " * 5000 + "b", "a" + " " * 5000 + "b", "a" + " " * 5000 + "b"),
]


def test_cleansing_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEANSE_CASES], "v string")
    got = df.select(tx.cleanse_whitespace("v").alias("w"), tx.cleanse_cell("v").alias("c")).collect()
    for (value, want_w, want_c), row in zip(CLEANSE_CASES, got):
        assert row["w"] == want_w, repr(value)
        assert row["c"] == want_c, repr(value)


def test_composite_key_and_md5(spark):
    df = spark.createDataFrame([("a", None), ("a~b", "c"), ("a", "b~c"), (None, None)], "x string, y string")
    rows = df.select(ks.composite_key(["x", "y"]).alias("k"), ks.md5_fingerprint(ks.composite_key(["x", "y"])).alias("h")).collect()
    assert [r["k"] for r in rows] == ["a~null", "a~b~c", "a~b~c", "null~null"]
    assert rows[1]["h"] == rows[2]["h"]  # the two tuples collide on purpose
    assert rows[0]["h"] == hashlib.md5("a~null".encode()).hexdigest()
    with pytest.raises(ValueError):
        ks.composite_key([])


def test_md5_of_utf8(spark):
    df = spark.createDataFrame([("",), ("Bömarto",)], "v string")
    got = [r[0] for r in df.select(ks.md5_fingerprint("v")).collect()]
    assert got == [hashlib.md5(b"").hexdigest(), hashlib.md5("Bömarto".encode("utf-8")).hexdigest()]


def test_cells_and_counts(spark):
    lines = ['a|"b|c"|', "", "   ", "x", ' q, "r,s" ,t']
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    cells = tx.split_cells(F.col("line"))
    rows = df.select(
        tx.has_content("line").alias("nb"),
        tx.delimiter_cell_count("line").alias("n"),
        tx.csv_cell_count("line").alias("csv"),
        tx.cell_at(cells, 1).alias("c1"),
        tx.cell_at(cells, 3).alias("c3"),
    ).collect()
    assert [r["nb"] for r in rows] == [True, False, False, True, True]
    assert [r["n"] for r in rows] == [4, 1, 1, 1, 1]
    assert rows[4]["csv"] == 3
    assert rows[0]["c1"] == '"b' and rows[0]["c3"] is None


def test_uri_names(spark):
    df = spark.createDataFrame([("my file+1%é.csv",), ("plain",)], "n string")
    rows = df.select(tx.uri_encode_name("n")).collect()
    assert [r[0] for r in rows] == ["my%20file+1%25%C3%A9.csv", "plain"]


@pytest.mark.parametrize(
    "kind,width,key,kept,ins,oth",
    [
        ("midpoint", 16, 1, [0, 1, 2, 3, *range(7, 16)], [10], [7]),
        ("aligned", 16, 1, [0, 1, 2, 3, *range(10, 16)], [10], [4]),
        ("midpoint", 14, 2, [0, 1, 2, 3, *range(6, 14)], [8, 9], [6, 7]),
        ("aligned", 14, 2, [0, 1, 2, 3, *range(9, 14)], [9, 10], [4, 5]),
        ("midpoint", 26, 2, [0, 1, 2, 3, *range(12, 26)], [20, 21], [12, 13]),
    ],
)
def test_layout_positions(kind, width, key, kept, ins, oth):
    lay = Layout(kind, width, key_cols=key)
    assert lay.kept_positions == kept
    assert lay.insert_key_positions == ins
    assert lay.other_key_positions == oth


def test_layout_wide_record():
    mid, ali = Layout("midpoint", 2364), Layout("aligned", 2364)
    assert len(mid.kept_positions) == 1187 and len(ali.kept_positions) == 1184
    assert mid.insert_key_positions == [2358] and mid.other_key_positions == [1181]


def test_layout_rejections():
    with pytest.raises(ValueError):
        Layout("aligned", 15)  # odd payload
    with pytest.raises(ValueError):
        Layout("midpoint", 9)  # header and tail overlap
    with pytest.raises(ValueError):
        Layout("midpoint", 16, key_cols=7)  # runs past the kept cells
    with pytest.raises(ValueError):
        Layout("aligned", 16, key_cols=0)
    with pytest.raises(ValueError):
        Layout("sideways", 16)


def test_all_cells_are_cleansed_by_one_expression(spark):
    cells = [f"_c{i}" for i in range(16)]
    rows = normalize(spark.createDataFrame([tuple('" a"' for _ in cells)], cells), Layout("aligned", 16, key_cols=1))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert set(rows.first()[:-1]) == {"a"}
