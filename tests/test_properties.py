"""Cleansing, splitting and key rules against plain-Python statements of the same rules."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeyard.functions import keys as ks
from changeyard.functions import text as tx
from changeyard.layout import Layout

ALPHABET = st.sampled_from(list('ab "|,~\t\n\x0b\x0c\r\x00\x01\x1f\x7f\x85\xa0\u2028\u2029é') + ["null"])
TEXT = st.lists(ALPHABET, max_size=8).map("".join)
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def py_without_deleted(v):
    v = v.replace('"', "").replace("\x0c", "")
    return v[:-1].rstrip(" \t\n\x0b\r") + v[-1] if v.endswith(("\x85", "\u2028", "\u2029")) else v


def py_cleanse_whitespace(v):
    return None if v is None else py_without_deleted(v).strip(" \t\n\x0b\x0c\r")


def py_cleanse_cell(v):
    return None if v is None else py_without_deleted(v).strip(CONTROL_AND_SPACE)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=50, max_size=200))
def test_cleansing_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        tx.cleanse_whitespace("v"), tx.cleanse_cell("v"), F.expr(tx.cleanse_cell_sql("v")),
    ).collect()
    for v, (w, c, sql) in zip(values, rows):
        assert w == py_cleanse_whitespace(v)
        assert c == py_cleanse_cell(v)
        assert sql == c


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_split_and_count_match_rule(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    cells = tx.split_cells(F.col("line"))
    rows = df.select(F.size(cells), tx.delimiter_cell_count("line"), tx.has_content("line"), tx.cell_at(cells, 1)).collect()
    for line, (n, count, content, c1) in zip(lines, rows):
        parts = line.split("|")
        assert n == count == len(parts)
        assert content == any(ord(ch) > 0x20 for ch in line)
        assert c1 == (parts[1] if len(parts) > 1 and parts[1] != "" else None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=50, max_size=200))
def test_key_text_and_hash_match_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    key = ks.composite_key(["a", "b"])
    rows = df.select(key, ks.md5_fingerprint(key)).collect()
    for (a, b), (k, h) in zip(pairs, rows):
        want = "~".join("null" if x is None else x for x in (a, b))
        assert k == want
        assert h == hashlib.md5(want.encode("utf-8")).hexdigest()


@given(st.integers(min_value=10, max_value=3000), st.integers(min_value=1, max_value=4))
def test_layouts_keep_header_and_key_inside_kept_cells(width, key):
    width += width % 2  # even payload for both layouts
    for kind in ("midpoint", "aligned"):
        try:
            lay = Layout(kind, width, key_cols=key)
        except ValueError:
            continue
        kept = lay.kept_positions
        assert kept[:4] == [0, 1, 2, 3] and kept == sorted(set(kept)) and kept[-1] == width - 1
        assert set(lay.insert_key_positions) <= set(kept)
        if kind == "aligned":
            assert len(kept) == 4 + (width - 4) // 2
            assert lay.other_key_positions == list(range(4, 4 + key))
