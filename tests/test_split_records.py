"""Records whose quoted values hold the delimiter, on made-up change lines."""

from __future__ import annotations

import hashlib

from changeyard.plans import split_records as sr

from .conftest import new_path
from .zone import change, write_zone


def test_quoted_delimiters_are_recovered(spark, workdir):
    folder, out = new_path(workdir, "zone"), new_path(workdir, "out")
    row = ["K|1", "ann | bo", "", None, "1.50", "B\f|"]
    insert = change("t1", 1, "I", after=row)
    update = change("t2", 2, "U", before=["K1", "a|b"], after=["K2", "|"])
    lines = [
        insert,
        insert,
        update,
        change("t3", 3, "I", after=["K3", "plain"]),  # the right width as it is
        insert.replace('"B', "B"),  # a quote is missing
        "t4|4|D|etl",  # cut short
        't5|5|I|"etl|x"',  # cut short, with a quoted delimiter
        "  ",
    ]
    write_zone(spark, folder, {1: [lines], 3: [[change("t6", 6, "D", before=["A", "p|q", "v"], size=5)]]})
    got = {(r["feed_id"], r["line_no"]): r for r in sr.recover_split_records(spark, folder, out).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (1, 3), (3, 1)]
    assert got[1, 1]["cells"] == ["t1", "1", "I", "etl", *[None] * 6, "K|1", "ann | bo", "", None, "1.50", "B|"]
    assert got[1, 3]["cells"][4:6] == ["K1", "a|b"] and got[1, 3]["cells"][10:12] == ["K2", "|"]
    hashes = {key: hashlib.md5(text.encode()).hexdigest() for key, text in {(1, 1): "K|1", (1, 3): "K1", (3, 1): "A~p|q"}.items()}
    assert {key: got[key]["pk_hash"] for key in hashes} == hashes

    written = spark.read.parquet(out)
    assert sorted(r["line_no"] for r in written.filter("state = 'quarantined'").collect()) == [5, 6, 7]
    assert written.filter("feed_id = 3").first()["record"] == ["t6", "6", "D", "etl", *[None] * 5]


def test_nothing_malformed(spark, workdir):
    folder = new_path(workdir, "zone")
    write_zone(spark, folder, {1: [[change("t1", 1, "I", after=["K1"])]]})
    assert sr.recover_split_records(spark, folder).collect() == []
