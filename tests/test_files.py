"""File scans, normalization, monolith export and sinks over small files built here."""

from __future__ import annotations

import hashlib
import os

import pytest

from changeyard import sinks
from changeyard.plans import monolith as mono
from changeyard.sources import files, sidecars

from .conftest import new_path, write_file



def record(time: str, number: int, op: str, before: str = ",,,,,", after: str = ",,,,,") -> str:
    return "|".join([time, str(number), op, "port", *before.split(","), *after.split(",")]) + "\n"


# Berths of a harbour and the ships in them, with odd operation codes; made up for the test.
PETREL = '"B4","Petrel","81","NO","grain",'
CHANGES = (
    record("k1", 500, "I", after='"B4"," Petrel ","81","NO","grain","due"')
    + record("k2", 501, "U", PETREL + '"due"', PETREL + '"moored"')
    + record("k3", 502, "D", PETREL + '"moored"')
    + record("k4", 503, '"I"', after='"C2",,"64","","salt","due"')
    + record("k5", 504, "i", after='"D9","Tern","55","DK","wood","due"')
    + record("k6", 505, "", '"A1","Skua","97","IS","fish","left"')
)
COLUMN_LIST = "name|type\n" + "".join(f"c{i}|VARCHAR\n" for i in range(16))
ALIGNED_KEYS = ["B4~Petrel", "B4~Petrel", "B4~Petrel", "C2~null", "null~null", "A1~Skua"]
MIDPOINT_KEYS = ["B4~Petrel", "NO~grain", "NO~grain", "C2~null", "null~null", "IS~fish"]


def md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


@pytest.fixture
def zone(workdir):
    in1, in2 = os.path.join(workdir, "in1"), os.path.join(workdir, "in2")
    write_file(os.path.join(in1, "x.csv"), CHANGES)
    write_file(os.path.join(in1, "meta.csv"), COLUMN_LIST)
    # Odd rows: a blank line, a whitespace-only line, a quoted pipe, a short and a long row.
    write_file(
        os.path.join(in2, "my file+1%é.csv"),
        "\n  \t\n"
        + record("k7", 506, "U", '"a|b","c","d","e","f","g"', "h,i,j,k,l,m")
        + "k8|507|D\n"
        + record("k9", 508, "I", after='"u","v","w","x","y","z"').replace("\n", '|"extra"\n'),
    )
    write_file(os.path.join(in2, "meta.csv"), COLUMN_LIST)
    return in1, in2


def test_raw_scan_keeps_quotes_and_drops_sidecar(spark, zone):
    in1, in2 = zone
    df = files.scan_raw_delimited(spark, [in1, in2, in1], 16, sidecar_name="meta.csv")
    rows = df.collect()
    assert len(rows) == 6 + 3 + 6  # in1 twice; blank lines give no row; sidecar excluded
    k7 = [r for r in rows if r["_c0"] == "k7"][0]
    assert k7["_c4"] == '"a' and k7["_c5"] == 'b"'  # a quoted pipe still splits
    k8 = [r for r in rows if r["_c0"] == "k8"][0]
    assert k8["_c3"] is None and k8["_c15"] is None  # short row padded with nulls
    k9 = [r for r in rows if r["_c0"] == "k9"][0]
    assert k9["_c15"] == '"z"'  # long row cut
    k1 = [r for r in rows if r["_c0"] == "k1"][0]
    assert k1["_c11"] == '" Petrel "' and k1["_c4"] is None


def test_source_file_names_are_uri_encoded(spark, zone):
    in1, in2 = zone
    df = files.with_source_file(files.scan_raw_delimited(spark, [in1, in2], 16, sidecar_name="meta.csv"))
    names = {r["fileName"] for r in df.select("fileName").collect()}
    assert names == {"x.csv", "my%20file+1%25%C3%A9.csv"}


# Readings at the locks of a canal, level and gate before and after; made up for the test.
META_DAT = "lock, op ,was_level,was_gate,level,gate,keeper,remark\nignored,line\n"
EXTRACT = (
    "lock,op,was_level,was_gate, level, gate, keeper, remark\n"
    "11,set,2.1,open, 2.4, shut, Ines, calm\n"
    "12,,2.0,shut, 1.9, open, Odd, ebb\n"
    "13,set,3.0,open, 3.1\n"
    '14,"set, late",1.0,shut, 1.2, open, Una, high,extra\n'
)
MONOLITHS = [
    "lock|op|was_gate| level| gate| keeper| remark|x.csv",
    "11|set|open| 2.4| shut| Ines| calm|x.csv",
    "12|shut| 1.9| open| Odd| ebb|x.csv",
    "13|set|open| 3.1|x.csv",
    "14|set, late|shut| 1.2| open| Una| high|x.csv",
]


@pytest.fixture
def extracts(workdir):
    d = os.path.join(workdir, "ext", "in1")
    write_file(os.path.join(d, "x.csv"), EXTRACT)
    write_file(os.path.join(d, "meta.dat"), META_DAT)
    return d


def test_header_sidecar_names(spark, extracts):
    schema = sidecars.scan_header_sidecar(spark, os.path.join(extracts, "meta.dat"))
    assert schema.fieldNames()[:3] == ["lock", "op", "was_level"]


def test_column_list_sidecar_keeps_padding(spark, workdir):
    p = os.path.join(workdir, "meta.csv")
    write_file(p, "name|type\nberth|INT\n vessel |CHAR\nflag|CHAR\n")
    assert sidecars.scan_column_list_sidecar(spark, p).fieldNames() == ["berth", " vessel ", "flag"]


def test_monolith_export_single_file(spark, extracts, workdir):
    out = new_path(workdir, "mono")
    df = mono.monolith_export(spark, [extracts], out, show=False)
    assert sorted(r[0] for r in df.collect()) == sorted(MONOLITHS)
    assert mono.monolith_rows(spark, [extracts]).schema.fields[0].nullable is False
    assert len(sinks.data_files(spark, out)) == 1
    back = mono.read_monolith(spark, out)
    assert sorted(r[0] for r in back.collect()) == sorted(MONOLITHS)


def test_monolith_positional_keeps_fields(spark, extracts):
    df = mono.monolith_rows(spark, [extracts], null_as="")
    rows = sorted(r[0] for r in df.collect())
    assert all(r.count("|") == 7 for r in rows)
    assert "13|set|open| 3.1||||x.csv" in rows


def test_per_dir_schema_aligns_by_name(spark, workdir):
    a, b = os.path.join(workdir, "pd", "in1"), os.path.join(workdir, "pd", "in2")
    write_file(os.path.join(a, "meta.dat"), "seq, op, x, y\n")
    write_file(os.path.join(b, "meta.dat"), "seq, op, y, x\n")
    write_file(os.path.join(a, "f.csv"), "1,U,x1,y1\n")
    write_file(os.path.join(b, "g.csv"), "2,U,y2,x2\n")
    df = mono.read_per_dir_schema(spark, [a, b])
    rows = sorted(df.select("seq", "x", "y").collect())
    assert [tuple(r) for r in rows] == [("1", "x1", "y1"), ("2", "x2", "y2")]


def test_sinks(spark, workdir):
    df = spark.createDataFrame([("a", ""), (None, "b,c")], "p string, q string")
    out = new_path(workdir, "csv")
    sinks.sink_csv(df, out)
    back = sinks.read_csv_back(spark, out, df.schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted([("a", None), (None, "b,c")], key=str)
    with pytest.raises(Exception):
        sinks.sink_csv(df, out)
    with pytest.raises(ValueError):
        sinks.sink_single_text(df, new_path(workdir, "txt"))
    for fmt in ("orc", "parquet"):
        o = new_path(workdir, fmt)
        sinks.sink_columnar(df, o, fmt, single_file=True)
        assert len(sinks.data_files(spark, o)) == 1
        got = spark.read.format(fmt).load(o).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(ValueError):
        sinks.sink_columnar(df, new_path(workdir, "x"), "avro")


def test_awkward_sidecar_names_survive(spark, workdir):
    d = os.path.join(workdir, "awk", "in1")
    write_file(os.path.join(d, "meta.dat"), "seq, op, a.b, c d, e, f\n")
    write_file(os.path.join(d, "f.csv"), "1,U,x,y,z,w\n")
    df = mono.monolith_rows(spark, [d])
    assert [r[0] for r in df.collect()] == ["1|U|x|y|z|w|f.csv"]  # six names: the split is at position 2
    scan = files.scan_named_csv(spark, [d], mono.sidecar_schema(spark, d), sidecar_name="meta.dat")
    assert scan.select("`a.b`", "`c d`").first() == ("x", "y")


def test_missing_directory_fails(spark, workdir):
    with pytest.raises(Exception):
        files.scan_raw_delimited(spark, [os.path.join(workdir, "nowhere")], 16).collect()


def test_named_schema_rejects_bad_names():
    for names in (["a", ""], ["a", "a"], ["a", "fileName"]):
        with pytest.raises(ValueError):
            files.named_schema(names)


def test_command_line_jobs(spark, zone, extracts, workdir):
    from changeyard.__main__ import main

    in1, _ = zone
    out = new_path(workdir, "cli-norm")
    assert main(["normalize", "--out", out, "--key-cols", "2", "--layout", "aligned", in1], spark=spark) == 0
    assert spark.read.csv(out).count() == 6
    mout = new_path(workdir, "cli-mono")
    assert main(["monolith", "--out", mout, extracts], spark=spark) == 0
    assert sorted(r[0] for r in mono.read_monolith(spark, mout).collect()) == sorted(MONOLITHS)


def test_odd_characters_in_cells_and_names(spark, workdir):
    d = os.path.join(workdir, "odd", "in1")
    write_file(os.path.join(d, "a\U0001f6a2.csv"), "\x00a|b\x00|c\rd\n")
    write_file(os.path.join(d, "my meta.csv"), "name|type\n")
    df = files.with_source_file(files.scan_raw_delimited(spark, [d], 3, sidecar_name="my meta.csv"))
    assert [tuple(r) for r in df.collect()] == [("\x00a", "b\x00", "c\rd", "a%F0%9F%9A%A2.csv")]
    out = new_path(workdir, "cr")
    sinks.sink_csv(df.select("_c2"), out)
    assert [r[0] for r in sinks.read_csv_back(spark, out, df.select("_c2").schema).collect()] == ["c\rd"]


@pytest.mark.parametrize("fmt", ["orc", "parquet"])
def test_a_single_columnar_file_is_made_from_compressed_parts(spark, workdir, monkeypatch, fmt):
    read, save = [], sinks._save

    def spy(df, *rest):
        read.extend(df.inputFiles())
        save(df, *rest)

    monkeypatch.setattr(sinks, "_save", spy)
    df = spark.range(30).repartition(3).selectExpr("CASE WHEN id % 3 = 1 THEN '' WHEN id % 3 = 2 THEN string(id) END AS v")
    out = new_path(workdir, "single")
    sinks.sink_columnar(df, out, fmt, single_file=True)
    assert len(read) == 3 and all(".zstd." in f for f in read)
    assert len(sinks.data_files(spark, out)) == 1
    order = lambda rows: sorted((r["v"] is None, r["v"] or "") for r in rows)
    assert order(spark.read.format(fmt).load(out).collect()) == order(df.collect())
    assert not os.path.exists(os.path.dirname(read[0].removeprefix("file://")))
