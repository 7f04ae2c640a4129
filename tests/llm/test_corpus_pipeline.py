"""The pipeline's stages on repeated rows, shared ids and null ids. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from ..conftest import new_path

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "site", None if text is None else len(text)) for i, text in rows], COLUMNS).repartition(3)


def found(docs) -> Counter:
    return Counter((r["doc_id"], r["text"]) for r in docs.collect())


def test_unfit_rows_are_told_apart(spark, workdir):
    good, bad = "calm words about rope and tide", "SHOUTED!! WORDS!! ABOUT!! ROPE!!"
    folder = new_path(workdir, "labelled")
    spark.createDataFrame([(k, k % 2, 0) for k in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = [(k, good if k % 2 else bad) for k in range(60)] + [(98, good), (98, good), (99, good), (99, bad), (None, good), (None, bad)]
    kept = found(corpus_pipeline.drop_unfit(spark, table(spark, rows), folder))
    assert kept == Counter(row for row in rows if row[1] == good)


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (words(x, 80) for x in "abcd")
    near = a + " more"
    rows = [(1, a), (1, a), (2, near), (None, near), (None, b), (None, b), (3, c), (3, d), (4, ""), (4, ""), (5, None)]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, rows), "")
    assert found(kept) == Counter([(1, a), (None, b), (3, c), (3, d), (4, ""), (5, None)])
    whole = Counter([(1, a), (None, b), (3, c), (3, d), (4, ""), (5, None)])
    assert found(corpus_pipeline.cut_repeated_passages(spark, kept, "")) == whole


def test_passages_are_cut_from_their_own_rows(spark):
    shared = words("s", 50)
    rows = [(1, f"one {shared}"), (1, f"two {shared} end"), (1, "short  text"), (None, f"{shared} three"), (None, "four"), (2, words("r", 60)), (2, words("r", 60)), (3, None)]
    docs = corpus_pipeline.cut_repeated_passages(spark, table(spark, rows), "")
    assert found(docs) == Counter([(1, "one"), (1, "two end"), (1, "short  text"), (None, "three"), (None, "four"), (2, ""), (2, ""), (3, None)])
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in docs.collect())


def test_mix_takes_rows_not_ids(spark):
    rows = [(k // 2 if k < 12 else None, words(f"t{k}x", 10)) for k in range(20)]
    taken = found(corpus_pipeline.mix(spark, table(spark, rows), ""))
    assert set(taken) == set(rows) and set(taken.values()) == {1, 2} and sum(taken.values()) == 30
    taken = found(corpus_pipeline.mix(spark, table(spark, [*rows, rows[0], rows[19]]), ""))
    assert set(taken) == set(rows) and 32 <= sum(taken.values()) <= 34
    assert taken[rows[0]] in (2, 4) and taken[rows[19]] in (2, 4)


def test_extra_columns_and_empty_texts_come_through(spark, workdir):
    """Names that the stages and operators use themselves, on rows made up for the test."""
    folder = new_path(workdir, "labelled")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    names = ["row", "copy", "copies", "kept_text", "document", "size", "id", "a.b"]
    docs = table(spark, [(k, words(f"t{k}x", 60) if k % 3 else None) for k in range(30)])
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns and got.schema.simpleString() == docs.schema.simpleString(), name
        rows = got.collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)
        assert max(Counter(r["doc_id"] for r in rows).values()) <= 2


def test_every_row_is_encoded(spark):
    rows = [(1, "a tide"), (1, "a tide"), (1, "the rope"), (None, "a gull"), (None, None)]
    encoded = corpus_pipeline.encode(spark, table(spark, rows), "").collect()
    assert Counter(r["doc_id"] for r in encoded) == Counter(i for i, _ in rows)
    assert sum(not r["ids"] for r in encoded) == 1
