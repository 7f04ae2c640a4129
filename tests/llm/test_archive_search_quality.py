"""The page archive, vector search, version fingerprints and the quality judgement."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from changeyard.llm import metric_tree, paragraph_sketch, quality, warc

from ..conftest import new_path


def test_archive_round_trip(spark, workdir):
    pages = [(1, "http://a", b"same"), (2, None, b"same"), (3, "x\r\ny", b"\r\n\r\n\x00\xff"), (4, "u", None), (5, "u", b""), (5, "u", b"")]
    folder = new_path(workdir, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, payload binary"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    rows = warc.read_archive(spark, folder).collect()
    assert sorted((int(r["record_id"]), r["record_type"], r["refers_to"]) for r in rows) == [
        (1, "revisit", "2"), (2, "response", None), (3, "response", None), (4, "revisit", "5"), (5, "response", None), (5, "response", None),
    ]
    payloads = {i: payload or b"" for i, _, payload in pages}
    for r in rows:
        payload, head = payloads[int(r["record_id"])], bytes(r["record"]).split(b"\r\n\r\n", 1)
        assert r["payload"] == payload and r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        length = int(dict(x.split(b": ", 1) for x in head[0].split(b"\r\n")[1:])[b"Content-Length"])
        assert head[0].startswith(b"WARC/1.1\r\n") and head[1][length:] == b"\r\n\r\n"
        assert r["record_type"] == "revisit" or head[1][:length].endswith(payload)


def test_top_products_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "SHARD_ROWS", 300)
    random = np.random.default_rng(3)
    vectors = random.integers(-40, 40, (700, 6))
    vectors[100:400] = vectors[0]  # one very common vector: ties by id
    table = spark.createDataFrame([(k, v.astype(float).tolist()) for k, v in enumerate(vectors)], "vec_id bigint, vector array<double>")
    want = set()
    for q in range(0, 700, 50):
        best = sorted((-int(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:5]
        want |= {(q, rank + 1, k, -score) for rank, (score, k) in enumerate(best)}
    assert {tuple(r) for r in metric_tree.top_products(table, table.where("vec_id % 50 = 0")).collect()} == want
    assert metric_tree.top_products(table.limit(0), table).count() == 0
    odd = [(1, None), (2, [0.5, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [-0.001, 0.5])]
    usable = metric_tree.whole_vectors(spark.createDataFrame(odd, "vec_id bigint, embedding array<float>")).collect()
    assert [tuple(r) for r in usable] == [(5, [-1.0, 128.0])]


def test_repeated_queries_are_searched_once(spark):
    table = spark.createDataFrame([(k, [float(k), float(-k)]) for k in range(12)], "vec_id bigint, vector array<double>")
    queries = spark.createDataFrame([(3, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [0.0, 1.0])], table.schema)
    up = [(3, rank + 1, k, k) for rank, k in enumerate([11, 10, 9, 8, 7])]
    down = [(3, rank + 1, k, -k) for rank, k in enumerate([0, 1, 2, 4, 5])]
    assert sorted(tuple(r) for r in metric_tree.top_products(table, queries).collect()) == sorted(up + down)


def test_sketches_recover_all_differences():
    pick = random.Random(4)
    olds = [{pick.getrandbits(64) for _ in range(pick.choice([0, 1, 5, 40, 300]))} for _ in range(50)]
    news = [{x for x in old if pick.random() < 0.7} | {pick.getrandbits(64) for _ in range(pick.choice([0, 2, 90]))} for old in olds]

    def table(sets: list[set]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.array([x for s in sets for x in sorted(s)], np.uint64)

    rows, digests, signs = paragraph_sketch.differences(table(olds), table(news), 50)
    found = set(zip(rows.tolist(), digests.tolist(), signs.tolist(), strict=True))
    assert found == {(k, x, 1) for k in range(50) for x in olds[k] - news[k]} | {(k, x, -1) for k in range(50) for x in news[k] - olds[k]}


def test_versions(spark, documents):
    table = documents.selectExpr("doc_id", "text", "text as same", "concat(text, '\nA new last line.') as longer", "'other words altogether' as other")
    rows = paragraph_sketch.compare_versions(table, "text", ["same", "longer", "other"], ["doc_id"]).collect()
    for r in rows:
        assert r["same"]["likeness"] == 1.0 and r["same"]["fingerprint"] == r["fingerprint"] and not r["same"]["removed"]
        assert r["other"]["likeness"] == 0.0 or r["fingerprint"] == r["other"]["fingerprint"]
    assert sum(r["longer"]["likeness"] > 0.5 and r["longer"]["added"] != [] for r in rows) > 12
    assert paragraph_sketch.compare_versions(table.limit(0), "text", ["same"], ["doc_id"]).count() == 0


def test_stored_fingerprints_hold_all_passages():
    pick = random.Random(5)
    sets = [{pick.getrandbits(64) for _ in range(size)} for size in [0, *range(1, 60), 1000, 30000, 0]]
    rows, digests = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.array([x for s in sets for x in sorted(s)], np.uint64)
    stored = paragraph_sketch.fingerprints(rows, digests, len(sets))
    got = paragraph_sketch.fingerprinted(pa.array(stored))
    assert np.array_equal(got[0], rows) and np.array_equal(got[1], digests)
    assert len(stored[-2]) < 30000 * 20 * 4 / 3 * 1.5


def test_fingerprints_are_compared_without_texts(spark):
    """Against sets of passages, for any two documents; odd texts included."""
    words = [f"w{k % 97}x{k}" for k in range(3000)]
    texts = [None, "", " ", "one", "\n\n", " ".join(words[:80]), " ".join(words[:100]), " ".join(words), " ".join(words[:1500] + ["new"] + words[1500:]), "a" * 5000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = paragraph_sketch.add_fingerprints(table, ["text"], ["doc_id"])
    pairs = prints.crossJoin(prints.selectExpr("doc_id as other_id", "text as other"))
    got = paragraph_sketch.compare_fingerprints(pairs, "text", ["other"], ["doc_id", "other_id"]).collect()

    def pieces(text: str | None) -> set:
        data = np.frombuffer((text or "").encode(), np.uint8)
        return set(paragraph_sketch.passages(data, np.array([0, len(data)]))[1].view(np.int64).tolist())

    sets = [pieces(text) for text in texts]
    assert len(got) == len(texts) ** 2
    for r in got:
        old, new = sets[r["doc_id"]], sets[r["other_id"]]
        assert set(r["other"]["removed"]) == old - new and set(r["other"]["added"]) == new - old
        assert r["other"]["likeness"] == pytest.approx(len(old & new) / len(old | new) if old | new else 1.0)
    assert next(r for r in got if (r["doc_id"], r["other_id"]) == (7, 8))["other"]["likeness"] > 0.9


def test_held_out_accuracy_and_sites(spark, data_dir):
    folder = data_dir.replace("sf0.001", "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = quality.fit_for_training(spark.read.parquet(f"{folder}/labels.parquet"))
    model = quality.train_on(documents, labels.where("doc_id % 3 > 0"))
    judged = quality.judge(documents, model).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert sum(r["keep"] == r["good"] for r in judged) > 0.8 * len(judged)
    assert sum(r["keep"] for r in judged if r["good"]) > 0.9 * sum(r["good"] for r in judged)


def test_sparse_sites_stay_near_the_corpus(spark, monkeypatch):
    good, bad = "calm words about rope and tide", "SHOUTED!! WORDS!! ABOUT!! ROPE!!"
    model = quality.train(pa.array([good, bad] * 30), np.array([1.0, 0.0] * 30))
    rows = [(k, "large" if k < 300 else "small", None, bad if k < 300 else good) for k in range(302)] + [(999, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, text string")
    found = {r["doc_id"]: r for r in quality.judge(table, model).collect()}
    assert len(found) == 303 and found[0]["path_share"] < 0.2 and not found[0]["keep"]
    assert found[0]["path_share"] < found[301]["path_share"] < 0.5
    assert all(r["keep"] for r in quality.judge(table, quality.train(pa.array([good]), np.array([1.0]))).collect())
    assert quality.judge(table.limit(0), model).count() == 0
