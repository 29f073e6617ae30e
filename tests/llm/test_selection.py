"""Vector search, hard negatives and importance resampling against brute force."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vesselflow.llm import hard_negatives, importance, nearest, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string, cell int"


@pytest.fixture(scope="module")
def points(spark):
    """Made up for the test: clusters, copies, odd rows and columns with clashing names."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    values = np.concatenate([centres[rng.integers(0, 12, 700)] + 0.3 * rng.normal(size=(700, 16)), rng.normal(size=(300, 16))])
    values[100:400] = values[100]  # a third of all rows
    values[500:520] *= 9
    rows = [(i, v.astype(np.float32).tolist(), int(rng.integers(0, 4)), "x", 1) for i, v in enumerate(values)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    rows += [(1000 + 50 * i, v, 1, None, None) for i, v in enumerate(odd)] + [(2000, rows[7][1], None, None, None)]
    return rows


def usable(rows, zero):
    kept = [(i, np.array(v, float), label) for i, v, label, *_ in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and (zero or any(v))]
    return kept


def test_nearest_vectors_equal_brute_force(spark, points, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 128)
    monkeypatch.setattr(nearest, "LEAF", 16)
    table = spark.createDataFrame(points + points[:40], SCHEMA).repartition(5)
    found = {}
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    rows = usable(points, False)
    hits = wanted = 0
    for i, v, _ in rows:
        if i % 20:
            continue
        near = sorted(((-float((v * w).sum()), j) for j, w, _ in rows if j != i))[:20]
        got = sorted(found.pop(i))
        assert [g[0] for g in got] == list(range(1, 21))
        exact = {j: float((v * w).sum()) for j, w, _ in rows}
        assert all(math.isclose(score, exact[j], rel_tol=1e-12) for _, j, score in got)
        assert got == sorted(got, key=lambda g: (-g[2], g[1]))
        hits, wanted = hits + len({g[1] for g in got} & {j for _, j in near}), wanted + 20
    assert not found and hits >= 0.97 * wanted


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(20, [1.0, 2.0], 1, "", 0), (21, [1.0, 0.0], 2, "", 0), (40, [3.0, 1.0], 1, "", 0)], SCHEMA)
    found = nearest.nearest_vectors(few, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(20, 1, 40, 5.0), (20, 2, 21, 1.0), (40, 1, 20, 5.0), (40, 2, 21, 3.0)]
    assert nearest.nearest_vectors(few.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.hard_negatives(few.limit(0), F.lit(True)).collect() == []


def test_hard_negatives_equal_brute_force(spark, points, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "DEPTH", 4)
    table = spark.createDataFrame(points + points[:60], SCHEMA).repartition(5)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0)
    rows = [(i, [math.floor(256 * x) for x in v.tolist()], label) for i, v, label in usable(points, True) if label is not None]
    wanted = []
    for anchor, a, own in rows:
        if anchor % 50:
            continue
        scores = [(-sum(x * y for x, y in zip(a, v)), i, label) for i, v, label in rows if i != anchor]
        scores.sort()
        for p, positive, _ in [s for s in scores if s[2] == own][:5]:
            inside = [s for s in scores if s[2] != own and 50 * -p <= 100 * -s[0] <= 95 * -p]
            wanted += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(inside[:3], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and len(wanted) > 50


def test_a_task_takes_its_blocks_in_batches(spark):
    rows = spark.range(1000).selectExpr("id % 7 AS block", "id")
    asked = spark.range(500).selectExpr("id % 9 AS block", "id")

    def search(total, part):
        import pyarrow as pa

        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([total] * len(part))], names=["id", "total"])

    found = vectors.search_blocks(rows, asked, lambda block: sum(block["id"].to_pylist()), search, "id long, total long").collect()
    assert sorted(map(tuple, found)) == [(i, sum(range(i % 9, 1000, 7))) for i in range(500) if i % 9 < 7]


WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def features(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


@pytest.fixture(scope="module")
def texts():
    """Made up for the test, with missing, empty and very long texts and words."""
    rng = np.random.default_rng(2)
    words = ["Ship", "harbour", "ÉTÉ", "a", "x9", "rote", "Grütze", "z" * 63, "z" * 64, "z" * 65, "y" * 3000, "日本語"]
    made = [" ".join(rng.choice(words, n, p=[0.2, 0.15, 0.1, 0.1, 0.1, 0.1, 0.1, 0.05, 0.04, 0.03, 0.01, 0.02])) for n in rng.integers(0, 60, 300)]
    return [*made, None, "", " ,;- ", "w-1_b\0c", "long " * 60_000]


def test_importance_draw_equals_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(importance, "PIECE", 10_000)
    docs = spark.createDataFrame([(i, t, 0, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int, rank int").repartition(7)
    target = ["harbour harbour ship a", None, "rote Grütze"]
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in importance.importance_draw(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    own, wanted = (Counter(b for t in some for b in features(t)[1]) for some in (texts, target))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10000) / ((own[b] + 1) * (wanted.total() + 10000))))
    expected, order = {}, []
    for i, text in enumerate(texts):
        words, buckets = features(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = (len(buckets), weight, score)
        order += [(-score, i)] * (len(words) >= 20)
    ranks = {i: rank for rank, (_, i) in enumerate(sorted(order)[: 25 * len(order) // 100], 1)}
    assert found == {i: (*e, ranks.get(i)) for i, e in expected.items()} and len(ranks) > 30


def test_ranks_of_many_ties_and_of_no_documents(spark):
    rows = spark.range(5000).selectExpr("id", "id % 3 AS score").union(spark.range(100).selectExpr("7 AS id", "1 AS score")).repartition(9)
    found = [(r["rank"], -r.score, r.id) for r in importance.ranked(rows).collect()]
    assert [f[0] for f in sorted(found)] == list(range(1, 5101))
    assert [f[1:] for f in sorted(found)] == sorted(f[1:] for f in found)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.importance_draw(docs, docs).collect() == [] and importance.resampled(docs, docs).collect() == []
