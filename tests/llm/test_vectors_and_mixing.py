"""Whitening, hard negatives and mixing against brute force, on the operators and on stored tables."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import mixing, negatives, queries, vectors

EMBEDDINGS = "vec_id long, embedding array<float>, label int, part string, x string"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, number string, size string, key string"


def make_vectors(count, width=6, seed=3):
    """Vectors with a few exact copies, and rows that take no part."""
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(count, width)).astype(np.float32) / 3
    rows[5:count // 3] = rows[5]
    nan, inf = float("nan"), float("inf")
    odd = [(count, None, 1), (count + 1, [None] * width, 1), (count + 2, [nan] * width, 2), (count + 3, [inf] + [0.0] * (width - 1), 2),
           (count + 4, [], 3), (700, [0.5] * width, None)]
    return [(i, [float(x) for x in row], i % 4) for i, row in enumerate(rows)] + odd


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder with embeddings and documents whose extra columns have names that the operators use themselves."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*r, "p", "q") for r in make_vectors(600)], EMBEDDINGS).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    draw, rows = random.Random(5), []
    for i in range(300):
        source = draw.choice(["web", "web", "web", "Web", "books", None, "ümlaut"])
        rows.append((i, " ".join(draw.choices(["word", "x1", "#", "né"], k=draw.randrange(40))), "en", source, 0, "a", "b", "c"))
    rows += [(400, None, None, "web", None, None, None, None), (401, "", "", "empty", 0, "", "", ""), (402, "long " * 60_000, "", "long", 0, "", "", "")]
    rows += rows[:3]
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], EMBEDDINGS).write.parquet(f"{folder}/embeddings.parquet")
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    return folder


def whole(rows, scale, shift=0):
    return {i: [math.floor(scale * x) + shift for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}


def brute_negatives(rows):
    """Every score of every anchor, with the changed labels of one row in seven."""
    x = whole(rows, 256)
    label = {i: (l + 1) % 10 if i % 7 == 0 else l for i, _, l in rows if i in x and l is not None}
    out = []
    for a in (i for i in label if i % 100 == 0):
        score = {i: sum(p * q for p, q in zip(x[a], x[i])) for i in label if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            fit = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:5])]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"SLICE": 3, "AT_ONCE": 2, "BLOCK_BITS": 3}])
def test_negatives_equal_brute_force(spark, stored, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(negatives, name, value)
    got = sorted(tuple(r) for r in queries.hard_negatives(spark, stored).collect())
    assert got == brute_negatives(make_vectors(600)) and len(got) > 50


def test_zone_maps_leave_out_far_blocks(spark, monkeypatch):
    """In two dimensions the bounds are close enough to skip blocks, and results stay exact."""
    monkeypatch.setattr(negatives, "BLOCK_BITS", 4)
    points = [(i, [round(900 * math.cos(i)), round(900 * math.sin(i))], i % 3) for i in range(3000)]
    rows = spark.createDataFrame(points, "id long, vector array<long>, label long")
    blocks = negatives.store_blocks(rows.withColumn("anchor", F.col("id") == 0))
    zones = negatives.map_zones(blocks).toPandas()
    search = negatives.Search(np.array([0]), np.array([0]), np.array([points[0][1]]), np.array([[800_000]]), np.array([[900_000]]), True, 5)
    met = [len(search.meets(z.label, np.array(z.low), np.array(z.high), search.low)) for z in zones.itertuples()]
    assert 0 < sum(met) < len(met) / 6
    best = sorted((-sum(a * b for a, b in zip(points[0][1], v)), i) for i, v, l in points if l == 0 and i)
    best = [(i, -s) for s, i in best if 800_000 <= -s <= 900_000][:5]
    found = negatives.search_blocks(blocks, negatives.map_zones(blocks), search).orderBy("rank").collect()
    assert [(r["id"], r["score"]) for r in found] == best


def test_hilbert_curve_steps_to_neighbours():
    points = np.array([(a, b, c) for a in range(16) for b in range(16) for c in range(16)])
    keys = negatives.hilbert_keys(points)
    path = points[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def brute_targets(sizes, weights, share, most):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    left = share * sum(sizes.values())
    while open_:
        part = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if part[s] >= most * sizes[s]}
        if not above:
            return target | part
        target |= {s: most * sizes[s] for s in above}
        left, open_ = left - sum(target[s] for s in above), open_ - above
    return target


def test_mix_meets_targets(spark, stored):
    got = queries.source_mix(spark, stored).collect()
    assert sorted(got) == sorted(queries.source_mix(spark, stored).collect())
    docs = [(r["doc_id"], r["source"], len((r["text"] or "").split())) for r in spark.read.parquet(f"{stored}/documents.parquet").collect()]
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((i, n) for i, _, n in docs)
    sizes, source, taken = defaultdict(int), {i: s for i, s, _ in docs}, defaultdict(int)
    for _, s, n in docs:
        sizes[s] += n
    targets = brute_targets(sizes, (5, 2, 1), 1.5, 2)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for r in got:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(targets[s]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)


def test_quality_weights_the_draw(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one").alias("source"), (F.col("id") % 2 * 3 + 1).alias("weight"))
    got = mixing.mix(docs, F.lit(10), F.col("weight"), (1,), share=0.2).groupBy((F.col("id") % 2).alias("heavy")).agg(F.sum("taken").alias("n")).collect()
    words = {r["heavy"]: r["n"] for r in got}
    assert sum(words.values()) == 8000 and 3 < words[1] / words[0] < 5
