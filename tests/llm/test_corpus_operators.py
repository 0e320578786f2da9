"""Operators that compare documents with each other, against brute force on rows that the tests build."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from meridian.llm import context_tree, repeats, shards, simhash
from meridian.llm.components import connected_components

SCHEMA = "doc_id long, text string, block long, mark string"
ODD = [(None, "no id at all", 1, "x"), (None, None, 1, "x"), (3, None, None, None), (4, "", 0, ""), (5, " \n", 0, ""), (5, " \n", 0, "")]


def make_texts(count, seed=1):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    shared = draw.choices(words, k=50)
    out = []
    for i in range(count):
        text = draw.choices(words, k=draw.randrange(0, 120))
        if i % 3 == 0:
            text[10:10] = shared[draw.randrange(10):]
        out.append(" ".join(text))
    return out


def test_repeats_equal_brute_force(spark):
    texts = make_texts(60) + ["q " * 40]
    docs = spark.createDataFrame([(i + 10, t, 0, "") for i, t in enumerate(texts)] + ODD, SCHEMA)
    got = Counter((r["id"], r["n_words"], r["n_removed"], r["kept_text"])
                  for r in repeats.remove_repeats(docs, block_bytes=2000, indexed_windows=200).collect())
    rows = [(r["doc_id"], (r["text"] or "").split()) for r in docs.collect()]
    seen = Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = Counter()
    for key, words in rows:
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[key, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    assert got == expected and any(k[2] for k in got)


def test_near_duplicates_equal_all_pairs(spark):
    texts = make_texts(150, 2)
    texts += [t + " more" for t in texts[:60]] + texts[:20]
    docs = spark.createDataFrame([(i + 10, t, 0, "") for i, t in enumerate(texts)] + ODD[2:5], SCHEMA)
    rows = sorted((r["doc_id"], simhash.fingerprint(r["text"] or "")) for r in docs.collect())
    root = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if (a ^ b).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    got = sorted(tuple(r) for r in simhash.near_duplicates(docs).collect())
    assert got == [(i, f"{a:016x}", root[i]) for i, a in rows]
    assert simhash.drop_near_duplicates(docs).count() == len(set(root.values()))


def test_many_shards_lose_no_link(spark):
    draw = np.random.default_rng(4)
    marks = draw.integers(0, 1 << 63, 600, dtype=np.int64)
    marks = np.unique(np.concatenate([marks, marks[:300] ^ 5, marks[:100] ^ (1 << 40)]))
    links = simhash.close_links(spark.createDataFrame([(int(m),) for m in marks], "mark long"), 2, shard_size=60)
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    unsigned = marks.view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(unsigned[:, None] ^ unsigned) <= 2)
    for i, j in zip(a, b):
        assert i == j or got[int(marks[i])] == got[int(marks[j])]
    assert len(set(got.values())) == 300


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    got = dict(tuple(r) for r in connected_components(edges).collect())
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_shards_are_even_and_computable(spark):
    docs = spark.createDataFrame([(i, "t", 0, "") for i in range(1003)] + ODD, SCHEMA)
    rows = shards.shard_rows(docs, 7, "doc_id", "text").collect()
    places = Counter((r["shard"], r["slot"]) for r in rows)
    count = 1003 + len(ODD)
    assert places == Counter((i % 7, i // 7) for i in range(count))
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, shards.shard_rows(docs, 7, "doc_id", "text").collect()), key=str)
    numbers = np.arange(count)
    shard, slot = shards.place(numbers, count, 7)
    assert (shards.row_at(shard, slot, count, 7) == numbers).all()
    assert shards.shard_rows(docs.limit(0), 7, "doc_id").count() == 0


def test_word_statistics_and_code_lengths(spark):
    texts = make_texts(40, 5)
    docs = spark.createDataFrame([(i + 10, t, 0, "") for i, t in enumerate(texts)] + ODD, SCHEMA)
    rows = context_tree.score_texts(docs, F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False)), block_bytes=3000).collect()
    taught = Counter(w for r in docs.collect() if r["doc_id"] is not None and r["doc_id"] % 4 for w in [*(r["text"] or "").split(), None])
    by_id = {r["id"]: r for r in rows if r["id"] is not None and r["id"] >= 10}
    total = sum(taught.values())
    assert len(rows) == len(texts) + len(ODD)
    for i, t in enumerate(texts):
        words, r = [*t.split(), None], by_id[i + 10]
        base = sum(math.log10((taught[w] + 1) / (total + len(taught) + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(taught[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert len(words) < 5 or r["bits_per_byte"] < 3.5


def test_context_tree_is_a_distribution():
    text = np.frombuffer(b"\xff" * 5 + b"abracadabra abracadabra" + b"\xff", np.uint8).astype(np.uint64)
    codes = np.array([int.from_bytes(bytes([*text[i - 5:i][::-1].astype(int), int(text[i])]), "big") for i in range(5, len(text))], np.uint64)
    keys, counts = np.unique(codes, return_counts=True)
    levels = context_tree.grow(keys, counts)
    levels = [*context_tree.crown(levels[0]), *levels]
    for context in (codes[7], np.uint64(0x7A7A7A7A7A00)):
        every = (context & ~np.uint64(255)) + np.arange(256, dtype=np.uint64)
        assert np.isclose((10 ** context_tree.code_lengths(every, levels)).sum(), 1)
