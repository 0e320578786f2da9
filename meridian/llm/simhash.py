"""Near-duplicates by SimHash fingerprints and vantage-point trees.

A fingerprint's bit is set if it is set in over half the hashes of the text's
word shingles.  Distinct fingerprints are dealt into shards by their Hamming
distance to vantage points.  A fingerprint is looked up in its own shard and in
each shard that the ball around it touches, which the triangle inequality
bounds, so no close pair is missed.  Each shard searches a finer tree of the
same kind and returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.components import connected_components, local_roots
from meridian.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SHARD_SIZE = 50_000
TREE_SAMPLE = 20_000
LEAF = 256
HELD_PAIRS = 4_000_000


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words."""
    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a 64-bit integer; null texts have no words."""
    @F.arrow_udf("long")
    def marks(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t or "", words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return marks(text)


def distance(points: np.ndarray, other: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ other).astype(np.int16)


def split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that part the points about evenly; None if they are all alike."""
    for at in (0, len(points) // 2, len(points) - 1):
        away = distance(points, points[at])
        radius = int(np.median(away))
        if radius == away.max():
            radius -= 1
        if 0 <= radius:
            return points[at], radius
    return None


class Shards:
    """A tree of vantage points whose leaves are shards."""

    def __init__(self, sample: np.ndarray, shards: int) -> None:
        self.count = 0
        self.root = self.grow(sample, shards)

    def grow(self, points: np.ndarray, shards: int) -> tuple | int:
        found = split(points) if shards > 1 and len(points) > 1 else None
        if not found:
            self.count += 1
            return self.count - 1
        near = distance(points, found[0]) <= found[1]
        return *found, self.grow(points[near], shards // 2), self.grow(points[~near], shards - shards // 2)

    def touched(self, points: np.ndarray, margin: int, node: tuple | int | None = None,
                which: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard with the places of the points whose ball of radius ``margin`` touches it."""
        node = self.root if node is None else node
        which = np.arange(len(points)) if which is None else which
        if isinstance(node, int):
            yield node, which
            return
        vantage, radius, near, far = node
        away = distance(points[which], vantage)
        yield from self.touched(points, margin, near, which[away - margin <= radius])
        yield from self.touched(points, margin, far, which[away + margin > radius])


class Links:
    """Links between places in a list, kept as a forest."""

    def __init__(self, count: int) -> None:
        self.root = np.arange(count)
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.held.append((a, b))
        self.size += len(a)
        if self.size > HELD_PAIRS:
            self.settle()

    def settle(self) -> np.ndarray:
        a, b = (np.concatenate(x) for x in zip(*self.held, (np.arange(len(self.root)), self.root)))
        self.root, self.held, self.size = local_roots(a, b, len(self.root)), [], 0
        return self.root


def search(values: np.ndarray, points: np.ndarray, queries: np.ndarray, bits: int, links: Links) -> None:
    """Link all queries and points (places in ``values``) at most ``bits`` apart."""
    if not len(queries) or not len(points):
        return
    found = split(values[points]) if len(points) > LEAF else None
    if not found:
        step = max(1, (1 << 20) // len(points))
        for low in range(0, len(queries), step):
            some = queries[low:low + step]
            q, p = np.nonzero(distance(values[some][:, None], values[points]) <= bits)
            links.add(some[q], points[p])
        return
    vantage, radius = found
    of_points, of_queries = distance(values[points], vantage), distance(values[queries], vantage)
    search(values, points[of_points <= radius], queries[of_queries - bits <= radius], bits, links)
    search(values, points[of_points > radius], queries[of_queries + bits > radius], bits, links)


def close_links(marks: DataFrame, bits: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``mark`` values at most ``bits`` apart.

    The vantage points of the shards come from a sample of at most
    ``TREE_SAMPLE`` fingerprints, whose only effect is how even the shards are.
    """
    count = marks.count()
    sample = marks.sample(min(1.0, TREE_SAMPLE / 2 / max(count, 1)), seed=1).limit(TREE_SAMPLE).toPandas()["mark"]
    tree = Shards(np.sort(sample.to_numpy(np.int64)).view(np.uint64), math.ceil(count / shard_size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["mark"].to_numpy(zero_copy_only=False).view(np.uint64)
            home = np.full(len(points), -1)
            for shard, which in tree.touched(points, 0):
                home[which] = shard
            for shard, which in tree.touched(points, bits):
                yield pa.record_batch({"shard": np.full(len(which), shard, np.int32), "mark": points[which].view(np.int64),
                                       "guest": pa.array(home[which] != shard)})

    def linked(group: pa.Table) -> pa.Table:
        values = group["mark"].to_numpy().view(np.uint64)
        links = Links(len(values))
        points = np.flatnonzero(~group["guest"].to_numpy())
        search(values, points, np.arange(len(values)), bits, links)
        root = links.settle()
        some = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": values[some].view(np.int64), "b": values[root[some]].view(np.int64)})

    return (marks.mapInArrow(deal, "shard int, mark long, guest boolean")
            .groupBy("shard").applyInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and
    ``component_id`` is the smallest id that links lead to.  Texts without words
    have fingerprint 0 and are linked like any others.  There is one row for each
    row of ``docs``; a group without any id has none as its component.
    """
    marked = materialize(docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), words).alias("mark")))
    marks = materialize(marked.groupBy("mark").agg(F.min("id").alias("first")))
    roots = connected_components(close_links(marks.select("mark"), bits))
    grouped = marks.join(roots, marks["mark"] == roots["node"], "left").select(
        "mark", "first", F.coalesce("root", "mark").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return (marked.join(grouped.join(lowest, "root").select("mark", "component_id"), "mark")
            .select("id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, text_column: str = "text", words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, whatever its other columns hold."""
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates(numbered, "_row", text_column, words, bits)
    kept = groups.where("id = component_id").select(F.col("id").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").drop("_row")
