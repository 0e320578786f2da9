"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Candidates are stored as Parquet in the order of a Hilbert curve through the
space of vectors, so that each block of rows holds neighbours of one label.  A
block's zone map has the lowest and highest entry of every dimension.  From it,
interval arithmetic bounds the scores that an anchor can reach in the block, and
only blocks whose bounds meet a score window of some anchor are read.

Anchors go to the blocks in slices of bounded size; a task holds one slice and
the best rows found so far.  The search is exact at every size.  In many
dimensions bounds are wide, and most blocks are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.shards import number_rows
from meridian.llm.vectors import matrix, usable
from meridian.session import materialize

BITS = 4
BLOCK_BITS = 10
SLICE = 16384
AT_ONCE = 1024
MOST_RANGES = 64
LOWEST, HIGHEST = -(1 << 62), 1 << 62
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hilbert_keys(levels: np.ndarray) -> list[bytes]:
    """Position on the Hilbert curve of points with coordinates from 0 to 2**BITS - 1, as sortable bytes.

    Skilling's method: undo the turns of the curve from the highest bit down,
    then take the Gray code.
    """
    x = levels.T.astype(np.uint8)
    for bit in range(BITS - 1, 0, -1):
        low = np.uint8((1 << bit) - 1)
        for axis in x:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & low).astype(np.uint8)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    x ^= np.bitwise_xor.reduce([np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8) for bit in range(1, BITS)])
    bits = np.stack([x >> bit & 1 for bit in range(BITS - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(bits.reshape(-1, x.shape[1]).T, axis=1)]


def store_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (id, label, vector, anchor) in curve order within each label, with their block's number."""
    ends = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, span = (ends[0], ends[1] - ends[0] + 1) if ends[0] is not None else (0, 1)

    @F.arrow_udf("binary")
    def place(vectors: pa.Array) -> pa.Array:
        return pa.array(hilbert_keys((matrix(vectors) - low) * (1 << BITS) // span) if len(vectors) else [], pa.binary())

    keyed = materialize(rows.withColumn("key", place("vector")))
    ordered = keyed.repartitionByRange("label", "key", "id").sortWithinPartitions("label", "key", "id").drop("key")
    return materialize(ordered.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)))


def runs(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, int, int, np.ndarray]]:
    """The rows of each block and label in a batch: as a batch, their block and label, and their vectors."""
    block, label = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("block", "label"))
    edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(label) != 0)) + 1
    for first, end in zip([0, *edges], [*edges, len(block)]):
        if end > first:
            part = batch.slice(first, end - first)
            yield part, int(block[first]), int(label[first]), matrix(part.column("vector"), np.int64)


def map_zones(blocks: DataFrame) -> DataFrame:
    """Zone maps: the lowest and highest entries in each block and label.  A block may have several, for its parts."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block, label, vectors in runs(batch):
                yield pa.RecordBatch.from_pydict({"block": [block], "label": [label], "low": [vectors.min(0)], "high": [vectors.max(0)]})

    return materialize(blocks.select("block", "label", "vector").mapInArrow(
        measure, "block long, label long, low array<long>, high array<long>"))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; by floating point where that is exact, which is faster."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def take_anchors(blocks: DataFrame, wanted: int) -> DataFrame:
    """All anchors, each with a score that ``wanted`` other rows of its label reach, as its own block shows."""
    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block, label, vectors in runs(batch):
                ids = part.column("id").to_numpy(zero_copy_only=False)
                at = np.flatnonzero(part.column("anchor").to_numpy(zero_copy_only=False))
                if len(at):
                    found = np.where(ids == ids[at][:, None], LOWEST, scores(vectors[at], vectors))
                    reached = np.sort(found, axis=1)[:, -wanted] if len(ids) >= wanted else np.full(len(at), LOWEST)
                    yield pa.RecordBatch.from_pydict({"block": [block] * len(at), "id": ids[at], "label": [label] * len(at),
                                                      "vector": list(vectors[at]), "reached": reached})

    return blocks.mapInArrow(taken, "block long, id long, label long, vector array<long>, reached long")


@dataclass(frozen=True)
class Search:
    """Anchors, whether to search their own label or the others, and score windows for each, both ends included."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    own_label: bool
    wanted: int

    def meets(self, label: int, zone_low: np.ndarray, zone_high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Numbers of the anchors with a window, from ``low`` up, that some row within the bounds could reach."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most = scores(up, zone_high[None]) + scores(down, zone_low[None])
        least = scores(up, zone_low[None]) + scores(down, zone_high[None])
        within = ((most >= low) & (least <= self.high) & (low <= self.high)).any(1)
        return np.flatnonzero(within & ((self.labels == label) == self.own_label))

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of all given rows for each anchor and window."""
        shape = (*self.low.shape, self.wanted)
        top, top_ids, low = np.full(shape, LOWEST), np.full(shape, HIGHEST), self.low.copy()
        for batch in batches:
            for part, _, label, vectors in runs(batch):
                ids = part.column("id").to_numpy(zero_copy_only=False)
                chosen = self.meets(label, vectors.min(0), vectors.max(0), low)
                for some in np.split(chosen, range(AT_ONCE, len(chosen), AT_ONCE)):
                    found = scores(self.vectors[some], vectors)
                    for window in range(low.shape[1]):
                        anchor, place = np.nonzero((found >= low[some, window, None]) & (found <= self.high[some, window, None]))
                        other = ids[place] != self.ids[some[anchor]]
                        anchor, place = anchor[other], place[other]
                        self.keep(top[:, window], top_ids[:, window], some[anchor], found[anchor, place], ids[place])
                        low[some, window] = np.maximum(low[some, window], top[some, window, -1])
        anchor, window, place = np.nonzero(top > LOWEST)
        yield pa.RecordBatch.from_pydict({"anchor": anchor.astype(np.int32), "window": window.astype(np.int32),
                                          "id": top_ids[anchor, window, place], "score": top[anchor, window, place]})

    def keep(self, top: np.ndarray, top_ids: np.ndarray, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge new rows into the best ones so far; higher scores come first, then smaller ids."""
        touched = np.unique(anchor)
        anchor = np.concatenate((np.repeat(touched, self.wanted), anchor))
        score, ids = np.concatenate((top[touched].ravel(), score)), np.concatenate((top_ids[touched].ravel(), ids))
        order = np.lexsort((ids, -score, anchor))
        anchor, score, ids = anchor[order], score[order], ids[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        first = rank < self.wanted
        top[anchor[first], rank[first]], top_ids[anchor[first], rank[first]] = score[first], ids[first]


def search_blocks(blocks: DataFrame, zones: DataFrame, search: Search) -> DataFrame:
    """The best rows (id, score, rank from 1) for each anchor and window of a search.

    Zone maps are read first; they narrow the scan to ranges of block numbers.
    """
    sent = blocks.sparkSession.sparkContext.broadcast(search)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zone = zip(batch.column("label").to_pylist(), matrix(batch.column("low"), np.int64), matrix(batch.column("high"), np.int64))
            met = [len(sent.value.meets(*bounds, sent.value.low)) > 0 for bounds in zone]
            yield pa.RecordBatch.from_arrays([batch.column("block").filter(pa.array(met, pa.bool_()))], ["block"])

    part = F.shiftright("block", 33 - BLOCK_BITS)
    parts = (zones.agg(F.max(part)).first()[0] or 0) + 1
    ranges = (zones.mapInArrow(choose, "block long").groupBy(F.floor(part * min(MOST_RANGES, parts) / parts))
              .agg(F.min("block"), F.max("block")).collect())
    needed = reduce(lambda a, b: a | b, [F.col("block").between(r[1], r[2]) for r in ranges], F.lit(False))
    found = (blocks.where(needed).select("block", "label", "id", "vector")
             .mapInArrow(lambda batches: sent.value.best(batches), "anchor int, window int, id long, score long"))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.wanted)


def mine_slice(blocks: DataFrame, zones: DataFrame, anchors: pa.Table, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    """The hard negatives of at most SLICE anchors."""
    ids, labels, reached = (anchors[name].to_numpy() for name in ("id", "label", "reached"))
    vectors = matrix(anchors["vector"].combine_chunks(), np.int64)
    window = reached[:, None], np.full((len(ids), 1), HIGHEST)
    near = search_blocks(blocks, zones, Search(ids, labels, vectors, *window, True, positives)).toArrow()
    anchor, place, score = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1, near["score"].to_numpy()
    low, high = np.full((len(ids), positives), HIGHEST), np.full((len(ids), positives), LOWEST)
    low[anchor, place], high[anchor, place] = -(-score * percent[0] // 100), score * percent[1] // 100
    found = search_blocks(blocks, zones, Search(ids, labels, vectors, low, high, False, negatives))
    pairs = blocks.sparkSession.createDataFrame(pa.table({
        "anchor": anchor, "window": place, "anchor_id": ids[anchor], "positive_id": near["id"], "positive_score": score}))
    return found.join(F.broadcast(pairs), ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine(rows: DataFrame, is_anchor: Column, id_column: str = "id", label_column: str = "label", vector_column: str = "vector",
         positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as high.

    Vectors hold whole numbers, and a score is the inner product with the anchor.
    Positives are the highest rows of the anchor's label, negatives the highest
    rows of other labels within ``percent`` of the positive's score; on ties the
    smaller id comes first.  A positive below zero has no such rows.

    Rows with a null id, label or vector take no part, nor do vectors of another
    length than most.  Rows with the same id are never partners, and each of them
    counts; an anchor repeated is mined once for each row.
    """
    spark: SparkSession = rows.sparkSession
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                       F.col(vector_column).cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    blocks = store_blocks(usable(rows.where("id IS NOT NULL AND label IS NOT NULL"), "vector"))
    zones = map_zones(blocks)
    anchors, count = number_rows(take_anchors(blocks, positives), "block", "id")
    slices = [anchors.where(F.col("row").between(first, first + SLICE - 1)).orderBy("row") for first in range(0, count, SLICE)]
    mined = [materialize(mine_slice(blocks, zones, part.toArrow(), positives, negatives, percent)) for part in slices]
    return reduce(DataFrame.unionByName, mined, spark.createDataFrame([], RESULT))
