"""Reproducible shuffling of rows into shards.

Rows are numbered in a fixed order.  A Feistel network permutes the numbers; a
result beyond the last row goes through the network again until it is a row
(cycle walking).  The permuted number gives shard and slot, so sizes of shards
differ by one row at most, and a row's place can be computed both ways without
reading any table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import mix
from meridian.session import materialize

ROUNDS = 8


def round_keys(seed: int) -> np.ndarray:
    return mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(8)))


def permute(rows: np.ndarray, count: int, seed: int, back: bool = False) -> np.ndarray:
    """Each number below ``count`` as another one below it; with ``back``, the other way round."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = round_keys(seed)[::-1] if back else round_keys(seed)
    out = rows.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for key in keys:
            if back:
                left, right = right ^ (mix(left + key) & low), left
            else:
                left, right = right, left ^ (mix(right + key) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def place(rows: np.ndarray, count: int, shards: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Shard and slot of each row number."""
    moved = permute(rows, count, seed)
    return moved % shards, moved // shards


def row_at(shard: np.ndarray, slot: np.ndarray, count: int, shards: int, seed: int = 0) -> np.ndarray:
    """The row number that lies at each shard and slot."""
    return permute(slot * shards + shard, count, seed, back=True)


def number_rows(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``rows`` with their position from 0 in the given order as column ``row``, and their count.

    Equal rows are told apart by where they were read, so that many copies of
    one row still spread over the machines.
    """
    spread = rows.withColumn("_read", F.monotonically_increasing_id())
    placed = materialize(spread.repartitionByRange(*order, "_read").sortWithinPartitions(*order, "_read")
                         .drop("_read").withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    before, count = {}, 0
    for number, size in sorted(placed.groupBy(part.alias("part")).count().collect()):  # one row for each partition
        before[number], count = count, count + size
    offsets = rows.sparkSession.createDataFrame(sorted(before.items()), "part long, before long")
    numbered = (placed.withColumn("part", part).join(F.broadcast(offsets), "part")
                .withColumn("row", F.col("before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))))
    return numbered.drop("part", "before", "_place"), count


def shard_rows(rows: DataFrame, shards: int, *order: str, seed: int = 0) -> DataFrame:
    """``rows`` with a ``shard`` and a gapless ``slot`` in it; shard sizes differ by one row at most.

    ``order`` names sortable columns that fix the numbering, nulls first.  An
    empty table stays empty.
    """
    numbered, count = number_rows(rows, *order)

    @F.arrow_udf("struct<shard:int,slot:long>")
    def placed(numbers: pa.Array) -> pa.Array:
        shard, slot = place(numbers.to_numpy(zero_copy_only=False), count, shards, seed)
        return pa.StructArray.from_arrays([pa.array(shard.astype(np.int32)), pa.array(slot)], ["shard", "slot"])

    return (numbered.withColumn("_placed", placed("row"))
            .withColumns({"shard": F.col("_placed.shard"), "slot": F.col("_placed.slot")}).drop("_placed", "row"))
