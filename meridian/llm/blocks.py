"""Asking the whole corpus about the words or windows of each document.

Documents are dealt into blocks of a few megabytes.  Each block names its
distinct 64-bit keys once, packed into one row for each bucket of the key space.
A bucket gathers what all blocks say of its keys and answers each block, so a
key that every document holds costs one entry a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
PACKED = "bucket int, block long, keys binary, counts binary"


def deal(docs: DataFrame, id_column: str, text_column: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Rows ``id``, ``text`` and ``block``, and the number of blocks, which follows the bytes of text."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    return docs.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks))), blocks


def distinct(parts: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts, in order, and how often each occurs."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in parts:
        part = np.sort(part)
        edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))) if len(part) else np.zeros(0, np.int64)
        keys.append(part[edges])
        counts.append(np.diff(edges, append=len(part)))
    return total(keys, counts)


def total(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys over several lists."""
    keys, counts = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[edges], np.add.reduceat(counts, edges)


def pack(block: int, bucket: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> dict[str, list]:
    """One row for each bucket; ``keys`` are ordered by bucket."""
    edges = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(edges[1:], len(bucket))
    return {"bucket": bucket[edges].astype(np.int32), "block": [block] * len(edges),
            "keys": [keys[a:b].tobytes() for a, b in zip(edges, ends)],
            "counts": [counts[a:b].tobytes() for a, b in zip(edges, ends)]}


def table(columns: dict[str, list], schema: pa.Schema) -> pa.Table:
    return pa.table({f.name: pa.array(columns[f.name], f.type) for f in schema}, schema)


PACKED_SCHEMA = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
