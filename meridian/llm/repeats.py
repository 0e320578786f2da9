"""Removing passages that occur more than once, by exact counts of word windows.

All windows of 35 words are counted over all documents, and each repeated window
gets the first block of texts that holds it.  Every word of a repeated window is
a repeat.  A factor is a stretch of repeated windows with the same block; it isn't
matched word by word, so it needn't occur in that block as a whole.

Blocks exchange 64-bit hashes of windows.  Two different windows share a hash
with a chance of 1 in 10**19.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meridian.llm import blocks
from meridian.llm.text import find_words, fits, hash_windows, hash_words, text_bytes

WINDOW = 35
INDEXED_WINDOWS = 3_000_000
RESULT = "n_words long, n_removed long, kept_text string, factors array<struct<start:int,words:int,reference:long>>"
RESULT_FIELDS = [
    ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
    ("factors", pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("reference", pa.int64())])))]


def windows(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word starts and ends, first word of each text, hash of each window and whether it lies in one text."""
    data, offsets = text_bytes(texts)
    starts, stops, bounds = find_words(data, offsets)
    hashes = hash_windows(hash_words(data, starts, stops), size)
    return data, starts, stops, bounds, hashes, fits(bounds, size)[:len(hashes)]


def factors(reference: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Start word, number of words and reference block of each factor.

    ``reference`` has the block that holds the window at each word, or -1.
    """
    edges = np.flatnonzero(np.diff(reference, prepend=-1, append=-1))
    return [(int(a), int(b - a + size - 1), int(reference[a])) for a, b in pairwise(edges) if reference[a] >= 0]


def parse(texts: pa.ChunkedArray, keys: np.ndarray, references: np.ndarray, size: int) -> dict[str, list]:
    """The results for each text, given the repeated windows and a reference block for each."""
    data, starts, stops, bounds, hashes, whole = windows(texts, size)
    found = np.full(len(starts), -1, np.int64)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        hit = whole & (keys[at] == hashes)
        found[np.flatnonzero(hit)] = references[at[hit]]
    out: dict[str, list] = {k: [] for k in ("n_words", "n_removed", "kept_text", "factors")}
    for first, end in pairwise(bounds):
        parts = factors(found[first:end], size)
        kept = np.ones(end - first, bool)
        for start, words, _ in parts:
            kept[start:start + words] = False
        words = np.flatnonzero(kept) + first
        out["n_words"].append(int(end - first))
        out["n_removed"].append(int(end - first - len(words)))
        out["kept_text"].append(b" ".join([data[a:b].tobytes() for a, b in zip(starts[words], stops[words])]).decode())
        out["factors"].append([{"start": a, "words": n, "reference": r} for a, n, r in parts])
    return out


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = WINDOW,
                   block_bytes: int = blocks.BLOCK_BYTES, indexed_windows: int = INDEXED_WINDOWS) -> DataFrame:
    """Each document without the words that lie in a window of ``size`` words occurring elsewhere too.

    All occurrences go, the first one included, and so do those within one
    document.  Returns ``id``, ``n_words``, ``n_removed``, ``kept_text`` (words
    joined by one space) and the ``factors``.  There is one row for each row of
    ``docs``; null and blank texts have no words, and other columns aren't used.
    ``indexed_windows`` is the usual number of windows that one task indexes.
    """
    dealt, number = blocks.deal(docs, id_column, text_column, block_bytes)
    buckets = max(1, number * block_bytes // 6 // indexed_windows)
    packed, answer = blocks.PACKED_SCHEMA, pa.schema([("block", pa.int64()), ("keys", pa.binary()), ("refs", pa.binary())])

    def index(group: pa.Table) -> pa.Table:
        hashes, whole = windows(group["text"], size)[4:]
        keys, counts = blocks.distinct([hashes[whole]])
        bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        return blocks.table(blocks.pack(group["block"][0].as_py(), bucket, keys, counts > 1), packed)

    def shared(group: pa.Table) -> pa.Table:
        owner = group["block"].to_numpy()
        held = [np.frombuffer(k.as_buffer(), np.uint64) for k in group["keys"]]
        keys = np.concatenate(held)
        twice = np.concatenate([np.frombuffer(c.as_buffer(), bool) for c in group["counts"]])
        blocks_of = np.repeat(owner, [len(k) for k in held])
        order = np.argsort(keys, kind="stable")
        keys, twice, blocks_of = keys[order], twice[order], blocks_of[order]
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(edges, append=len(keys))
        repeated = np.repeat((sizes > 1) | twice[edges], sizes)
        first = np.repeat(np.minimum.reduceat(blocks_of, edges), sizes)
        at = np.flatnonzero(repeated)
        at = at[np.argsort(blocks_of[at], kind="stable")]
        cuts = np.flatnonzero(np.diff(blocks_of[at], prepend=-1, append=-1)) if len(at) else []
        return blocks.table({"block": [int(blocks_of[at[a]]) for a, _ in pairwise(cuts)],
                             "keys": [keys[at[a:b]].tobytes() for a, b in pairwise(cuts)],
                             "refs": [first[at[a:b]].tobytes() for a, b in pairwise(cuts)]}, answer)

    def parsed(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(k.as_buffer(), np.uint64) for k in answers["keys"])])
        refs = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(k.as_buffer(), np.int64) for k in answers["refs"])])
        order = np.argsort(keys)
        found = blocks.table(parse(texts["text"], keys[order], refs[order], size), pa.schema(RESULT_FIELDS))
        return found.add_column(0, "id", texts["id"])

    answers = (dealt.groupBy("block").applyInArrow(index, blocks.PACKED)
               .groupBy("bucket").applyInArrow(shared, "block long, keys binary, refs binary"))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        parsed, f"id {dealt.schema['id'].dataType.simpleString()}, {RESULT}")
