"""A language model by context-tree weighting, and word statistics beside it.

Each byte of a text (A-Z in lower case) is predicted bit by bit from the five
bytes before it; a text begins after five and ends with one byte 0xFF, which
UTF-8 never uses.  At every depth of context and for every known part of the
byte, a node counts zeros and ones and estimates the next bit by Krichevsky and
Trofimov's rule.  Its weight against the deeper nodes is what the rule's code
length on the training texts earned it.

Counts cover all training texts.  They stay spread over buckets of the key
space: blocks of documents ask each bucket for the values of their own distinct
contexts and words.  Only the nodes of at most two context bytes, at most
65,536 contexts, meet on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm import blocks
from meridian.llm.text import LOWER, find_words, hash_words, mix, text_bytes
from meridian.session import materialize

DEPTH = 5
STOP = 0xFF
END_OF_TEXT = np.uint64(0)
CHUNK = 1 << 21
KEYS_IN_BUCKET = 1_000_000
RESULT = ("n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
RESULT_FIELDS = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                 ("base_score", pa.float64()), ("score", pa.float64()), ("bits_per_byte", pa.float64())]


# ---- the tree of one bucket: contexts that share their last two bytes

def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, for x > 0."""
    shift = np.zeros_like(x)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def block_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov rule gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def nodes_of(codes: np.ndarray, depth: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Node that predicts bit ``known`` of each code's last byte from ``depth`` bytes of context, and the bit."""
    byte = codes & np.uint64(255)
    prefix = np.uint64(1 << known) | byte >> np.uint64(8 - known)
    return codes >> np.uint64(8 * (DEPTH - depth + 1)) << np.uint64(8) | prefix, byte >> np.uint64(7 - known) & np.uint64(1)


class Level:
    """All nodes of one depth: their counts, and the log probability of their data under the weighted subtree."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> None:
        self.nodes, where = np.unique(nodes, return_inverse=True)
        self.zeros, self.ones = (np.bincount(where, c, len(self.nodes)) for c in (zeros, ones))
        self.own = self.weighted = block_estimate(self.zeros, self.ones)
        self.weight = np.ones(len(self.nodes))  # share of each node's own estimate against the deeper ones

    def add_deeper(self, deeper: Level) -> None:
        parents = deeper.nodes >> np.uint64(16) << np.uint64(8) | deeper.nodes & np.uint64(255)
        below = np.bincount(np.searchsorted(self.nodes, parents), deeper.weighted, len(self.nodes))
        self.weighted = math.log(0.5) + np.logaddexp(self.own, below)
        self.weight = np.exp(math.log(0.5) + self.own - self.weighted)

    def look_up(self, nodes: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight and estimated probability of the bit; a node without data says one half and has no deeper ones."""
        if not len(self.nodes):
            return np.ones(len(nodes)), np.full(len(nodes), 0.5)
        at = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        seen = self.nodes[at] == nodes
        zeros, ones = self.zeros[at] * seen, self.ones[at] * seen
        return np.where(seen, self.weight[at], 1.0), (np.where(bits == 1, ones, zeros) + 0.5) / (zeros + ones + 1)


def grow(codes: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels of depth 2 to DEPTH from distinct codes (context, latest byte first, then the byte) and their counts."""
    levels = []
    for depth in range(2, DEPTH + 1):
        pairs = [nodes_of(codes, depth, known) for known in range(8)]
        nodes, bits = (np.concatenate(x) for x in zip(*pairs))
        n = np.tile(counts, 8)
        levels.append(Level(nodes, n * (bits == 0), n * (bits == 1)))
    for upper, deeper in zip(levels[-2::-1], levels[:0:-1]):
        upper.add_deeper(deeper)
    return levels


def crown(second: Level) -> tuple[Level, Level]:
    """Levels of depth 0 and 1 above all nodes of depth 2."""
    levels = [second]
    for _ in range(2):
        deeper = levels[0]
        upper = Level(deeper.nodes >> np.uint64(16) << np.uint64(8) | deeper.nodes & np.uint64(255), deeper.zeros, deeper.ones)
        upper.add_deeper(deeper)
        levels.insert(0, upper)
    return levels[0], levels[1]


def code_lengths(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log10 probability of each code's last byte after its context, over the levels of depth 0 to DEPTH."""
    out = np.zeros(len(codes))
    for known in range(8):
        mixed, rest = np.zeros(len(codes)), np.ones(len(codes))
        for depth, level in enumerate(levels):
            weight, estimate = level.look_up(*nodes_of(codes, depth, known))
            mixed += rest * weight * estimate
            rest = rest * (1 - weight)
        out += np.log10(mixed)
    return out


# ---- texts as codes

class Texts:
    """Bytes of many texts, each after a run of stops, and the words in them."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        data, offsets = text_bytes(column)
        data = LOWER[data]
        self.sizes = np.diff(offsets)
        stops = bytes([STOP]) * DEPTH
        self.bytes = np.frombuffer(stops + b"".join([data[a:b].tobytes() + stops for a, b in zip(offsets[:-1], offsets[1:])]), np.uint8)
        self.starts = offsets[:-1] + DEPTH * np.arange(1, len(offsets))
        first, end, self.bounds = find_words(data, offsets)
        self.words = hash_words(data, first, end)

    def codes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """From each chunk: its place, a code for each byte, and whether the byte is predicted (no run of stops)."""
        edge = np.zeros(len(self.bytes) + 1, np.int8)
        edge[self.starts] = 1
        edge[self.starts + self.sizes + 1] = -1
        for low in range(DEPTH, len(self.bytes), CHUNK):
            high = min(len(self.bytes), low + CHUNK)
            codes = np.zeros(high - low, np.uint64)
            for back in [*range(1, DEPTH + 1), 0]:
                codes = codes << np.uint64(8) | self.bytes[low - back:high - back]
            before = int(edge[:low].sum(dtype=np.int64))
            yield low, codes, np.cumsum(edge[low:high], dtype=np.int32) + before > 0


def keys_in(texts: Texts, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket, key and count of the distinct words, then of the distinct codes, ordered by bucket and key.

    The first half of the buckets has words, the second half codes.  Codes with the same last two
    context bytes share a bucket.
    """
    ends = np.full(len(texts.sizes), END_OF_TEXT)
    keys, counts = blocks.distinct([texts.words, ends])
    yield (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), keys, counts
    keys, counts = blocks.distinct(codes[good] for _, codes, good in texts.codes())
    bucket = np.uint64(buckets) + mix(keys >> np.uint64(8 * (DEPTH - 1))) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    yield bucket[order], keys[order], counts[order]


# ---- the jobs

def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Score every text with a model of the texts where ``training`` holds.

    Returns a row for each row of ``docs``: ``id``; ``n_tokens`` (words and one end of text), ``n_known``
    (tokens seen in training), ``train_tokens`` and ``base_score``, the log10 probability by word counts
    with one added; and of the context tree ``score``, the log10 probability of the text, and
    ``bits_per_byte``.  Null texts count as empty.  Without training texts each bit has probability one half.
    """
    dealt, number = blocks.deal(docs, id_column, text_column, block_bytes)
    buckets = max(4, number * block_bytes // 16 // KEYS_IN_BUCKET)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, keys, counts in keys_in(Texts(batch["text"]), buckets):
                yield from blocks.table(blocks.pack(0, bucket, keys, counts), blocks.PACKED_SCHEMA).to_batches()

    def gather(group: pa.Table) -> pa.Table:
        keys, counts = blocks.total([np.frombuffer(k.as_buffer(), np.uint64) for k in group["keys"]],
                                    [np.frombuffer(c.as_buffer(), np.int64) for c in group["counts"]])
        return pa.table({"bucket": group["bucket"][:1], "n_keys": [len(keys)], "n_tokens": [int(counts.sum())],
                         "keys": pa.array([keys.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})

    counted = materialize(docs.where(training).select(F.col(text_column).alias("text"))
                          .mapInArrow(count, blocks.PACKED).groupBy("bucket")
                          .applyInArrow(gather, "bucket int, n_keys long, n_tokens long, keys binary, counts binary"))
    known = counted.where(F.col("bucket") < buckets).agg(F.sum("n_tokens"), F.sum("n_keys")).first()
    train_tokens, vocabulary = known[0] or 0, known[1] or 0

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                level = grow(np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.int64))[0]
                yield pa.record_batch({k: pa.array([getattr(level, k).tobytes()], pa.binary())
                                       for k in ("nodes", "zeros", "ones", "weighted")})

    parts = (counted.where(F.col("bucket") >= buckets).select("keys", "counts")
             .mapInArrow(top, "nodes binary, zeros binary, ones binary, weighted binary").collect())
    joined = [np.concatenate([np.zeros(0, kind), *(np.frombuffer(p[i], kind) for p in parts)])
              for i, kind in enumerate((np.uint64, float, float, float))]
    second = Level(*joined[:3])
    second.weighted = joined[3][np.argsort(joined[0])]
    above = crown(second)

    def ask(group: pa.Table) -> pa.Table:
        rows = [blocks.table(blocks.pack(group["block"][0].as_py(), bucket, keys, keys[:0]), blocks.PACKED_SCHEMA)
                for bucket, keys, _ in keys_in(Texts(group["text"]), buckets)]
        return pa.concat_tables(rows).drop_columns("counts")

    def answer(questions: pa.Table, totals: pa.Table) -> pa.Table:
        asked = [np.frombuffer(k.as_buffer(), np.uint64) for k in questions["keys"]]
        keys, counts = (np.frombuffer(totals[c][0].as_buffer(), kind) if len(totals) else np.zeros(0, kind)
                        for c, kind in (("keys", np.uint64), ("counts", np.int64)))
        if not asked:
            values = []
        elif questions["bucket"][0].as_py() < buckets:
            where = [np.searchsorted(keys, q) for q in asked]
            padded_keys, padded = np.append(keys, ~np.uint64(0)), np.append(counts, 0)
            values = [np.log10(1 + padded[w] * (padded_keys[w] == q)) for q, w in zip(asked, where)]
        else:
            every = np.unique(np.concatenate(asked))
            lengths = code_lengths(every, [*above, *grow(keys, counts)]).astype(np.float32)
            values = [lengths[np.searchsorted(every, q)] for q in asked]
        return pa.table({"block": questions["block"], "bucket": questions["bucket"],
                         "answers": pa.array([v.tobytes() for v in values], pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["bucket"].to_numpy())
        held = [(b, a.as_buffer()) for b, a in zip(answers["bucket"].to_numpy()[order], answers["answers"].take(order))]
        values = [np.concatenate([np.zeros(0, kind), *(np.frombuffer(a, kind) for b, a in held if (b >= buckets) == later)])
                  for later, kind in ((False, float), (True, np.float32))]
        mine = Texts(texts["text"])
        (_, words, _), (_, codes, _) = keys_in(mine, buckets)
        if not len(texts):
            return pa.table({"id": texts["id"]} | {k: pa.array([], t) for k, t in RESULT_FIELDS})
        logs = values[0][np.searchsorted(words, mine.words)]
        end = values[0][np.searchsorted(words, END_OF_TEXT)]
        total = np.concatenate(([0.0], np.cumsum(logs)))
        seen = np.concatenate(([0], np.cumsum(logs > 0)))
        n_tokens = np.diff(mine.bounds) + 1
        base = np.diff(total[mine.bounds]) + end - n_tokens * math.log10(train_tokens + vocabulary + 1)
        by_code = np.argsort(codes)
        codes, lengths = codes[by_code], values[1][by_code]
        score = np.zeros(len(mine.sizes))
        for low, found, good in mine.codes():
            found = np.where(good, lengths[np.minimum(np.searchsorted(codes, found), len(codes) - 1)], 0)
            first = max(0, int(np.searchsorted(mine.starts, low, "right")) - 1)
            last = int(np.searchsorted(mine.starts, low + len(found)))
            edges = np.maximum(mine.starts[first:last] - low, 0)
            score[first:last] += np.add.reduceat(found.astype(float), edges)
        return pa.table({"id": texts["id"], "n_tokens": n_tokens, "n_known": np.diff(seen[mine.bounds]) + int(end > 0),
                         "train_tokens": np.full(len(score), train_tokens), "base_score": base, "score": score,
                         "bits_per_byte": -score / math.log10(2) / (mine.sizes + 1)})

    answers = (dealt.groupBy("block").applyInArrow(ask, "bucket int, block long, keys binary").groupBy("bucket")
               .cogroup(counted.select("bucket", "keys", "counts").groupBy("bucket"))
               .applyInArrow(answer, "block long, bucket int, answers binary"))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"id {dealt.schema['id'].dataType.simpleString()}, {RESULT}")
