"""Finding test items in documents by greedy string tiling.

Rolling hashes of five words (Karp and Rabin) join a text with the items that
share a seed.  For each such pair the longest common run of words is marked
again and again until no run of five unmarked words is left, so passages are
found in any order.  The share of an item's words that the tiles cover is its
coverage.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import find_words, fits, hash_windows, hash_words, text_bytes

SEED_WORDS = 5
MIN_COVERAGE = 0.6
ITEM_BYTES = 32 << 20
HELD_PAIRS = 2_000_000
LEAKS = "array<struct<item_id:long,coverage:double>>"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and the first word of each text."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    starts, stops, bounds = find_words(data, offsets)
    return hash_words(data, starts, stops), bounds


def tile(item: np.ndarray, text: np.ndarray, size: int, length: int, words: int) -> int:
    """Number of item words that tiles cover.

    ``item`` and ``text`` are the places of all equal seeds of ``size`` words, in
    an item of ``length`` words and a text of ``words`` words.
    """
    covered, marked = np.zeros(length, bool), np.zeros(words, bool)
    order = np.lexsort((item, text - item))
    item, text = item[order], text[order]
    while len(item):
        cuts = np.flatnonzero(np.concatenate(([True], (np.diff(item) != 1) | (np.diff(text) != 1), [True])))
        runs = np.diff(cuts)
        for at in cuts[:-1][runs == runs.max()]:
            i, t, n = item[at], text[at], runs.max() + size - 1
            if not covered[i:i + n].any() and not marked[t:t + n].any():
                covered[i:i + n] = marked[t:t + n] = True
        busy_item, busy_text = (np.concatenate(([0], np.cumsum(x))) for x in (covered, marked))
        free = (busy_item[item + size] == busy_item[item]) & (busy_text[text + size] == busy_text[text])
        item, text = item[free], text[free]
    return int(covered.sum())


def equal_places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places at which ``a`` and ``b`` are equal."""
    order = np.argsort(b, kind="stable")
    first, end = np.searchsorted(b[order], a), np.searchsorted(b[order], a, "right")
    count = end - first
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(np.arange(len(a)), count), order[within + np.repeat(first, count)]


def tile_words(item: np.ndarray, text: np.ndarray, size: int) -> int:
    """The same number as :func:`tile`, from the hashes of all words of an item and a text.

    Halving finds the length of the longest common run, so pairs of equal places are
    listed for that length only.  Memory stays small where few words repeat so
    often that the pairs of equal seeds would fill it.
    """
    covered, marked = np.zeros(len(item), bool), np.zeros(len(text), bool)

    def common(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Free places of item and text with a run of ``length`` that both have, and its hashes."""
        found = []
        for words, taken in ((item, covered), (text, marked)):
            busy = np.concatenate(([0], np.cumsum(taken)))
            free = np.flatnonzero(busy[length:] == busy[:-length])
            found.append((free, hash_windows(words, length)[free]))
        (i, a), (t, b) = found
        i, t = np.isin(a, b), np.isin(b, a)
        return found[0][0][i], a[i], found[1][0][t], b[t]

    longest = min(len(item), len(text))
    while longest >= size and len(common(size)[0]):
        low, high = size, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        longest = low
        i_places, a, t_places, b = common(longest)
        i, t = equal_places(a, b)
        i, t = i_places[i], t_places[t]
        for at in np.lexsort((i, t - i)):
            one, other = slice(i[at], i[at] + longest), slice(t[at], t[at] + longest)
            if not covered[one].any() and not marked[other].any():
                covered[one] = marked[other] = True
    return int(covered.sum())


class Items:
    """Test items with an index of their seeds."""

    def __init__(self, ids: list[int], texts: list[str], size: int) -> None:
        self.words, self.bounds = word_hashes(pa.array(texts, pa.string()))
        seeds, whole = hash_windows(self.words, size), fits(self.bounds, size)
        at = np.flatnonzero(whole[:len(seeds)])
        order = np.argsort(seeds[at], kind="stable")
        self.at, self.seeds, self.ids, self.size = at[order], seeds[at[order]], ids, size

    def covered(self, texts: pa.Array, least: float) -> list[list[dict]]:
        """For each text the items covered at least so far."""
        hashes, bounds = word_hashes(texts)
        seeds, whole = hash_windows(hashes, self.size), fits(bounds, self.size)
        first, end = np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, "right")
        hit = np.flatnonzero((end > first) & whole[:len(seeds)])
        equal = end - first
        of_text = np.searchsorted(bounds, hit, "right") - 1
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for t in np.unique(of_text):
            places = hit[slice(*np.searchsorted(of_text, (t, t + 1)))]
            many = equal[places].sum() > HELD_PAIRS
            if many:  # each different seed once tells which items to look at
                places = places[np.unique(seeds[places], return_index=True)[1]]
            count = equal[places]
            place = np.repeat(places, count)
            seed = self.at[np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[places], count)]
            item = np.searchsorted(self.bounds, seed, "right") - 1
            order = np.argsort(item, kind="stable")
            place, seed, item = place[order], seed[order], item[order]
            for a, b in pairwise(np.flatnonzero(np.concatenate(([True], np.diff(item) != 0, [True])))):
                start, stop = self.bounds[item[a]:item[a] + 2]
                length = int(stop - start)
                if len(np.unique(seed[a:b])) + self.size - 1 < least * length / self.size:
                    continue  # so few seeds can't cover enough
                if many:
                    covered = tile_words(self.words[start:stop], hashes[bounds[t]:bounds[t + 1]], self.size)
                else:
                    covered = tile(seed[a:b] - start, place[a:b] - bounds[t], self.size, length, int(bounds[t + 1] - bounds[t]))
                if covered >= least * length:
                    found[t].append({"item_id": self.ids[item[a]], "coverage": covered / length})
        return found


def find_leaks(text: Column, items: DataFrame, id_column: str = "item_id", text_column: str = "text",
               coverage: float = MIN_COVERAGE, words: int = SEED_WORDS, item_bytes: int = ITEM_BYTES) -> Column:
    """Test items that each text covers to ``coverage`` or more, as an array of item and coverage.

    ``items`` go to all tasks in blocks of about ``item_bytes``.  The driver and each
    task hold the index of all of them, about ten times the size of their texts.  Null
    texts cover nothing, and items of fewer than ``words`` words are never found.
    """
    items = items.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / item_bytes))

    def leaks_in(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()  # about item_bytes
        index = Items([r["id"] for r in rows], [r["text"] for r in rows], words)

        @F.arrow_udf(LEAKS)
        def leaks(texts: pa.Array) -> pa.Array:
            return pa.array(index.covered(texts, coverage),
                            pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())])))

        return leaks(text)

    return F.concat(*map(leaks_in, range(blocks)))
