"""Toxicity of documents by a recurrent network, trained and run in numpy.

A word enters the network as what labelled texts say of the word and of its
character trigrams.  A gated recurrent unit reads each window of words forwards,
another one backwards, and attention pools their states into the window's
evidence.  Windows overlap by half and cover the whole text; the strongest
window and the sum over all windows give the text's score.

The model is fitted on at most ``LABELLED_ROWS`` labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import find_words, hash_words, mix, text_bytes

LABELLED_ROWS = 6_000
WINDOW, STRIDE = 32, 16
HIDDEN = 8
INPUTS = 4
WORD_SLOTS, GRAM_SLOTS = 1 << 20, 1 << 16
BATCH, STEPS, RATE = 256, 250, 0.01
PARTS = 3
PRIOR = 2.0
AT_ONCE = 2048
TEXTS_AT_ONCE = 512


def words_and_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words and of the trigram around each byte, starts and ends of words, first word of each text."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    starts, stops, bounds = find_words(data, offsets)
    padded = np.concatenate(([32], data, [32])).astype(np.uint32)
    grams = (padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA77) ^ padded[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return (hash_words(data, starts, stops) % np.uint64(WORD_SLOTS)).astype(np.int64), grams >> np.uint32(16), starts, stops, bounds


class Evidence:
    """For each slot, how many texts and how many toxic texts have it."""

    def __init__(self, size: int) -> None:
        self.has, self.bad = np.zeros(size), np.zeros(size)

    def add(self, slots: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> None:
        pairs = np.unique(texts.astype(np.int64) * len(self.has) + slots)
        text, slot = np.divmod(pairs, len(self.has))
        self.has += np.bincount(slot, minlength=len(self.has))
        self.bad += np.bincount(slot, toxic[text], len(self.has))

    def log_odds(self, toxic: np.ndarray) -> np.ndarray:
        """Log odds that a text with the slot is toxic, against all texts; 0 for an unknown slot."""
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        good = self.has - self.bad
        return (np.log(self.bad + PRIOR * share) - np.log(good + PRIOR * (1 - share)) - np.log(share / (1 - share))).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights of both recurrent units, the attention and the output, by name."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 0) -> Network:
        draw = np.random.default_rng(seed)
        shapes = {"attend": (2 * HIDDEN, HIDDEN), "query": (HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
        for way in ("forward", "back"):
            shapes |= {f"{way}_in": (INPUTS, 3 * HIDDEN), f"{way}_state": (HIDDEN, 3 * HIDDEN), f"{way}_bias": (3 * HIDDEN,)}
        return cls({k: (draw.normal(0, 0.3, s) * ("bias" not in k)).astype(np.float32) for k, s in shapes.items()})

    def read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each step of ``x`` (steps, windows, inputs), and what the gradient needs."""
        fed = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        state, states, steps = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1):
            past = state @ self.weights[f"{way}_state"]
            gates = sigmoid(fed[t, :, :2 * HIDDEN] + past[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(fed[t, :, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
            steps.append((t, state, update, reset, new, past[:, 2 * HIDDEN:]))
            state = state + update * (new - state)
            states[t] = state
        return states, steps

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log odds of each window."""
        (ahead, steps), (back, back_steps) = self.read(x, "forward"), self.read(x, "back")
        states = np.concatenate((ahead, back), 2)
        hidden = np.tanh(states @ self.weights["attend"])
        share = np.exp(hidden @ self.weights["query"])
        share /= share.sum(0)
        pooled = (share[:, :, None] * states).sum(0)
        return pooled @ self.weights["out"] + self.weights["out_bias"], (states, hidden, share, pooled, steps, back_steps)

    def gradient(self, x: np.ndarray, error: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Gradient of the loss for each weight; ``error`` is that of the log odds."""
        states, hidden, share, pooled, *steps = kept
        grad = {"out": error @ pooled, "out_bias": error.sum(keepdims=True)}
        of_pooled = error[:, None] * self.weights["out"]
        of_share = (states * of_pooled).sum(2)
        of_score = share * (of_share - (share * of_share).sum(0))
        of_hidden = of_score[:, :, None] * self.weights["query"] * (1 - hidden**2)
        grad["query"] = np.einsum("tn,tnh->h", of_score, hidden)
        grad["attend"] = np.einsum("tns,tnh->sh", states, of_hidden)
        of_states = share[:, :, None] * of_pooled + of_hidden @ self.weights["attend"].T
        for way, part, done in zip(("forward", "back"), (slice(0, HIDDEN), slice(HIDDEN, None)), steps):
            into, past = self.weights[f"{way}_in"], self.weights[f"{way}_state"]
            sums = [np.zeros_like(into), np.zeros_like(past), np.zeros(3 * HIDDEN, np.float32)]
            carry = np.zeros_like(of_states[0, :, part])
            for t, state, update, reset, new, past_new in reversed(done):
                carry = carry + of_states[t, :, part]
                of_new = carry * update * (1 - new**2)
                of_update = carry * (new - state) * update * (1 - update)
                of_reset = of_new * past_new * reset * (1 - reset)
                of_past = np.concatenate((of_update, of_reset, of_new * reset), 1)
                of_fed = np.concatenate((of_update, of_reset, of_new), 1)
                for total, part_sum in zip(sums, (x[t].T @ of_fed, state.T @ of_past, of_fed.sum(0))):
                    total += part_sum
                carry = carry * (1 - update) + of_past @ past.T
            grad |= dict(zip((f"{way}_in", f"{way}_state", f"{way}_bias"), sums))
        return grad

    def train(self, x: np.ndarray, toxic: np.ndarray, seed: int = 0) -> None:
        """Fit to windows (steps, windows, inputs) by Adam."""
        draw, moments = np.random.default_rng(seed), {k: (0.0, 0.0) for k in self.weights}
        for step in range(1, STEPS + 1):
            batch = draw.integers(0, len(toxic), BATCH)
            logits, kept = self.forward(x[:, batch])
            error = ((sigmoid(logits) - toxic[batch]) / BATCH).astype(np.float32)
            for k, g in self.gradient(x[:, batch], error, kept).items():
                first, second = moments[k] = 0.9 * moments[k][0] + 0.1 * g, 0.99 * moments[k][1] + 0.01 * g * g
                self.weights[k] -= (RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)).astype(np.float32)


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ w)
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


@dataclass
class Model:
    """Evidence of words and trigrams, the network, and the weights that join windows to a text's score."""

    words: np.ndarray
    grams: np.ndarray
    network: Network = field(default_factory=Network.fresh)
    joint: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def inputs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of each word, then a row of zeros, and the first word of each text."""
        words, grams, starts, stops, bounds = words_and_grams(texts)
        out = np.zeros((len(words) + 1, INPUTS), np.float32)
        if len(words):
            cuts = np.stack((starts, stops), 1).ravel()
            values = np.append(self.grams[grams], np.float32(0))
            out[:-1, 0] = self.words[words]
            out[:-1, 1] = np.add.reduceat(values, cuts)[::2] / (stops - starts)
            out[:-1, 2] = np.maximum.reduceat(values, cuts)[::2]
            out[:-1, 3] = 1
        return out, bounds

    def windows(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word of each window, the end of its text, and the text; a text without words has one empty window."""
        sizes = np.diff(bounds)
        counts = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
        text = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = bounds[text] + np.minimum(nth * STRIDE, np.maximum(sizes[text] - WINDOW, 0))
        return first, bounds[text + 1], text

    def read(self, inputs: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Inputs of windows as (steps, windows, inputs); steps beyond the text are zero."""
        at = first + np.arange(WINDOW)[:, None]
        return inputs[np.where(at < end, at, len(inputs) - 1)]

    def summary(self, texts: pa.Array) -> np.ndarray:
        """For each text: one, the strongest window, the sum of all windows' chances, and the number of windows."""
        return np.concatenate([np.zeros((0, 4)), *(self.summarise(texts.slice(i, TEXTS_AT_ONCE))
                                                   for i in range(0, len(texts), TEXTS_AT_ONCE))])

    def summarise(self, texts: pa.Array) -> np.ndarray:
        inputs, bounds = self.inputs(texts)
        first, end, text = self.windows(bounds)
        logits = np.concatenate([np.zeros(0, np.float32), *(
            self.network.forward(self.read(inputs, first[i:i + AT_ONCE], end[i:i + AT_ONCE]))[0]
            for i in range(0, len(first), AT_ONCE))])
        begin = np.searchsorted(text, np.arange(len(texts)))
        total = np.add.reduceat(sigmoid(logits.astype(float)), begin)
        return np.stack((np.ones(len(texts)), np.maximum.reduceat(logits, begin), np.log(total + 0.01),
                         np.log(np.diff(begin, append=len(text)))), 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.summary(texts) @ self.joint)


def learn_evidence(texts: pa.Array, toxic: np.ndarray) -> Model:
    """A model with the evidence of words and trigrams and an untrained network."""
    of_words, of_grams = Evidence(WORD_SLOTS), Evidence(GRAM_SLOTS)
    for low in range(0, len(texts), TEXTS_AT_ONCE):
        some, known = texts.slice(low, TEXTS_AT_ONCE), toxic[low:low + TEXTS_AT_ONCE]
        words, grams, starts, stops, bounds = words_and_grams(some)
        sizes, text = stops - starts, np.repeat(np.arange(len(some)), np.diff(bounds))
        places = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        of_words.add(words, text, known)
        of_grams.add(grams[places], np.repeat(text, sizes), known)
    return Model(of_words.log_odds(toxic), of_grams.log_odds(toxic))


def fit(texts: list[str | None], toxic: np.ndarray, windows: int | None = 3) -> Model:
    """Train a model on labelled texts; without any it gives every text one half.

    The network learns from windows whose evidence comes from other texts than
    their own, part by part.  Of each text it sees at most ``windows`` windows, the
    strongest and one of the rest, or all with None; scores always cover all windows.
    """
    column, toxic = pa.array(texts, pa.string()), np.asarray(toxic, float)
    model = learn_evidence(column, toxic)
    part = mix(np.arange(len(texts), dtype=np.uint64)) % np.uint64(PARTS)
    sides = [(learn_evidence(column.filter(pa.array(part != k)), toxic[part != k]), column.filter(pa.array(part == k)), toxic[part == k])
             for k in range(PARTS) if (part == k).any() and (part != k).any()]
    if not sides:
        return model
    shown, labels = [], []
    for side, rest, known in sides:
        for low in range(0, len(rest), TEXTS_AT_ONCE):
            inputs, bounds = side.inputs(rest.slice(low, TEXTS_AT_ONCE))
            first, end, text = side.windows(bounds)
            strong = np.concatenate(([0], np.cumsum(np.maximum(inputs[:, 0], 0))))
            strong = strong[np.minimum(first + WINDOW, end)] - strong[first]
            order = np.lexsort((-strong, text))
            nth = np.arange(len(text)) - np.searchsorted(text, text)
            chosen = order if windows is None else order[(nth < windows - 1) | (nth == 7)]
            shown.append(side.read(inputs, first[chosen], end[chosen]))
            labels.append(known[low + text[chosen]])
    model.network.train(np.concatenate(shown, 1), np.concatenate(labels))
    for side, _, _ in sides:
        side.network = model.network
    model.joint = logistic(np.concatenate([side.summary(rest) for side, rest, _ in sides]), np.concatenate([y for _, _, y in sides]))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str,
                    rows: int = LABELLED_ROWS) -> tuple[list, np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents, up to a third of them toxic."""
    labels = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label_column).alias("_toxic"))
    known = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(labels, "_id")
    found = []
    counts = dict(labels.groupBy("_toxic").count().collect())
    for label, most in ((1, rows // 3), (0, rows - rows // 3)):
        share = min(1.0, most / max(1, counts.get(label, 0)))
        chance = F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) / (1 << 20)
        found += known.where((F.col("_toxic") == label) & (chance < share)).limit(most).collect()
    found.sort(key=lambda r: (r["_id"] is None, r["_id"]))
    return [r["_text"] for r in found], np.array([r["_toxic"] for r in found], float)


def score_toxicity(text: Column, model: Model) -> Column:
    """Chance that each text is toxic; null and blank texts are scored as texts without words."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return scores(text)
