"""Tests of the forecasts and the isolation forest on daily series, one series at a time.

A series has one value a day, so it is small however many readings it stands
for; series are spread over all tasks and only counts and errors come back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions import spread_groups
from meridian.operators.analytics import METRIC_KEY
from meridian.operators.anomaly import forest_flags
from meridian.operators.series import HORIZON, Z95

WEIGHTS = np.linspace(0.02, 0.98, 25)
MEASURES = ["line_mae", "line_rmse", "line_coverage", "naive_mae", "smoothing_mae", "smoothing_rmse", "smoothing_coverage"]


def smoothing_states(values: np.ndarray, ends: list[int]) -> list[tuple[float, float, float]]:
    """Level, trend and error deviation of additive-trend smoothing fitted to the first ``end`` values, for each end.

    One pass serves all ends and a whole grid of weights.  Errors are linear in
    the start level and trend, so three coefficients follow each state, and the
    best start values come from summed products.  Taking a straight line off the
    values first changes no forecast and keeps the sums exact on straight series.
    """
    slope = (values[min(ends) - 1] - values[0]) / (min(ends) - 1)
    rest = values - values[0] - slope * np.arange(len(values))
    alpha, beta = (g.ravel() for g in np.meshgrid(WEIGHTS, WEIGHTS))
    level, trend = np.zeros((3, len(alpha))), np.zeros((3, len(alpha)))
    level[1], trend[2] = 1, 1
    products, sums, found = np.zeros((3, 3, len(alpha))), np.zeros((3, len(alpha))), {}
    for t in range(max(ends)):
        ahead = level + trend
        error = -ahead
        error[0] += rest[t]
        products, sums = products + error[:, None] * error, sums + error
        level, trend = ahead + alpha * error, trend + alpha * beta * error
        if t + 1 in ends:
            (p, q), (_, r), (u, v) = products[1, 1:], products[2, 1:], products[0, 1:]
            det = p * r - q * q
            safe = np.where(det > 1e-12 * p * r, det, np.inf)  # weights that leave the start values open start at 0
            start = np.stack([np.ones(len(alpha)), (q * v - r * u) / safe, (q * u - p * v) / safe])
            squares = np.einsum("ig,ijg,jg->g", start, products, start)
            k = int(np.argmin(squares))
            mean = (sums * start)[:, k].sum() / (t + 1)
            found[t + 1] = ((level * start)[:, k].sum() + values[0] + slope * t, (trend * start)[:, k].sum() + slope,
                            float(np.sqrt(max(squares[k] / (t + 1) - mean * mean, 0))))
    return [found[end] for end in ends]


def _errors(actual: np.ndarray, forecast: np.ndarray, deviation: float) -> tuple[float, float, float]:
    """Mean absolute error, root mean squared error, and the share of days within the band."""
    error = np.abs(actual - forecast)
    return error.mean(), np.sqrt((error ** 2).mean()), (error <= Z95 * deviation + 1e-9 * np.abs(actual)).mean()


def backtest_series(values: np.ndarray, folds: int, least: int) -> list[tuple[float, ...]]:
    """The MEASURES of each fold of one series; fold k holds out the last k horizons and looks at the first of them."""
    ends = [len(values) - HORIZON * k for k in range(1, folds + 1) if len(values) - HORIZON * k >= least]
    out = []
    for end, (level, trend, spread) in zip(ends, smoothing_states(values, ends) if ends else []):
        actual, days, ahead = values[end:end + HORIZON], np.arange(end), np.arange(1, HORIZON + 1)
        slope = np.polyfit(days - days.mean(), values[:end] - values[:end].mean(), 1)[0]
        line = values[:end].mean() + slope * (np.arange(end + HORIZON) - days.mean())
        smooth = _errors(actual, level + trend * ahead, spread)
        out.append((*_errors(actual, line[end:], (values[:end] - line[:end]).std()), np.abs(actual - values[end - 1]).mean(), *smooth))
    return out


def smoothing_backtest(series: DataFrame, folds: int = 3, least: int = 10) -> DataFrame:
    """Errors of straight line, last value and smoothing on held-out days, by domain and for all.

    ``series`` are gap-filled days.  Each fold trains on ``least`` days or more and
    forecasts the seven that follow; measures are means over folds.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        measured = pd.DataFrame(backtest_series(pdf.sort_values("position")["value"].to_numpy(float), folds, least), columns=MEASURES)
        measured.insert(0, "first", measured.index == 0)
        measured.insert(0, "domain", pdf["domain"].iloc[0])
        return measured

    schema = "domain string, first boolean, " + ", ".join(f"{m} double" for m in MEASURES)
    results = spread_groups(series.select(*METRIC_KEY, "position", "value"), METRIC_KEY).groupBy(*METRIC_KEY).applyInPandas(run, schema)
    results = results.withColumn("domain", F.explode(F.array("domain", F.lit("all"))))
    return results.groupBy("domain").agg(F.count_if("first").alias("series"), F.count("*").alias("folds"), *[F.avg(m).alias(m) for m in MEASURES]) \
        .withColumn("smoothing_skill", F.when(F.col("naive_mae") != 0, 1 - F.try_divide("smoothing_mae", "naive_mae")))


def shift_days(values: np.ndarray, magnitude: int, draw: np.random.Generator, edge: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The values with three days moved up, down and up by ``magnitude`` deviations, and those days."""
    days = np.sort(draw.choice(np.arange(edge, len(values) - edge), 3, replace=False))
    size = values.std()
    size = size if size >= 1e-9 else max(1.0, 0.1 * abs(values.mean()))
    shifted = values.copy()
    shifted[days] += np.array([1, -1, 1]) * magnitude * size
    return shifted, days


def forest_injection(points: DataFrame, magnitudes: tuple[int, ...] = (2, 3, 5), least: int = 15, seed: int = 0,
                     contamination: float = 0.1, n_trees: int = 100) -> DataFrame:
    """How many days shifted by 2, 3 and 5 deviations the isolation forest finds, over all daily series.

    Days that it flags in the unshifted series as well don't count as false.
    """
    counts = ["true_positives", "false_negatives", "false_positives_raw", "false_positives"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        values, key, out = pdf.sort_values("day")["value"].to_numpy(float), tuple(pdf[METRIC_KEY].iloc[0]), []
        if len(values) < least:
            return pd.DataFrame(columns=["magnitude", *counts])
        usual, _ = forest_flags(values, *key, contamination, n_trees)
        for magnitude in magnitudes:
            draw = np.random.default_rng([seed, magnitude, *"|".join(map(str, key)).encode()])
            shifted, days = shift_days(values, magnitude, draw)
            flags, _ = forest_flags(shifted, *key, contamination, n_trees)
            hit, flags[days] = int(flags[days].sum()), False
            out.append((magnitude, hit, len(days) - hit, int(flags.sum()), int((flags & ~usual).sum())))
        return pd.DataFrame(out, columns=["magnitude", *counts])

    schema = "magnitude int, " + ", ".join(f"{c} long" for c in counts)
    results = spread_groups(points.select(*METRIC_KEY, "day", "value"), METRIC_KEY).groupBy(*METRIC_KEY).applyInPandas(run, schema)
    sums = results.groupBy("magnitude").agg(F.count("*").alias("series"), (3 * F.count("*")).alias("injected"), *[F.sum(c).alias(c) for c in counts])
    hits, precision, recall = F.col("true_positives"), F.col("precision"), F.col("recall")
    return (sums.withColumn("precision", F.when(hits + F.col("false_positives") > 0, hits / (hits + F.col("false_positives"))))
            .withColumn("recall", hits / F.col("injected"))
            .withColumn("f1", F.when(hits == 0, 0.0).otherwise(2 * precision * recall / (precision + recall))))
