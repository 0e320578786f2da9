"""Anomaly detectors: z-score per daily series, feature-level, per entity, isolation forest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions import spread_groups, z_severity
from meridian.operators.analytics import METRIC_KEY, daily_points, label_with_business

Z_CUT = 2.5
MIN_POINTS_Z = 4
MIN_POINTS_FOREST = 8
ROUNDING = 1e-9

ALERT_COLUMNS = ["dataset_id", "domain", "entity_id", "metric_name", "anomaly_date",
                 "observed_value", "expected_value", "deviation", "severity", "method"]


def _zscore_flags(points: DataFrame, keys: list[str]) -> DataFrame:
    """Points (keys, day, value) flagged at |z| >= 2.5 against their own series.

    Series statistics come from a grouped aggregate joined back on the series key;
    a series holds at most one point per day.  A deviation within rounding of
    the averages counts as none, so a constant series has no alerts.
    """
    stats = (points.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mean"),
                  F.stddev_pop("value").alias("_sd"), F.max(F.abs("value")).alias("_size"))
             .where((F.col("_n") >= MIN_POINTS_Z) & (F.col("_sd") > ROUNDING * F.col("_size"))).drop("_size"))
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return (points.join(stats, keys)
            .withColumn("_z", z)
            .where(F.abs("_z") >= Z_CUT)
            .select(*keys, F.col("day").alias("anomaly_date"), F.col("value").alias("observed_value"),
                    F.col("_mean").alias("expected_value"), F.col("_z").alias("deviation"),
                    z_severity("_z").alias("severity")))


def series_entity(readings: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Smallest entity_ref per (dataset, domain, metric): the entity a metric series is filed under."""
    if rollup is not None:
        return rollup.select(*METRIC_KEY, F.col("first_entity").alias("entity_id"))
    return readings.groupBy(*METRIC_KEY).agg(F.min("entity_ref").alias("entity_id"))


def metric_points(readings: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Daily series points (keys, day, value) with days of null average left out."""
    source = daily if daily is not None else daily_points(readings)
    return (source.where(F.col("avg_value").isNotNull())
            .select(*METRIC_KEY, "day", F.col("avg_value").alias("value")))


def anomaly_zscore(readings: DataFrame, datasets: DataFrame, daily: DataFrame | None = None,
                   rollup: DataFrame | None = None) -> DataFrame:
    """Days of each daily metric series 2.5 or more population deviations from its mean."""
    flags = _zscore_flags(metric_points(readings, daily), METRIC_KEY)
    out = flags.join(series_entity(readings, rollup), METRIC_KEY, "left").withColumn("method", F.lit("zscore"))
    return label_with_business(out, datasets).select(
        "dataset_id", "business_name", "industry", "domain", "entity_id", "metric_name",
        "anomaly_date", "observed_value", "expected_value", "deviation", "severity", "method")


def feature_level_anomalies(features: DataFrame, series_alerts: DataFrame) -> DataFrame:
    """Entities whose last value lies 2.5 or more deviations from the metric's entity mean.

    Keys already flagged by the series detector (dataset, domain, entity, metric)
    are left out with a null-safe anti-join.
    """
    stats = (features.groupBy(*METRIC_KEY)
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("last_value").alias("_mean"),
                  F.stddev_pop("last_value").alias("_sd"))
             .where((F.col("_n") >= MIN_POINTS_Z) & (F.col("_sd") > 0)))
    z = (F.col("last_value") - F.col("_mean")) / F.col("_sd")
    cand = (features.join(stats, METRIC_KEY).withColumn("_z", z).where(F.abs("_z") >= Z_CUT)
            .select("dataset_id", "domain", F.col("entity_ref").alias("entity_id"), "metric_name",
                    F.lit(None).cast("date").alias("anomaly_date"),
                    F.col("last_value").alias("observed_value"), F.col("_mean").alias("expected_value"),
                    F.col("_z").alias("deviation"), z_severity("_z").alias("severity"),
                    F.lit("zscore").alias("method")))
    seen = series_alerts.select("dataset_id", "domain", "entity_id", "metric_name").distinct()
    cond = [cand[c].eqNullSafe(seen[c]) for c in ("dataset_id", "domain", "entity_id", "metric_name")]
    return cand.join(seen, cond, "left_anti")


def entity_anomaly_zscore(readings: DataFrame) -> DataFrame:
    """Days of each entity's own daily series 2.5 or more deviations from that series' mean.

    Daily averages are aggregated first (partial aggregation absorbs a hot entity);
    each series then holds at most one point per day.
    """
    keys = ["dataset_id", "domain", "entity_ref", "metric_name"]
    pts = (daily_points(readings, ["entity_ref"]).where(F.col("avg_value").isNotNull())
           .select(*keys, "day", F.col("avg_value").alias("value")))
    return _zscore_flags(pts, keys)


# ---------------------------------------------------------------- isolation forest

def _c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (np.log(n - 1.0) + np.euler_gamma) - 2.0 * (n - 1.0) / n


def isolation_scores(x: np.ndarray, n_trees: int = 100, seed: int = 42) -> np.ndarray:
    """Isolation-forest anomaly scores of 1-D values (higher = more isolated, 0..1).

    Each tree isolates all values by random split points between the node's
    minimum and maximum; a point's score is ``2 ** (-E[h] / c(n))``.  In one
    dimension every node holds a contiguous range of the sorted values, so a node
    is two indexes and a split is one binary search.
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    order = np.argsort(x, kind="stable")
    xs = x[order]
    rng = np.random.default_rng(seed)
    limit = int(np.ceil(np.log2(max(n, 2))))
    depth = np.zeros(n)
    for _ in range(n_trees):
        stack = [(0, n, 0)]
        while stack:
            a, b, dep = stack.pop()
            if dep >= limit or b - a <= 1 or xs[a] == xs[b - 1]:
                depth[a:b] += dep + _c_factor(b - a)
                continue
            m = a + int(np.searchsorted(xs[a:b], rng.uniform(xs[a], xs[b - 1]), side="left"))
            stack.append((a, m, dep + 1))
            stack.append((m, b, dep + 1))
    scores = np.empty(n)
    scores[order] = np.power(2.0, -(depth / n_trees) / _c_factor(n))
    return scores


FOREST_SCHEMA = ("dataset_id long, domain string, metric_name string, anomaly_date date, "
                 "observed_value double, expected_value double, deviation double, severity string, method string")


def forest_flags(values: np.ndarray, dataset_id: int, domain: str, metric: str, contamination: float, n_trees: int) -> tuple[np.ndarray, np.ndarray]:
    """Which values of a series the forest flags, and their scores; the series' name seeds it."""
    key = f"{dataset_id}|{domain}|{metric}"
    seed = int(np.frombuffer(key.encode("utf-8"), dtype=np.uint8).astype(np.int64).sum() * 2654435761 % (2**32))
    scores = isolation_scores(values, n_trees=n_trees, seed=seed)
    cut = np.quantile(scores, 1.0 - contamination)
    return (scores > cut if np.any(scores > cut) else scores >= cut), scores


def _forest_group(pdf: pd.DataFrame, contamination: float, n_trees: int) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    values = pdf["value"].to_numpy(dtype=float)
    flagged, scores = forest_flags(values, *pdf[METRIC_KEY].iloc[0], contamination, n_trees)
    expected = float(np.median(values))
    sub = pdf.loc[flagged]
    sc = scores[flagged]
    sev = np.where(sc * 100 >= 70, "high", np.where(sc * 100 >= 40, "medium", "low"))
    return pd.DataFrame({
        "dataset_id": sub["dataset_id"].to_numpy(), "domain": sub["domain"].to_numpy(),
        "metric_name": sub["metric_name"].to_numpy(), "anomaly_date": sub["day"].to_numpy(),
        "observed_value": sub["value"].to_numpy(dtype=float), "expected_value": expected,
        "deviation": -sc, "severity": sev, "method": "isolation_forest"})


def anomaly_isolation_forest(readings: DataFrame, contamination: float = 0.1, n_trees: int = 100) -> DataFrame:
    """Per daily series of eight or more days, the most isolated tenth of days.

    Each series (one row per day) is one pandas group; the forest is seeded from
    the series key so reruns give the same flags.  Expected value is the median.
    """
    pts = metric_points(readings)
    lengths = pts.groupBy(*METRIC_KEY).agg(F.count(F.lit(1)).alias("_n"))
    eligible = pts.join(lengths.where(F.col("_n") >= MIN_POINTS_FOREST), METRIC_KEY, "left_semi")
    flags = spread_groups(eligible, METRIC_KEY).groupBy(*METRIC_KEY).applyInPandas(
        lambda pdf: _forest_group(pdf, contamination, n_trees), FOREST_SCHEMA)
    return flags.join(series_entity(readings), METRIC_KEY, "left").select(*ALERT_COLUMNS)


def anomaly_job(readings: DataFrame, features: DataFrame) -> DataFrame:
    """Forest for series of eight or more days, z-score for shorter ones, then feature-level flags."""
    pts = metric_points(readings)
    lengths = pts.groupBy(*METRIC_KEY).agg(F.count(F.lit(1)).alias("_n"))
    short = pts.join(lengths.where(F.col("_n") < MIN_POINTS_FOREST), METRIC_KEY, "left_semi")
    z = (_zscore_flags(short, METRIC_KEY).join(series_entity(readings), METRIC_KEY, "left")
         .withColumn("method", F.lit("zscore")).select(*ALERT_COLUMNS))
    series_alerts = anomaly_isolation_forest(readings).unionByName(z)
    return series_alerts.unionByName(feature_level_anomalies(features, series_alerts))


def alerts(zscore_rows: DataFrame, feature_rows: DataFrame) -> DataFrame:
    """All alerts: series z-score rows plus feature-level rows, in the alert columns."""
    return zscore_rows.select(*ALERT_COLUMNS).unionByName(feature_rows.select(*ALERT_COLUMNS))


def window_rank(df: DataFrame, part: list[str], order: list) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
