"""Daily series preparation and forecasting (straight line natively, smoothing in pandas)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions import spread_groups
from meridian.operators.analytics import METRIC_KEY, daily_points, label_with_business

HORIZON = 7
Z95 = 1.96

FORECAST_COLUMNS = ["dataset_id", "business_name", "industry", "domain", "metric_name",
                    "forecast_date", "forecast_value", "lower_bound", "upper_bound", "model_name"]


def gap_filled_series(readings: DataFrame, keys: list[str] | None = None, daily: DataFrame | None = None) -> DataFrame:
    """One value per calendar day between a series' first and last day.

    Missing days and days with a null average are filled by straight-line
    interpolation between the nearest valued days; leading or trailing gaps take
    the nearest valued day.  Windows run per series over at most one row per day.
    """
    keys = keys or METRIC_KEY
    extra = [k for k in keys if k not in ("dataset_id", "domain", "metric_name")]
    source = daily if daily is not None and not extra else daily_points(readings, extra)
    pts = source.select(*keys, "day", "avg_value")
    span = (pts.groupBy(*keys)
            .agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"),
                 F.count("avg_value").alias("_valued"))
            .where(F.col("_valued") > 0))
    cal = span.select(*keys, "_d0", F.explode(F.sequence("_d0", "_d1")).alias("day"))
    valued = pts.where(F.col("avg_value").isNotNull())
    df = cal.join(valued, keys + ["day"], "left")
    df = df.withColumn("_vday", F.when(F.col("avg_value").isNotNull(), F.col("day")))
    w = Window.partitionBy(*keys).orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    df = (df.withColumn("_pv", F.last("avg_value", ignorenulls=True).over(before))
            .withColumn("_pd", F.last("_vday", ignorenulls=True).over(before))
            .withColumn("_nv", F.first("avg_value", ignorenulls=True).over(after))
            .withColumn("_nd", F.first("_vday", ignorenulls=True).over(after)))
    gap = F.datediff("_nd", "_pd").cast("double")
    interp = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * F.datediff("day", "_pd").cast("double") / gap
    value = (F.when(F.col("avg_value").isNotNull(), F.col("avg_value"))
             .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), interp)
             .otherwise(F.coalesce("_pv", "_nv")))
    return df.select(*keys, "day", F.datediff("day", "_d0").alias("position"),
                     value.alias("value"), F.col("avg_value").isNull().alias("filled"))


def linear_fit(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Least-squares line over positions 0..n-1 and the population deviation of residuals."""
    keys = keys or METRIC_KEY
    coef = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max("day").alias("last_day"),
        F.regr_slope("value", "position").alias("b"), F.regr_intercept("value", "position").alias("a"))
    resid = (series.join(coef, keys)
             .withColumn("_r", F.col("value") - (F.col("a") + F.col("b") * F.col("position")))
             .groupBy(*keys).agg(F.stddev_pop("_r").alias("s")))
    return coef.join(resid, keys)


def forecast_linear(readings: DataFrame, datasets: DataFrame, min_days: int = 3,
                    max_days: int | None = None, horizon: int = HORIZON, daily: DataFrame | None = None) -> DataFrame:
    """Seven-day straight-line forecast with a 95 % band for series of ``min_days`` or more."""
    fit = linear_fit(gap_filled_series(readings, daily=daily))
    fit = fit.where(F.col("n") >= min_days)
    if max_days is not None:
        fit = fit.where(F.col("n") <= max_days)
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    out = fit.select(*METRIC_KEY, "n", "last_day", "a", "b", "s", h)
    value = F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("h"))
    out = out.select(*METRIC_KEY, F.date_add("last_day", F.col("h")).alias("forecast_date"),
                     value.alias("forecast_value"),
                     (value - Z95 * F.col("s")).alias("lower_bound"),
                     (value + Z95 * F.col("s")).alias("upper_bound"),
                     F.lit("linear_trend").alias("model_name"))
    return label_with_business(out, datasets).select(*FORECAST_COLUMNS)


def _holt_sse(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray):
    """One-step errors of additive-trend smoothing for many (alpha, beta) pairs at once."""
    level = np.full(alpha.shape, y[0])
    trend = np.full(alpha.shape, y[1] - y[0])
    sse = np.zeros(alpha.shape)
    for t in range(1, len(y)):
        err = y[t] - (level + trend)
        sse += err * err
        new_level = alpha * y[t] + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return sse, level, trend


def holt_fit(y: np.ndarray) -> tuple[float, float, float, float, np.ndarray]:
    """Additive-trend exponential smoothing fitted by least squares of one-step errors.

    Returns (alpha, beta, final level, final trend, one-step residuals).  A coarse
    grid over (alpha, beta) is refined once around the best point, every grid
    evaluated as one vector pass over the series; the start level and trend are
    the first value and the first difference.
    """
    y = np.asarray(y, dtype=float)
    grid = np.linspace(0.05, 0.95, 10)
    a, b = (g.ravel() for g in np.meshgrid(grid, grid))
    sse, _, _ = _holt_sse(y, a, b)
    best = int(np.argmin(sse))
    step = grid[1] - grid[0]
    fa = np.clip(np.linspace(a[best] - step, a[best] + step, 7), 0.01, 0.99)
    fb = np.clip(np.linspace(b[best] - step, b[best] + step, 7), 0.01, 0.99)
    a2, b2 = (g.ravel() for g in np.meshgrid(fa, fb))
    a2, b2 = np.r_[a[best], a2], np.r_[b[best], b2]
    sse2, _, _ = _holt_sse(y, a2, b2)
    k = int(np.argmin(sse2))
    alpha, beta = float(a2[k]), float(b2[k])
    level, trend = y[0], y[1] - y[0]
    resid = np.empty(len(y) - 1)
    for t in range(1, len(y)):
        resid[t - 1] = y[t] - (level + trend)
        new_level = alpha * y[t] + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return alpha, beta, level, trend, resid


SMOOTHING_SCHEMA = ("dataset_id long, domain string, metric_name string, forecast_date date, "
                    "forecast_value double, lower_bound double, upper_bound double, model_name string")


def _smooth_group(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    y = pdf["value"].to_numpy(dtype=float)
    if len(y) < 2:
        return pd.DataFrame(columns=SMOOTHING_SCHEMA_COLS)
    _, _, level, trend, resid = holt_fit(y)
    s = float(np.std(resid)) if len(resid) else 0.0
    last = pd.Timestamp(pdf["day"].iloc[-1])
    hs = np.arange(1, horizon + 1)
    values = level + hs * trend
    return pd.DataFrame({
        "dataset_id": pdf["dataset_id"].iloc[0], "domain": pdf["domain"].iloc[0],
        "metric_name": pdf["metric_name"].iloc[0],
        "forecast_date": [(last + pd.Timedelta(days=int(h))).date() for h in hs],
        "forecast_value": values, "lower_bound": values - Z95 * s, "upper_bound": values + Z95 * s,
        "model_name": "holt_winters"})


SMOOTHING_SCHEMA_COLS = [c.split()[0] for c in SMOOTHING_SCHEMA.split(", ")]


def forecast_smoothing(readings: DataFrame, datasets: DataFrame, min_days: int = 6,
                       horizon: int = HORIZON, daily: DataFrame | None = None) -> DataFrame:
    """Seven-day additive-trend smoothing forecast for gap-filled series of ``min_days`` or more.

    Each series (at most one row per day) is one pandas group; series are spread
    over tasks by the group-by shuffle.
    """
    series = gap_filled_series(readings, daily=daily)
    lengths = series.groupBy(*METRIC_KEY).agg(F.count(F.lit(1)).alias("n"))
    eligible = series.join(lengths.where(F.col("n") >= min_days), METRIC_KEY, "left_semi")
    out = (spread_groups(eligible.select(*METRIC_KEY, "day", "value"), METRIC_KEY)
           .groupBy(*METRIC_KEY)
           .applyInPandas(lambda pdf: _smooth_group(pdf, horizon), SMOOTHING_SCHEMA))
    return label_with_business(out, datasets).select(*FORECAST_COLUMNS)


def forecast_job(readings: DataFrame, datasets: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Smoothing for series of six or more days, straight line for three to five."""
    smooth = forecast_smoothing(readings, datasets, min_days=6, daily=daily)
    line = forecast_linear(readings, datasets, min_days=3, max_days=5, daily=daily)
    return smooth.unionByName(line)
