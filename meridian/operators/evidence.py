"""How well the domain dependency graph agrees with the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.analytics import METRIC_KEY

MAX_LAG = 7
MIN_DAYS = 20
ROUNDING = 1e-9


def daily_changes(daily: DataFrame) -> DataFrame:
    """Change of each series' average from one day to the next, with the series' largest average.

    Days without an average, or without one on the day before, have no change.
    """
    series = Window.partitionBy(*METRIC_KEY)
    before = series.orderBy("day")
    return (daily.where("avg_value is not null")
            .select(*METRIC_KEY, "day", (F.col("avg_value") - F.lag("avg_value").over(before)).alias("change"),
                    F.date_diff("day", F.lag("day").over(before)).alias("gap"),
                    F.max(F.abs("avg_value")).over(series).alias("size"))
            .where("gap = 1").drop("gap"))


def edge_evidence(daily: DataFrame, graph: DataFrame) -> DataFrame:
    """Per dataset and edge, how strongly and after how many days the target follows its source.

    ``daily`` holds daily points of all series and ``graph`` the edges.  Changes of
    a source series meet those of each target series 0 to ``MAX_LAG`` days later.  The
    join key holds the day, so that a dataset with many metrics or days is spread
    over tasks, and the correlations are summed up before they are shuffled.
    Edges between the same two domains share one calculation.
    """
    changes = daily_changes(daily)
    pairs = graph.select("source", "target").distinct()
    sources = (changes.join(pairs, changes["domain"] == pairs["source"])
               .select("dataset_id", "source", "target", F.col("metric_name").alias("source_metric"),
                       F.col("change").alias("x"), F.col("size").alias("x_size"), "day",
                       F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG))).alias("lag_days"))
               .withColumn("day", F.date_add("day", F.col("lag_days"))))
    targets = changes.select("dataset_id", F.col("domain").alias("target"), "day", F.col("metric_name").alias("target_metric"),
                             F.col("change").alias("y"), F.col("size").alias("y_size"))
    itself = (F.col("source") == F.col("target")) & F.col("source_metric").eqNullSafe(F.col("target_metric"))
    found = (sources.join(targets, ["dataset_id", "target", "day"]).where(~itself)
             .groupBy("dataset_id", "source", "target", "source_metric", "target_metric", "lag_days")
             .agg(F.count(F.lit(1)).alias("days"), F.covar_pop("x", "y").alias("both"),
                  F.stddev_pop("x").alias("x_spread"), F.max("x_size").alias("x_size"),
                  F.stddev_pop("y").alias("y_spread"), F.max("y_size").alias("y_size"))
             .where((F.col("days") >= MIN_DAYS) & (F.col("x_spread") > ROUNDING * F.col("x_size"))
                    & (F.col("y_spread") > ROUNDING * F.col("y_size")))
             .withColumn("correlation", F.try_divide("both", F.col("x_spread") * F.col("y_spread"))))
    best = F.struct(-F.abs(F.round("correlation", 9)), "lag_days", "source_metric", "target_metric")
    strongest = found.groupBy("dataset_id", "source", "target").agg(
        F.countDistinct(F.struct("source_metric", "target_metric")).alias("metric_pairs"),
        F.min_by(F.struct("source_metric", "target_metric", "lag_days", "correlation", "days"), best).alias("best"))
    present = daily.select("dataset_id", "domain").distinct()
    return (graph.select("edge_idx", "source", "target")
            .join(present.withColumnRenamed("domain", "source"), "source")
            .join(present.withColumnRenamed("domain", "target"), ["dataset_id", "target"])
            .join(strongest, ["dataset_id", "source", "target"], "left")
            .select("dataset_id", "edge_idx", "source", "target", F.coalesce("metric_pairs", F.lit(0)).cast("long").alias("metric_pairs"),
                    "best.source_metric", "best.target_metric", "best.lag_days", "best.correlation", "best.days"))
