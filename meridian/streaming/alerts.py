"""Alerts on readings as they arrive, each judged by what its own series has shown before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions import z_severity
from meridian.operators.analytics import ENTITY_KEY
from meridian.session import materialize, scratch_dir
from meridian.sources.store import stored_table
from meridian.sources.tables import clean_readings, table_path
from meridian.streaming import stream_reader

MIN_EARLIER = 15
CUT = 2.5
ROUNDING = 1e-9
#: Every so many batches the totals of all series are written, else only those that changed.
FULL_TOTALS = 50

ALERTS = ("reading_id long, dataset_id long, domain string, entity_ref string, metric_name string, recorded_at timestamp, "
          "metric_value double, expected_value double, deviation double, severity string")
TOTALS = ("series struct<dataset_id:long,domain:string,entity_ref:string,metric_name:string>, "
          "base double, n long, total double, squares double")


def judge_arrivals(readings: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts among newly arrived readings, and the new totals of their series.

    ``totals`` holds what each series has shown so far: its first value (``base``),
    and count, sum and sum of squares of all values' distances from it.  As the
    first value is one of the values, these sums keep their precision.

    Readings are ordered by series and arrival and cut into ranges, so a series with
    a large share of all readings is spread over tasks.  Each range starts from
    the totals of the ranges before it.  Values that aren't finite are left out.
    """
    order = ["ingested_at", "reading_id"]
    rows = materialize(
        readings.where(F.abs("metric_value") < float("inf"))
        .select(F.struct(F.col("dataset_id").cast("long").alias("dataset_id"), *ENTITY_KEY[1:]).alias("series"), *order,
                "recorded_at", F.col("metric_value").cast("double").alias("metric_value"))
        .repartitionByRange("series", *order).withColumn("part", F.spark_partition_id()))
    parts = rows.groupBy("series", "part").agg(
        F.count(F.lit(1)).alias("n"), F.avg("metric_value").alias("mean"), F.var_pop("metric_value").alias("spread"),
        F.min_by("metric_value", F.struct(*order)).alias("first"))
    old = totals.select("series", *[F.col(c).alias(f"old_{c}") for c in ("base", "n", "total", "squares")])
    earlier = Window.partitionBy("series").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    away = F.col("mean") - F.col("base")
    parts = materialize(
        parts.join(old, "series", "left")
        .withColumn("base", F.coalesce("old_base", F.first("first").over(Window.partitionBy("series").orderBy("part"))))
        .withColumn("total", F.col("n") * away).withColumn("squares", F.col("n") * (F.col("spread") + away * away))
        .select("series", "part", "base", "n", "total", "squares",
                *[(F.coalesce(f"old_{c}", F.lit(0)) + F.coalesce(F.sum(c).over(earlier), F.lit(0))).alias(f"{c}_before")
                  for c in ("n", "total", "squares")]))
    within = Window.partitionBy("series", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    step = F.col("metric_value") - F.col("base")
    n, total, squares = (F.col(f"{c}_before") + F.coalesce(F.sum(value).over(within), F.lit(0))
                         for c, value in (("n", F.lit(1)), ("total", step), ("squares", step * step)))
    judged = (rows.join(parts.drop("n", "total", "squares"), ["series", "part"])
              .select("series", *order, "recorded_at", "metric_value", "base", n.alias("n"), total.alias("total"), squares.alias("squares"))
              .where(F.col("n") >= MIN_EARLIER)
              .withColumn("mean", F.col("total") / F.col("n"))
              .withColumn("expected_value", F.col("base") + F.col("mean"))
              .withColumn("usual", F.sqrt(F.greatest(F.col("squares") / F.col("n") - F.col("mean") * F.col("mean"), F.lit(0.0))))
              .where(F.col("usual") > ROUNDING * F.abs("expected_value"))
              .withColumn("deviation", (F.col("metric_value") - F.col("expected_value")) / F.col("usual"))
              .where(F.abs("deviation") >= CUT))
    alerts = judged.select("reading_id", "series.*", "recorded_at", "metric_value", "expected_value", "deviation",
                           z_severity("deviation").alias("severity"))
    last = F.struct(*[(F.col(f"{c}_before") + F.col(c)).alias(c) for c in ("n", "total", "squares")])
    new = parts.groupBy("series").agg(F.first("base").alias("base"), F.max_by(last, "part").alias("last")).select("series", "base", "last.*")
    return alerts, new


def live_reading_alerts(spark: SparkSession, readings_path: str, out_dir: str) -> DataFrame:
    """Take in the readings that arrived since the last call and return all alerts raised so far.

    Files must arrive in the order of ``ingested_at``; those that wait together
    are one batch, whatever their order.  Each batch writes its alerts and totals
    into folders of its own under ``out_dir``.  A batch that was stopped and runs again
    starts from the totals of the batches before it and writes the same folders,
    so no alert is lost or repeated.  Later readings never change an earlier alert.
    """
    alerts_path, totals_path = f"{out_dir}/alerts", f"{out_dir}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        since = max(0, (batch_id - 1) // FULL_TOTALS * FULL_TOTALS)
        known = stored_table(spark, totals_path, f"{TOTALS}, batch long").where(F.col("batch").between(since, batch_id - 1))
        known = (known.groupBy("series").agg(F.max_by(F.struct("base", "n", "total", "squares"), "batch").alias("last"))
                 .select("series", "last.*"))
        alerts, new = judge_arrivals(batch, known)
        if batch_id % FULL_TOTALS == 0:
            new = new.unionByName(known.join(new.select("series"), "series", "left_anti"))
        alerts.write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")
        new.write.mode("overwrite").parquet(f"{totals_path}/batch={batch_id}")

    arrivals = clean_readings(stream_reader(spark, readings_path))
    (arrivals.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/_progress")
     .trigger(availableNow=True).start().awaitTermination())
    return stored_table(spark, alerts_path, f"{ALERTS}, batch long").drop("batch")


def live_reading_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """Raise alerts over all stored readings, into a fresh folder."""
    return live_reading_alerts(spark, table_path(base, "readings"), scratch_dir(spark, "live-alerts"))
