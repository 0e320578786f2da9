"""Structured Streaming jobs: incremental file-drop ingestion and the live daily trend."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import utc_day
from meridian.session import materialize, scratch_dir
from meridian.sources.store import path_exists, replace_partitions, replace_scope, stored_table
from meridian.sources.tables import clean_readings, table_path


def stream_reader(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a Parquet table folder (or of one Parquet file inside a folder)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)


IDS_SCHEMA = "file_name string, dataset_id long"
LEDGER_SCHEMA = ("file_name string, received_at timestamp, business_name string, status string, error string, "
                 "data_lines long, readings_written long, dataset_id long, archived_lines long")


def _ledger(spark: SparkSession, out: str) -> DataFrame:
    """The newest ledger row of each file: the one that counts the most lines."""
    rows = stored_table(spark, f"{out}/ledger", LEDGER_SCHEMA)
    return rows.groupBy("file_name").agg(F.max_by(F.struct(*rows.columns), "archived_lines").alias("r")).select("r.*")


def ingestion_run_summary(ledger: DataFrame) -> DataFrame:
    """Run summary over a ledger: files, accepted files, rows and distinct businesses."""
    return ledger.agg(F.count(F.lit(1)).alias("files"),
                      F.count_if(F.col("status") == "ok").alias("accepted"),
                      F.sum("readings_written").alias("rows"),
                      F.countDistinct("business_name").alias("businesses"))


TREND_COLUMNS = ["dataset_id", "domain", "metric_name", "day", "row_count", "sum_value", "avg_value"]


def streaming_daily_trend(spark: SparkSession, readings_path: str, out_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily trend up to date from readings arriving as a stream.

    Counts and sums are kept in streaming state per (dataset, domain, metric, day);
    the average is the sum over the number of non-null values, so the state merges
    exactly whatever the arrival order, and late readings (weeks after their day)
    simply update their day's group.  Each micro-batch emits only the groups it
    changed (update mode) and rewrites just the (dataset, month) partitions that
    hold them: unchanged rows of those partitions are kept, changed rows replace
    their old values.  Readings arrive at most weeks late, so a batch touches one
    or two months per dataset.  The checkpoint makes a restart resume without counting any
    reading twice.
    """
    rows = clean_readings(stream_reader(spark, readings_path, max_files_per_trigger)).where(F.col("recorded_at").isNotNull())
    agg = (rows.withColumn("day", utc_day("recorded_at"))
           .groupBy("dataset_id", "domain", "metric_name", "day")
           .agg(F.count(F.lit(1)).alias("row_count"), F.sum("metric_value").alias("sum_value"),
                F.count("metric_value").alias("_valued")))
    key = ["dataset_id", "domain", "metric_name", "day"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read three times below; computed once
        changed = (batch.select(*TREND_COLUMNS[:-1], F.when(F.col("_valued") > 0, F.col("sum_value") / F.col("_valued"))
                                .alias("avg_value"))
                   .withColumn("month", F.trunc("day", "month")))
        stored = stored_table(spark, out_path, ", ".join(
            ["dataset_id long", "domain string", "metric_name string", "day date", "row_count long",
             "sum_value double", "avg_value double", "month date"]))
        stored = (stored.withColumn("dataset_id", F.col("dataset_id").cast("long"))
                  .withColumn("day", F.col("day").cast("date")).withColumn("month", F.col("month").cast("date")))
        touched = changed.select("dataset_id", "month").distinct()
        kept = (stored.select(*TREND_COLUMNS, "month").join(touched, ["dataset_id", "month"], "left_semi")
                .join(changed.select(*key), key, "left_anti"))
        merged = materialize(kept.unionByName(changed.select(*TREND_COLUMNS, "month")))
        batch.unpersist()
        replace_partitions(merged, out_path, ("dataset_id", "month"))

    query = (agg.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_path).select(
        F.col("dataset_id").cast("long"), "domain", "metric_name", F.col("day").cast("date"),
        F.col("row_count").cast("long"), "sum_value", "avg_value")


def streaming_daily_trend_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the streaming daily trend over the stored readings into a fresh folder."""
    out = scratch_dir(spark, "stream-trend")
    return streaming_daily_trend(spark, table_path(base, "readings"), f"{out}/daily_trend", f"{out}/_checkpoint")
