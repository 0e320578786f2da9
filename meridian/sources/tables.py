"""Readers for the hub's stored tables (Parquet, one folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import clean_domain, is_known_domain

READING_COLUMNS = ["reading_id", "dataset_id", "domain", "entity_ref", "metric_name",
                   "metric_value", "attributes", "recorded_at", "row_idx", "ingested_at"]


def table_path(base: str, name: str) -> str:
    """Location of a stored table under ``base`` (``name.parquet`` or a ``name`` folder)."""
    file_form = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(file_form):
        return file_form
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(base, name))


def clean_readings(readings: DataFrame, dataset_ids: list[int] | None = None) -> DataFrame:
    """Readings with the domain trimmed and lower-cased and unknown domains left out.

    ``dataset_ids`` narrows the scope; the filter sits on a plain column so it is
    pushed to the scan (and prunes partitions of a hub store partitioned by it).
    """
    df = readings
    if dataset_ids is not None:
        df = df.where(F.col("dataset_id").isin([int(i) for i in dataset_ids]))
    df = df.withColumn("domain", clean_domain("domain"))
    return df.where(is_known_domain("domain"))


def load_readings(spark: SparkSession, base: str, dataset_ids: list[int] | None = None) -> DataFrame:
    return clean_readings(read_table(spark, base, "readings"), dataset_ids)


def load_datasets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "datasets")


def business_labels(spark: SparkSession, base: str) -> DataFrame:
    """(dataset_id, business_name, industry): the small dataset dimension."""
    return load_datasets(spark, base).select("dataset_id", "business_name", "industry")


def table_exists(spark: SparkSession, base: str, name: str) -> bool:
    """Whether a stored table is present; a missing optional table contributes no rows."""
    path = table_path(base, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
