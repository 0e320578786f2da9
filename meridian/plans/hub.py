"""Hub jobs: each function reads the stored tables under ``base`` and returns a DataFrame.

These are the entry points a scheduler calls: ``f(spark, base)`` where ``base`` is
the folder holding the hub's Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.model import registry_features_frame
from meridian.operators import analytics as A
from meridian.operators.redelivery import redelivered_readings
from meridian.session import materialize
from meridian.sources.store import replace_scope
from meridian.sources.tables import load_datasets, load_readings, read_table


def domain_metrics(spark: SparkSession, base: str, dataset_ids: list[int] | None = None) -> DataFrame:
    return A.domain_metrics(load_readings(spark, base, dataset_ids), load_datasets(spark, base))


def daily_trend(spark: SparkSession, base: str, dataset_ids: list[int] | None = None) -> DataFrame:
    return A.daily_trend(load_readings(spark, base, dataset_ids), load_datasets(spark, base))


def entity_features(spark: SparkSession, base: str, dataset_ids: list[int] | None = None) -> DataFrame:
    return A.entity_features(load_readings(spark, base, dataset_ids), load_datasets(spark, base))


def domain_metric_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.domain_metric_summary(load_readings(spark, base))


def entity_reading_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.entity_reading_summary(load_readings(spark, base))


def series_statistics(spark: SparkSession, base: str) -> DataFrame:
    return A.series_statistics(load_readings(spark, base))


def active_day_range(spark: SparkSession, base: str) -> DataFrame:
    return A.active_day_range(load_readings(spark, base), load_datasets(spark, base))


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    return A.dataset_overview(load_readings(spark, base), load_datasets(spark, base))


def registry_feature_values(spark: SparkSession, base: str) -> DataFrame:
    return A.registry_feature_values(load_readings(spark, base), registry_features_frame(spark))


def hub_load(spark: SparkSession, base: str) -> DataFrame:
    """Load report of every reading: loaded per (dataset, domain), rejected per dataset."""
    return A.hub_load_report(read_table(spark, base, "readings"))


def readings_page(spark: SparkSession, base: str, dataset_id: int | None = None,
                  domain: str | None = None, limit: int = 200) -> DataFrame:
    """Data-browser page; without parameters, the first dataset and its first domain."""
    readings = load_readings(spark, base)
    if dataset_id is None or domain is None:
        first = readings.agg(F.min(F.struct("dataset_id", "domain")).alias("k")).first()["k"]
        if first is None:
            return A.readings_page(readings, -1, "", limit)
        dataset_id, domain = first["dataset_id"], first["domain"]
    return A.readings_page(readings, dataset_id, domain, limit)


def run_analytics(spark: SparkSession, base: str, out_dir: str,
                  dataset_ids: list[int] | None = None) -> dict[str, str]:
    """Write domain metrics, daily trend and entity features, partitioned by dataset and domain.

    All stored rows of the datasets in scope are replaced, those of vanished domains too.
    """
    readings = load_readings(spark, base, dataset_ids)
    datasets = load_datasets(spark, base)
    outputs = {
        "domain_metrics": A.domain_metrics(readings, datasets),
        "daily_trend": A.daily_trend(readings, datasets),
        "entity_features": A.entity_features(readings, datasets),
    }
    paths = {}
    for name, df in outputs.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        replace_scope(df, path, dataset_ids)
        paths[name] = path
    return paths


def load_hub(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write known-domain readings to the hub store and unknown ones to quarantine.

    Reloaded datasets replace their earlier partitions.  Returns the load report.
    """
    raw = read_table(spark, base, "readings")
    loaded, rejected = A.hub_split(raw)
    scope = [r[0] for r in raw.select("dataset_id").distinct().collect()]
    replace_scope(loaded, f"{out_dir.rstrip('/')}/readings", scope)
    replace_scope(rejected, f"{out_dir.rstrip('/')}/readings_quarantine", scope, ("dataset_id",))
    return A.hub_load_report(raw)


def remove_redelivered_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings that count twice because they were delivered again, with the copy that stays."""
    return redelivered_readings(read_table(spark, base, "readings"))


def clean_hub(spark: SparkSession, out_dir: str) -> DataFrame:
    """Take redelivered readings out of a hub store that :func:`load_hub` wrote; returns those removed.

    Only partitions that hold a removed reading are written again.
    """
    path = f"{out_dir.rstrip('/')}/readings"
    stored = spark.read.parquet(path)
    removed = materialize(redelivered_readings(stored))
    touched = materialize(stored.join(removed, "reading_id", "left_semi").select("dataset_id", "domain").distinct())
    kept = stored.join(touched, ["dataset_id", "domain"], "left_semi").join(removed, "reading_id", "left_anti")
    replace_scope(kept, path, None, within=touched)
    return removed
