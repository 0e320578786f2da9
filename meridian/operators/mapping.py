"""Confirmed column mappings: validation, current config, coverage, feature records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.model import DOMAINS, ROLES

CONFIG = ["dataset_id", "config_version"]


def with_positions(entries: DataFrame) -> DataFrame:
    """0-based position of each entry within its (dataset, version) config, by mapping_id."""
    w = Window.partitionBy(*CONFIG).orderBy("mapping_id")
    return entries.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def mapping_validation(entries: DataFrame) -> DataFrame:
    """First problem of every invalid entry, checked in a fixed order."""
    df = with_positions(entries)
    pos = F.col("position").cast("string")
    code = (F.when(F.col("column_name").isNull(), "missing_column_name")
            .when(~F.coalesce(F.col("role").isin(ROLES), F.lit(False)), "invalid_role")
            .when((F.col("role") != "skip") & ~F.coalesce(F.col("domain").isin(DOMAINS), F.lit(False)),
                  "invalid_domain")
            .when((F.col("role") == "metric") & (F.col("metric_name").isNull() | (F.col("metric_name") == "")),
                  "missing_metric_name"))
    message = (F.when(code == "missing_column_name", F.concat(F.lit("entry "), pos, F.lit(": column_name is missing")))
               .when(code == "invalid_role", F.concat(F.lit("entry "), pos, F.lit(": role "),
                                                      F.coalesce("role", F.lit("")), F.lit(" is not metric, entity or skip")))
               .when(code == "invalid_domain", F.concat(F.lit("entry "), pos, F.lit(": domain "),
                                                        F.coalesce("domain", F.lit("")), F.lit(" is not a known domain")))
               .when(code == "missing_metric_name", F.concat(F.lit("entry "), pos, F.lit(": metric needs a metric_name"))))
    return (df.withColumn("code", code).where(F.col("code").isNotNull())
            .select("mapping_id", "dataset_id", "config_version", "position", "column_name", "code",
                    message.alias("message")))


def current_entries(entries: DataFrame) -> DataFrame:
    """Entries of each dataset's highest config version."""
    cur = entries.groupBy("dataset_id").agg(F.max("config_version").alias("config_version"))
    return entries.join(cur, CONFIG, "left_semi")


def current_mapping_config(entries: DataFrame) -> DataFrame:
    """Per dataset: current version, entry counts by role, validity and the next version."""
    bad = mapping_validation(entries).select("mapping_id").distinct()
    cur = current_entries(entries).join(bad.withColumn("_bad", F.lit(True)), "mapping_id", "left")
    return cur.groupBy("dataset_id").agg(
        F.max("config_version").alias("current_version"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("role") == "metric").alias("metrics"),
        F.count_if(F.col("role") == "entity").alias("entities"),
        F.count_if(F.col("role") == "skip").alias("skipped"),
        (F.count_if(F.coalesce("_bad", F.lit(False))) == 0).alias("valid"),
    ).withColumn("next_version", (F.col("current_version") + 1).cast("int"))


def coverage_domain(c: str = "domain") -> F.Column:
    d = F.lower(F.trim(c))
    return F.when(F.coalesce(d.isin(DOMAINS), F.lit(False)), d).otherwise(F.lit("unmapped"))


def domain_coverage(entries: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per (dataset, domain) of the current mapping: collected, skipped and total columns."""
    cur = current_entries(entries).withColumn("domain", coverage_domain())
    agg = cur.groupBy("dataset_id", "domain").agg(
        F.count_if(F.col("role") == "metric").alias("collected"),
        F.count_if(F.col("role") == "skip").alias("skipped"),
        F.count(F.lit(1)).alias("total"))
    return (agg.join(datasets.select("dataset_id", "business_name"), "dataset_id", "left")
            .select("dataset_id", "business_name", "domain", "collected", "skipped", "total"))


def dataset_listing(datasets: DataFrame, coverage: DataFrame) -> DataFrame:
    """All datasets newest upload first with collected and skipped column counts."""
    sums = coverage.groupBy("dataset_id").agg(F.sum("collected").alias("collected"),
                                              F.sum("skipped").alias("skipped"))
    w = Window.orderBy(F.col("uploaded_at").desc(), F.col("dataset_id").asc())
    return (datasets.join(sums, "dataset_id", "left")
            .select(F.row_number().over(w).alias("rank"), "dataset_id", "business_name", "industry",
                    "source_filename", "uploaded_at",
                    F.coalesce("collected", F.lit(0)).cast("long").alias("collected"),
                    F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped")))


def feature_records(entries: DataFrame, registry: DataFrame, status: str = "collected") -> DataFrame:
    """One record per (collected metric, registry feature of its domain), plus skipped columns.

    A collected metric is a current-mapping entry with role ``metric`` and a known
    domain; its metric name defaults to the column name.  Skipped columns get one
    record each under their domain, or ``unmapped``.
    """
    return entry_records(current_entries(entries), registry, status)


def entry_records(entries: DataFrame, registry: DataFrame, status: str = "collected", keys: tuple[str, ...] = ("dataset_id",)) -> DataFrame:
    """The records of :func:`feature_records` for the given entries, whatever their version."""
    cur = entries.where(F.col("column_name").isNotNull())
    metrics = (cur.where((F.col("role") == "metric") & F.col("domain").isin(DOMAINS))
               .select(*keys, "domain", "column_name",
                       F.coalesce(F.nullif(F.trim("metric_name"), F.lit("")), F.col("column_name")).alias("metric")))
    collected = metrics.join(F.broadcast(registry), "domain").select(
        *keys, "domain", F.concat_ws(".", "metric", "feature_name").alias("feature_name"),
        F.col("column_name").alias("source_column"), "aggregation", F.lit(status).alias("status"))
    skipped = cur.where(F.col("role") == "skip").select(
        *keys, coverage_domain().alias("domain"), F.col("column_name").alias("feature_name"),
        F.col("column_name").alias("source_column"), F.lit(None).cast("string").alias("aggregation"),
        F.lit("skipped").alias("status"))
    return collected.unionByName(skipped)


def unknown_domain_buckets(readings: DataFrame, entries: DataFrame) -> DataFrame:
    """Domain labels outside the eight known domains, by source, with row and dataset counts."""
    def labels(df: DataFrame, source: str) -> DataFrame:
        lab = F.lower(F.trim("domain"))
        return (df.select("dataset_id", lab.alias("label")).where(F.col("label").isNotNull() & ~F.col("label").isin(DOMAINS))
                .groupBy("label").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("dataset_id").alias("datasets"))
                .select(F.lit(source).alias("source"), "label", "rows", "datasets"))
    return labels(readings, "readings").unionByName(labels(entries, "mappings"))
