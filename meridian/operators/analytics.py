"""Numeric core over clean readings: metrics, daily trend, entity features, summaries.

All operators take readings already passed through
:func:`meridian.sources.tables.clean_readings` (known, clean domains) and run as one
grouped pass over every dataset and domain at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions import utc_day
from meridian.model import DOMAINS

METRIC_KEY = ["dataset_id", "domain", "metric_name"]
ENTITY_KEY = ["dataset_id", "domain", "entity_ref", "metric_name"]


def label_with_business(df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Left-join business name and industry by dataset_id (null when absent).

    No broadcast hint: the dataset dimension is usually tiny and the planner
    (and adaptive execution, on the measured size) broadcasts it; should it ever
    grow past the threshold the join falls back to a shuffle join by itself.
    """
    labels = datasets.select("dataset_id", "business_name", "industry")
    return df.join(labels, "dataset_id", "left")


def metric_rollup(readings: DataFrame) -> DataFrame:
    """Per (dataset, domain, metric): counts, value statistics, first entity.

    Readings are summed up per entity first.  The smallest name is then sought
    among entities only: Spark has to sort all rows in which it looks for one.
    """
    entities = readings.groupBy(*ENTITY_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("metric_value").alias("value_count"),
        F.sum("metric_value").alias("sum_value"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"))
    return entities.groupBy(*METRIC_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.count("entity_ref").alias("distinct_entities"),
        F.sum(F.col("row_count") - F.col("value_count")).alias("null_value_count"),
        F.sum("sum_value").alias("sum_value"),
        (F.sum("sum_value") / F.nullif(F.sum("value_count"), F.lit(0))).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.min("entity_ref").alias("first_entity"),
    )


def domain_metrics(readings: DataFrame, datasets: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Per (dataset, domain, metric): counts with nulls included, stats over values."""
    agg = rollup if rollup is not None else metric_rollup(readings)
    return label_with_business(agg, datasets).select(
        "dataset_id", "business_name", "industry", "domain", "metric_name", "row_count",
        "distinct_entities", "null_value_count", "sum_value", "avg_value", "min_value", "max_value")


def daily_points(readings: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Dated readings grouped by UTC day: row_count (nulls included), sum and avg of values."""
    keys = ["dataset_id", "domain"] + (extra_keys or []) + ["metric_name"]
    return (readings.where(F.col("recorded_at").isNotNull())
            .withColumn("day", utc_day("recorded_at"))
            .groupBy(*keys, "day")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("metric_value").alias("sum_value"),
                 F.avg("metric_value").alias("avg_value")))


def daily_trend(readings: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per (dataset, domain, metric, UTC day): count, sum and average of readings."""
    return label_with_business(daily_points(readings), datasets).select(
        "dataset_id", "business_name", "industry", "domain", "metric_name", "day",
        "row_count", "sum_value", "avg_value")


def ordered_group_stats(df: DataFrame, group_cols: list[str], order_cols: list[str],
                        value_col: str = "metric_value") -> DataFrame:
    """Count, mean, sample deviation, range, last value and slope on position, per group.

    Position x = 1..n follows ``order_cols`` (which must be non-null and make every
    row unique).  A plain window over the group would put a hot group -- one entity
    holding a large share of all rows -- into a single task.  Instead the rows are
    range-partitioned on (group, order) so a hot group is split over many tasks,
    each task aggregates its contiguous run of a group into one *segment* (count,
    mean, co-moments about the segment mean), and the segments are merged with the
    exact pairwise-update formulas.  Only the small segment table is windowed.
    """
    keys = list(group_cols) + list(order_cols)
    ranges = df.select(*keys, value_col).repartitionByRange(*keys)
    # Any order of the groups will do inside a task; comparing their hashes first spares most comparisons of names.
    ordered = ranges.withColumn("_group", F.xxhash64(*group_cols)).sortWithinPartitions("_group", *keys)
    pid = F.spark_partition_id()
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    y = F.col(value_col)
    seg = (ordered.select(*group_cols, y.alias("_y"), pid.alias("_pid"), pos.alias("_pos"))
           .groupBy(*group_cols, "_pid")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.avg("_y").alias("_my"),
                F.regr_sxy("_y", "_pos").alias("_sxy"),
                F.regr_syy("_y", "_pos").alias("_syy"),
                F.min("_y").alias("_min"),
                F.max("_y").alias("_max"),
                F.max_by("_y", "_pos").alias("_last")))
    # Offsets and group totals are window aggregates over one partitioning of the
    # small segment table, so the segment pipeline (scan, range shuffle) runs once.
    whole = Window.partitionBy(*group_cols)
    before = whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = (seg.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .withColumn("n", F.sum("_n").over(whole))
              .withColumn("_ybar", F.sum(F.col("_n") * F.col("_my")).over(whole) / F.col("n")))
    seg = seg.withColumn("_gx", F.col("_off") + (F.col("_n") + F.lit(1.0)) / F.lit(2.0))
    merged = seg
    n = F.col("n").cast("double")
    xbar = (n + F.lit(1.0)) / F.lit(2.0)
    out = merged.groupBy(*group_cols).agg(
        F.first("n").alias("obs_count"),
        F.first("_ybar").alias("avg_value"),
        F.sum(F.col("_syy") + F.col("_n") * (F.col("_my") - F.col("_ybar")) ** 2).alias("_m2"),
        F.sum(F.col("_sxy") + F.col("_n") * (F.col("_gx") - xbar) * (F.col("_my") - F.col("_ybar"))).alias("_cxy"),
        F.min("_min").alias("min_value"),
        F.max("_max").alias("max_value"),
        F.max_by("_last", "_pid").alias("last_value"))
    cnt = F.col("obs_count").cast("double")
    return out.select(
        *group_cols, "obs_count", "avg_value",
        F.when(cnt >= 2, F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0)) / (cnt - 1))).alias("std_value"),
        "min_value", "max_value", "last_value",
        F.when(cnt >= 2, F.col("_cxy") / (cnt * (cnt * cnt - 1) / 12.0)).alias("trend_slope"))


def reading_order_columns(df: DataFrame) -> DataFrame:
    """Adds non-null sort keys for recorded_at, nulls first: ``_ts`` alone, or after ``_dated``."""
    return (df.withColumn("_dated", F.col("recorded_at").isNotNull().cast("int"))
              .withColumn("_ts", F.coalesce(F.unix_micros("recorded_at"), F.lit(-2**63))))


def entity_features(readings: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per (dataset, domain, entity, metric) over non-null values ordered by time."""
    valued = reading_order_columns(readings.where(F.col("metric_value").isNotNull()))
    stats = ordered_group_stats(valued, ENTITY_KEY, ["_ts", "row_idx", "reading_id"])
    return label_with_business(stats, datasets).select(
        "dataset_id", "business_name", "industry", "domain", "entity_ref", "metric_name",
        "obs_count", "avg_value", "std_value", "min_value", "max_value", "last_value", "trend_slope")


def domain_metric_summary(readings: DataFrame) -> DataFrame:
    """Per (dataset, domain, metric), statistics over non-null values only."""
    return (readings.where(F.col("metric_value").isNotNull())
            .groupBy(*METRIC_KEY)
            .agg(F.count(F.lit(1)).alias("reading_count"),
                 F.countDistinct("entity_ref").alias("entity_count"),
                 F.avg("metric_value").alias("avg_value"),
                 F.min("metric_value").alias("min_value"),
                 F.max("metric_value").alias("max_value")))


def entity_reading_summary(readings: DataFrame) -> DataFrame:
    """Per (dataset, domain, entity): reading count and the sorted set of metrics.

    Metric names are de-duplicated per entity first, so the collected set is
    bounded by the number of distinct metrics, not by the entity's readings.
    """
    counts = readings.groupBy("dataset_id", "domain", "entity_ref").agg(
        F.count(F.lit(1)).alias("reading_count"))
    metrics = (readings.select("dataset_id", "domain", "entity_ref", "metric_name").distinct()
               .groupBy("dataset_id", "domain", "entity_ref")
               .agg(F.sort_array(F.collect_list("metric_name")).alias("metrics")))
    return (counts.join(metrics, ["dataset_id", "domain", "entity_ref"])
            .select("dataset_id", "domain", "entity_ref", "reading_count",
                    F.size("metrics").alias("metric_count"), "metrics"))


def series_points(readings: DataFrame) -> DataFrame:
    """Daily series points (dataset, domain, metric, day, value) with null days left out."""
    return (daily_points(readings).where(F.col("avg_value").isNotNull())
            .select(*METRIC_KEY, "day", F.col("avg_value").alias("value")))


def series_statistics(readings: DataFrame) -> DataFrame:
    """Per daily series: points, mean, population deviation, median, first and last day."""
    return (series_points(readings).groupBy(*METRIC_KEY)
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.avg("value").alias("mean_value"),
                 F.stddev_pop("value").alias("std_pop"),
                 F.median("value").alias("median_value"),
                 F.min("day").alias("first_day"),
                 F.max("day").alias("last_day")))


def active_day_range(readings: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every dataset with first/last active UTC day and the number of active days."""
    days = (readings.where(F.col("recorded_at").isNotNull())
            .select("dataset_id", utc_day("recorded_at").alias("day")).distinct()
            .groupBy("dataset_id")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("active_days")))
    return (datasets.select("dataset_id", "business_name").join(days, "dataset_id", "left")
            .select("dataset_id", "business_name", "first_day", "last_day",
                    F.coalesce("active_days", F.lit(0)).alias("active_days")))


def dataset_overview(readings: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset: known-domain reading count, sorted domains, business and industry."""
    per_domain = readings.groupBy("dataset_id", "domain").agg(F.count(F.lit(1)).alias("n"))
    per_ds = per_domain.groupBy("dataset_id").agg(
        F.sum("n").alias("reading_count"), F.sort_array(F.collect_list("domain")).alias("domains"))
    return (datasets.select("dataset_id", "business_name", "industry")
            .join(per_ds, "dataset_id", "left")
            .select("dataset_id", "business_name", "industry",
                    F.coalesce("reading_count", F.lit(0)).cast("long").alias("reading_count"),
                    F.coalesce("domains", F.array().cast("array<string>")).alias("domains")))


def readings_page(readings: DataFrame, dataset_id: int, domain: str, limit: int = 200) -> DataFrame:
    """First ``limit`` readings of one dataset and domain, oldest first, nulls last.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge,
    so only ``limit`` rows per task travel.
    """
    if not 1 <= int(limit) <= 2000:
        raise ValueError("limit must be between 1 and 2000")
    want = domain.strip().lower()
    page = (readings.where((F.col("dataset_id") == int(dataset_id)) & (F.col("domain") == want))
            .orderBy(F.col("recorded_at").asc_nulls_last(), F.col("entity_ref").asc(),
                     F.col("reading_id").asc())
            .limit(int(limit)))
    w = Window.orderBy(F.col("recorded_at").asc_nulls_last(), F.col("entity_ref").asc(),
                       F.col("reading_id").asc())
    return page.select(F.row_number().over(w).alias("rank"), "reading_id", "entity_ref",
                       "metric_name", "metric_value", "attributes", "recorded_at")


def registry_feature_values(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every declared registry feature computed per (dataset, domain, metric).

    One grouped pass computes all eight defined aggregations; the registry (a fixed
    table of declared features) is joined on domain and each row picks its own.
    ``trend`` is the least-squares slope of the daily average per day; ``rate`` has
    no definition and is reported as null with ``defined = false``.
    """
    base = readings.groupBy(*METRIC_KEY).agg(
        F.sum("metric_value").alias("v_sum"), F.avg("metric_value").alias("v_avg"),
        F.min("metric_value").alias("v_min"), F.max("metric_value").alias("v_max"),
        F.count(F.lit(1)).cast("double").alias("v_count"),
        F.countDistinct("entity_ref").cast("double").alias("v_distinct_count"),
        F.var_samp("metric_value").alias("v_variance"))
    trend = (daily_points(readings).where(F.col("avg_value").isNotNull())
             .groupBy(*METRIC_KEY)
             .agg(F.regr_slope("avg_value", F.unix_date("day").cast("double")).alias("v_trend")))
    stats = base.join(trend, METRIC_KEY, "left")
    agg = F.col("aggregation")
    value = (F.when(agg == "sum", F.col("v_sum")).when(agg == "avg", F.col("v_avg"))
             .when(agg == "min", F.col("v_min")).when(agg == "max", F.col("v_max"))
             .when(agg == "count", F.col("v_count"))
             .when(agg == "distinct_count", F.col("v_distinct_count"))
             .when(agg == "variance", F.col("v_variance"))
             .when(agg == "trend", F.col("v_trend")))
    return (stats.join(F.broadcast(registry), "domain")
            .select("dataset_id", "domain", "metric_name", "feature_name", "aggregation",
                    value.alias("value"), (agg != "rate").alias("defined")))


def hub_split(readings_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw readings into loadable rows (clean known domain) and quarantined rows."""
    clean = readings_raw.withColumn("_clean", F.lower(F.trim("domain")))
    known = F.coalesce(F.col("_clean").isin(DOMAINS), F.lit(False))
    loaded = clean.where(known).withColumn("domain", F.col("_clean")).drop("_clean")
    rejected = clean.where(~known).drop("_clean")
    return loaded, rejected


def hub_load_report(readings_raw: DataFrame) -> DataFrame:
    """Rows loaded per (dataset, domain) and rows rejected per dataset (domain null)."""
    clean = F.lower(F.trim("domain"))
    known = F.coalesce(clean.isin(DOMAINS), F.lit(False))
    tagged = readings_raw.select("dataset_id", F.when(known, clean).alias("domain"),
                                 known.alias("_known"))
    return (tagged.groupBy("dataset_id", "domain", "_known").agg(F.count(F.lit(1)).alias("n"))
            .select("dataset_id", "domain",
                    F.when(F.col("_known"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("loaded_rows"),
                    F.when(F.col("_known"), F.lit(0)).otherwise(F.col("n")).cast("long").alias("rejected_rows")))
