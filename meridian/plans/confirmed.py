"""Jobs that store confirmed mappings, load files by them and refresh what depends on the readings.

Each job keeps its tables under one store folder and can be run again at any
time: it takes up only what the last run left to do, and one that was stopped
repeats its step with the same outcome.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import utc_day
from meridian.model import registry_features_frame
from meridian.operators import analytics as A
from meridian.operators import anomaly as N
from meridian.operators import confirmed as C
from meridian.operators import mapping as M
from meridian.operators import risk as R
from meridian.operators import series as S
from meridian.operators import uploads as U
from meridian.plans.ml import ModelInputs, write_with_registry
from meridian.session import materialize, scratch_dir
from meridian.sources.store import append_rows, replace_scope, stored_table
from meridian.sources.tables import READING_COLUMNS, load_datasets, load_readings, read_table

FILE = ["dataset_id", "file_name"]
READINGS = ("decision_id long, line_id long, dataset_id long, domain string, entity_ref string, metric_name string, metric_value double, "
            "attributes map<string,string>, recorded_at timestamp, row_idx long, file_name string, submitted_at timestamp")
LOADS = "dataset_id long, file_name string, submitted_at timestamp, reason string, readings long"
PARTS = ("dataset_id long, file_name string, submitted_at timestamp, domain string, metric_name string, by_day boolean, entity_ref string, day date, "
         "row_count long, value_count long, sum_value double, min_value double, max_value double")
REQUESTS = ("request_id long, dataset_id long, file_name string, position int, domain string, metric_name string, requested_at timestamp, "
            "outcome string")
HUB = "stored readings"


class Drops:
    """Dropped lines with what is known of their files and columns."""

    def __init__(self, spark: SparkSession, base: str):
        self.lines = read_table(spark, base, "upload_lines")
        self.checks = materialize(U.upload_file_check(self.lines))
        self.columns = materialize(U.clean_upload_columns(self.lines, self.checks))


def store_versions(spark: SparkSession, base: str, store: str, drops: Drops | None = None) -> DataFrame:
    """Store every sound submission of column decisions as a mapping version; returns one row per submission.

    Writes ``mapping_versions`` (all decisions, each column confirmed or skipped)
    and ``refused_decisions`` (each decision of a refused submission that is wrong,
    with its problem).
    """
    drops, decisions = drops or Drops(spark, base), read_table(spark, base, "column_decisions")
    checked = materialize(C.check_decisions(decisions, load_datasets(spark, base), drops.checks, drops.columns))
    path = f"{store}/mapping_versions"
    new = materialize(C.next_versions(checked, read_table(spark, base, "mapping_entries"), stored_table(spark, path, C.VERSIONS)))
    append_rows(new, path, ("dataset_id",))
    replace_scope(checked.where("problem IS NOT NULL"), f"{store}/refused_decisions", None, ("dataset_id",))
    return C.submission_report(decisions, stored_table(spark, path, C.VERSIONS))


def load_files(spark: SparkSession, base: str, store: str, drops: Drops | None = None) -> DataFrame:
    """Load each file by its latest stored submission, unless that was done; returns the files of this run.

    A file that can't be loaded has a ``reason``.  Writes ``readings`` by dataset,
    domain and file, in place of the file's earlier ones, ``feature_records`` of
    collected and skipped columns, and the list ``file_loads``.
    """
    drops = drops or Drops(spark, base)
    store_versions(spark, base, store, drops)
    versions = stored_table(spark, f"{store}/mapping_versions", C.VERSIONS)
    done = stored_table(spark, f"{store}/file_loads", LOADS)
    plans = materialize(C.load_plans(versions, drops.checks, drops.columns, drops.lines).join(done, C.SUBMISSION, "left_anti"))
    readings = materialize(C.confirmed_readings(drops.lines, plans, materialize(C.line_chunks(drops.lines))))
    loaded = plans.where("reason IS NULL").select(*FILE)
    replace_scope(readings, f"{store}/readings", None, ("dataset_id", "domain", "file_name"), within=loaded, stored=True)
    entries = versions.join(plans.where("reason IS NULL").select(*C.SUBMISSION), C.SUBMISSION, "left_semi")
    later, registry = F.col("status") == "added_later", registry_features_frame(spark)
    records = M.entry_records(entries.where(~later), registry, keys=("dataset_id", "file_name")).unionByName(
        M.entry_records(entries.where(later), registry, "added_later", ("dataset_id", "file_name")))
    replace_scope(records, f"{store}/feature_records", None, ("dataset_id", "file_name"), within=loaded, small=True)
    counts = readings.groupBy(*FILE).agg(F.count("*").alias("readings"))
    report = materialize(plans.join(counts, FILE, "left").select(*C.SUBMISSION, "reason", F.coalesce("readings", F.lit(0)).cast("long").alias("readings")))
    append_rows(report, f"{store}/file_loads")
    return report


def collect_skipped(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Collect columns that were skipped when their file was confirmed; returns each request with its outcome.

    The file gets a further mapping version in which these columns are metrics with
    status ``added_later``, and is loaded again by it.  So their readings and feature
    records come to the others, a later refresh takes them up, and a second run finds
    nothing left to add.
    """
    drops = Drops(spark, base)
    load_files(spark, base, store, drops)
    path, handled = f"{store}/mapping_versions", f"{store}/column_requests"
    done = stored_table(spark, handled, REQUESTS)
    requests = read_table(spark, base, "column_requests").join(done, "request_id", "left_anti")
    stored = stored_table(spark, path, C.VERSIONS)
    judged = materialize(C.judge_requests(requests, stored, drops.checks, drops.lines))
    append_rows(materialize(C.versions_with_requests(judged, stored, read_table(spark, base, "mapping_entries"))), path, ("dataset_id",))
    load_files(spark, base, store, drops)
    append_rows(judged, handled)
    return judged


def file_parts(readings: DataFrame) -> DataFrame:
    """Partial results of each file and metric, once per entity and once per UTC day (``by_day``), undated readings under a null day.

    Nothing needs the readings of one entity on one day, of which there are often as many as readings.
    """
    series = [*C.SUBMISSION, "domain", "metric_name"]
    dated = readings.select(*series, "entity_ref", utc_day("recorded_at").alias("day"), "metric_value")
    parts = dated.groupingSets([[*series, "entity_ref"], [*series, "day"]], *series, "entity_ref", "day")
    return parts.agg(
        (F.grouping("entity_ref") == 1).alias("by_day"), F.count("*").alias("row_count"),
        F.count("metric_value").alias("value_count"), F.sum("metric_value").alias("sum_value"),
        F.min("metric_value").alias("min_value"), F.max("metric_value").alias("max_value"))


class MergedInputs(ModelInputs):
    """Model inputs whose daily points and metric totals come from partial results, not from readings."""

    def __init__(self, parts: DataFrame, features: DataFrame, datasets: DataFrame):
        super().__init__(parts, datasets)
        self.parts, self._features = parts, features

    @property
    def features(self) -> DataFrame:
        return self._features

    def _merged(self, parts: DataFrame, keys: list[str], *more: F.Column) -> DataFrame:
        return self._keep(parts.groupBy(*keys).agg(
            F.sum("row_count").alias("row_count"), F.sum("sum_value").alias("sum_value"),
            (F.sum("sum_value") / F.nullif(F.sum("value_count"), F.lit(0))).alias("avg_value"), *more))

    @cached_property
    def daily(self) -> DataFrame:
        return self._merged(self.parts.where("by_day AND day IS NOT NULL"), [*A.METRIC_KEY, "day"])

    @cached_property
    def rollup(self) -> DataFrame:
        return self._merged(
            self.parts.where("NOT by_day"), A.METRIC_KEY, F.countDistinct("entity_ref").alias("distinct_entities"),
            F.sum(F.col("row_count") - F.col("value_count")).alias("null_value_count"),
            F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.min("entity_ref").alias("first_entity"))


def readings_of(spark: SparkSession, base: str, store: str, ids: list[int]) -> DataFrame:
    """Readings of some datasets: those of the hub and those of loaded files."""
    loaded = stored_table(spark, f"{store}/readings", READINGS).where(F.col("dataset_id").isin(ids))
    loaded = loaded.withColumns({"reading_id": F.xxhash64("decision_id", "line_id"), "ingested_at": F.col("submitted_at")})
    return load_readings(spark, base, ids).select(*READING_COLUMNS).unionByName(loaded.select(*READING_COLUMNS))


def refresh(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Load newly confirmed files and bring the stored results of their datasets up to date.

    Files are reduced to partial results (``reading_parts``), which are kept.
    Metrics, trend, forecasts and alerts of the datasets concerned come from merged
    partial results; entity features are computed anew only for entities that the
    files touch.  Risk compares all entities of a domain, so it is scored again from
    stored features and alerts.  Other datasets' tables stay as they are.  The first
    run in a store covers all datasets.

    Returns one row for each dataset and domain with new readings.
    """
    load_files(spark, base, store)
    path, datasets = f"{store}/reading_parts", load_datasets(spark, base)
    stored = stored_table(spark, path, PARTS)
    loads = stored_table(spark, f"{store}/file_loads", LOADS).where("readings > 0")
    pending = loads.groupBy(*FILE).agg(F.max("submitted_at").alias("submitted_at")).join(stored, C.SUBMISSION, "left_anti")
    new = file_parts(stored_table(spark, f"{store}/readings", READINGS).join(pending, C.SUBMISSION, "left_semi"))
    first = stored.where(F.col("file_name") == HUB).isEmpty()
    if first:
        hub = load_readings(spark, base).withColumns({"file_name": F.lit(HUB), "submitted_at": F.lit(None).cast("timestamp")})
        new = new.unionByName(file_parts(hub))
    new = materialize(new)
    ids = [r[0] for r in new.select("dataset_id").distinct().collect()]
    before, files = stored.where(F.col("dataset_id").isin(ids)), new.select(*FILE).distinct()
    parts = new if stored.isEmpty() else materialize(before.join(files, FILE, "left_anti").unionByName(new))

    readings, others = readings_of(spark, base, store, ids), None
    if not first:
        touched = materialize(new.unionByName(before.join(files, FILE, "left_semi")).where("NOT by_day").select(*A.ENTITY_KEY).distinct())
        readings = readings.join(touched, A.ENTITY_KEY, "left_semi")
        others = spark.read.parquet(f"{store}/entity_features").where(F.col("dataset_id").isin(ids)).join(touched, A.ENTITY_KEY, "left_anti")
    features = A.entity_features(readings, datasets)
    features = materialize(features.unionByName(others) if others else features)
    inputs = MergedInputs(parts, features, datasets)
    trend = A.label_with_business(inputs.daily, datasets).select(
        "dataset_id", "business_name", "industry", "domain", "metric_name", "day", "row_count", "sum_value", "avg_value")
    results = {"domain_metrics": inputs.metrics, "daily_trend": trend, "entity_features": features,
               "forecasts": inputs.forecasts_plan, "anomalies": inputs.alerts}
    if ids:
        for name in ("domain_metrics", "daily_trend", "entity_features"):
            replace_scope(results[name], f"{store}/{name}", ids, stored=name == "entity_features")
        write_with_registry(spark, results["forecasts"], store, "forecasts", "forecasting", "forecast", ids, {"horizon": S.HORIZON})
        write_with_registry(spark, results["anomalies"], store, "anomalies", "anomaly_detection", "anomaly", ids, {"z_cut": N.Z_CUT})
        scores = R.risk_scores(*(stored_table(spark, f"{store}/{name}", results[name].schema) for name in ("entity_features", "anomalies")))
        write_with_registry(spark, scores, store, "risk_scores", "unsupervised_risk", "risk", None, {"weights": R.WEIGHTS})
        replace_scope(new, path, None, ("dataset_id", "file_name"), within=files, stored=True)
    return refresh_report(new.where(F.col("file_name") != HUB), {name: stored_table(spark, f"{store}/{name}", df.schema) for name, df in results.items()})


def refresh_report(new: DataFrame, results: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and domain with new partial results: readings added, and the size of each stored result."""
    keys, count = ["dataset_id", "domain"], F.count("*")
    report = new.where("by_day").groupBy(*keys).agg(F.sum("row_count").alias("readings_added"))
    for table, *sizes in (("domain_metrics", count.alias("metrics"), F.sum("sum_value").alias("value_total")),
                          ("daily_trend", count.alias("trend_days"), F.max("day").alias("last_day")), ("entity_features", count.alias("features")),
                          ("forecasts", count.alias("forecasts")), ("anomalies", F.count("anomaly_date").alias("alerts"))):
        report = report.join(results[table].groupBy(*keys).agg(*sizes), keys, "left")
    return report.select(*keys, "readings_added", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("metrics", "trend_days", "features", "forecasts", "alerts")],
                         "last_day", "value_total")


def confirm_mapping(spark: SparkSession, base: str) -> DataFrame:
    """The outcome of every submission of column decisions, stored in a new store."""
    return store_versions(spark, base, scratch_dir(spark, "confirmed"))


def confirmed_file_load(spark: SparkSession, base: str) -> DataFrame:
    """The readings of all files that confirmed decisions can load, from a new store."""
    store = scratch_dir(spark, "confirmed")
    load_files(spark, base, store)
    return stored_table(spark, f"{store}/readings", READINGS).select(
        "decision_id", "line_id", "dataset_id", "domain", "entity_ref", "metric_name", "metric_value", "attributes", "recorded_at")


def refresh_after_load(spark: SparkSession, base: str) -> DataFrame:
    """What a refresh changes for each dataset and domain with newly loaded readings, in a new store."""
    return refresh(spark, base, scratch_dir(spark, "confirmed"))


def add_missed_column(spark: SparkSession, base: str) -> DataFrame:
    """The readings of skipped columns that users asked for later, after adding them in a new store."""
    store = scratch_dir(spark, "confirmed")
    added = collect_skipped(spark, base, store).where("outcome = 'added'")
    readings = stored_table(spark, f"{store}/readings", READINGS)
    return readings.join(added.select((-F.col("request_id")).alias("decision_id"), "request_id", "position"), "decision_id").select(
        "request_id", "line_id", "dataset_id", "file_name", "position", "domain", "entity_ref", "metric_name", "metric_value", "attributes",
        "recorded_at", F.lit("added_later").alias("status"))
