"""Confirmed column decisions: versions, loaded readings and refreshed results."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meridian.functions import clean_domain
from meridian.operators import analytics as A
from meridian.operators import anomaly as N
from meridian.operators import risk as R
from meridian.operators import series as S
from meridian.plans import confirmed as P
from meridian.session import materialize

NULLS = {"", "nan", "NaN", "N/A", "NA", "null", "NULL", "None", "n/a", "<NA>"}
NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")
UTC = dt.timezone.utc

MACHINES = ["Machine ID;Date;Units Made;operator;empty", "M1;2025-01-01;5;ann;", "M2;2025-01-02 03:04:05;x;;", "  ", ";not a date;7.5;bob;", "M1;2025-01-03;N/A;ann"]
TOWERS = ["tower,users,notes", "T1,10,fine", "T2,20,"]


def moment(day):
    return dt.datetime(2025, 2, day, tzinfo=UTC)


def write(spark, folder, decisions, files):
    """Small made-up tables: drops as lines, decisions on their columns, and readings that are already in the hub."""
    lines = [(1000 * f + i, name, i, line, moment(1)) for f, (name, text) in enumerate(files.items()) for i, line in enumerate(text)]
    tables = {
        "upload_lines": (lines, "line_id long, file_name string, line_no int, line string, received_at timestamp"),
        "column_decisions": (decisions, "decision_id long, dataset_id long, file_name string, position int, domain string, metric_name string, role string, submitted_at timestamp"),
        "datasets": ([(i, f"B{i}", None, "f.csv", None, moment(1)) for i in (1, 2, 3)],
                     "dataset_id long, business_name string, industry string, source_filename string, row_count int, uploaded_at timestamp"),
        "mapping_entries": ([(1, 1, 4, "a", None, None, "skip")],
                            "mapping_id long, dataset_id long, config_version int, column_name string, domain string, metric_name string, role string"),
        "readings": ([(i, 1 + i % 3, "assets", f"E{i % 4}", "made", 900.0 if i == 100 else float(i % 7 * (1 + i % 2)), None, moment(1 + i % 20), i, moment(21)) for i in range(240)],
                     "reading_id long, dataset_id long, domain string, entity_ref string, metric_name string, metric_value double, "
                     "attributes map<string,string>, recorded_at timestamp, row_idx long, ingested_at timestamp")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def submit(start, dataset, name, day, *columns):
    return [(start + i, dataset, name, position, domain, metric, role, moment(day)) for i, (position, domain, metric, role) in enumerate(columns)]


DECISIONS = [
    *submit(10, 1, "machines.csv", 5, (0, "assets", None, "entity"), (2, "assets", "made", "metric"), (3, "assets", None, "entity"), (4, None, None, "skip")),
    *submit(20, 1, "machines.csv", 6, (0, "assets", None, "entity"), (2, "Assets", "made", "metric")),  # domain in upper case
    *submit(30, 1, "machines.csv", 7, (0, "assets", None, "entity"), (2, "assets", "", "metric")),  # no name
    *submit(40, 9, "machines.csv", 5, (2, "assets", "made", "metric")),  # unknown dataset
    *submit(50, 1, "ragged.csv", 4, (0, "assets", "x", "metric")),
    *submit(60, 1, "towers.csv", 4, (1, "customers", "users", "metric"), (2, None, None, "skip")),
    *submit(70, 2, "towers.csv", 4, (1, "customers", "users", "metric"), (2, "quality", "notes", "metric")),  # notes hold no number
    *submit(80, 2, "machines.csv", 3, (2, "assets", "made", "metric"), (4, "assets", "lost", "metric")),  # an empty column
]
FILES = {"machines.csv": MACHINES, "towers.csv": TOWERS, "ragged.csv": ["a", "1,2"]}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("drops"), DECISIONS, FILES)


def test_versions_continue_and_are_stored_once(spark, base, tmp_path):
    expected = {
        (1, "towers.csv", 4): ("stored", 5, 1, 0, 1), (1, "machines.csv", 5): ("stored", 6, 1, 2, 0), (1, "machines.csv", 6): ("refused", None, 0, 0, 0),
        (1, "machines.csv", 7): ("refused", None, 0, 0, 0), (9, "machines.csv", 5): ("refused", None, 0, 0, 0), (1, "ragged.csv", 4): ("refused", None, 0, 0, 0),
        (2, "machines.csv", 3): ("stored", 1, 1, 0, 0), (2, "towers.csv", 4): ("stored", 2, 2, 0, 0)}
    for _ in range(2):
        got = P.store_versions(spark, base, str(tmp_path)).collect()
        assert {(r[0], r[1], r[2].day): tuple(r[3:]) for r in got} == expected
        versions = spark.read.parquet(f"{tmp_path}/mapping_versions")
        assert versions.count() == 10 and {r["status"] for r in versions.where("decision_id IN (13, 61, 81)").collect()} == {"skipped"}
    refused = {r["decision_id"]: r["problem"] for r in spark.read.parquet(f"{tmp_path}/refused_decisions").collect()}
    assert refused == {21: "domain is not known", 31: "metric has no name", 40: "dataset is not known", 50: "file is not accepted"}


def test_lines_become_readings(spark, base, tmp_path):
    report = {(r["dataset_id"], r["file_name"]): (r["reason"], r["readings"]) for r in P.load_files(spark, base, str(tmp_path)).collect()}
    assert report == {(1, "machines.csv"): (None, 4), (1, "towers.csv"): (None, 2), (2, "towers.csv"): ("no number in the metric at position 2", 0),
                      (2, "machines.csv"): ("no kept column at position 4", 0)}
    got = spark.read.schema(P.READINGS).parquet(f"{tmp_path}/readings").withColumn("at", F.date_format("recorded_at", "MM-dd HH:mm:ss"))
    rows = sorted((r["line_id"], r["decision_id"], r["domain"], r["entity_ref"], r["metric_value"], r["attributes"], r["at"]) for r in got.collect())
    assert rows == [
        (1, 11, "assets", "M1", 5.0, {"operator": "ann"}, "01-01 00:00:00"), (2, 11, "assets", "M2", None, None, "01-02 03:04:05"),
        (4, 11, "assets", "row_2", 7.5, {"operator": "bob"}, None), (5, 11, "assets", "M1", None, {"operator": "ann"}, "01-03 00:00:00"),
        (1001, 60, "customers", "row_0", 10.0, None, None), (1002, 60, "customers", "row_1", 20.0, None, None)]
    assert P.load_files(spark, base, str(tmp_path)).count() == 0
    records = spark.read.parquet(f"{tmp_path}/feature_records").where("file_name = 'towers.csv'").collect()
    assert {r["source_column"]: r["status"] for r in records} == {"users": "collected", "notes": "skipped"}


def test_skipped_columns_are_added_once(spark, tmp_path):
    decisions = submit(10, 1, "machines.csv", 5, (0, "assets", None, "entity"), (2, None, None, "skip"), (3, None, None, "skip"), (4, None, None, "skip"))
    base = write(spark, tmp_path / "in", decisions + submit(60, 1, "towers.csv", 4, (1, "customers", "users", "metric"), (2, None, None, "skip")), FILES)
    asked = [(1, 2, "quality", "late", 9), (2, 2, "assets", "made", 8), (3, 2, "Assets", "bad", 7), (4, 3, "assets", "text", 8), (5, 4, "assets", "gone", 8),
             (6, 0, "assets", "entity", 8), (7, 9, "assets", "beyond", 8)]
    spark.createDataFrame([(i, 1, "machines.csv", p, d, m, moment(t)) for i, p, d, m, t in asked],
                          P.REQUESTS.removesuffix(", outcome string")).write.parquet(f"{base}/column_requests.parquet")
    store = str(tmp_path / "store")
    got = {r["request_id"]: r["outcome"] for r in P.collect_skipped(spark, base, store).collect()}
    assert got == {1: "column was asked for before", 2: "added", 3: "domain is not known", 4: "column holds no number", 5: "column holds no number",
                   6: "column is collected already", 7: "column has no stored decision"}

    def state():
        readings = spark.read.schema(P.READINGS).parquet(f"{store}/readings")
        versions = spark.read.parquet(f"{store}/mapping_versions").where("position = 2 AND file_name = 'machines.csv'")
        records = spark.read.parquet(f"{store}/feature_records").where("file_name = 'machines.csv'").select("source_column", "status").distinct()
        return (sorted((r["metric_name"], r["entity_ref"], r["line_id"], r["metric_value"]) for r in readings.collect()),
                sorted((r["config_version"], r["status"]) for r in versions.collect()), sorted(map(tuple, records.collect())))

    assert state() == (
        [("made", "M1", 1, 5.0), ("made", "M1", 5, None), ("made", "M2", 2, None), ("made", "row_2", 4, 7.5), ("users", "row_0", 1001, 10.0), ("users", "row_1", 1002, 20.0)],
        [(6, "skipped"), (7, "added_later")], [("operator", "skipped"), ("units_made", "added_later")])
    before = state()
    assert P.collect_skipped(spark, base, store).count() == 0 and state() == before


def snapshot(folder, dataset):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder) for f in files
            if f"dataset_id={dataset}" in d and "/entity_" not in d}


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_refresh_equals_full_run(spark, tmp_path):
    """Files loaded one after the other, one of them twice, give the results of one run over everything."""
    store, third = str(tmp_path / "store"), {"more.csv": ["unit,date,made", *[f"E{i % 3},2025-02-{1 + i % 25:02},{i * i % 17}" for i in range(60)]]}
    later = submit(90, 2, "more.csv", 9, (0, "assets", None, "entity"), (2, "assets", "made", "metric"))
    again = submit(95, 1, "towers.csv", 9, (0, "quality", None, "entity"), (1, "quality", "users", "metric"))
    first = P.refresh(spark, write(spark, tmp_path / "a", DECISIONS, FILES), store).collect()
    assert {(r["dataset_id"], r["domain"]): r["readings_added"] for r in first} == {(1, "assets"): 4, (1, "customers"): 2}
    kept = snapshot(store, 3)
    base = write(spark, tmp_path / "b", DECISIONS + later + again, FILES | third)
    second = {(r["dataset_id"], r["domain"]): r for r in P.refresh(spark, base, store).collect()}
    assert {k: r["readings_added"] for k, r in second.items()} == {(2, "assets"): 60, (1, "quality"): 2}
    assert snapshot(store, 3).items() >= {k: v for k, v in kept.items() if "risk_scores" not in k}.items()

    readings, datasets = P.readings_of(spark, base, store, [1, 2, 3]), spark.read.parquet(f"{base}/datasets.parquet")
    assert readings.count() == 240 + 4 + 60 + 2 and not readings.where(clean_domain("domain") == "customers").count()
    features, alerts = materialize(A.entity_features(readings, datasets)), materialize(N.anomaly_zscore(readings, datasets))
    full = {"domain_metrics": A.domain_metrics(readings, datasets), "daily_trend": A.daily_trend(readings, datasets), "entity_features": features,
            "forecasts": S.forecast_linear(readings, datasets), "anomalies": N.alerts(alerts, N.feature_level_anomalies(features, alerts)),
            "risk_scores": R.risk_scores(features, N.alerts(alerts, N.feature_level_anomalies(features, alerts)))}
    for name, expected in full.items():
        assert rows(spark.read.parquet(f"{store}/{name}").select(*expected.columns)) == rows(expected), name
    assert second[2, "assets"]["trend_days"] == full["daily_trend"].where("dataset_id = 2").count()
    results = {name: rows(spark.read.parquet(f"{store}/{name}")) for name in full}
    assert P.refresh(spark, base, store).count() == 0
    assert results == {name: rows(spark.read.parquet(f"{store}/{name}")) for name in full}


def test_partial_results_dont_multiply_entities_by_days(spark):
    """One row per entity and one per day, from which the totals of all readings follow, odd ones included."""
    readings = [(1, "f.csv", moment(1), "assets", f"E{e}", "made", float(e * d), moment(d)) for e in range(20) for d in range(1, 16)]
    readings += [(1, "f.csv", moment(1), "assets", None, "made", 3.0, moment(1)), (1, "f.csv", moment(1), "assets", "E1", "made", 2.5, None),
                 (1, "f.csv", moment(1), "assets", "E2", "made", None, moment(20)), (2, "f.csv", moment(1), "assets", "E2", "made", None, None)]
    df = spark.createDataFrame(readings * 2, "dataset_id long, file_name string, submitted_at timestamp, domain string, entity_ref string, "
                                             "metric_name string, metric_value double, recorded_at timestamp")
    parts = materialize(P.file_parts(df))
    assert parts.groupBy("dataset_id", "by_day").count().sort("dataset_id", "by_day").collect() == [(1, False, 21), (1, True, 17), (2, False, 1), (2, True, 1)]
    merged = P.MergedInputs(parts, None, None)
    for got, expected in ((merged.daily, A.daily_points(df)), (merged.rollup, A.metric_rollup(df))):
        assert rows(got.select(*expected.columns)) == rows(expected)


def clean_columns(header, body):
    """Final name by position of the columns that are kept."""
    names, used = {}, set()
    for position, raw in enumerate(header):
        if sum(len(f) <= position or f[position] in NULLS for f in body) < 0.99 * len(body):
            name = free = re.sub("_+", "_", re.sub(r"[^\w]", "", re.sub("[ -]", "_", raw.strip().lower()))).strip("_")
            suffix = 0
            while free in used:
                suffix += 1
                free = f"{name}_{suffix}"
            names[position] = free
            used.add(free)
    return names


def test_stored_drops_equal_brute_force(spark, odd):
    """All readings of the sample drops, worked out line by line."""
    lines, decisions = defaultdict(list), defaultdict(list)
    for r in sorted(spark.read.parquet(f"{odd}/upload_lines.parquet").collect(), key=lambda r: r["line_no"]):
        lines[r["file_name"]].append(r)
    stored = {tuple(r[:3]) for r in P.confirm_mapping(spark, odd).where("status = 'stored'").collect()}
    for r in spark.read.parquet(f"{odd}/column_decisions.parquet").collect():
        if (r["dataset_id"], r["file_name"], r["submitted_at"]) in stored:
            decisions[r["dataset_id"], r["file_name"], r["submitted_at"]].append(r)
    latest = {k[:2]: k for k in sorted(decisions)}
    expected = {}
    for key in latest.values():
        header, *body = lines[key[1]]
        separator = ";" if header["line"].count(";") > header["line"].count(",") else ","
        body = [r for r in body if r["line"].strip()]
        fields = [r["line"].split(separator) for r in body]
        names = clean_columns(header["line"].split(separator), fields)
        used = [d for d in decisions[key] if d["role"] != "skip"]
        metrics, entities = [d for d in used if d["role"] == "metric"], sorted(d["position"] for d in used if d["role"] == "entity")
        values = [[None if len(f) <= p or f[p] in NULLS else f[p] for p in range(len(header["line"].split(separator)))] for f in fields]
        if not {d["position"] for d in used} <= set(names) or any(not any(v[d["position"]] and NUMBER.fullmatch(v[d["position"]]) for v in values) for d in metrics):
            continue
        for n, (line, v) in enumerate(zip(body, values)):
            entity = v[entities[0]] if entities else None
            attributes = {names[p]: v[p] for p in entities[1:] if v[p] is not None} or None
            for d in metrics:
                text = v[d["position"]]
                expected[d["decision_id"], line["line_id"]] = (
                    key[0], d["domain"], f"row_{n}" if entity is None else entity, d["metric_name"],
                    float(text) if text and NUMBER.fullmatch(text) else None, attributes)
    got = {(r[0], r[1]): tuple(r[2:8]) for r in P.confirmed_file_load(spark, odd).collect()}
    assert got == expected and len(got) > 1000
