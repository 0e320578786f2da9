"""Writing jobs keep what they aren't asked to replace, and leave nothing stale; rows are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from meridian.operators import anomaly, chat
from meridian.session import materialize
from meridian.sources import store
from meridian.sources.store import replace_scope, stored_table


def pages(spark, *rows):
    return spark.createDataFrame([(i, d, s, f"f{d}.txt", 1, f"Text of document {d}. It has two sentences.") for i, (d, s) in enumerate(rows)],
                                 "page_id long, document_id long, dataset_id long, filename string, page_number int, text string")


def test_a_vanished_domain_leaves_no_rows(spark, tmp_path):
    path, schema = f"{tmp_path}/t", "dataset_id long, domain string, v int"
    replace_scope(spark.createDataFrame([(1, "assets", 1), (1, "quality", 2), (2, "assets", 3)], schema), path, None)
    replace_scope(spark.createDataFrame([(1, "assets", 4)], schema), path, [1])
    assert sorted((r["dataset_id"], r["domain"], r["v"]) for r in spark.read.parquet(path).collect()) == [(1, "assets", 4), (2, "assets", 3)]
    replace_scope(spark.createDataFrame([(3, "assets", 5)], schema), path, None)
    assert [r["v"] for r in spark.read.parquet(path).collect()] == [5]


def test_a_constant_series_has_no_alerts(spark):
    days = [(datetime.date(2025, 1, 1) + datetime.timedelta(i), sum([0.1] * n) / n) for i, n in enumerate([1] * 11 + [3])]
    points = spark.createDataFrame([("a", d, v) for d, v in days], "k string, day date, value double")
    assert anomaly._zscore_flags(points, ["k"]).count() == 0


def test_only_string_metrics_are_seen(spark):
    rows = [("s", '[{"metric": "speed"}, {"metric": 5}, 7, {"value": 1}]')]
    assert "speed" in str(seen := chat.metrics_seen(spark.createDataFrame(rows, "session_id string, evidence string")).collect()) and "5" not in str(seen)


def _drop(spark, folder, name, lines, day="2024-05-01"):
    """Add a part of a made-up file to the landing folder."""
    rows = [(i, name, i, line) for i, line in lines]
    (spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
     .withColumn("received_at", F.lit(f"{day} 08:00:00").cast("timestamp")).coalesce(1)
     .write.mode("append").parquet(folder))


def test_a_failing_read_is_not_taken_for_an_empty_table(spark, tmp_path):
    path = tmp_path / "table"
    assert stored_table(spark, str(path), "a long").count() == 0
    path.mkdir()
    (path / "part-0.parquet").write_bytes(b"no parquet file")
    with pytest.raises(Exception):
        stored_table(spark, str(path), "a long").count()


def test_many_small_partitions_are_written_by_several_tasks(spark, tmp_path):
    path = f"{tmp_path}/records"
    rows = spark.range(200).select((F.col("id") % 5).alias("dataset_id"), F.col("id").alias("file_name"), F.lit("made up").alias("note"))
    replace_scope(rows, path, None, ("dataset_id", "file_name"), small=True)
    files = spark.read.parquet(path).select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task"), "file_name").collect()
    assert len(files) == 200 and len({f["task"] for f in files}) > 1


def test_a_stored_table_is_not_copied_before_it_is_written(spark, tmp_path, monkeypatch):
    rows = materialize(spark.createDataFrame([(1, "assets", 1), (2, "assets", 3)], "dataset_id long, domain string, n int"))
    monkeypatch.setattr(store, "materialize", lambda df: pytest.fail("copied again"))
    replace_scope(rows, f"{tmp_path}/rows", None, stored=True)
    assert sorted(r["n"] for r in spark.read.parquet(f"{tmp_path}/rows").collect()) == [1, 3]
