"""Removal of readings that were delivered again."""

import datetime as dt
import os
from collections import defaultdict

from meridian.operators.redelivery import redelivered_readings
from meridian.plans import hub

SCHEMA = ("reading_id long, dataset_id long, domain string, entity_ref string, metric_name string, metric_value double, "
          "attributes map<string,string>, recorded_at timestamp, row_idx long, ingested_at timestamp")


def day(n):
    return dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)


def reading(i, arrived, domain="assets", value=1.0, attributes=None, at=day(1), row=0, dataset=1):
    return (i, dataset, domain, "E1", "made", value, attributes, at, row, day(arrived))


ROWS = [
    reading(9, 2), reading(3, 4), reading(5, 2),  # 5 stays: as early as 9, smaller id
    reading(10, 1, value=None, at=None), reading(11, 2, value=None, at=None),
    reading(20, 3, attributes={"a": "1", "b": "2"}), reading(21, 1, attributes={"b": "2", "a": "1"}), reading(22, 1, attributes={"a": "1"}),
    reading(30, 1, domain="Assets"), reading(31, 1, row=1), reading(32, 1, attributes={}),
    reading(40, 1, domain="quality", dataset=2)]
EXPECTED = {(9, 1, 5), (3, 1, 5), (11, 1, 10), (20, 1, 21)}


def test_earliest_copy_stays(spark):
    for rows in (ROWS, ROWS[::-1]):
        assert {tuple(r) for r in redelivered_readings(spark.createDataFrame(rows, SCHEMA)).collect()} == EXPECTED


def test_sample_readings_equal_brute_force(spark, odd):
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{odd}/readings.parquet").collect():
        content = tuple(sorted(v.items()) if isinstance(v, dict) else v for k, v in r.asDict().items() if k not in ("reading_id", "ingested_at"))
        groups[repr(content)].append((r["ingested_at"], r["reading_id"], r["dataset_id"]))
    expected = {(i, d, min(g)[1]) for g in groups.values() for _, i, d in g if i != min(g)[1]}
    assert {tuple(r) for r in hub.remove_redelivered_readings(spark, odd).collect()} == expected and expected


def test_store_is_cleaned_once(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/in/readings.parquet")
    hub.load_hub(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    other = f"{tmp_path}/out/readings/dataset_id=2/domain=quality"
    files = sorted(os.listdir(other))
    before = {r["reading_id"]: r for r in spark.read.parquet(f"{tmp_path}/out/readings").collect()}
    removed = {r["reading_id"] for r in hub.clean_hub(spark, f"{tmp_path}/out").collect()}
    after = {r["reading_id"]: r for r in spark.read.parquet(f"{tmp_path}/out/readings").collect()}
    assert removed and after == {i: r for i, r in before.items() if i not in removed}
    assert sorted(os.listdir(other)) == files
    assert hub.clean_hub(spark, f"{tmp_path}/out").count() == 0
