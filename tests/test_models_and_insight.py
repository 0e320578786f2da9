"""Model kernels and insight steps on small inputs built here."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meridian.operators import anomaly as N
from meridian.operators import evaluation as E
from meridian.operators import risk as R
from meridian.operators import series as S


def _readings(spark, series):
    rows, rid = [], 0
    for (ds, dom, metric), values in series.items():
        for d, v in enumerate(values):
            rid += 1
            rows.append((rid, ds, dom, "E-1", metric, float(v), dt.datetime(2025, 1, 1) + dt.timedelta(days=d), d))
    return spark.createDataFrame(rows, "reading_id long, dataset_id long, domain string, entity_ref string, "
                                       "metric_name string, metric_value double, recorded_at timestamp, row_idx long")


def test_smoothing_gives_seven_days_per_long_series(spark):
    rng = np.random.default_rng(4)
    readings = _readings(spark, {(1, "assets", "load"): 10 + np.arange(20) + rng.normal(0, 0.1, 20),
                                 (1, "assets", "short"): [1, 2, 3, 4, 5]})
    ds = spark.createDataFrame([(1, "Plant", "x")], "dataset_id long, business_name string, industry string")
    out = S.forecast_smoothing(readings, ds).collect()
    assert {r.metric_name for r in out} == {"load"}
    assert len(out) == 7
    last = max(out, key=lambda r: r.forecast_date)
    assert last.forecast_date == dt.date(2025, 1, 27)
    assert 34 < last.forecast_value < 38 and last.lower_bound <= last.forecast_value <= last.upper_bound


def test_forest_flags_about_a_tenth_and_finds_the_spike(spark):
    values = list(np.random.default_rng(2).normal(50, 1, 40))
    values[17] = 95.0
    readings = _readings(spark, {(2, "quality", "defects"): values})
    flags = N.anomaly_isolation_forest(readings).collect()
    assert 1 <= len(flags) <= 6
    assert any(r.anomaly_date == dt.date(2025, 1, 18) for r in flags)
    assert all(r.expected_value == np.median(values) for r in flags)


COMPONENTS = "dataset_id long, domain string, entity_id string, trend double, vol double, anom double"


def test_leave_one_out_equals_rescoring_without_each_entity(spark):
    rng = np.random.default_rng(4)
    rows = [(i % 3, d, f"e{i}", *map(float, v)) for d, n, top in (("assets", 40, 50), ("maintenance", 12, 2), ("quality", 3, 1), ("finance", 2, 9))
            for i, v in enumerate(rng.integers(0, top, (n, 3)))]
    got = {r["domain"]: r for r in E.leave_one_out_stability(spark.createDataFrame(rows, COMPONENTS)).collect()}
    table = pd.DataFrame(rows, columns=["dataset_id", "domain", "entity_id", "trend", "vol", "anom"])
    assert set(got) == {"assets", "maintenance", "quality"}
    for domain, r in got.items():
        part = table[table["domain"] == domain]
        base, shifts, taus = E._score(part, R.WEIGHTS), [], []
        for i in range(len(part)):
            keep = np.arange(len(part)) != i
            new = E._score(part[keep], R.WEIGHTS)
            shifts.extend(abs(new - base[keep]))
            taus.append(E.kendall_tau_b(base[keep], new))
        taus = [t for t in taus if t is not None]
        assert (r["entities"], r["mean_shift"], r["max_shift"]) == pytest.approx((len(part), np.mean(shifts), max(shifts)))
        assert r["mean_tau"] == (pytest.approx(np.mean(taus)) if taus else None)


def test_leave_one_out_takes_no_pass_for_each_entity(spark):
    """With 200,000 entities, a pass over all for each of them would take days."""
    entities = spark.range(200_000).selectExpr("1L AS dataset_id", "'assets' AS domain", "string(id) AS entity_id", "double(id) AS trend",
                                               "double(id % 1000) AS vol", "double(id % 7) AS anom")
    row = E.leave_one_out_stability(entities).first()
    assert row["entities"] == 200_000 and row["max_shift"] == pytest.approx(0.01) and 0.9999 < row["mean_tau"] <= 1
