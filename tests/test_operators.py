"""Operator behaviour on small rows built here (including awkward rows), checked by brute force."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.functions import score_band
from meridian.operators import analytics as A
from meridian.operators import evaluation as E
from meridian.operators import series as S
from meridian.operators.anomaly import isolation_scores
from meridian.sources.store import replace_partitions


def _slope(ys):
    n = len(ys)
    if n < 2:
        return None
    x = np.arange(1, n + 1, dtype=float)
    return float(np.polyfit(x, np.asarray(ys, dtype=float), 1)[0])


def test_metric_rollup_sums_up_entities_before_it_looks_for_a_name(spark):
    """Missing entities and values count as before, and readings are hashed, not sorted."""
    data = [(1, "assets", f"E{i % 7}", "made", float(i % 5) if i % 4 else None) for i in range(100)]
    data += [(1, "assets", None, "made", 9.0), (1, "assets", "E0", "empty", None), (2, None, None, None, None), (2, None, None, None, 1.5)]
    df = spark.createDataFrame(data * 2, "dataset_id long, domain string, entity_ref string, metric_name string, metric_value double")
    rollup = A.metric_rollup(df)
    direct = df.groupBy(*A.METRIC_KEY).agg(
        F.count("*"), F.countDistinct("entity_ref"), F.count_if(F.col("metric_value").isNull()), F.sum("metric_value"),
        F.avg("metric_value"), F.min("metric_value"), F.max("metric_value"), F.min("entity_ref"))
    assert sorted(map(tuple, rollup.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)
    first_read = [x for x in rollup._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate" in x][-1]
    assert "HashAggregate" in first_read and "entity_ref" in first_read


def test_ordered_group_stats_matches_brute_force_with_hot_group(spark):
    rng = random.Random(3)
    rows = []
    rid = 0
    # one hot group holding most rows, ties in time, null times, a one-row group
    for g, n in [("hot", 3000), ("a", 7), ("b", 1), ("c", 40)]:
        for i in range(n):
            rid += 1
            ts = None if rng.random() < 0.05 else dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randint(0, 500))
            rows.append((g, rid, ts, rng.randint(0, 50), float(rng.randint(-20, 20))))
    df = spark.createDataFrame(rows, "g string, reading_id long, recorded_at timestamp, row_idx long, metric_value double")
    df = A.reading_order_columns(df).repartition(7)
    got = {r["g"]: r for r in A.ordered_group_stats(df, ["g"], ["_dated", "_ts", "row_idx", "reading_id"]).collect()}
    for g in ["hot", "a", "b", "c"]:
        mine = [r for r in rows if r[0] == g]
        mine.sort(key=lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[3], r[1]))
        ys = [r[4] for r in mine]
        assert got[g]["obs_count"] == len(ys)
        assert got[g]["last_value"] == ys[-1]
        assert got[g]["avg_value"] == pytest.approx(np.mean(ys))
        if len(ys) > 1:
            assert got[g]["std_value"] == pytest.approx(np.std(ys, ddof=1))
            assert got[g]["trend_slope"] == pytest.approx(_slope(ys), abs=1e-9)
        else:
            assert got[g]["std_value"] is None and got[g]["trend_slope"] is None


def test_entity_features_order_undated_readings_first(spark):
    """Undated readings precede even those before 1970; the sort in each task tells groups apart by a number, not by names."""
    old, new = dt.datetime(1960, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    data = [(1, new, 0, 8.0), (2, old, 0, 4.0), (3, None, 7, 2.0), (4, None, 5, 1.0), (5, new, 0, 16.0), (6, new, 9, None)]
    readings = spark.createDataFrame([(i, 1, "assets", e, "made", v, at, idx) for e in ("E1", "E2", None) for i, at, idx, v in data],
                                     "reading_id long, dataset_id long, domain string, entity_ref string, metric_name string, "
                                     "metric_value double, recorded_at timestamp, row_idx long")
    features = A.entity_features(readings, spark.createDataFrame([(1, "B", None)], "dataset_id long, business_name string, industry string"))
    got = {r["entity_ref"]: r for r in features.collect()}
    assert set(got) == {"E1", "E2", None}
    for r in got.values():
        assert (r["obs_count"], r["last_value"]) == (5, 16.0) and r["trend_slope"] == pytest.approx(_slope([1.0, 2.0, 4.0, 8.0, 16.0]))
    assert "Sort [_group" in features._jdf.queryExecution().executedPlan().toString()


def test_score_band_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 32.9, 33.0, 65.9, 66.0, 100.0]], "s double")
    got = [r[0] for r in df.select(score_band("s")).collect()]
    assert got == ["low", "low", "medium", "medium", "high", "high"]


def test_holt_is_exact_on_a_line_and_a_constant():
    y = 3.0 + 2.0 * np.arange(12)
    _, _, level, trend, resid = S.holt_fit(y)
    assert level + trend == pytest.approx(y[-1] + 2.0)
    assert np.allclose(resid, 0.0)
    _, _, level, trend, resid = S.holt_fit(np.full(9, 5.0))
    assert level == pytest.approx(5.0) and trend == pytest.approx(0.0)


def test_isolation_forest_scores_a_spike_highest():
    x = np.r_[np.random.default_rng(1).normal(10, 1, 60), 40.0]
    s = isolation_scores(x, seed=42)
    assert int(np.argmax(s)) == len(x) - 1


def test_kendall_tau_b_matches_pairwise_definition():
    rng = random.Random(5)
    for _ in range(30):
        n = rng.randint(2, 25)
        x = [rng.randint(0, 5) for _ in range(n)]
        y = [rng.randint(0, 5) for _ in range(n)]
        c = d = tx = ty = 0
        for i, j in itertools.combinations(range(n), 2):
            sx, sy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
            if sx == 0 and sy == 0:
                continue
            if sx == 0:
                tx += 1
            elif sy == 0:
                ty += 1
            elif sx == sy:
                c += 1
            else:
                d += 1
        denom = np.sqrt((c + d + tx) * (c + d + ty))
        want = None if denom == 0 else (c - d) / denom
        got = E.kendall_tau_b(np.array(x), np.array(y))
        if want is None:
            assert got is None
        else:
            assert got == pytest.approx(want)


def test_partition_replacement_touches_only_rewritten_datasets(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([(1, "assets", 1.0), (2, "assets", 2.0)], "dataset_id long, domain string, v double")
    replace_partitions(a, path)
    replace_partitions(spark.createDataFrame([(1, "assets", 9.0)], "dataset_id long, domain string, v double"), path)
    got = sorted((r.dataset_id, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, 9.0), (2, 2.0)]


def test_zscore_ignores_constant_and_short_series(spark):
    from meridian.operators.anomaly import _zscore_flags
    pts = spark.createDataFrame(
        [("c", dt.date(2025, 1, d), 5.0) for d in range(1, 11)] + [("s", dt.date(2025, 1, d), float(d)) for d in (1, 2, 3)]
        + [("x", dt.date(2025, 1, d), 1.0) for d in range(1, 20)] + [("x", dt.date(2025, 1, 20), 50.0)],
        "k string, day date, value double")
    got = _zscore_flags(pts, ["k"]).collect()
    assert [(r.k, r.anomaly_date.day) for r in got] == [("x", 20)]
    assert got[0].severity == "high"


def test_validity_keeps_domains_without_levels(spark):
    scores = spark.createDataFrame([(1, "assets", f"E{i}", float(i)) for i in range(4)] + [(1, "maintenance", "M", 5.0)],
                                   "dataset_id long, domain string, entity_id string, risk_score double")
    features = spark.createDataFrame([(1, "assets", f"E{i}", "breakdowns", float(i * i)) for i in range(4)],
                                     "dataset_id long, domain string, entity_ref string, metric_name string, avg_value double")
    got = {r["domain"]: tuple(r)[1:] for r in E.convergent_validity(scores, features).collect()}
    assert got["assets"][0] == 4 and got["assets"][1:3] == pytest.approx((1, 1)) and got["maintenance"] == (0, None, None, "too few entities")
