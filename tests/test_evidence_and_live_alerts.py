"""Edges held against daily series, and alerts on arriving readings, against plain loops."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from meridian.operators.evidence import edge_evidence
from meridian.streaming.alerts import live_reading_alerts

DAY = dt.date(2025, 1, 1)


def test_edge_evidence_against_loops(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=60).cumsum()
    series = {(1, "assets", "a"): base + 50, (1, "assets", "still"): np.full(60, 7.0),
              (1, "quality", "late"): np.roll(base, 3) * -2, (1, "quality", "noise"): draw.normal(size=60),
              (2, "assets", "a"): base[:15], (2, "quality", "b"): base[:15], (3, "quality", "alone"): base}
    values = {k: {d: float(v) for d, v in enumerate(vs) if d % 17 != 5} for k, vs in series.items()}  # with missing days
    rows = [(*k, DAY + dt.timedelta(days=d), v) for k, vs in values.items() for d, v in vs.items()]
    rows.append((1, "assets", "a", DAY + dt.timedelta(days=5), None))
    daily = spark.createDataFrame(rows, "dataset_id long, domain string, metric_name string, day date, avg_value double")
    edges = [(0, "assets", "quality"), (1, "quality", "quality"), (2, "quality", "suppliers"), (3, "assets", "quality")]
    got = {(r[0], r[1]): tuple(r)[4:] for r in edge_evidence(daily, spark.createDataFrame(edges, "edge_idx int, source string, target string")).collect()}

    def changes(key):
        return {d: v - values[key][d - 1] for d, v in values[key].items() if d - 1 in values[key]}

    want = {}
    for dataset in (1, 2, 3):
        for edge, source, target in edges:
            ends = [[k for k in series if k[:2] == (dataset, domain)] for domain in (source, target)]
            if not all(ends):
                continue
            found = []
            for s in ends[0]:
                for t in ends[1]:
                    for lag in range(8):
                        x, y = changes(s), changes(t)
                        both = [d for d in x if d + lag in y]
                        a, b = np.array([x[d] for d in both]), np.array([y[d + lag] for d in both])
                        if s != t and len(both) >= 20 and a.std() > 1e-9 * 60 and b.std() > 1e-9 * 60:
                            r = np.corrcoef(a, b)[0, 1]
                            found.append((-abs(round(r, 9)), lag, s[2], t[2], r, len(both)))
            best = min(found, default=(None,) * 6)
            want[dataset, edge] = (len({f[2:4] for f in found}), best[2], best[3], best[1], best[4], best[5])
    assert got.keys() == want.keys() and want[1, 0][1:4] == ("a", "late", 3) and want[2, 0][0] == 0
    for key in want:
        assert got[key][:4] == want[key][:4] and got[key][5] == want[key][5]
        assert got[key][4] == pytest.approx(want[key][4], abs=1e-9)


def test_alerts_do_not_depend_on_batches(spark, tmp_path):
    draw = np.random.default_rng(5)
    start = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(1200):
        entity = ("hot", None, "rare")[0 if i % 3 else int(draw.integers(3))]
        value = None if i % 50 == 7 else float(draw.normal(1e6, 1) + (30 if i % 97 == 0 else 0))
        rows.append((i, 1 + i % 2, " Assets" if i % 5 else "assets", entity, "m", value, None if i % 11 == 0 else start, start + dt.timedelta(minutes=i // 4)))
    rows += [(2000 + i, 9, "quality", "flat", "m", 0.1 if i < 30 else 5.0, start, start + dt.timedelta(days=1, minutes=i)) for i in range(32)]
    rows += [(3000, 1, "unknown", "hot", "m", 1e9, start, start)]
    schema = ("reading_id long, dataset_id long, domain string, entity_ref string, metric_name string, metric_value double, "
              "recorded_at timestamp, ingested_at timestamp")

    earlier, want = defaultdict(list), {}
    for r in sorted(rows, key=lambda r: (r[7], r[0])):
        if r[5] is None or r[2] == "unknown":
            continue
        seen = earlier[r[1], r[2].strip().lower(), r[3], r[4]]
        if len(seen) >= 15 and np.std(seen) > 1e-9 * abs(np.mean(seen)):
            away = (r[5] - np.mean(seen)) / np.std(seen)
            if abs(away) >= 2.5:
                want[r[0]] = (np.mean(seen), away, "high" if abs(away) >= 3.5 else "medium" if abs(away) >= 3 else "low")
        seen.append(r[5])
    assert len(want) > 10 and 2030 not in want and 2031 in want

    def check(found):
        got = {r["reading_id"]: r for r in found.collect()}
        assert got.keys() == want.keys() and len(got) == found.count()
        for i, (mean, away, severity) in want.items():
            assert (got[i]["expected_value"], got[i]["deviation"]) == pytest.approx((mean, away), rel=1e-6)
            assert got[i]["severity"] == severity

    spark.createDataFrame(rows, schema).repartition(5).write.parquet(str(tmp_path / "whole"))
    check(live_reading_alerts(spark, str(tmp_path / "whole"), str(tmp_path / "once")))
    arrivals = sorted(rows, key=lambda r: (r[7], r[0]))
    for cut in (slice(0, 401), slice(401, 410), slice(410, None)):
        spark.createDataFrame(arrivals[cut], schema).write.mode("append").parquet(str(tmp_path / "parts"))
        found = live_reading_alerts(spark, str(tmp_path / "parts"), str(tmp_path / "thrice"))
        if cut.stop is None:
            check(found)
    check(live_reading_alerts(spark, str(tmp_path / "parts"), str(tmp_path / "thrice")))  # nothing new arrived
