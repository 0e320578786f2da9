"""Backtest of smoothing, shifted days for the forest, and numbers checked against sources."""

import datetime as dt

import numpy as np
import pytest

from meridian.operators import benchmarks as B
from meridian.operators import evaluation as E
from meridian.operators.anomaly import forest_flags

DAY = dt.date(2025, 1, 1)


def errors(values, alpha, beta, level, trend):
    out = []
    for v in values:
        out.append(v - level - trend)
        level, trend = level + trend + alpha * out[-1], trend + alpha * beta * out[-1]
    return np.array(out), level, trend


def test_smoothing_fits_start_values_and_weights():
    """The state after each end equals the best of a direct least-squares fit for every pair of weights."""
    values = np.random.default_rng(2).normal(size=40).cumsum() + 50
    for end, got in zip((33, 19), B.smoothing_states(values, [33, 19])):
        best = (np.inf,)
        for alpha in B.WEIGHTS:
            for beta in B.WEIGHTS:
                base, _, _ = errors(values[:end], alpha, beta, 0, 0)
                moves = np.stack([errors(0 * values[:end], alpha, beta, *s)[0] for s in ((1, 0), (0, 1))], axis=1)
                start = np.linalg.lstsq(moves, -base, rcond=None)[0]
                e, level, trend = errors(values[:end], alpha, beta, *start)
                best = min(best, ((e ** 2).sum(), level, trend, e.std()))
        assert got == pytest.approx(best[1:], abs=1e-6)


def series_rows(dataset, domain, values):
    return [(dataset, domain, "m", DAY + dt.timedelta(days=i), i, float(v)) for i, v in enumerate(values)]


def test_backtest_by_domain(spark):
    line, step = 3.0 * np.arange(40) + 7, np.repeat([5.0, 9.0], [12, 6])
    rows = series_rows(1, "assets", line) + series_rows(2, "quality", step) + series_rows(3, "quality", step[:16])
    series = spark.createDataFrame(rows, "dataset_id long, domain string, metric_name string, day date, position int, value double")
    got = {r["domain"]: r for r in B.smoothing_backtest(series).collect()}
    assert {d: (r["series"], r["folds"]) for d, r in got.items()} == {"assets": (1, 3), "quality": (1, 1), "all": (2, 4)}
    straight, stepped = got["assets"], got["quality"]
    for measure in ("line_mae", "line_rmse", "smoothing_mae", "smoothing_rmse"):
        assert straight[measure] == pytest.approx(0, abs=1e-9)
    assert straight["line_coverage"] == straight["smoothing_coverage"] == 1 and straight["naive_mae"] == pytest.approx(12)
    assert straight["smoothing_skill"] == pytest.approx(1)
    assert stepped["naive_mae"] == stepped["line_mae"] == pytest.approx(24 / 7) and stepped["line_rmse"] == pytest.approx(np.sqrt(96 / 7))
    assert stepped["line_coverage"] == pytest.approx(1 / 7) and stepped["smoothing_skill"] == pytest.approx(0, abs=1e-9)


def test_forest_injection_counts(spark):
    draw = np.random.default_rng(3)
    data = {1: draw.normal(size=30), 2: np.full(20, 4.0), 3: draw.normal(size=14)}
    points = spark.createDataFrame([r for d, v in data.items() for r in series_rows(d, "assets", v)],
                                   "dataset_id long, domain string, metric_name string, day date, position int, value double").repartition(4)
    got = {r["magnitude"]: r for r in B.forest_injection(points).collect()}
    assert sorted(got) == [2, 3, 5] and got == {r["magnitude"]: r for r in B.forest_injection(points).collect()}
    for magnitude, r in got.items():
        found = raw = false = 0
        for dataset in (1, 2):  # the third series is too short
            key, values = (dataset, "assets", "m"), data[dataset]
            shifted, days = B.shift_days(values, magnitude, np.random.default_rng([0, magnitude, *"|".join(map(str, key)).encode()]))
            assert len(set(days)) == 3 and min(days) >= 3 and max(days) < len(values) - 3
            assert np.flatnonzero(shifted != values).tolist() == days.tolist()
            flagged, usual = (set(np.flatnonzero(forest_flags(v, *key, 0.1, 100)[0])) for v in (shifted, values))
            found, raw, false = found + len(flagged & set(days)), raw + len(flagged - set(days)), false + len(flagged - set(days) - usual)
        assert tuple(r)[1:7] == (2, 6, found, 6 - found, raw, false)
        assert r["recall"] == found / 6 and r["precision"] == found / (found + false)
    assert got[5]["recall"] >= got[2]["recall"]


def test_numbers_are_looked_up_in_sources(spark):
    """Answers and passages are made up for this test."""
    scored = spark.createDataFrame([
        (1, "a", "in_scope", False, ["12", "4.0", "0.50", "3", "12"]), (2, "a", "in_scope", False, ["7.25", "5.0"]),
        (3, "a", "in_scope", True, ["99"]), (4, "a", "out_of_scope", False, ["88"]), (5, "b", "in_scope", True, []),
        (6, "c", "in_scope", False, ["10"]), (7, "c", "in_scope", False, [])],
        "answer_id long, run_name string, scope string, refusal boolean, numbers array<string>")
    passages = spark.createDataFrame([(1, ["about 3120 units", None, "4 of 0.5"]), (2, ["7.2 and 5"]), (6, [])], "answer_id long, passages array<string>")
    got = {r["answer_id"]: tuple(r)[2:] for r in E.answer_groundedness(scored, passages).collect()}
    assert got == {1: (["12", "4.0", "0.50", "12"], [], True, 0.5), 2: (["7.25", "5.0"], ["7.25"], False, 0.5), 3: (["99"], ["99"], None, 0.5),
                   4: (["88"], ["88"], False, 0.5), 5: ([], [], None, None), 6: (["10"], ["10"], False, 0.5), 7: ([], [], True, 0.5)}
