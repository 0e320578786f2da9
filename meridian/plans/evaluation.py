"""Evaluation jobs: retrieval, generation, detector, risk and forecast quality."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import anomaly as N
from meridian.operators import benchmarks as B
from meridian.operators import documents as D
from meridian.operators import evaluation as E
from meridian.operators import retrieval as RV
from meridian.operators import risk as R
from meridian.operators import series as S
from meridian.plans.ml import model_inputs
from meridian.session import materialize
from meridian.sources.tables import load_readings, read_table


def _questions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "questions")


def _gold(spark: SparkSession, base: str) -> DataFrame:
    return E.gold_chunk_resolution(_questions(spark, base), read_table(spark, base, "chunk_store"))


def _valid_chunks(spark: SparkSession, base: str) -> DataFrame:
    return D.valid_chunks(read_table(spark, base, "chunk_store"))


def ground_truth_check(spark: SparkSession, base: str) -> DataFrame:
    return E.ground_truth_check(_questions(spark, base))


def gold_chunk_resolution(spark: SparkSession, base: str) -> DataFrame:
    return _gold(spark, base)


def retrieval_metrics(spark: SparkSession, base: str) -> DataFrame:
    qs = _questions(spark, base)
    return E.retrieval_metrics(qs, _gold(spark, base), RV.retrieve_passages(qs, _valid_chunks(spark, base)))


def document_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    qs, chunks = _questions(spark, base), _valid_chunks(spark, base)
    return E.document_hit_rate(qs, _gold(spark, base), RV.retrieve_passages(qs, chunks), chunks)


def distance_separation(spark: SparkSession, base: str) -> DataFrame:
    qs = _questions(spark, base)
    return E.distance_separation(qs, RV.exact_vector_search(qs, _valid_chunks(spark, base)))


def cutoff_sweep(spark: SparkSession, base: str) -> DataFrame:
    qs = _questions(spark, base)
    return E.cutoff_sweep(qs, _gold(spark, base), RV.exact_vector_search(qs, _valid_chunks(spark, base)))


def answer_scoring(spark: SparkSession, base: str) -> DataFrame:
    return E.answer_scoring(read_table(spark, base, "answers"), _questions(spark, base))


def generation_rates(spark: SparkSession, base: str) -> DataFrame:
    answers = read_table(spark, base, "answers")
    return E.generation_rates(E.answer_scoring(answers, _questions(spark, base)), answers)


def retrieval_generation_matrix(spark: SparkSession, base: str) -> DataFrame:
    qs = _questions(spark, base)
    scored = E.answer_scoring(read_table(spark, base, "answers"), qs)
    return E.retrieval_generation_matrix(scored, _gold(spark, base), RV.retrieve_passages(qs, _valid_chunks(spark, base)))


def detector_profile(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base, materialize=False)
    return E.detector_profile(N.metric_points(m.readings, m.daily), m.zscore)


def anomaly_injection_benchmark(spark: SparkSession, base: str) -> DataFrame:
    return E.anomaly_injection_benchmark(N.metric_points(load_readings(spark, base)))


def answer_groundedness(spark: SparkSession, base: str) -> DataFrame:
    scored = E.answer_scoring(read_table(spark, base, "answers"), _questions(spark, base))
    return E.answer_groundedness(scored, read_table(spark, base, "answer_passages"))


def forecast_smoothing_backtest(spark: SparkSession, base: str) -> DataFrame:
    return B.smoothing_backtest(S.gap_filled_series(load_readings(spark, base)))


def forest_injection_benchmark(spark: SparkSession, base: str) -> DataFrame:
    return B.forest_injection(N.metric_points(load_readings(spark, base)))


def _components(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return R.risk_components(m.features, m.alerts)


def risk_distribution(spark: SparkSession, base: str) -> DataFrame:
    return E.risk_distribution(model_inputs(spark, base).risk_plan)


def weight_ablation(spark: SparkSession, base: str) -> DataFrame:
    return E.weight_ablation(_components(spark, base))


def leave_one_out_stability(spark: SparkSession, base: str) -> DataFrame:
    return E.leave_one_out_stability(materialize(_components(spark, base)))


def convergent_validity(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return E.convergent_validity(m.risk_plan, m.features)


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    return E.forecast_backtest(S.gap_filled_series(load_readings(spark, base)))


def _require_none(found: DataFrame, what: str) -> None:
    """Fail if there are rows; the error gives their number and the folder that lists them all."""
    found = materialize(found)
    if n := found.count():
        raise ValueError(f"{n} {what}, listed in {os.path.dirname(found.inputFiles()[0])}")


def require_clean_ground_truth(questions: DataFrame) -> None:
    """Fail an evaluation run when the question set has any structural problem."""
    _require_none(E.ground_truth_check(questions), "problems in the question set")


def require_resolved_gold(gold: DataFrame) -> None:
    """Fail an evaluation run when an answerable question has no gold chunk."""
    _require_none(gold.where(~gold["resolved"]), "questions without gold chunks")
