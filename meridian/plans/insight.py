"""Insight jobs: graph, signals, impact walk, scored and narrated insights, executive record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import insight as I
from meridian.operators import risk as R
from meridian.operators import views as V
from meridian.operators.analytics import daily_points
from meridian.operators.evidence import edge_evidence
from meridian.plans.ml import ModelInputs, model_inputs
from meridian.session import materialize
from meridian.sources.tables import load_readings, read_table


def graph(spark: SparkSession, base: str) -> DataFrame:
    """The normalised dependency graph."""
    return I.graph_load(read_table(spark, base, "domain_edges"))


graph_load = graph


def graph_edge_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Each edge of the graph held against the daily series of every dataset."""
    return edge_evidence(materialize(daily_points(load_readings(spark, base))), graph(spark, base))


def _signals(m: ModelInputs) -> DataFrame:
    return I.domain_signals(m.forecasts, m.alerts, m.risk)


def domain_signals(spark: SparkSession, base: str) -> DataFrame:
    return _signals(model_inputs(spark, base))


def impact_paths(spark: SparkSession, base: str) -> DataFrame:
    return I.impact_paths(_signals(model_inputs(spark, base)), graph(spark, base))


def _insights(spark: SparkSession, base: str, m: ModelInputs):
    sig = _signals(m)
    paths = I.impact_paths(sig, graph(spark, base))
    return sig, paths, I.insight_scores(sig, paths)


def insight_scores(spark: SparkSession, base: str) -> DataFrame:
    return _insights(spark, base, model_inputs(spark, base))[2]


def feedback_loop_merge(spark: SparkSession, base: str) -> DataFrame:
    _, paths, scores = _insights(spark, base, model_inputs(spark, base))
    return I.feedback_loop_merge(scores, paths)


def _narratives(spark: SparkSession, base: str, m: ModelInputs) -> DataFrame:
    sig, paths, scores = _insights(spark, base, m)
    merged = I.feedback_loop_merge(scores, paths)
    return I.insight_narratives(merged, paths, sig, graph(spark, base), m.metrics)


def insight_narratives(spark: SparkSession, base: str) -> DataFrame:
    return _narratives(spark, base, model_inputs(spark, base))


def executive_summary(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    risk, alerts = m.risk, m.alerts
    return V.executive_summary(
        m.datasets, R.risk_index(risk), V.executive_counters(m.datasets, alerts, risk), V.domain_scores(risk),
        V.top_alerts(alerts), V.top_risks(risk, m.features),
        V.headline_forecasts(m.forecasts, V.history_tail(m.readings, daily=m.daily)), _narratives(spark, base, m))
