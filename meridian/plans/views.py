"""Read-surface jobs: overviews, boards, top-k reports over the model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import views as V
from meridian.plans.ml import model_inputs
from meridian.sources.tables import load_readings


def ml_overview(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return V.ml_overview(m.datasets, m.forecasts_plan, m.alerts, m.risk_plan)


def severity_counts(spark: SparkSession, base: str) -> DataFrame:
    return V.severity_counts(model_inputs(spark, base).alerts)


def metric_board(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return V.metric_board(m.metrics, m.forecasts_plan, m.alerts, m.risk_plan)


def top_movers(spark: SparkSession, base: str) -> DataFrame:
    return V.top_movers(model_inputs(spark, base).features)


def forecast_movement(spark: SparkSession, base: str) -> DataFrame:
    return V.forecast_movement(model_inputs(spark, base).forecasts_plan)


def history_tail(spark: SparkSession, base: str) -> DataFrame:
    return V.history_tail(load_readings(spark, base))


def headline_forecasts(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return V.headline_forecasts(m.forecasts_plan, V.history_tail(m.readings, daily=m.daily))


def executive_counters(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return V.executive_counters(m.datasets, m.alerts, m.risk_plan)


def top_alerts(spark: SparkSession, base: str) -> DataFrame:
    return V.top_alerts(model_inputs(spark, base).alerts)


def top_risks(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return V.top_risks(m.risk_plan, m.features)


def active_domains(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return V.active_domains(m.datasets, m.risk_plan, m.alerts, m.features)


def domain_intelligence_rollup(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return V.domain_intelligence_rollup(m.metrics, m.forecasts_plan, m.alerts, m.risk_plan)


def trend_movement(spark: SparkSession, base: str) -> DataFrame:
    return V.trend_movement(load_readings(spark, base))


def entity_chart_points(spark: SparkSession, base: str) -> DataFrame:
    return V.entity_chart_points(model_inputs(spark, base, materialize=False).features)
