"""Scheduled jobs in dependency order: hub tables, then forecasts, anomalies and risk."""

from __future__ import annotations

from pyspark.sql import SparkSession

from meridian.plans.hub import run_analytics
from meridian.plans.ml import run_anomaly_job, run_forecast_job, run_risk_job


def run_all(spark: SparkSession, base: str, out_dir: str, dataset_ids: list[int] | None = None) -> dict:
    """Metrics, trend and features, then forecasts, anomalies and risk (risk reads alerts).

    Every step replaces only the partitions of the datasets in scope, so a rerun
    of the same scope leaves the stored tables unchanged.
    """
    paths = run_analytics(spark, base, out_dir, dataset_ids)
    counts = {
        "forecasts": run_forecast_job(spark, base, out_dir, dataset_ids),
        "anomalies": run_anomaly_job(spark, base, out_dir, dataset_ids),
        "risk_scores": run_risk_job(spark, base, out_dir, dataset_ids),
    }
    return {"tables": paths, "rows": counts}
