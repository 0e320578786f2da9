"""Model jobs over the hub: forecasts, anomalies and risk scores.

Each ``f(spark, base)`` returns a lazy DataFrame; the ``run_*`` jobs write the
results partitioned by dataset and domain and append a model-registry row.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import analytics as A
from meridian.operators import anomaly as N
from meridian.operators import risk as R
from meridian.operators import series as S
from meridian.sources.store import append_rows, registry_row, replace_scope, stored_table
from meridian.session import materialize
from meridian.sources.tables import load_datasets, load_readings


class ModelInputs:
    """The derived tables the model outputs build on, for one scope.

    Each table is built once per job and stored as Parquet in the session's
    checkpoint folder (cutting its lineage), so composite reports (board,
    signals, executive record) reuse stored results instead of re-planning the
    whole chain from readings for every use.
    """

    def __init__(self, readings: DataFrame, datasets: DataFrame, materialize: bool = True):
        self.readings = readings
        self.datasets = datasets
        self._materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._materialize else df

    @cached_property
    def daily(self) -> DataFrame:
        """Daily points of every metric series (one scan of the readings)."""
        return self._keep(A.daily_points(self.readings))

    @cached_property
    def rollup(self) -> DataFrame:
        """Per-metric counts, statistics and first entity (one scan of the readings)."""
        return self._keep(A.metric_rollup(self.readings))

    @cached_property
    def metrics(self) -> DataFrame:
        return A.domain_metrics(self.readings, self.datasets, self.rollup)

    @cached_property
    def features(self) -> DataFrame:
        return self._keep(A.entity_features(self.readings, self.datasets))

    @cached_property
    def zscore(self) -> DataFrame:
        return self._keep(N.anomaly_zscore(self.readings, self.datasets, self.daily, self.rollup))

    @cached_property
    def feature_alerts(self) -> DataFrame:
        return self._keep(N.feature_level_anomalies(self.features, self.zscore))

    @cached_property
    def alerts(self) -> DataFrame:
        return N.alerts(self.zscore, self.feature_alerts)

    @cached_property
    def forecasts_plan(self) -> DataFrame:
        """Straight-line forecasts as a lazy plan over the stored daily points."""
        return S.forecast_linear(self.readings, self.datasets, daily=self.daily)

    @cached_property
    def forecasts(self) -> DataFrame:
        """Forecasts stored once for reports that read them several times."""
        return self._keep(self.forecasts_plan)

    @cached_property
    def risk_plan(self) -> DataFrame:
        """Risk scores as a lazy plan over the stored features and alerts."""
        return R.risk_scores(self.features, self.alerts)

    @cached_property
    def risk(self) -> DataFrame:
        """Risk scores stored once for reports that read them several times."""
        return self._keep(self.risk_plan)


def model_inputs(spark: SparkSession, base: str, dataset_ids: list[int] | None = None,
                 materialize: bool = True) -> ModelInputs:
    return ModelInputs(load_readings(spark, base, dataset_ids), load_datasets(spark, base), materialize)


def gap_filled_series(spark: SparkSession, base: str) -> DataFrame:
    return S.gap_filled_series(load_readings(spark, base))


def forecast_linear(spark: SparkSession, base: str) -> DataFrame:
    return model_inputs(spark, base, materialize=False).forecasts


def forecast_smoothing(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return S.forecast_smoothing(m.readings, m.datasets)


def forecast_job(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base)
    return S.forecast_job(m.readings, m.datasets)


def anomaly_zscore(spark: SparkSession, base: str) -> DataFrame:
    return model_inputs(spark, base, materialize=False).zscore


def feature_level_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return model_inputs(spark, base, materialize=False).feature_alerts


def entity_anomaly_zscore(spark: SparkSession, base: str) -> DataFrame:
    return N.entity_anomaly_zscore(load_readings(spark, base))


def anomaly_isolation_forest(spark: SparkSession, base: str) -> DataFrame:
    return N.anomaly_isolation_forest(load_readings(spark, base))


def anomaly_detection_job(spark: SparkSession, base: str) -> DataFrame:
    m = model_inputs(spark, base, materialize=False)
    return N.anomaly_job(m.readings, m.features)


def risk_scores(spark: SparkSession, base: str) -> DataFrame:
    return model_inputs(spark, base).risk_plan


def risk_index(spark: SparkSession, base: str) -> DataFrame:
    return R.risk_index(model_inputs(spark, base).risk_plan)


def write_with_registry(spark: SparkSession, df: DataFrame, out_dir: str, table: str,
                        model_name: str, model_type: str, scope: list[int] | None,
                        params: dict) -> int:
    """Replace the stored rows of the datasets in scope and append a registry row; returns the rows written."""
    path = f"{out_dir.rstrip('/')}/{table}"
    replace_scope(df, path, scope)
    written = stored_table(spark, path, df.schema)  # may hold no rows
    if scope is not None:
        written = written.where(F.col("dataset_id").isin([int(i) for i in scope]))
    n = written.count()
    append_rows(registry_row(spark, model_name, model_type, scope, params, {"rows": n}, n),
                f"{out_dir.rstrip('/')}/model_registry")
    return n


def run_forecast_job(spark: SparkSession, base: str, out_dir: str, dataset_ids: list[int] | None = None) -> int:
    """Write forecasts (smoothing for long series, straight line for short) and a registry row."""
    m = model_inputs(spark, base, dataset_ids)
    return write_with_registry(spark, S.forecast_job(m.readings, m.datasets), out_dir, "forecasts",
                               "forecasting", "forecast", dataset_ids, {"horizon": S.HORIZON})


def run_anomaly_job(spark: SparkSession, base: str, out_dir: str, dataset_ids: list[int] | None = None) -> int:
    """Write anomalies (forest, z-score, feature level) and a registry row."""
    m = model_inputs(spark, base, dataset_ids)
    return write_with_registry(spark, N.anomaly_job(m.readings, m.features), out_dir, "anomalies",
                               "anomaly_detection", "anomaly", dataset_ids,
                               {"z_cut": N.Z_CUT, "contamination": 0.1, "trees": 100})


def run_risk_job(spark: SparkSession, base: str, out_dir: str, dataset_ids: list[int] | None = None) -> int:
    """Write risk scores (after the anomaly job's alerts) and a registry row."""
    m = model_inputs(spark, base, dataset_ids)
    return write_with_registry(spark, m.risk_plan, out_dir, "risk_scores", "unsupervised_risk", "risk",
                               dataset_ids, {"weights": R.WEIGHTS})
