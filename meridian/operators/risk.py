"""Entity risk scores for assets and maintenance, and the per-dataset risk index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions import score_band

RISK_DOMAINS = ["assets", "maintenance"]
WEIGHTS = {"trend": 0.45, "volatility": 0.25, "anomaly": 0.30}
ENTITY = ["dataset_id", "domain", "entity_id"]


def anomaly_weights(alerts: DataFrame) -> DataFrame:
    """Per (dataset, domain, entity): sum of 3 per high, 2 per medium, 1 per other alert."""
    w = F.when(F.col("severity") == "high", 3).when(F.col("severity") == "medium", 2).otherwise(1)
    return (alerts.where(F.col("entity_id").isNotNull())
            .groupBy(*ENTITY).agg(F.sum(w).cast("double").alias("anom")))


def risk_components(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Unscaled trend, volatility and anomaly components per assets/maintenance entity."""
    ent = (features.where(F.col("domain").isin(RISK_DOMAINS))
           .groupBy("dataset_id", "domain", F.col("entity_ref").alias("entity_id"))
           .agg(F.coalesce(F.avg("trend_slope"), F.lit(0.0)).alias("S"),
                F.coalesce(F.avg("std_value"), F.lit(0.0)).alias("D"),
                F.coalesce(F.avg("avg_value"), F.lit(0.0)).alias("A")))
    trend = F.when(F.col("domain") == "assets", F.greatest(-F.col("S"), F.lit(0.0))) \
             .otherwise(F.greatest(F.col("S"), F.lit(0.0)))
    vol = F.when(F.abs("A") < 1e-9, F.lit(1.0)).otherwise(F.abs("D") / F.abs("A"))
    return (ent.join(anomaly_weights(alerts), ENTITY, "left")
            .select(*ENTITY, trend.alias("trend"), vol.alias("vol"),
                    F.coalesce("anom", F.lit(0.0)).alias("anom")))


def minmax(col: str) -> F.Column:
    """A component scaled to 0 to 1 between its bounds ``_<col>_min`` and ``_<col>_max``."""
    rng = F.col(f"_{col}_max") - F.col(f"_{col}_min")
    return F.when(rng < 1e-12, F.lit(0.0)).otherwise((F.col(col) - F.col(f"_{col}_min")) / rng)


def score_components(components: DataFrame, weights: dict[str, float] | None = None,
                     population: list[str] | None = None) -> DataFrame:
    """Min-max scale each component within its population and blend to a 0-100 score.

    Population bounds come from a grouped aggregate (one row per domain) joined
    back, not a window, so no task ever holds a whole domain.
    """
    weights = weights or WEIGHTS
    population = population or ["domain"]
    bounds = components.groupBy(*population).agg(
        *[F.min(c).alias(f"_{c}_min") for c in ("trend", "vol", "anom")],
        *[F.max(c).alias(f"_{c}_max") for c in ("trend", "vol", "anom")])
    scaled = components.join(F.broadcast(bounds), population).select(
        *ENTITY, minmax("trend").alias("trend_component"), minmax("vol").alias("volatility_component"),
        minmax("anom").alias("anomaly_component"))
    raw = 100.0 * (weights["trend"] * F.col("trend_component")
                   + weights["volatility"] * F.col("volatility_component")
                   + weights["anomaly"] * F.col("anomaly_component"))
    return scaled.select(*ENTITY, F.round(raw, 2).alias("risk_score"),
                         score_band(raw, 33.0, 66.0).alias("risk_level"),
                         "trend_component", "volatility_component", "anomaly_component",
                         F.lit("unsupervised_risk").alias("model_name"))


def risk_scores(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Risk 0-100 of every assets and maintenance entity relative to its domain."""
    return score_components(risk_components(features, alerts))


def risk_index(scores: DataFrame) -> DataFrame:
    """Per dataset: 0.7 mean + 0.3 max blended twice (entities to domains to dataset)."""
    dom = (scores.groupBy("dataset_id", "domain")
           .agg(F.avg("risk_score").alias("_m"), F.max("risk_score").alias("_x"))
           .select("dataset_id", "domain",
                   F.least(F.greatest(0.7 * F.col("_m") + 0.3 * F.col("_x"), F.lit(0.0)),
                           F.lit(100.0)).alias("domain_score")))
    ds = dom.groupBy("dataset_id").agg(
        F.avg("domain_score").alias("_m"), F.max("domain_score").alias("_x"),
        F.min_by("domain", F.struct(-F.col("domain_score"), F.col("domain"))).alias("peak_domain"),
        F.count(F.lit(1)).cast("int").alias("domain_count"))
    raw = F.least(F.greatest(0.7 * F.col("_m") + 0.3 * F.col("_x"), F.lit(0.0)), F.lit(100.0))
    idx = F.bround(raw, 0).cast("int")
    return ds.select("dataset_id", idx.alias("risk_index"),
                     F.when(idx < 34, "low").when(idx < 67, "elevated").otherwise("high").alias("band"),
                     F.round("_m", 1).alias("mean_score"), F.round("_x", 1).alias("peak_score"),
                     "peak_domain", "domain_count")
