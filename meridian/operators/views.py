"""Read surfaces over the model outputs: overviews, boards, top-k reports, executive record.

Every view is computed for all datasets in one job; top-k lists use a window
partitioned by dataset (or series) with ``row_number() <= k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions import severity_rank
from meridian.model import DOMAINS
from meridian.operators.analytics import METRIC_KEY, daily_points

def empty_strings() -> F.Column:
    return F.array().cast("array<string>")


def ml_overview(datasets: DataFrame, forecasts: DataFrame, alerts: DataFrame, risks: DataFrame) -> DataFrame:
    """Per dataset: forecast, anomaly, risk and high-risk row counts and domains with output."""
    tagged = (forecasts.select("dataset_id", "domain", F.lit("f").alias("k"), F.lit(None).cast("string").alias("lvl"))
              .unionByName(alerts.select("dataset_id", "domain", F.lit("a").alias("k"), F.lit(None).cast("string").alias("lvl")))
              .unionByName(risks.select("dataset_id", "domain", F.lit("r").alias("k"), F.col("risk_level").alias("lvl"))))
    agg = tagged.groupBy("dataset_id", "domain").agg(
        F.count_if(F.col("k") == "f").alias("f"), F.count_if(F.col("k") == "a").alias("a"),
        F.count_if(F.col("k") == "r").alias("r"),
        F.count_if((F.col("k") == "r") & (F.col("lvl") == "high")).alias("h"))
    per = agg.groupBy("dataset_id").agg(
        F.sum("f").alias("forecasts"), F.sum("a").alias("anomalies"), F.sum("r").alias("risks"),
        F.sum("h").alias("high_risks"), F.sort_array(F.collect_list("domain")).alias("domains"))
    return (datasets.select("dataset_id").join(per, "dataset_id", "left")
            .select("dataset_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in ("forecasts", "anomalies", "risks", "high_risks")],
                    F.coalesce("domains", empty_strings()).alias("domains")))


def severity_counts(alerts: DataFrame) -> DataFrame:
    """Per (dataset, domain) with alerts: counts by severity and total."""
    return alerts.groupBy("dataset_id", "domain").agg(
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") == "medium").alias("medium"),
        F.count_if(F.col("severity") == "low").alias("low"),
        F.count(F.lit(1)).alias("total"))


def worst_risk_per_domain(risks: DataFrame) -> DataFrame:
    """Highest-scoring entity per (dataset, domain), entity_id ascending on ties."""
    return risks.groupBy("dataset_id", "domain").agg(
        F.min_by(F.struct("entity_id", "risk_score"),
                 F.struct((-F.col("risk_score")).alias("s"), F.col("entity_id").alias("e"))).alias("w")) \
        .select("dataset_id", "domain", F.col("w.entity_id").alias("worst_entity"),
                F.col("w.risk_score").alias("worst_score"))


def final_forecast(forecasts: DataFrame) -> DataFrame:
    """Value at the latest forecast date per series."""
    return forecasts.groupBy(*METRIC_KEY).agg(F.max_by("forecast_value", "forecast_date").alias("forecast"))


def metric_board(metrics: DataFrame, forecasts: DataFrame, alerts: DataFrame, risks: DataFrame) -> DataFrame:
    """One row per (dataset, domain, metric) seen in metrics, forecasts or alerts."""
    cur = metrics.select("dataset_id", F.lower("domain").alias("domain"), "metric_name",
                         F.col("avg_value").alias("current"))
    fc = final_forecast(forecasts).withColumn("domain", F.lower("domain"))
    an = (alerts.withColumn("domain", F.lower("domain"))
          .groupBy(*METRIC_KEY).agg(F.count(F.lit(1)).alias("anomalies")))
    board = cur.join(fc, METRIC_KEY, "full_outer").join(an, METRIC_KEY, "full_outer")
    return (board.join(worst_risk_per_domain(risks), ["dataset_id", "domain"], "left")
            .select(*METRIC_KEY, "current", "forecast",
                    F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies"),
                    "worst_entity", "worst_score",
                    (F.col("current").isNotNull() & F.col("forecast").isNotNull()).alias("filled")))


def top_movers(features: DataFrame, k: int = 10) -> DataFrame:
    """Per dataset the ``k`` entity-metric features with the largest |trend_slope|."""
    w = Window.partitionBy("dataset_id").orderBy(
        F.abs(F.coalesce("trend_slope", F.lit(0.0))).desc(), "domain", "entity_ref", "metric_name")
    s = F.col("trend_slope")
    return (features.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("dataset_id", "rank", "domain", "entity_ref", "metric_name", "trend_slope",
                    F.when(s > 0, "rising").when(s < 0, "falling").when(s == 0, "flat")
                    .otherwise("unknown").alias("direction")))


def forecast_movement(forecasts: DataFrame) -> DataFrame:
    """Per forecast series: next and end values, direction (±2 %) and horizon in days."""
    agg = forecasts.groupBy(*METRIC_KEY).agg(
        F.min_by("forecast_value", "forecast_date").alias("next_value"),
        F.max_by("forecast_value", "forecast_date").alias("end_value"),
        F.countDistinct("forecast_date").cast("int").alias("horizon_days"))
    nv, ev = F.col("next_value"), F.col("end_value")
    return agg.select(*METRIC_KEY, "next_value", "end_value",
                      F.when(ev > 1.02 * nv, "rising").when(ev < 0.98 * nv, "falling")
                      .otherwise("flat").alias("direction"), "horizon_days")


def history_tail(readings: DataFrame, days: int = 14, daily: DataFrame | None = None) -> DataFrame:
    """Per daily series, the last ``days`` days of averages (null days dropped after the cut)."""
    pts = daily if daily is not None else daily_points(readings)
    w = Window.partitionBy(*METRIC_KEY).orderBy(F.col("day").desc())
    tail = (pts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= days)
            .where(F.col("avg_value").isNotNull()))
    agg = tail.groupBy(*METRIC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("day", "avg_value"))).alias("history"))
    last = F.element_at("history", -1)
    return agg.select(*METRIC_KEY, "history", last["day"].alias("last_day"),
                      last["avg_value"].alias("last_value"))


def headline_forecasts(forecasts: DataFrame, history: DataFrame, k: int = 5) -> DataFrame:
    """Per dataset the first ``k`` forecast series by (metric, domain) with band arrays."""
    series = forecasts.select(*METRIC_KEY).distinct()
    w = Window.partitionBy("dataset_id").orderBy("metric_name", "domain")
    pick = series.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
    arrays = (forecasts.join(pick, METRIC_KEY, "left_semi").groupBy(*METRIC_KEY)
              .agg(F.sort_array(F.collect_list(F.struct("forecast_date", "forecast_value",
                                                        "lower_bound", "upper_bound"))).alias("pts")))
    out = arrays.join(history.select(*METRIC_KEY, "last_value"), METRIC_KEY, "left")
    fv = F.element_at("pts", -1)["forecast_value"]
    lv = F.col("last_value")
    pct = F.when(lv.isNull() | (lv == 0), F.lit(None).cast("double")) \
        .otherwise(F.round((fv - lv) / F.abs(lv) * 100, 1))
    return out.select(*METRIC_KEY, "last_value", fv.alias("forecast_value"), pct.alias("pct_change"),
                      F.col("pts.forecast_date").alias("dates"), F.col("pts.forecast_value").alias("values"),
                      F.col("pts.lower_bound").alias("lower"), F.col("pts.upper_bound").alias("upper"))


def executive_counters(datasets: DataFrame, alerts: DataFrame, risks: DataFrame) -> DataFrame:
    """Per dataset and each of the eight domains: alerts, high alerts, entities at risk."""
    a = alerts.groupBy("dataset_id", "domain").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("severity") == "high").alias("high_alerts"))
    r = risks.groupBy("dataset_id", "domain").agg(
        F.count_if(F.col("risk_level").isin("high", "medium")).alias("at_risk"))
    grid = datasets.select("dataset_id", F.posexplode(F.array(*[F.lit(d) for d in DOMAINS])).alias("_p", "domain")) \
        .withColumn("domain_order", (F.col("_p") + 1).cast("int")).drop("_p")
    return (grid.join(a, ["dataset_id", "domain"], "left").join(r, ["dataset_id", "domain"], "left")
            .select("dataset_id", "domain", "domain_order",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("alerts", "high_alerts", "at_risk")]))


def top_alerts(alerts: DataFrame, k: int = 8) -> DataFrame:
    """Per dataset the ``k`` most urgent alerts: severity, newest date, then keys."""
    w = Window.partitionBy("dataset_id").orderBy(
        severity_rank("severity"), F.col("anomaly_date").desc_nulls_last(),
        F.col("domain").asc_nulls_first(), F.col("metric_name").asc_nulls_first(),
        F.col("entity_id").asc_nulls_first())
    return (alerts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("dataset_id", "rank", "domain", "entity_id", "metric_name", "anomaly_date",
                    "severity", "observed_value", "expected_value"))


def first_metric_slope(features: DataFrame) -> DataFrame:
    """Trend slope of the alphabetically first metric per (dataset, domain, entity)."""
    return features.groupBy("dataset_id", "domain", F.col("entity_ref").alias("entity_id")).agg(
        F.min_by("trend_slope", "metric_name").alias("trend_slope"))


def top_risks(risks: DataFrame, features: DataFrame, k: int = 5) -> DataFrame:
    """Per dataset the ``k`` highest-risk entities with their first metric's slope."""
    w = Window.partitionBy("dataset_id").orderBy(F.col("risk_score").desc_nulls_last(), "domain", "entity_id")
    top = risks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(first_metric_slope(features), ["dataset_id", "domain", "entity_id"], "left")
            .select("dataset_id", "rank", "domain", "entity_id", "risk_score", "risk_level", "trend_slope"))


def active_domains(datasets: DataFrame, risks: DataFrame, alerts: DataFrame, features: DataFrame) -> DataFrame:
    """Per dataset: domains active in the executive view, and the risk-only insight domains."""
    tagged = (risks.select("dataset_id", "domain", F.lit(True).alias("is_risk"))
              .unionByName(alerts.select("dataset_id", "domain", F.lit(False).alias("is_risk")))
              .unionByName(features.select("dataset_id", "domain", F.lit(False).alias("is_risk")))
              .groupBy("dataset_id", "domain").agg(F.max("is_risk").alias("is_risk")))
    per = tagged.groupBy("dataset_id").agg(
        F.sort_array(F.collect_list("domain")).alias("active_domains"),
        F.sort_array(F.collect_list(F.when(F.col("is_risk"), F.col("domain")))).alias("insight_domains"))
    return (datasets.select("dataset_id").join(per, "dataset_id", "left")
            .select("dataset_id", F.coalesce("active_domains", empty_strings()).alias("active_domains"),
                    F.coalesce("insight_domains", empty_strings()).alias("insight_domains")))


def domain_intelligence_rollup(metrics: DataFrame, forecasts: DataFrame, alerts: DataFrame, risks: DataFrame) -> DataFrame:
    """Everything a domain page shows, one row per item, in sections ``current``, ``forecast``, ``alert`` and ``risk``.

    ``value`` is the average, forecast, observed value or score; ``low`` and
    ``high`` are the range or band (of an alert: the expected value);
    ``level`` is a severity or risk level, and ``urgency`` orders alerts, 0 first.
    """
    def section(rows: DataFrame, name: str, **values) -> DataFrame:
        types = {"metric_name": "string", "entity_id": "string", "item_date": "date", "value": "double", "low": "double",
                 "high": "double", "level": "string", "urgency": "int"}
        return rows.select("dataset_id", "domain", F.lit(name).alias("section"), *[
            (F.lit(None) if (c := values.get(k)) is None else F.col(c) if isinstance(c, str) else c).cast(t).alias(k)
            for k, t in types.items()])

    parts = [
        section(metrics, "current", metric_name="metric_name", value="avg_value", low="min_value", high="max_value"),
        section(forecasts, "forecast", metric_name="metric_name", item_date="forecast_date", value="forecast_value",
                low="lower_bound", high="upper_bound"),
        section(alerts, "alert", metric_name="metric_name", entity_id="entity_id", item_date="anomaly_date",
                value="observed_value", low="expected_value", high="expected_value", level="severity",
                urgency=severity_rank("severity")),
        section(risks, "risk", entity_id="entity_id", value="risk_score", level="risk_level")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def domain_scores(risks: DataFrame) -> DataFrame:
    """Per (dataset, domain): 0.7 mean + 0.3 max of entity risk scores, clamped to 0..100."""
    return (risks.groupBy("dataset_id", "domain")
            .agg(F.avg("risk_score").alias("_m"), F.max("risk_score").alias("_x"))
            .select("dataset_id", "domain",
                    F.least(F.greatest(0.7 * F.col("_m") + 0.3 * F.col("_x"), F.lit(0.0)),
                            F.lit(100.0)).alias("domain_score")))


def executive_summary(datasets: DataFrame, index: DataFrame, counters: DataFrame, scores: DataFrame,
                      alerts_top: DataFrame, risks_top: DataFrame, headlines: DataFrame,
                      insights: DataFrame, n_insights: int = 3) -> DataFrame:
    """One executive record per dataset assembled from bounded per-dataset parts.

    Every nested list is already bounded (eight domains, top-8 alerts, top-5
    risks, five headlines, top-3 insights) before it is collected.
    """
    def nest(df: DataFrame, name: str, order_cols: list[str], fields: list[str]) -> DataFrame:
        return df.groupBy("dataset_id").agg(
            F.sort_array(F.collect_list(F.struct(*order_cols, *fields))).alias("_l")) \
            .select("dataset_id", F.transform("_l", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name))

    parts = [
        nest(counters, "domains", ["domain_order"], ["domain", "alerts", "high_alerts", "at_risk"]),
        nest(scores, "domain_scores", ["domain"], ["domain_score"]),
        nest(alerts_top.withColumnRenamed("rank", "alert_rank"), "top_alerts", ["alert_rank"],
             ["domain", "entity_id", "metric_name", "anomaly_date", "severity", "observed_value", "expected_value"]),
        nest(risks_top.withColumnRenamed("rank", "risk_rank"), "top_risks", ["risk_rank"],
             ["domain", "entity_id", "risk_score", "risk_level", "trend_slope"]),
        nest(headlines, "headline_forecasts", ["metric_name", "domain"],
             ["last_value", "forecast_value", "pct_change", "dates", "values"]),
        nest(insights.where(F.col("rank") <= n_insights).withColumnRenamed("rank", "insight_rank"),
             "top_insights", ["insight_rank"], ["root", "score", "is_loop", "narrative", "recommendation"]),
    ]
    a = F.col("alerts_total")
    out = datasets.select("dataset_id", "business_name", "industry").join(index, "dataset_id", "left")
    totals = counters.groupBy("dataset_id").agg(F.sum("alerts").alias("alerts_total"),
                                                F.sum("high_alerts").alias("high_alerts_total"),
                                                F.sum("at_risk").alias("entities_at_risk"))
    out = out.join(totals, "dataset_id", "left")
    for p in parts:
        out = out.join(p, "dataset_id", "left")
    return out.select("dataset_id", "business_name", "industry", "risk_index",
                      F.coalesce("band", F.lit("No signal")).alias("band"), "mean_score", "peak_score",
                      "peak_domain", F.coalesce(a, F.lit(0)).alias("open_alerts"),
                      F.coalesce("high_alerts_total", F.lit(0)).alias("high_alerts"),
                      F.coalesce("entities_at_risk", F.lit(0)).alias("entities_at_risk"),
                      "domains", "domain_scores", "top_alerts", "top_risks", "headline_forecasts", "top_insights")


def series_movement(readings: DataFrame) -> DataFrame:
    """Per daily series: first and last valid average, direction (±2 %) and relative movement."""
    pts = daily_points(readings).where(F.col("avg_value").isNotNull())
    agg = pts.groupBy(*METRIC_KEY).agg(F.min_by("avg_value", "day").alias("start_value"),
                                       F.max_by("avg_value", "day").alias("end_value"))
    s, e = F.col("start_value"), F.col("end_value")
    change = F.when(s != 0, (e - s) / F.abs(s))
    direction = (F.when(s.isNull() | e.isNull(), "unknown")
                 .when(s == 0, F.when(e > 0, "rising").when(e < 0, "falling").otherwise("flat"))
                 .when(change > 0.02, "rising").when(change < -0.02, "falling").otherwise("flat"))
    movement = F.when(s == 0, F.abs(e)).otherwise(F.abs((e - s) / s))
    return agg.select(*METRIC_KEY, "start_value", "end_value", (change * 100).alias("change_pct"),
                      direction.alias("direction"), movement.alias("movement"))


def trend_movement(readings: DataFrame, k: int = 4) -> DataFrame:
    """Per dataset: the strongest-moving series and other domains' series moving opposite or together.

    The anchor is the series with the largest relative movement (domain, metric
    break ties); every moving series of another domain goes to ``opposite`` or
    ``together`` by its direction, and the ``k`` strongest of each are kept.
    """
    mv = series_movement(readings)
    anchor = mv.groupBy("dataset_id").agg(F.min_by(F.struct("domain", "metric_name", "direction"),
                                                   F.struct(-F.col("movement"), F.col("domain"), F.col("metric_name")))
                                          .alias("_a"))
    anchor = anchor.select("dataset_id", F.col("_a.domain").alias("_ad"), F.col("_a.metric_name").alias("_am"),
                           F.col("_a.direction").alias("_adir"))
    j = mv.join(anchor, "dataset_id")
    is_anchor = (F.col("domain") == F.col("_ad")) & (F.col("metric_name") == F.col("_am"))
    moving = F.col("direction").isin("rising", "falling") & F.col("_adir").isin("rising", "falling")
    role = (F.when(is_anchor, "anchor")
            .when((F.col("domain") != F.col("_ad")) & moving,
                  F.when(F.col("direction") != F.col("_adir"), "opposite").otherwise("together")))
    tagged = j.withColumn("role", role).where(F.col("role").isNotNull())
    w = Window.partitionBy("dataset_id", "role").orderBy(F.col("movement").desc(), "domain", "metric_name")
    return (tagged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("dataset_id", "role", F.col("rank").cast("int"), "domain", "metric_name", "start_value",
                    "end_value", "change_pct", "direction", "movement"))


def entity_chart_points(features: DataFrame) -> DataFrame:
    """Chart-ready entity reads: average (null as 0), its magnitude and the slope's sign."""
    avg = F.coalesce(F.col("avg_value"), F.lit(0.0))
    s = F.col("trend_slope")
    return features.select("dataset_id", "domain", "entity_ref", "metric_name", avg.alias("avg_value"),
                           F.abs(avg).alias("magnitude"),
                           F.when(s > 0, 1).when(s < 0, -1).when(s == 0, 0).alias("slope_sign"))
