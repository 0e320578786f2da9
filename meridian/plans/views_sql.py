"""Independent DuckDB statements of the read-surface views (see ``hub_sql``)."""

from meridian.plans.hub_sql import DAILY, ENTITY_FEATURES_CORE, FORECAST_LINEAR_CORE, GAP_FILLED, RISK_CORE

# clean readings, daily points, features, alerts, risk, gap-filled series, forecasts, metrics
ALL_OUTPUTS = RISK_CORE + GAP_FILLED[len(DAILY):] + FORECAST_LINEAR_CORE[len(GAP_FILLED):] + """,
metrics AS (
  SELECT dataset_id, domain, metric_name, count(*) AS row_count, avg(metric_value) AS avg_value
  FROM clean GROUP BY ALL
)"""

ML_OVERVIEW_SQL = "WITH " + ALL_OUTPUTS + """,
tagged AS (
  SELECT dataset_id, domain, 'f' AS k, NULL AS lvl FROM forecasts
  UNION ALL SELECT dataset_id, domain, 'a', NULL FROM alerts
  UNION ALL SELECT dataset_id, domain, 'r', risk_level FROM risk
),
per AS (
  SELECT dataset_id, count(*) FILTER (WHERE k = 'f') AS forecasts, count(*) FILTER (WHERE k = 'a') AS anomalies,
         count(*) FILTER (WHERE k = 'r') AS risks, count(*) FILTER (WHERE k = 'r' AND lvl = 'high') AS high_risks,
         list_sort(list_distinct(list(domain))) AS domains
  FROM tagged GROUP BY dataset_id
)
SELECT d.dataset_id, coalesce(forecasts, 0) AS forecasts, coalesce(anomalies, 0) AS anomalies,
       coalesce(risks, 0) AS risks, coalesce(high_risks, 0) AS high_risks, coalesce(domains, []::VARCHAR[]) AS domains
FROM datasets d LEFT JOIN per USING (dataset_id)
"""

SEVERITY_COUNTS_SQL = "WITH " + ALL_OUTPUTS + """
SELECT dataset_id, domain, count(*) FILTER (WHERE severity = 'high') AS high,
       count(*) FILTER (WHERE severity = 'medium') AS medium, count(*) FILTER (WHERE severity = 'low') AS low,
       count(*) AS total
FROM alerts GROUP BY ALL
"""

METRIC_BOARD_SQL = "WITH " + ALL_OUTPUTS + """,
cur AS (SELECT dataset_id, lower(domain) AS domain, metric_name, avg_value AS current FROM metrics),
ffc AS (SELECT dataset_id, lower(domain) AS domain, metric_name, arg_max(forecast_value, forecast_date) AS forecast
       FROM forecasts GROUP BY ALL),
an AS (SELECT dataset_id, lower(domain) AS domain, metric_name, count(*) AS anomalies FROM alerts GROUP BY ALL),
keys AS (SELECT dataset_id, domain, metric_name FROM cur UNION SELECT dataset_id, domain, metric_name FROM ffc
         UNION SELECT dataset_id, domain, metric_name FROM an),
worst AS (SELECT dataset_id, domain, arg_min(entity_id, (-risk_score, entity_id)) AS worst_entity,
          max(risk_score) AS worst_score FROM risk GROUP BY ALL)
SELECT k.dataset_id, k.domain, k.metric_name, cur.current, ffc.forecast, coalesce(an.anomalies, 0) AS anomalies,
       w.worst_entity, w.worst_score, cur.current IS NOT NULL AND ffc.forecast IS NOT NULL AS filled
FROM keys k
LEFT JOIN cur USING (dataset_id, domain, metric_name)
LEFT JOIN ffc USING (dataset_id, domain, metric_name)
LEFT JOIN an USING (dataset_id, domain, metric_name)
LEFT JOIN worst w USING (dataset_id, domain)
"""

TOP_MOVERS_SQL = "WITH " + ALL_OUTPUTS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY abs(coalesce(trend_slope, 0)) DESC,
                               domain, entity_ref, metric_name) AS rank
  FROM features
)
SELECT dataset_id, CAST(rank AS INTEGER) AS rank, domain, entity_ref, metric_name, trend_slope,
       CASE WHEN trend_slope > 0 THEN 'rising' WHEN trend_slope < 0 THEN 'falling'
            WHEN trend_slope = 0 THEN 'flat' ELSE 'unknown' END AS direction
FROM ranked WHERE rank <= 10
"""

FORECAST_MOVEMENT_SQL = "WITH " + ALL_OUTPUTS + """,
m AS (
  SELECT dataset_id, domain, metric_name, arg_min(forecast_value, forecast_date) AS next_value,
         arg_max(forecast_value, forecast_date) AS end_value, CAST(count(DISTINCT forecast_date) AS INTEGER) AS horizon_days
  FROM forecasts GROUP BY ALL
)
SELECT dataset_id, domain, metric_name, next_value, end_value,
       CASE WHEN end_value > 1.02 * next_value THEN 'rising' WHEN end_value < 0.98 * next_value THEN 'falling'
            ELSE 'flat' END AS direction, horizon_days
FROM m
"""

HISTORY_CORE = DAILY + """,
tail AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id, domain, metric_name ORDER BY day DESC) AS r
                 FROM daily) WHERE r <= 14 AND avg_value IS NOT NULL
),
history AS (
  SELECT dataset_id, domain, metric_name,
         list({'day': day, 'avg_value': avg_value} ORDER BY day) AS history,
         max(day) AS last_day, arg_max(avg_value, day) AS last_value
  FROM tail GROUP BY ALL
)"""

HISTORY_TAIL_SQL = "WITH " + HISTORY_CORE + "\nSELECT * FROM history"

HEADLINE_FORECASTS_SQL = "WITH " + ALL_OUTPUTS + HISTORY_CORE[len(DAILY):] + """,
series AS (SELECT DISTINCT dataset_id, domain, metric_name FROM forecasts),
pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY metric_name, domain) AS r
                        FROM series) WHERE r <= 5),
arr AS (
  SELECT f.dataset_id, f.domain, f.metric_name, arg_max(forecast_value, forecast_date) AS forecast_value,
         list(forecast_date ORDER BY forecast_date) AS dates, list(forecast_value ORDER BY forecast_date) AS "values",
         list(lower_bound ORDER BY forecast_date) AS lower, list(upper_bound ORDER BY forecast_date) AS upper
  FROM forecasts f JOIN pick USING (dataset_id, domain, metric_name) GROUP BY ALL
)
SELECT a.dataset_id, a.domain, a.metric_name, h.last_value, a.forecast_value,
       CASE WHEN h.last_value IS NULL OR h.last_value = 0 THEN NULL
            ELSE round((a.forecast_value - h.last_value) / abs(h.last_value) * 100, 1) END AS pct_change,
       dates, "values", lower, upper
FROM arr a LEFT JOIN history h USING (dataset_id, domain, metric_name)
"""

EXECUTIVE_COUNTERS_SQL = "WITH " + ALL_OUTPUTS + """,
doms AS (SELECT * FROM (VALUES ('assets', 1), ('operations', 2), ('quality', 3), ('maintenance', 4),
         ('inventory', 5), ('workforce', 6), ('finance', 7), ('customers', 8)) t(domain, domain_order)),
a AS (SELECT dataset_id, domain, count(*) AS alerts, count(*) FILTER (WHERE severity = 'high') AS high_alerts
      FROM alerts GROUP BY ALL),
r AS (SELECT dataset_id, domain, count(*) FILTER (WHERE risk_level IN ('high', 'medium')) AS at_risk
      FROM risk GROUP BY ALL)
SELECT d.dataset_id, doms.domain, CAST(doms.domain_order AS INTEGER) AS domain_order,
       coalesce(a.alerts, 0) AS alerts, coalesce(a.high_alerts, 0) AS high_alerts, coalesce(r.at_risk, 0) AS at_risk
FROM datasets d CROSS JOIN doms
LEFT JOIN a ON a.dataset_id = d.dataset_id AND a.domain = doms.domain
LEFT JOIN r ON r.dataset_id = d.dataset_id AND r.domain = doms.domain
"""

TOP_ALERTS_SQL = "WITH " + ALL_OUTPUTS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY
      CASE severity WHEN 'high' THEN 0 WHEN 'medium' THEN 1 WHEN 'low' THEN 2 ELSE 3 END,
      anomaly_date DESC NULLS LAST, domain NULLS FIRST, metric_name NULLS FIRST, entity_id NULLS FIRST) AS rank
  FROM alerts
)
SELECT dataset_id, CAST(rank AS INTEGER) AS rank, domain, entity_id, metric_name, anomaly_date, severity,
       observed_value, expected_value
FROM ranked WHERE rank <= 8
"""

TOP_RISKS_SQL = "WITH " + ALL_OUTPUTS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY risk_score DESC NULLS LAST, domain, entity_id) AS rank
  FROM risk
),
fs AS (SELECT dataset_id, domain, entity_ref AS entity_id, arg_min_null(trend_slope, metric_name) AS trend_slope
       FROM features GROUP BY ALL)
SELECT r.dataset_id, CAST(rank AS INTEGER) AS rank, r.domain, r.entity_id, risk_score, risk_level, fs.trend_slope
FROM ranked r LEFT JOIN fs USING (dataset_id, domain, entity_id) WHERE rank <= 5
"""

ACTIVE_DOMAINS_SQL = "WITH " + ALL_OUTPUTS + """,
t AS (SELECT dataset_id, domain, true AS is_risk FROM risk
      UNION ALL SELECT dataset_id, domain, false FROM alerts
      UNION ALL SELECT dataset_id, domain, false FROM features),
per AS (SELECT dataset_id, list_sort(list_distinct(list(domain))) AS active_domains,
               list_sort(list_distinct(list(domain) FILTER (WHERE is_risk))) AS insight_domains
        FROM t GROUP BY dataset_id)
SELECT d.dataset_id, coalesce(active_domains, []::VARCHAR[]) AS active_domains,
       coalesce(insight_domains, []::VARCHAR[]) AS insight_domains
FROM datasets d LEFT JOIN per USING (dataset_id)
"""

TREND_MOVEMENT_SQL = "WITH " + DAILY + """,
mv AS (
  SELECT dataset_id, domain, metric_name, arg_min(value, day) AS start_value, arg_max(value, day) AS end_value
  FROM points GROUP BY ALL
),
mv2 AS (
  SELECT *, CASE WHEN start_value <> 0 THEN (end_value - start_value) / abs(start_value) END AS ch,
         CASE WHEN start_value IS NULL OR end_value IS NULL THEN 'unknown'
              WHEN start_value = 0 THEN CASE WHEN end_value > 0 THEN 'rising' WHEN end_value < 0 THEN 'falling'
                                             ELSE 'flat' END
              WHEN (end_value - start_value) / abs(start_value) > 0.02 THEN 'rising'
              WHEN (end_value - start_value) / abs(start_value) < -0.02 THEN 'falling' ELSE 'flat' END AS direction,
         CASE WHEN start_value = 0 THEN abs(end_value) ELSE abs((end_value - start_value) / start_value) END AS movement
  FROM mv
),
anchor AS (
  SELECT dataset_id, arg_min(domain, (-movement, domain, metric_name)) AS ad,
         arg_min(metric_name, (-movement, domain, metric_name)) AS am,
         arg_min(direction, (-movement, domain, metric_name)) AS adir
  FROM mv2 GROUP BY 1
),
tagged AS (
  SELECT m.*, CASE WHEN m.domain = a.ad AND m.metric_name = a.am THEN 'anchor'
                   WHEN m.domain <> a.ad AND m.direction IN ('rising', 'falling') AND a.adir IN ('rising', 'falling')
                     THEN CASE WHEN m.direction <> a.adir THEN 'opposite' ELSE 'together' END END AS role
  FROM mv2 m JOIN anchor a USING (dataset_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, role ORDER BY movement DESC, domain, metric_name) AS rank
  FROM tagged WHERE role IS NOT NULL
)
SELECT dataset_id, role, CAST(rank AS INTEGER) AS rank, domain, metric_name, start_value, end_value,
       ch * 100 AS change_pct, direction, movement
FROM ranked WHERE rank <= 4
"""

ENTITY_CHART_POINTS_SQL = "WITH " + ENTITY_FEATURES_CORE + """
SELECT dataset_id, domain, entity_ref, metric_name, coalesce(avg_value, 0.0) AS avg_value,
       abs(coalesce(avg_value, 0.0)) AS magnitude,
       CAST(CASE WHEN trend_slope > 0 THEN 1 WHEN trend_slope < 0 THEN -1 WHEN trend_slope = 0 THEN 0 END AS INTEGER)
         AS slope_sign
FROM features
"""
