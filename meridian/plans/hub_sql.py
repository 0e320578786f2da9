"""Independent DuckDB statements of what the hub and model queries return.

Each constant is a SQL query over the stored tables registered as views under
their own names (``readings``, ``datasets``, ...).  Tests run them next to the
Spark operators and compare the rows.
"""

KNOWN = "('assets','operations','quality','maintenance','inventory','workforce','finance','customers')"

CLEAN_READINGS = f"""
clean AS (
  SELECT * REPLACE (lower(trim(domain)) AS domain) FROM readings
  WHERE lower(trim(domain)) IN {KNOWN}
)"""

DAILY = CLEAN_READINGS + """,
daily AS (
  SELECT dataset_id, domain, metric_name, CAST(timezone('UTC', recorded_at) AS DATE) AS day,
         count(*) AS row_count, sum(metric_value) AS sum_value, avg(metric_value) AS avg_value
  FROM clean WHERE recorded_at IS NOT NULL GROUP BY ALL
),
points AS (SELECT dataset_id, domain, metric_name, day, avg_value AS value FROM daily WHERE avg_value IS NOT NULL)"""

DOMAIN_METRICS_SQL = "WITH " + CLEAN_READINGS + """
SELECT c.dataset_id, d.business_name, d.industry, c.domain, c.metric_name,
       count(*) AS row_count, count(DISTINCT entity_ref) AS distinct_entities,
       count(*) FILTER (WHERE metric_value IS NULL) AS null_value_count,
       sum(metric_value) AS sum_value, avg(metric_value) AS avg_value,
       min(metric_value) AS min_value, max(metric_value) AS max_value
FROM clean c LEFT JOIN datasets d USING (dataset_id)
GROUP BY c.dataset_id, d.business_name, d.industry, c.domain, c.metric_name
"""

DAILY_TREND_SQL = "WITH " + DAILY + """
SELECT t.dataset_id, d.business_name, d.industry, t.domain, t.metric_name, t.day,
       t.row_count, t.sum_value, t.avg_value
FROM daily t LEFT JOIN datasets d USING (dataset_id)
"""

ENTITY_FEATURES_CORE = CLEAN_READINGS + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, domain, entity_ref, metric_name
                               ORDER BY recorded_at NULLS FIRST, row_idx, reading_id) AS x
  FROM clean WHERE metric_value IS NOT NULL
),
features AS (
  SELECT dataset_id, domain, entity_ref, metric_name, count(*) AS obs_count,
         avg(metric_value) AS avg_value, stddev_samp(metric_value) AS std_value,
         min(metric_value) AS min_value, max(metric_value) AS max_value,
         arg_max(metric_value, x) AS last_value,
         CASE WHEN count(*) >= 2 THEN regr_slope(metric_value, x) END AS trend_slope
  FROM ordered GROUP BY ALL
)"""

ENTITY_FEATURES_SQL = "WITH " + ENTITY_FEATURES_CORE + """
SELECT f.dataset_id, d.business_name, d.industry, f.domain, f.entity_ref, f.metric_name,
       obs_count, avg_value, std_value, min_value, max_value, last_value, trend_slope
FROM features f LEFT JOIN datasets d USING (dataset_id)
"""

DOMAIN_METRIC_SUMMARY_SQL = "WITH " + CLEAN_READINGS + """
SELECT dataset_id, domain, metric_name, count(*) AS reading_count,
       count(DISTINCT entity_ref) AS entity_count, avg(metric_value) AS avg_value,
       min(metric_value) AS min_value, max(metric_value) AS max_value
FROM clean WHERE metric_value IS NOT NULL GROUP BY ALL
"""

ENTITY_READING_SUMMARY_SQL = "WITH " + CLEAN_READINGS + """
SELECT dataset_id, domain, entity_ref, count(*) AS reading_count,
       CAST(count(DISTINCT metric_name) AS INTEGER) AS metric_count,
       list_sort(list_distinct(list(metric_name))) AS metrics
FROM clean GROUP BY ALL
"""

SERIES_STATISTICS_SQL = "WITH " + DAILY + """
SELECT dataset_id, domain, metric_name, count(*) AS n_days, avg(value) AS mean_value,
       stddev_pop(value) AS std_pop, median(value) AS median_value,
       min(day) AS first_day, max(day) AS last_day
FROM points GROUP BY ALL
"""

ACTIVE_DAY_RANGE_SQL = "WITH " + CLEAN_READINGS + """,
days AS (
  SELECT dataset_id, min(CAST(timezone('UTC', recorded_at) AS DATE)) AS first_day,
         max(CAST(timezone('UTC', recorded_at) AS DATE)) AS last_day,
         count(DISTINCT CAST(timezone('UTC', recorded_at) AS DATE)) AS active_days
  FROM clean WHERE recorded_at IS NOT NULL GROUP BY dataset_id
)
SELECT d.dataset_id, d.business_name, first_day, last_day, coalesce(active_days, 0) AS active_days
FROM datasets d LEFT JOIN days USING (dataset_id)
"""

DATASET_OVERVIEW_SQL = "WITH " + CLEAN_READINGS + """,
per AS (SELECT dataset_id, count(*) AS n, list_sort(list_distinct(list(domain))) AS domains
        FROM clean GROUP BY dataset_id)
SELECT d.dataset_id, d.business_name, d.industry, coalesce(n, 0) AS reading_count,
       coalesce(domains, []::VARCHAR[]) AS domains
FROM datasets d LEFT JOIN per USING (dataset_id)
"""

HUB_LOAD_SQL = f"""
WITH t AS (
  SELECT dataset_id, lower(trim(domain)) AS d, coalesce(lower(trim(domain)) IN {KNOWN}, false) AS ok
  FROM readings
)
SELECT dataset_id, d AS domain, count(*) AS loaded_rows, 0 AS rejected_rows FROM t WHERE ok GROUP BY ALL
UNION ALL
SELECT dataset_id, NULL AS domain, 0 AS loaded_rows, count(*) AS rejected_rows FROM t WHERE NOT ok GROUP BY ALL
"""

READINGS_PAGE_SQL = "WITH " + CLEAN_READINGS + """,
pick AS (SELECT dataset_id, domain FROM clean ORDER BY dataset_id, domain LIMIT 1),
page AS (
  SELECT c.* FROM clean c JOIN pick USING (dataset_id, domain)
  ORDER BY recorded_at ASC NULLS LAST, entity_ref, reading_id LIMIT 200
)
SELECT CAST(row_number() OVER (ORDER BY recorded_at ASC NULLS LAST, entity_ref, reading_id) AS INTEGER) AS rank,
       reading_id, entity_ref, metric_name, metric_value, attributes, recorded_at
FROM page
"""

GAP_FILLED = DAILY + """,
span AS (
  SELECT dataset_id, domain, metric_name, min(day) AS d0, max(day) AS d1
  FROM daily GROUP BY ALL HAVING count(avg_value) > 0
),
cal AS (
  SELECT dataset_id, domain, metric_name, d0, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span
),
joined AS (
  SELECT c.*, p.value FROM cal c
  LEFT JOIN points p USING (dataset_id, domain, metric_name, day)
),
nb AS (
  SELECT j.*,
    (SELECT max(p.day) FROM points p WHERE p.dataset_id = j.dataset_id AND p.domain = j.domain
       AND p.metric_name = j.metric_name AND p.day <= j.day) AS pd,
    (SELECT min(p.day) FROM points p WHERE p.dataset_id = j.dataset_id AND p.domain = j.domain
       AND p.metric_name = j.metric_name AND p.day >= j.day) AS nd
  FROM joined j
),
filled AS (
  SELECT nb.dataset_id, nb.domain, nb.metric_name, nb.day,
         CAST(nb.day - nb.d0 AS INTEGER) AS position,
         CASE WHEN nb.value IS NOT NULL THEN nb.value
              WHEN pv.value IS NOT NULL AND nv.value IS NOT NULL
                THEN pv.value + (nv.value - pv.value) * (nb.day - nb.pd) / (nb.nd - nb.pd)
              ELSE coalesce(pv.value, nv.value) END AS value,
         nb.value IS NULL AS filled
  FROM nb
  LEFT JOIN points pv ON pv.dataset_id = nb.dataset_id AND pv.domain = nb.domain
       AND pv.metric_name = nb.metric_name AND pv.day = nb.pd
  LEFT JOIN points nv ON nv.dataset_id = nb.dataset_id AND nv.domain = nb.domain
       AND nv.metric_name = nb.metric_name AND nv.day = nb.nd
)"""

GAP_FILLED_SERIES_SQL = "WITH " + GAP_FILLED + "\nSELECT * FROM filled"

FORECAST_LINEAR_CORE = GAP_FILLED + """,
fit AS (
  SELECT dataset_id, domain, metric_name, count(*) AS n, max(day) AS last_day,
         regr_slope(value, position) AS b, regr_intercept(value, position) AS a
  FROM filled GROUP BY ALL HAVING count(*) >= 3
),
res AS (
  SELECT f.dataset_id, f.domain, f.metric_name, stddev_pop(g.value - (f.a + f.b * g.position)) AS s
  FROM fit f JOIN filled g USING (dataset_id, domain, metric_name) GROUP BY ALL
),
fc AS (
  SELECT f.dataset_id, f.domain, f.metric_name, CAST(f.last_day + CAST(h AS INTEGER) AS DATE) AS forecast_date,
         f.a + f.b * (f.n - 1 + h) AS forecast_value, r.s
  FROM fit f JOIN res r USING (dataset_id, domain, metric_name), range(1, 8) t(h)
),
forecasts AS (
  SELECT dataset_id, domain, metric_name, forecast_date, forecast_value,
         forecast_value - 1.96 * s AS lower_bound, forecast_value + 1.96 * s AS upper_bound,
         'linear_trend' AS model_name
  FROM fc
)"""

FORECAST_LINEAR_SQL = "WITH " + FORECAST_LINEAR_CORE + """
SELECT f.dataset_id, d.business_name, d.industry, f.domain, f.metric_name, forecast_date,
       forecast_value, lower_bound, upper_bound, model_name
FROM forecasts f LEFT JOIN datasets d USING (dataset_id)
"""

ZSCORE_CORE = DAILY + """,
stats AS (
  SELECT dataset_id, domain, metric_name, avg(value) AS mu, stddev_pop(value) AS sd
  FROM points GROUP BY ALL HAVING count(*) >= 4 AND stddev_pop(value) > 0
),
ent AS (SELECT dataset_id, domain, metric_name, min(entity_ref) AS entity_id FROM clean GROUP BY ALL),
zrows AS (
  SELECT p.dataset_id, p.domain, e.entity_id, p.metric_name, p.day AS anomaly_date,
         p.value AS observed_value, s.mu AS expected_value, (p.value - s.mu) / s.sd AS deviation,
         CASE WHEN abs((p.value - s.mu) / s.sd) >= 3.5 THEN 'high'
              WHEN abs((p.value - s.mu) / s.sd) >= 3.0 THEN 'medium' ELSE 'low' END AS severity,
         'zscore' AS method
  FROM points p JOIN stats s USING (dataset_id, domain, metric_name)
  LEFT JOIN ent e USING (dataset_id, domain, metric_name)
  WHERE abs((p.value - s.mu) / s.sd) >= 2.5
)"""

ANOMALY_ZSCORE_SQL = "WITH " + ZSCORE_CORE + """
SELECT z.dataset_id, d.business_name, d.industry, z.domain, z.entity_id, z.metric_name,
       anomaly_date, observed_value, expected_value, deviation, severity, method
FROM zrows z LEFT JOIN datasets d USING (dataset_id)
"""

FEATURE_ALERTS_CORE = ZSCORE_CORE + """,
""" + ENTITY_FEATURES_CORE.replace(CLEAN_READINGS + ",", "", 1) + """,
fstats AS (
  SELECT dataset_id, domain, metric_name, avg(last_value) AS mu, stddev_pop(last_value) AS sd
  FROM features GROUP BY ALL HAVING count(*) >= 4 AND stddev_pop(last_value) > 0
),
frows AS (
  SELECT f.dataset_id, f.domain, f.entity_ref AS entity_id, f.metric_name, CAST(NULL AS DATE) AS anomaly_date,
         f.last_value AS observed_value, s.mu AS expected_value, (f.last_value - s.mu) / s.sd AS deviation,
         CASE WHEN abs((f.last_value - s.mu) / s.sd) >= 3.5 THEN 'high'
              WHEN abs((f.last_value - s.mu) / s.sd) >= 3.0 THEN 'medium' ELSE 'low' END AS severity,
         'zscore' AS method
  FROM features f JOIN fstats s USING (dataset_id, domain, metric_name)
  WHERE abs((f.last_value - s.mu) / s.sd) >= 2.5
    AND NOT EXISTS (SELECT 1 FROM zrows z WHERE z.dataset_id IS NOT DISTINCT FROM f.dataset_id
        AND z.domain IS NOT DISTINCT FROM f.domain AND z.entity_id IS NOT DISTINCT FROM f.entity_ref
        AND z.metric_name IS NOT DISTINCT FROM f.metric_name)
),
alerts AS (
  SELECT dataset_id, domain, entity_id, metric_name, anomaly_date, observed_value, expected_value,
         deviation, severity, method FROM zrows
  UNION ALL SELECT * FROM frows
)"""

FEATURE_LEVEL_ANOMALIES_SQL = "WITH " + FEATURE_ALERTS_CORE + "\nSELECT * FROM frows"

ENTITY_ANOMALY_ZSCORE_SQL = "WITH " + CLEAN_READINGS + """,
p AS (
  SELECT dataset_id, domain, entity_ref, metric_name, CAST(timezone('UTC', recorded_at) AS DATE) AS day,
         avg(metric_value) AS value
  FROM clean WHERE recorded_at IS NOT NULL GROUP BY ALL HAVING avg(metric_value) IS NOT NULL
),
s AS (
  SELECT dataset_id, domain, entity_ref, metric_name, avg(value) AS mu, stddev_pop(value) AS sd
  FROM p GROUP BY ALL HAVING count(*) >= 4 AND stddev_pop(value) > 0
)
SELECT p.dataset_id, p.domain, p.entity_ref, p.metric_name, p.day AS anomaly_date,
       p.value AS observed_value, s.mu AS expected_value, (p.value - s.mu) / s.sd AS deviation,
       CASE WHEN abs((p.value - s.mu) / s.sd) >= 3.5 THEN 'high'
            WHEN abs((p.value - s.mu) / s.sd) >= 3.0 THEN 'medium' ELSE 'low' END AS severity
FROM p JOIN s USING (dataset_id, domain, entity_ref, metric_name)
WHERE abs((p.value - s.mu) / s.sd) >= 2.5
"""

RISK_CORE = FEATURE_ALERTS_CORE + """,
rent AS (
  SELECT dataset_id, domain, entity_ref AS entity_id,
         coalesce(avg(trend_slope), 0) AS slope_m, coalesce(avg(std_value), 0) AS std_m, coalesce(avg(avg_value), 0) AS avg_m
  FROM features WHERE domain IN ('assets', 'maintenance') GROUP BY ALL
),
aw AS (
  SELECT dataset_id, domain, entity_id,
         sum(CASE severity WHEN 'high' THEN 3 WHEN 'medium' THEN 2 ELSE 1 END) AS anom
  FROM alerts WHERE entity_id IS NOT NULL GROUP BY ALL
),
comp AS (
  SELECT e.dataset_id, e.domain, e.entity_id,
         CASE WHEN e.domain = 'assets' THEN greatest(-slope_m, 0.0) ELSE greatest(slope_m, 0.0) END AS trend,
         CASE WHEN abs(avg_m) < 1e-9 THEN 1.0 ELSE abs(std_m) / abs(avg_m) END AS vol,
         coalesce(aw.anom, 0) AS anom
  FROM rent e LEFT JOIN aw USING (dataset_id, domain, entity_id)
),
b AS (
  SELECT domain, min(trend) t0, max(trend) t1, min(vol) v0, max(vol) v1, min(anom) a0, max(anom) a1
  FROM comp GROUP BY domain
),
scaled AS (
  SELECT c.dataset_id, c.domain, c.entity_id,
         CASE WHEN t1 - t0 < 1e-12 THEN 0 ELSE (trend - t0) / (t1 - t0) END AS tc,
         CASE WHEN v1 - v0 < 1e-12 THEN 0 ELSE (vol - v0) / (v1 - v0) END AS vc,
         CASE WHEN a1 - a0 < 1e-12 THEN 0 ELSE (anom - a0) / (a1 - a0) END AS ac
  FROM comp c JOIN b USING (domain)
),
risk AS (
  SELECT dataset_id, domain, entity_id, round(100 * (0.45 * tc + 0.25 * vc + 0.30 * ac), 2) AS risk_score,
         CASE WHEN 100 * (0.45 * tc + 0.25 * vc + 0.30 * ac) >= 66 THEN 'high'
              WHEN 100 * (0.45 * tc + 0.25 * vc + 0.30 * ac) >= 33 THEN 'medium' ELSE 'low' END AS risk_level,
         tc AS trend_component, vc AS volatility_component, ac AS anomaly_component,
         'unsupervised_risk' AS model_name
  FROM scaled
)"""

RISK_SCORES_SQL = "WITH " + RISK_CORE + "\nSELECT * FROM risk"

RISK_INDEX_SQL = "WITH " + RISK_CORE + """,
dom AS (
  SELECT dataset_id, domain, least(greatest(0.7 * avg(risk_score) + 0.3 * max(risk_score), 0), 100) AS ds
  FROM risk GROUP BY ALL
),
agg AS (
  SELECT dataset_id, avg(ds) AS m, max(ds) AS x, arg_min(domain, (-ds, domain)) AS peak_domain,
         CAST(count(*) AS INTEGER) AS domain_count
  FROM dom GROUP BY dataset_id
),
idx AS (SELECT *, CAST(round_even(least(greatest(0.7 * m + 0.3 * x, 0), 100), 0) AS INTEGER) AS risk_index FROM agg)
SELECT dataset_id, risk_index,
       CASE WHEN risk_index < 34 THEN 'low' WHEN risk_index < 67 THEN 'elevated' ELSE 'high' END AS band,
       round(m, 1) AS mean_score, round(x, 1) AS peak_score, peak_domain, domain_count
FROM idx
"""

STREAMING_DAILY_TREND_SQL = "WITH " + DAILY + """
SELECT dataset_id, domain, metric_name, day, row_count, sum_value, avg_value FROM daily
"""

def _registry_values() -> str:
    from meridian.model import DOMAINS, REGISTRY_FEATURES
    return ", ".join(f"('{d}', '{name}', '{agg}')" for d in DOMAINS for name, agg, _ in REGISTRY_FEATURES[d])


REGISTRY_FEATURE_VALUES_SQL = "WITH " + DAILY + """,
base AS (
  SELECT dataset_id, domain, metric_name, sum(metric_value) AS v_sum, avg(metric_value) AS v_avg,
         min(metric_value) AS v_min, max(metric_value) AS v_max, CAST(count(*) AS DOUBLE) AS v_count,
         CAST(count(DISTINCT entity_ref) AS DOUBLE) AS v_dc, var_samp(metric_value) AS v_var
  FROM clean GROUP BY ALL
),
tr AS (
  SELECT dataset_id, domain, metric_name, regr_slope(value, CAST(day - DATE '1970-01-01' AS DOUBLE)) AS v_trend
  FROM points GROUP BY ALL
),
reg AS (SELECT * FROM (VALUES """ + _registry_values() + """) t(domain, feature_name, aggregation))
SELECT b.dataset_id, b.domain, b.metric_name, reg.feature_name, reg.aggregation,
       CASE reg.aggregation WHEN 'sum' THEN v_sum WHEN 'avg' THEN v_avg WHEN 'min' THEN v_min WHEN 'max' THEN v_max
            WHEN 'count' THEN v_count WHEN 'distinct_count' THEN v_dc WHEN 'variance' THEN v_var
            WHEN 'trend' THEN v_trend END AS value,
       reg.aggregation <> 'rate' AS defined
FROM base b LEFT JOIN tr USING (dataset_id, domain, metric_name) JOIN reg ON reg.domain = b.domain
"""
