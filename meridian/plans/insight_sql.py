"""Independent DuckDB statements of the graph and insight queries (see ``hub_sql``)."""

from meridian.plans.views_sql import ALL_OUTPUTS

GRAPH = """
g0 AS (
  SELECT edge_idx, lower(trim(source)) AS source, lower(trim(target)) AS target,
         coalesce(nullif(lower(trim(strength)), ''), 'weak') AS strength,
         coalesce(nullif(lower(trim(effect)), ''), 'negative') AS effect, label
  FROM domain_edges
  WHERE nullif(trim(source), '') IS NOT NULL AND nullif(trim(target), '') IS NOT NULL
),
g AS (
  SELECT *, CASE strength WHEN 'critical' THEN 5 WHEN 'strong' THEN 4 WHEN 'medium' THEN 3 WHEN 'weak' THEN 2
            WHEN 'very_weak' THEN 1 ELSE 2 END AS weight
  FROM g0
)"""

GRAPH_LOAD_SQL = "WITH " + GRAPH + """
SELECT edge_idx, source, target, strength, effect, weight, label FROM g
"""

SIGNALS = ALL_OUTPUTS + """,
ser AS (
  SELECT dataset_id, domain, metric_name, arg_min(forecast_value, forecast_date) AS fv0,
         arg_max(forecast_value, forecast_date) AS fv1
  FROM forecasts GROUP BY ALL HAVING count(*) >= 2
),
mv0 AS (SELECT *, (fv1 - fv0) / CASE WHEN abs(fv0) <= 1e-9 THEN 1 ELSE abs(fv0) END AS mv FROM ser),
mv AS (
  SELECT dataset_id, domain, arg_min(mv, (-abs(mv), metric_name)) AS move,
         arg_min(metric_name, (-abs(mv), metric_name)) AS fmetric
  FROM mv0 GROUP BY ALL
),
an AS (
  SELECT dataset_id, domain, count(*) AS ac, count(*) FILTER (WHERE severity = 'high') AS hc, min(metric_name) AS am
  FROM alerts GROUP BY ALL
),
rk AS (SELECT dataset_id, domain, max(risk_score) / 100.0 AS r FROM risk GROUP BY ALL),
skeys AS (SELECT dataset_id, domain FROM mv UNION SELECT dataset_id, domain FROM an
          UNION SELECT dataset_id, domain FROM rk),
sig AS (
  SELECT k.dataset_id, k.domain, mv.move,
         CASE WHEN mv.move > 1e-6 THEN 'up' WHEN mv.move < -1e-6 THEN 'down' WHEN mv.move IS NOT NULL THEN 'flat' END
           AS direction,
         coalesce(mv.fmetric, an.am) AS top_metric, coalesce(an.ac, 0) AS anomaly_count,
         coalesce(an.hc, 0) AS high_count, coalesce(rk.r, 0.0) AS risk,
         round(least(1.0, 0.40 * coalesce(rk.r, 0.0) + 0.30 * least(1.0, abs(coalesce(mv.move, 0.0)))
                         + 0.20 * least(1.0, coalesce(an.ac, 0) / 5.0) + 0.10 * least(1.0, coalesce(an.hc, 0) / 2.0)), 4)
           AS strength
  FROM skeys k LEFT JOIN mv USING (dataset_id, domain) LEFT JOIN an USING (dataset_id, domain)
  LEFT JOIN rk USING (dataset_id, domain)
)"""

DOMAIN_SIGNALS_SQL = "WITH " + SIGNALS + """
SELECT *, strength >= 0.20 AS lit FROM sig
"""

PATHS = SIGNALS + "," + GRAPH + """,
lit AS (SELECT dataset_id, domain, strength FROM sig WHERE strength >= 0.20),
h1a AS (
  SELECT l.dataset_id, l.domain AS root, g.target, g.edge_idx, g.weight, g.effect, t.strength AS ts
  FROM lit l JOIN g ON g.source = l.domain
  JOIN lit t ON t.dataset_id = l.dataset_id AND t.domain = g.target
  WHERE g.target <> l.domain
),
h1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id, root, target ORDER BY edge_idx) AS r
                      FROM h1a) WHERE r = 1),
h2a AS (
  SELECT h.dataset_id, h.root, g.target, h.target AS via, h.edge_idx AS e1, g.edge_idx AS e2, g.weight, g.effect,
         t.strength AS ts
  FROM h1 h JOIN g ON g.source = h.target
  JOIN lit t ON t.dataset_id = h.dataset_id AND t.domain = g.target
  WHERE g.target <> h.root
    AND NOT EXISTS (SELECT 1 FROM h1 x WHERE x.dataset_id = h.dataset_id AND x.root = h.root AND x.target = g.target)
),
h2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id, root, target ORDER BY e1, e2) AS r
                      FROM h2a) WHERE r = 1),
paths AS (
  SELECT dataset_id, root, target, 1 AS hop, CAST(NULL AS VARCHAR) AS via, edge_idx, weight, effect,
         ts AS target_strength FROM h1
  UNION ALL
  SELECT dataset_id, root, target, 2, via, e2, weight, effect, ts FROM h2
)"""

IMPACT_PATHS_SQL = "WITH " + PATHS + "\nSELECT * FROM paths"

INSIGHT_SCORES_SQL = "WITH " + PATHS + """,
per AS (
  SELECT dataset_id, root, sum(weight * target_strength) AS s,
         list(target ORDER BY weight * target_strength DESC, weight DESC, target) AS impacts,
         CAST(count(*) AS INTEGER) AS impact_count
  FROM paths GROUP BY ALL
),
sc AS (
  SELECT p.dataset_id, p.root, round(5 * sig.strength + p.s, 4) AS score, p.impacts, p.impact_count
  FROM per p JOIN sig ON sig.dataset_id = p.dataset_id AND sig.domain = p.root
)
SELECT *, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY score DESC, root) AS INTEGER) AS rank FROM sc
"""
