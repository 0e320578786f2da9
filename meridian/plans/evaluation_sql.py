"""Independent DuckDB statements of the evaluation queries (see ``hub_sql``)."""

from meridian.operators.evaluation import REFUSAL_PATTERNS
from meridian.operators.retrieval import NO_DOCUMENTS_MESSAGE, NO_MATCH_MESSAGE
from meridian.plans.documents_sql import RETRIEVED, VALID
from meridian.plans.hub_sql import GAP_FILLED, RISK_CORE


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


# the refusal phrases (and the two fixed no-answer messages) as a SQL list
REFUSAL_LIST = "[" + ", ".join(_sql_text(p) for p in REFUSAL_PATTERNS
                               + [NO_DOCUMENTS_MESSAGE.lower(), NO_MATCH_MESSAGE.lower()]) + "]"

QUESTIONS = """
dq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY question_id) AS rn FROM questions) WHERE rn = 1)"""

GROUND_TRUTH_CHECK_SQL = "WITH " + QUESTIONS + """
SELECT question_id, 'duplicate_id' AS code, count(*) AS occurrences FROM questions GROUP BY 1 HAVING count(*) > 1
UNION ALL
SELECT question_id, 'invalid_scope', 1 FROM dq
WHERE NOT coalesce(scope IN ('in_scope', 'distractor', 'out_of_scope'), false)
UNION ALL
SELECT question_id, 'document_mismatch', 1 FROM dq
WHERE coalesce(scope IN ('in_scope', 'distractor', 'out_of_scope'), false)
  AND ((document IS NULL AND scope <> 'out_of_scope') OR (document IS NOT NULL AND scope = 'out_of_scope'))
"""

GOLD = QUESTIONS + """,
answerable AS (SELECT * FROM dq WHERE scope IN ('in_scope', 'distractor') AND document IS NOT NULL),
hits AS (
  SELECT a.question_id, list(c.chunk_id ORDER BY c.chunk_id) AS ids
  FROM answerable a JOIN chunk_store c ON c.filename = a.document
  WHERE len(list_filter(a.answer_keywords, lambda k: NOT contains(lower(c.content), lower(k)))) = 0
  GROUP BY 1
),
gold AS (
  SELECT a.question_id, a.document, coalesce(h.ids, []::BIGINT[]) AS gold_chunk_ids,
         CAST(len(coalesce(h.ids, []::BIGINT[])) AS INTEGER) AS gold_count,
         len(coalesce(h.ids, []::BIGINT[])) > 0 AS resolved
  FROM answerable a LEFT JOIN hits h USING (question_id)
)"""

GOLD_CHUNK_RESOLUTION_SQL = "WITH " + GOLD + "\nSELECT * FROM gold"

DISTANCE_SEPARATION_SQL = "WITH " + VALID + """,
near AS (SELECT question_id, distance AS d FROM ranked WHERE rank = 1),
grp AS (
  SELECT q.question_id, CASE WHEN q.scope IN ('in_scope', 'distractor') THEN 'answerable'
                             WHEN q.scope = 'out_of_scope' THEN 'out_of_scope' END AS scope_group
  FROM q
),
s AS (
  SELECT scope_group, count(*) AS n, min(d) AS min_distance, median(d) AS median_distance, max(d) AS max_distance
  FROM grp JOIN near USING (question_id) WHERE scope_group IS NOT NULL GROUP BY 1
)
SELECT *, (SELECT min(min_distance) FILTER (WHERE scope_group = 'out_of_scope')
               - max(max_distance) FILTER (WHERE scope_group = 'answerable') FROM s) AS gap
FROM s
"""

CUTOFF_SWEEP_SQL = "WITH " + VALID + "," + GOLD + """,
cut AS (SELECT CAST(unnest([0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80]) AS DOUBLE) AS cutoff),
top5 AS (SELECT * FROM ranked WHERE rank <= 5),
per AS (
  SELECT c.cutoff, q.question_id, q.scope, g.resolved, g.gold_chunk_ids,
         (SELECT count(*) FROM top5 t WHERE t.question_id = q.question_id AND t.distance <= c.cutoff) AS n_within,
         (SELECT count(*) FROM top5 t WHERE t.question_id = q.question_id AND t.distance <= c.cutoff
            AND list_contains(g.gold_chunk_ids, t.chunk_id)) AS n_gold
  FROM q CROSS JOIN cut c LEFT JOIN gold g USING (question_id)
)
SELECT cutoff,
       avg(CASE WHEN n_within = 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE scope = 'out_of_scope') AS abstention_rate,
       avg(CASE WHEN n_within = 0 THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE coalesce(resolved, false) AND scope IN ('in_scope', 'distractor')) AS false_abstention_rate,
       avg(CASE WHEN n_gold > 0 THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE coalesce(resolved, false) AND scope IN ('in_scope', 'distractor')) AS hit_at_5
FROM per GROUP BY cutoff
"""

DETECTOR_PROFILE_SQL = "WITH " + RISK_CORE + """,
seen AS (SELECT domain, count(DISTINCT (dataset_id, metric_name)) AS series, count(*) AS observations
         FROM points GROUP BY 1),
fl AS (SELECT domain, count(*) AS flags, count(*) FILTER (WHERE severity = 'high') AS high,
              count(*) FILTER (WHERE severity = 'medium') AS medium, count(*) FILTER (WHERE severity = 'low') AS low
       FROM zrows GROUP BY 1)
SELECT s.domain, series, observations, coalesce(flags, 0) AS flags,
       CASE WHEN observations > 0 THEN coalesce(flags, 0) / observations END AS flag_rate,
       coalesce(high, 0) AS high, coalesce(medium, 0) AS medium, coalesce(low, 0) AS low
FROM seen s LEFT JOIN fl USING (domain)
"""

RISK_DISTRIBUTION_SQL = "WITH " + RISK_CORE + """
SELECT domain, count(*) AS n, min(risk_score) AS min_score, median(risk_score) AS median_score,
       max(risk_score) AS max_score, avg(risk_score) AS mean_score, stddev_pop(risk_score) AS std_pop,
       max(risk_score) - min(risk_score) AS score_range,
       count(*) FILTER (WHERE risk_level = 'high') AS high, count(*) FILTER (WHERE risk_level = 'medium') AS medium,
       count(*) FILTER (WHERE risk_level = 'low') AS low, count(*) < 6 AS small_population
FROM risk GROUP BY 1
"""

SCORED = QUESTIONS + r""",
sa AS (
  SELECT a.answer_id, a.question_id, a.run_name, q.scope, q.answer_keywords, a.answer, a.seconds,
         lower(regexp_replace(a.answer, '^\s+|\s+$', '', 'g')) AS low
  FROM answers a JOIN dq q USING (question_id)
),
scored AS (
  SELECT answer_id, question_id, run_name, scope, seconds,
         low = '' OR len(list_filter(""" + REFUSAL_LIST + r""", lambda p: contains(low, p))) > 0 AS refusal,
         list_filter(answer_keywords, lambda k: contains(lower(answer), lower(k))) AS keywords_found,
         answer_keywords,
         regexp_extract_all(answer, '\d+(?:\.\d+)?') AS numbers,
         regexp_matches(answer, '(?i)\[\s*source\s*\d+\s*\]') AS cited
  FROM sa
),
scored2 AS (
  SELECT *, CASE WHEN scope = 'out_of_scope' THEN NULL
                 ELSE NOT refusal AND len(keywords_found) = len(answer_keywords) END AS correct
  FROM scored
)"""

ANSWER_SCORING_SQL = "WITH " + SCORED + """
SELECT answer_id, question_id, run_name, scope, refusal, keywords_found, correct, numbers, cited FROM scored2
"""

GENERATION_RATES_SQL = "WITH " + SCORED + """,
tagged AS (SELECT *, unnest([scope, 'all']) AS grp FROM scored2)
SELECT run_name, grp AS scope, count(*) AS answers, avg(CAST(refusal AS DOUBLE)) AS refusal_rate,
       avg(CAST(correct AS DOUBLE)) AS correct_rate, avg(CAST(cited AS DOUBLE)) AS citation_rate,
       avg(seconds) AS mean_seconds
FROM tagged GROUP BY ALL
"""

OUTCOMES = RETRIEVED + "," + GOLD + """,
o AS (
  SELECT d.question_id, d.scope, g.gold_chunk_ids, coalesce(g.resolved, false) AS resolved, r.status,
         coalesce(r.chunk_ids, []::BIGINT[]) AS ids
  FROM dq d LEFT JOIN gold g USING (question_id) LEFT JOIN retrieved r USING (question_id)
)"""

RETRIEVAL_METRICS_SQL = "WITH " + OUTCOMES + """,
grp AS (SELECT *, unnest(['answerable', scope]) AS scope_group FROM o WHERE resolved),
ks AS (SELECT *, unnest([1, 3, 5]) AS k FROM grp),
per AS (
  SELECT scope_group, k, len(list_intersect(ids[1:k], gold_chunk_ids)) AS hk, len(gold_chunk_ids) AS ng,
         coalesce(list_position(list_transform(ids, lambda c: list_contains(gold_chunk_ids, c)), true), 0) AS fr
  FROM ks
)
SELECT scope_group, CAST(k AS INTEGER) AS k, count(*) AS questions,
       avg(CASE WHEN hk > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate, avg(hk / ng) AS recall, avg(hk / k) AS precision,
       avg(CASE WHEN fr > 0 THEN 1.0 / fr ELSE 0.0 END) AS mrr, CAST(NULL AS DOUBLE) AS abstention_rate
FROM per GROUP BY ALL
UNION ALL
SELECT 'out_of_scope', NULL, count(*), NULL, NULL, NULL, NULL,
       avg(CASE WHEN coalesce(status, 'no_documents') <> 'ok' THEN 1.0 ELSE 0.0 END)
FROM o WHERE scope = 'out_of_scope'
"""

RETRIEVAL_GENERATION_MATRIX_SQL = "WITH " + OUTCOMES + "," + SCORED.replace(QUESTIONS + ",", "", 1) + """,
hit AS (
  SELECT r.question_id, len(list_intersect(r.chunk_ids, g.gold_chunk_ids)) > 0 AS hit
  FROM retrieved r JOIN gold g USING (question_id)
),
a AS (
  SELECT s.run_name, coalesce(h.hit, false) AS hit, coalesce(s.correct, false) AS correct
  FROM scored2 s LEFT JOIN hit h USING (question_id) WHERE s.scope IN ('in_scope', 'distractor')
),
cells AS (
  SELECT DISTINCT run_name, h AS hit, c AS correct FROM a, (VALUES (true), (false)) t1(h), (VALUES (true), (false)) t2(c)
)
SELECT cells.run_name, cells.hit, cells.correct, count(a.run_name) AS answers
FROM cells LEFT JOIN a ON a.run_name = cells.run_name AND a.hit = cells.hit AND a.correct = cells.correct
GROUP BY ALL
"""


FORECAST_BACKTEST_SQL = "WITH " + GAP_FILLED + """,
lens AS (SELECT dataset_id, domain, metric_name, count(*) AS n FROM filled GROUP BY ALL),
folded AS (
  SELECT f.*, t.fold, l.n - 7 * (t.fold + 1) AS train_n
  FROM filled f JOIN lens l USING (dataset_id, domain, metric_name), (VALUES (0), (1), (2)) t(fold)
  WHERE l.n - 7 * (t.fold + 1) >= 10
),
train AS (SELECT * FROM folded WHERE position < train_n),
fit AS (
  SELECT dataset_id, domain, metric_name, fold, regr_slope(value, position) AS b,
         regr_intercept(value, position) AS a, arg_max(value, position) AS last, avg(value) AS mean
  FROM train GROUP BY ALL
),
res AS (
  SELECT t.dataset_id, t.domain, t.metric_name, t.fold, stddev_pop(t.value - (f.a + f.b * t.position)) AS s
  FROM train t JOIN fit f USING (dataset_id, domain, metric_name, fold) GROUP BY ALL
),
test AS (
  SELECT x.*, f.a, f.b, f.last, f.mean, r.s, sv.value AS seasonal
  FROM folded x JOIN fit f USING (dataset_id, domain, metric_name, fold)
  JOIN res r USING (dataset_id, domain, metric_name, fold)
  LEFT JOIN train sv ON sv.dataset_id = x.dataset_id AND sv.domain = x.domain AND sv.metric_name = x.metric_name
       AND sv.fold = x.fold AND sv.position = x.train_n - 7 + (x.position - x.train_n) % 7
  WHERE x.position >= x.train_n AND x.position < x.train_n + 7
),
preds AS (
  SELECT dataset_id, domain, metric_name, fold, value, 'linear_trend' AS method, a + b * position AS pred,
         abs(value - (a + b * position)) <= 1.96 * s + 1e-9 * (1 + abs(a + b * position)) AS covered FROM test
  UNION ALL SELECT dataset_id, domain, metric_name, fold, value, 'last_value', last, NULL FROM test
  UNION ALL SELECT dataset_id, domain, metric_name, fold, value, 'seasonal_naive_7', seasonal, NULL FROM test
  UNION ALL SELECT dataset_id, domain, metric_name, fold, value, 'mean', mean, NULL FROM test
),
tagged AS (SELECT *, domain AS series_domain, unnest([domain, 'all']) AS grp FROM preds WHERE pred IS NOT NULL),
stats AS (
  SELECT method, grp AS domain, count(*) AS points,
         count(DISTINCT (dataset_id, series_domain, metric_name, fold)) AS folds,
         avg(abs(value - pred)) AS mae, sqrt(avg((value - pred) * (value - pred))) AS rmse,
         100 * avg(CASE WHEN value <> 0 THEN abs(value - pred) / abs(value) END) AS mape,
         count(*) FILTER (WHERE value = 0) AS mape_zeros_excluded,
         100 * avg(CASE WHEN (abs(value) + abs(pred)) / 2 > 0 THEN abs(value - pred) / ((abs(value) + abs(pred)) / 2)
                        ELSE 0.0 END) AS smape,
         avg(CAST(covered AS DOUBLE)) AS coverage
  FROM tagged GROUP BY ALL
)
SELECT s.*,
       CASE WHEN s.method = 'linear_trend' THEN 1 - s.mae / (SELECT mae FROM stats b WHERE b.domain = s.domain AND b.method = 'last_value') END AS skill_vs_last_value,
       CASE WHEN s.method = 'linear_trend' THEN 1 - s.mae / (SELECT mae FROM stats b WHERE b.domain = s.domain AND b.method = 'seasonal_naive_7') END AS skill_vs_seasonal_naive_7,
       CASE WHEN s.method = 'linear_trend' THEN 1 - s.mae / (SELECT mae FROM stats b WHERE b.domain = s.domain AND b.method = 'mean') END AS skill_vs_mean
FROM stats s
"""

WEIGHT_ABLATION_SQL = "WITH " + RISK_CORE + """,
abl AS (
  SELECT s.dataset_id, s.domain, s.entity_id, t.component, t.weight,
         round(100 * (0.45 * tc + 0.25 * vc + 0.30 * ac), 2) AS base,
         round(100 * (CASE WHEN t.component = 'trend' THEN 0 ELSE 0.45 END * tc
                      + CASE WHEN t.component = 'volatility' THEN 0 ELSE 0.25 END * vc
                      + CASE WHEN t.component = 'anomaly' THEN 0 ELSE 0.30 END * ac), 2) AS abl
  FROM scaled s, (VALUES ('trend', 0.45), ('volatility', 0.25), ('anomaly', 0.30)) t(component, weight)
),
pairs AS (
  SELECT a.domain, a.component, sign(a.base - b.base) * sign(a.abl - b.abl) AS s,
         a.base = b.base AS tx, a.abl = b.abl AS ty
  FROM abl a JOIN abl b ON a.domain = b.domain AND a.component = b.component
   AND (a.dataset_id, a.entity_id) < (b.dataset_id, b.entity_id)
),
tau AS (
  SELECT domain, component, sum(s) AS cd, count(*) AS n0, count(*) FILTER (WHERE tx) AS n1,
         count(*) FILTER (WHERE ty) AS n2
  FROM pairs GROUP BY ALL
),
chg AS (SELECT domain, component, weight, avg(abs(abl - base)) AS mac FROM abl GROUP BY ALL)
SELECT chg.domain, chg.component, CAST(chg.weight AS DOUBLE) AS weight,
       CASE WHEN (n0 - n1) * (n0 - n2) > 0 THEN cd / sqrt((n0 - n1) * (n0 - n2)) END AS tau,
       mac AS mean_abs_change
FROM chg LEFT JOIN tau USING (domain, component)
"""

CONVERGENT_VALIDITY_SQL = "WITH " + RISK_CORE + """,
lvl AS (
  SELECT dataset_id, entity_ref AS entity_id, avg(avg_value) AS level
  FROM features WHERE metric_name IN ('downtime_minutes', 'breakdowns') GROUP BY ALL
),
paired AS (SELECT r.domain, r.dataset_id, r.entity_id, r.risk_score AS x, l.level AS y
           FROM risk r JOIN lvl l USING (dataset_id, entity_id)),
rk AS (
  SELECT *, rank() OVER (PARTITION BY domain ORDER BY x) + (count(*) OVER (PARTITION BY domain, x) - 1) / 2.0 AS rx,
            rank() OVER (PARTITION BY domain ORDER BY y) + (count(*) OVER (PARTITION BY domain, y) - 1) / 2.0 AS ry
  FROM paired
),
sp AS (SELECT domain, count(*) AS n, corr(rx, ry) AS rho, max(x) > min(x) AND max(y) > min(y) AS varied
       FROM rk GROUP BY 1),
pairs AS (
  SELECT a.domain, sign(a.x - b.x) * sign(a.y - b.y) AS s, a.x = b.x AS tx, a.y = b.y AS ty
  FROM paired a JOIN paired b ON a.domain = b.domain AND (a.dataset_id, a.entity_id) < (b.dataset_id, b.entity_id)
),
tau AS (SELECT domain, sum(s) AS cd, count(*) AS n0, count(*) FILTER (WHERE tx) AS n1, count(*) FILTER (WHERE ty) AS n2
        FROM pairs GROUP BY 1)
SELECT d.domain, coalesce(sp.n, 0) AS n,
       CASE WHEN sp.n >= 3 AND varied THEN rho END AS spearman,
       CASE WHEN sp.n >= 3 AND varied AND (n0 - n1) * (n0 - n2) > 0 THEN cd / sqrt((n0 - n1) * (n0 - n2)) END AS tau,
       CASE WHEN coalesce(sp.n, 0) < 3 THEN 'too few entities' END AS note
FROM (SELECT DISTINCT domain FROM risk) d LEFT JOIN sp USING (domain) LEFT JOIN tau USING (domain)
"""

LEAVE_ONE_OUT_STABILITY_SQL = "WITH " + RISK_CORE + """,
big AS (SELECT domain FROM comp GROUP BY domain HAVING count(*) >= 3),
drops AS (SELECT c.domain, c.dataset_id AS dd, c.entity_id AS de FROM comp c JOIN big USING (domain)),
rem AS (
  SELECT d.dd, d.de, c.* FROM drops d JOIN comp c
    ON c.domain = d.domain AND NOT (c.dataset_id = d.dd AND c.entity_id = d.de)
),
b2 AS (
  SELECT dd, de, domain, min(trend) AS t0, max(trend) AS t1, min(vol) AS v0, max(vol) AS v1,
         min(anom) AS a0, max(anom) AS a1
  FROM rem GROUP BY ALL
),
sc AS (
  SELECT r.dd, r.de, r.domain, r.dataset_id, r.entity_id,
         round(100 * (0.45 * CASE WHEN t1 - t0 < 1e-12 THEN 0 ELSE (trend - t0) / (t1 - t0) END
                      + 0.25 * CASE WHEN v1 - v0 < 1e-12 THEN 0 ELSE (vol - v0) / (v1 - v0) END
                      + 0.30 * CASE WHEN a1 - a0 < 1e-12 THEN 0 ELSE (anom - a0) / (a1 - a0) END), 2) AS new
  FROM rem r JOIN b2 USING (dd, de, domain)
),
j AS (SELECT sc.*, k.risk_score AS old FROM sc JOIN risk k USING (dataset_id, domain, entity_id)),
shifts AS (SELECT domain, avg(abs(new - old)) AS mean_shift, max(abs(new - old)) AS max_shift FROM j GROUP BY 1),
pairs AS (
  SELECT a.domain, a.dd, a.de, sign(a.old - b.old) * sign(a.new - b.new) AS s, a.old = b.old AS tx, a.new = b.new AS ty
  FROM j a JOIN j b ON a.domain = b.domain AND a.dd = b.dd AND a.de = b.de
   AND (a.dataset_id, a.entity_id) < (b.dataset_id, b.entity_id)
),
taus AS (
  SELECT domain, CASE WHEN (n0 - n1) * (n0 - n2) > 0 THEN cd / sqrt((n0 - n1) * (n0 - n2)) END AS tau
  FROM (SELECT domain, dd, de, sum(s) AS cd, count(*) AS n0, count(*) FILTER (WHERE tx) AS n1,
               count(*) FILTER (WHERE ty) AS n2 FROM pairs GROUP BY ALL)
)
SELECT s.domain, (SELECT count(*) FROM comp c WHERE c.domain = s.domain) AS entities, s.mean_shift, s.max_shift,
       (SELECT avg(tau) FROM taus t WHERE t.domain = s.domain) AS mean_tau
FROM shifts s
"""
