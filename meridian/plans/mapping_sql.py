"""Independent DuckDB statements of the mapping queries (see ``hub_sql``)."""

from meridian.plans.hub_sql import KNOWN

VALIDATION = """
pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dataset_id, config_version ORDER BY mapping_id) - 1 AS INTEGER) AS position
  FROM mapping_entries
),
checked AS (
  SELECT *, CASE
    WHEN column_name IS NULL THEN 'missing_column_name'
    WHEN NOT coalesce(role IN ('metric', 'entity', 'skip'), false) THEN 'invalid_role'
    WHEN role <> 'skip' AND NOT coalesce(domain IN """ + KNOWN + """, false) THEN 'invalid_domain'
    WHEN role = 'metric' AND (metric_name IS NULL OR metric_name = '') THEN 'missing_metric_name'
  END AS code FROM pos
),
bad AS (SELECT * FROM checked WHERE code IS NOT NULL),
cur AS (
  SELECT m.* FROM mapping_entries m
  JOIN (SELECT dataset_id, max(config_version) AS config_version FROM mapping_entries GROUP BY 1) v
  USING (dataset_id, config_version)
)"""

MAPPING_VALIDATION_SQL = "WITH " + VALIDATION + """
SELECT mapping_id, dataset_id, config_version, position, column_name, code,
       CASE code
         WHEN 'missing_column_name' THEN 'entry ' || position || ': column_name is missing'
         WHEN 'invalid_role' THEN 'entry ' || position || ': role ' || coalesce(role, '') || ' is not metric, entity or skip'
         WHEN 'invalid_domain' THEN 'entry ' || position || ': domain ' || coalesce(domain, '') || ' is not a known domain'
         ELSE 'entry ' || position || ': metric needs a metric_name' END AS message
FROM bad
"""

CURRENT_MAPPING_CONFIG_SQL = "WITH " + VALIDATION + """
SELECT dataset_id, max(config_version) AS current_version, count(*) AS entries,
       count(*) FILTER (WHERE role = 'metric') AS metrics, count(*) FILTER (WHERE role = 'entity') AS entities,
       count(*) FILTER (WHERE role = 'skip') AS skipped,
       count(*) FILTER (WHERE mapping_id IN (SELECT mapping_id FROM bad)) = 0 AS valid,
       CAST(max(config_version) + 1 AS INTEGER) AS next_version
FROM cur GROUP BY dataset_id
"""

COVERAGE = VALIDATION + """,
cov AS (
  SELECT dataset_id,
         CASE WHEN coalesce(lower(trim(domain)) IN """ + KNOWN + """, false) THEN lower(trim(domain))
              ELSE 'unmapped' END AS domain,
         count(*) FILTER (WHERE role = 'metric') AS collected, count(*) FILTER (WHERE role = 'skip') AS skipped,
         count(*) AS total
  FROM cur GROUP BY ALL
)"""

DOMAIN_COVERAGE_SQL = "WITH " + COVERAGE + """
SELECT c.dataset_id, d.business_name, c.domain, collected, skipped, total
FROM cov c LEFT JOIN datasets d USING (dataset_id)
"""

DATASET_LISTING_SQL = "WITH " + COVERAGE + """,
s AS (SELECT dataset_id, sum(collected) AS collected, sum(skipped) AS skipped FROM cov GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY uploaded_at DESC, dataset_id) AS INTEGER) AS rank, d.dataset_id,
       business_name, industry, source_filename, uploaded_at,
       coalesce(s.collected, 0) AS collected, coalesce(s.skipped, 0) AS skipped
FROM datasets d LEFT JOIN s USING (dataset_id)
"""

UNKNOWN_DOMAIN_BUCKETS_SQL = """
SELECT 'readings' AS source, lower(trim(domain)) AS label, count(*) AS rows, count(DISTINCT dataset_id) AS datasets
FROM readings WHERE domain IS NOT NULL AND lower(trim(domain)) NOT IN """ + KNOWN + """ GROUP BY 2
UNION ALL
SELECT 'mappings', lower(trim(domain)), count(*), count(DISTINCT dataset_id)
FROM mapping_entries WHERE domain IS NOT NULL AND lower(trim(domain)) NOT IN """ + KNOWN + """ GROUP BY 2
"""
