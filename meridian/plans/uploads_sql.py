"""Independent DuckDB statements of the upload checks (see ``hub_sql``)."""

from meridian.model import DOMAIN_ALIASES, DOMAINS

NULL_TOKENS = "('', 'nan', 'NaN', 'N/A', 'NA', 'null', 'NULL', 'None', 'n/a', '<NA>')"

FILES = r"""
files AS (
  SELECT f.file_name, f.received_at, h.line AS header,
         CASE WHEN coalesce(length(h.line) - length(replace(h.line, ';', ''))
                            > length(h.line) - length(replace(h.line, ',', '')), false) THEN ';' ELSE ',' END AS sep
  FROM (SELECT file_name, min(received_at) AS received_at FROM upload_lines GROUP BY 1) f
  LEFT JOIN upload_lines h ON h.file_name = f.file_name AND h.line_no = 0
),
fh AS (
  SELECT *, CAST(len(string_split(coalesce(header, ''), sep)) AS INTEGER) AS header_fields FROM files
),
dl AS (
  SELECT l.file_name, l.line_no, l.line, fh.sep, fh.header_fields, len(string_split(l.line, fh.sep)) AS n_fields
  FROM upload_lines l JOIN fh USING (file_name)
  WHERE l.line_no > 0 AND regexp_replace(l.line, '^\s+|\s+$', '', 'g') <> ''
),
checks AS (
  SELECT fh.file_name, fh.received_at, fh.sep AS separator, fh.header_fields,
         count(dl.line_no) AS data_lines, count(dl.line_no) FILTER (WHERE dl.n_fields > fh.header_fields) AS ragged_lines,
         coalesce(regexp_replace(fh.header, '^\s+|\s+$', '', 'g') = '', true) AS blank
  FROM fh LEFT JOIN dl USING (file_name)
  GROUP BY fh.file_name, fh.received_at, fh.sep, fh.header_fields, fh.header
)"""

UPLOAD_FILE_CHECK_SQL = "WITH " + FILES + """
SELECT file_name, received_at, separator, header_fields, data_lines, ragged_lines,
       CASE WHEN ragged_lines > 0 OR data_lines = 0 OR blank THEN 'rejected' ELSE 'ok' END AS status,
       CASE WHEN ragged_lines > 0
              THEN 'Ragged rows in ' || file_name || ': ' || ragged_lines || ' line(s) have more fields than the header'
            WHEN data_lines = 0 THEN 'No data rows in ' || file_name
            WHEN blank THEN 'Empty header in ' || file_name END AS error
FROM checks
"""

COLUMNS = FILES + r""",
okf AS (SELECT file_name FROM checks WHERE NOT (ragged_lines > 0 OR data_lines = 0 OR blank)),
hf AS (
  SELECT fh.file_name, CAST(i AS INTEGER) AS position, string_split(fh.header, fh.sep)[i + 1] AS raw_name
  FROM fh JOIN okf USING (file_name), range(fh.header_fields) t(i)
),
named AS (
  SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(
              lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')), '[ \-]', '_', 'g'),
              '[^\p{L}\p{N}_]', '', 'g'), '_+', '_', 'g'), '_') AS clean_name
  FROM hf
),
cells AS (
  SELECT dl.file_name, dl.line_no, CAST(i AS INTEGER) AS position,
         CASE WHEN string_split(dl.line, dl.sep)[i + 1] IS NULL
                OR string_split(dl.line, dl.sep)[i + 1] IN """ + NULL_TOKENS + """ THEN NULL
              ELSE string_split(dl.line, dl.sep)[i + 1] END AS value
  FROM dl JOIN okf USING (file_name), range(dl.header_fields) t(i)
),
ratios AS (
  SELECT file_name, position, count(*) FILTER (WHERE value IS NULL) / count(*) AS null_ratio
  FROM cells GROUP BY ALL
),
flagged AS (
  SELECT n.*, coalesce(r.null_ratio, 1.0) AS null_ratio, coalesce(r.null_ratio, 1.0) >= 0.99 AS dropped
  FROM named n LEFT JOIN ratios r USING (file_name, position)
)"""

CLEAN_UPLOAD_COLUMNS_CORE = COLUMNS + """,
kept AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY position) AS k FROM flagged WHERE NOT dropped)"""

PROFILE_BASE = COLUMNS + """,
kept_named AS (SELECT file_name, position, clean_name FROM flagged WHERE NOT dropped)"""

FINALS = CLEAN_UPLOAD_COLUMNS_CORE + """,
names AS (
  WITH RECURSIVE rec(file_name, k, position, final_name, used) AS (
    SELECT file_name, k, position, clean_name, [clean_name] FROM kept WHERE k = 1
    UNION ALL
    SELECT kp.file_name, kp.k, kp.position,
           list_filter(list_prepend(kp.clean_name, list_transform(range(1, 1000), lambda i: kp.clean_name || '_' || i)),
                       lambda c: NOT list_contains(r.used, c))[1],
           list_append(r.used, list_filter(list_prepend(kp.clean_name,
                       list_transform(range(1, 1000), lambda i: kp.clean_name || '_' || i)),
                       lambda c: NOT list_contains(r.used, c))[1])
    FROM rec r JOIN kept kp ON kp.file_name = r.file_name AND kp.k = r.k + 1
  )
  SELECT file_name, position, final_name FROM rec
)"""

CLEAN_UPLOAD_COLUMNS_SQL = "WITH " + FINALS + """
SELECT f.file_name, f.position, f.raw_name, f.clean_name, f.null_ratio, f.dropped, n.final_name
FROM flagged f LEFT JOIN names n USING (file_name, position)
"""

PROFILES = FINALS + r""",
pc AS (SELECT c.file_name, n.final_name AS column_name, c.line_no, c.value
       FROM cells c JOIN names n USING (file_name, position)),
firsts AS (SELECT file_name, column_name, value, min(line_no) AS first_line FROM pc WHERE value IS NOT NULL GROUP BY ALL),
samples AS (SELECT file_name, column_name, list(value ORDER BY first_line, value)[1:5] AS sample_values
            FROM firsts GROUP BY ALL),
num AS (SELECT *, CASE WHEN NOT isinf(TRY_CAST(value AS DOUBLE)) AND NOT isnan(TRY_CAST(value AS DOUBLE))
                       THEN TRY_CAST(value AS DOUBLE) END AS x FROM pc),
st AS (
  SELECT file_name, column_name, count(*) AS total, count(*) FILTER (WHERE value IS NULL) AS null_count,
         count(value) AS nn, count(DISTINCT value) AS distinct_count,
         count(*) FILTER (WHERE lower(value) IN ('true', 'false')) AS nbool,
         count(*) FILTER (WHERE regexp_full_match(value, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')) AS ndate,
         count(x) AS nnum, count(*) FILTER (WHERE x IS NOT NULL AND x <> floor(x)) AS nfrac
  FROM num GROUP BY ALL
),
profiles AS (
SELECT st.file_name, st.column_name,
       CASE WHEN nn = 0 THEN 'empty'
            WHEN nbool = nn THEN 'boolean'
            WHEN (contains(column_name, 'date') OR contains(column_name, 'time') OR contains(column_name, 'timestamp')
                  OR contains(column_name, '_at') OR contains(column_name, '_on') OR contains(column_name, 'dt'))
                 AND ndate >= 0.8 * nn THEN 'datetime'
            WHEN nnum >= 0.9 * nn THEN CASE WHEN nfrac = 0 THEN 'integer' ELSE 'float' END
            ELSE 'string' END AS logical_type,
       total, null_count, distinct_count, coalesce(sample_values, []::VARCHAR[]) AS sample_values,
       column_name = 'id' OR suffix(column_name, '_id') OR suffix(column_name, '_ref')
         OR distinct_count / total >= 0.95 AS is_identifier
FROM st LEFT JOIN samples USING (file_name, column_name)
)"""

PROFILE_UPLOAD_COLUMNS_SQL = "WITH " + PROFILES + "\nSELECT * FROM profiles"


# every alias with its domain and registry position, as a SQL VALUES list
ALIAS_VALUES = ", ".join(f"('{a}', '{d}', {i})" for i, (a, d) in
                         enumerate((a, d) for d in DOMAINS for a in DOMAIN_ALIASES[d]))

SUGGEST_COLUMN_MAPPING_SQL = "WITH " + PROFILES + """,
aliases AS (SELECT * FROM (VALUES """ + ALIAS_VALUES + """) t(alias, domain, ord)),
dom AS (
  SELECT p.file_name, p.column_name, arg_min(a.domain, a.ord) AS d
  FROM profiles p JOIN aliases a ON contains(lower(p.column_name), a.alias) GROUP BY ALL
),
pp AS (
  SELECT p.*, n.position, dom.d, p.logical_type IN ('integer', 'float') AS numeric
  FROM profiles p JOIN names n ON n.file_name = p.file_name AND n.final_name = p.column_name
  LEFT JOIN dom ON dom.file_name = p.file_name AND dom.column_name = p.column_name
)
SELECT file_name, column_name, position,
       CASE WHEN is_identifier THEN 'entity' WHEN d IS NOT NULL OR numeric THEN 'metric' ELSE 'skip' END AS role,
       d AS suggested_domain,
       CASE WHEN NOT is_identifier AND (d IS NOT NULL OR numeric)
            THEN regexp_replace(regexp_replace(lower(trim(column_name)), '[ \\-]', '_', 'g'), '[^\\p{L}\\p{N}_]', '', 'g')
       END AS suggested_metric,
       CAST(CASE WHEN is_identifier THEN CASE WHEN d IS NOT NULL THEN 0.5 ELSE 0.3 END
                 WHEN d IS NOT NULL AND numeric THEN 0.6 WHEN d IS NOT NULL THEN 0.4
                 WHEN numeric THEN 0.3 ELSE 0.2 END AS DOUBLE) AS confidence,
       CASE WHEN d IS NOT NULL THEN 'keyword' ELSE 'none' END AS source
FROM pp
"""

ONBOARD = PROFILES + """,
aliases AS (SELECT * FROM (VALUES """ + ALIAS_VALUES + """) t(alias, domain, ord)),
dom AS (
  SELECT p.file_name, p.column_name, arg_min(a.domain, a.ord) AS d
  FROM profiles p JOIN aliases a ON contains(lower(p.column_name), a.alias) GROUP BY ALL
),
sugg AS (
  SELECT p.file_name, p.column_name, n.position, dom.d AS suggested_domain,
         p.logical_type IN ('integer', 'float') AS numeric, p.is_identifier,
         CASE WHEN p.is_identifier THEN 'entity' WHEN dom.d IS NOT NULL OR p.logical_type IN ('integer', 'float')
              THEN 'metric' ELSE 'skip' END AS role
  FROM profiles p JOIN names n ON n.file_name = p.file_name AND n.final_name = p.column_name
  LEFT JOIN dom ON dom.file_name = p.file_name AND dom.column_name = p.column_name
),
timed AS (
  SELECT *, list_has_any(string_split(lower(column_name), '_'), ['date', 'time', 'timestamp'])
            OR suffix(lower(column_name), '_at') OR suffix(lower(column_name), '_on') AS is_time
  FROM sugg
),
mapping AS (
  SELECT file_name, column_name, position, CASE WHEN is_time THEN NULL ELSE suggested_domain END AS domain,
         CASE WHEN is_time THEN 'skip' ELSE role END AS role, is_time
  FROM timed WHERE is_time OR (role <> 'skip' AND suggested_domain IS NOT NULL)
),
numrate AS (
  SELECT c.file_name, n.final_name AS column_name,
         count(c.value) AS nn,
         count(CASE WHEN NOT isinf(TRY_CAST(c.value AS DOUBLE)) AND NOT isnan(TRY_CAST(c.value AS DOUBLE))
                    THEN 1 END) AS nnum
  FROM cells c JOIN names n USING (file_name, position) GROUP BY ALL
),
blocked AS (
  SELECT DISTINCT m.file_name FROM mapping m JOIN numrate USING (file_name, column_name)
  WHERE m.role = 'metric' AND numrate.nnum = 0
  UNION
  SELECT file_name FROM okf WHERE file_name NOT IN (SELECT file_name FROM mapping WHERE role IN ('metric', 'entity'))
),
loadable AS (
  SELECT c.file_name, c.received_at FROM checks c JOIN okf USING (file_name)
  WHERE c.file_name NOT IN (SELECT file_name FROM blocked)
),
ids AS (
  SELECT file_name, (SELECT coalesce(max(dataset_id), 0) FROM datasets)
                    + row_number() OVER (ORDER BY received_at, file_name) AS dataset_id
  FROM loadable
),
roles AS (
  SELECT file_name,
         arg_min(column_name, position) FILTER (WHERE role = 'entity') AS entity_col,
         arg_min(column_name, position) FILTER (WHERE is_time) AS time_col
  FROM mapping GROUP BY 1
),
lc AS (SELECT c.file_name, c.line_no, n.final_name AS column_name, c.value FROM cells c JOIN names n USING (file_name, position)),
per_line AS (
  SELECT lc.file_name, lc.line_no,
         max(lc.value) FILTER (WHERE lc.column_name = r.entity_col) AS ent,
         max(lc.value) FILTER (WHERE lc.column_name = r.time_col) AS tm,
         list({'k': lc.column_name, 'v': lc.value} ORDER BY lc.column_name)
           FILTER (WHERE m.role = 'entity' AND lc.column_name <> r.entity_col AND lc.value IS NOT NULL) AS attrs
  FROM lc JOIN roles r USING (file_name)
  LEFT JOIN mapping m ON m.file_name = lc.file_name AND m.column_name = lc.column_name
  GROUP BY ALL
),
onboarded AS (
SELECT i.dataset_id, lc.file_name, m.domain,
       coalesce(pl.ent, 'row_' || (lc.line_no - 1)) AS entity_ref, m.column_name AS metric_name,
       CASE WHEN NOT isinf(TRY_CAST(lc.value AS DOUBLE)) AND NOT isnan(TRY_CAST(lc.value AS DOUBLE))
            THEN TRY_CAST(lc.value AS DOUBLE) END AS metric_value,
       CASE WHEN len(coalesce(pl.attrs, [])) > 0 THEN map_from_entries(pl.attrs) END AS attributes,
       try_strptime(pl.tm, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS recorded_at,
       CAST(lc.line_no - 1 AS BIGINT) AS row_idx
FROM lc JOIN mapping m ON m.file_name = lc.file_name AND m.column_name = lc.column_name AND m.role = 'metric'
JOIN ids i ON i.file_name = lc.file_name
JOIN per_line pl ON pl.file_name = lc.file_name AND pl.line_no = lc.line_no
)"""

ONBOARD_UPLOAD_FILE_SQL = "WITH " + ONBOARD + "\nSELECT * FROM onboarded"


FILE_DROP_INGESTION_SQL = "WITH " + ONBOARD + r""",
written AS (SELECT file_name, count(*) AS n FROM onboarded GROUP BY 1)
SELECT c.file_name, c.received_at,
       array_to_string(list_transform(string_split(trim(regexp_replace(regexp_replace(c.file_name, '(?i)\.csv$', ''),
                                                                      '[_\-]', ' ', 'g')), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS business_name,
       CASE WHEN c.ragged_lines > 0 OR c.data_lines = 0 OR c.blank THEN 'rejected' ELSE 'ok' END AS status,
       c.data_lines, coalesce(w.n, 0) AS readings_written
FROM checks c LEFT JOIN written w USING (file_name)
"""

VALIDATE_UPLOAD_SQL = "WITH " + ONBOARD + """,
colinfo AS (
  SELECT m.file_name, m.column_name, m.role, m.domain, p.null_count, p.total,
         CAST(r.nnum AS DOUBLE) / greatest(r.nn, 1) AS rate
  FROM mapping m LEFT JOIN profiles p USING (file_name, column_name)
  LEFT JOIN numrate r USING (file_name, column_name)
),
col_issues AS (
  SELECT file_name, column_name, 'error' AS severity, 'missing_column' AS code FROM colinfo WHERE total IS NULL
  UNION ALL SELECT file_name, column_name, 'error', 'invalid_domain' FROM colinfo
    WHERE role = 'metric' AND NOT coalesce(domain IN ('assets', 'operations', 'quality', 'maintenance', 'inventory',
                                                       'workforce', 'finance', 'customers'), false)
  UNION ALL SELECT file_name, column_name, 'error', 'non_numeric_metric' FROM colinfo WHERE role = 'metric' AND rate = 0
  UNION ALL SELECT file_name, column_name, 'warning', 'low_numeric_rate' FROM colinfo
    WHERE role = 'metric' AND rate > 0 AND rate < 0.8
  UNION ALL SELECT file_name, column_name, 'warning', 'sparse_entity' FROM colinfo
    WHERE role = 'entity' AND null_count > 0.5 * total
),
fr AS (
  SELECT o.file_name, c.data_lines,
         count(m.column_name) FILTER (WHERE m.role IN ('metric', 'entity')) AS active,
         count(m.column_name) FILTER (WHERE m.role = 'entity') AS entities
  FROM okf o JOIN checks c USING (file_name) LEFT JOIN mapping m USING (file_name) GROUP BY ALL
),
file_issues AS (
  SELECT file_name, CAST(NULL AS VARCHAR) AS column_name, 'error' AS severity, 'empty_dataframe' AS code
  FROM fr WHERE data_lines = 0
  UNION ALL SELECT file_name, NULL, 'error', 'no_active_columns' FROM fr WHERE active = 0
  UNION ALL SELECT file_name, NULL, 'warning', 'no_entity_column' FROM fr WHERE entities = 0
),
issues AS (SELECT * FROM col_issues UNION ALL SELECT * FROM file_issues)
SELECT file_name, column_name, severity, code,
       concat_ws(' ', code, 'in', file_name, coalesce('column ' || column_name, '')) AS message
FROM issues
"""

COLUMN_REVIEW_SQL = "WITH " + ONBOARD + """
SELECT p.file_name, p.column_name, p.logical_type, p.is_identifier,
       coalesce(m.domain, dom.d) AS domain, coalesce(m.role, 'skip') AS role,
       CASE WHEN m.role IN ('metric', 'entity') THEN 'collected'
            WHEN list_has_any(string_split(lower(p.column_name), '_'), ['date', 'time', 'timestamp'])
                 OR suffix(lower(p.column_name), '_at') OR suffix(lower(p.column_name), '_on') THEN 'time'
            ELSE 'missed' END AS review_state
FROM profiles p
LEFT JOIN mapping m ON m.file_name = p.file_name AND m.column_name = p.column_name
LEFT JOIN dom ON dom.file_name = p.file_name AND dom.column_name = p.column_name
"""

INGESTION_RUN_SUMMARY_SQL = "WITH ledger AS (" + FILE_DROP_INGESTION_SQL + """)
SELECT count(*) AS files, count(*) FILTER (WHERE status = 'ok') AS accepted, sum(readings_written) AS rows,
       count(DISTINCT business_name) AS businesses
FROM ledger
"""
