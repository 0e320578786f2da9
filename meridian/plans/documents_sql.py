"""Independent DuckDB statements of the document and retrieval queries (see ``hub_sql``)."""

from meridian.operators.retrieval import ANSWER_OPENING, NO_DOCUMENTS_MESSAGE, NO_MATCH_MESSAGE

CLEAN_PAGES_SQL = r"""
WITH t AS (
  SELECT page_id, document_id, dataset_id, filename, page_number,
         regexp_replace(regexp_replace(regexp_replace(replace(text, chr(0), ' '),
           '[ \t\x0B\f\r]+(\n|$)', '\1', 'g'), '\n{3,}', chr(10) || chr(10), 'g'),
           '^\s+|\s+$', '', 'g') AS text
  FROM doc_pages
)
SELECT page_id, document_id, dataset_id, filename, page_number, text, CAST(length(text) AS INTEGER) AS n_chars
FROM t WHERE length(text) > 0
"""

VALID = """
valid AS (
  SELECT * FROM chunk_store
  WHERE len(embedding) = 384 AND abs(sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * x))) - 1) <= 0.001
),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY question_id) AS r FROM questions) WHERE r = 1),
pairs AS (
  SELECT q.question_id, v.chunk_id, v.document_id, v.filename, v.page_number,
         1 - list_sum(list_transform(list_zip(q.embedding, v.embedding), lambda p: CAST(p[1] AS DOUBLE) * p[2]))
             / (sqrt(list_sum(list_transform(q.embedding, lambda x: CAST(x AS DOUBLE) * x)))
                * sqrt(list_sum(list_transform(v.embedding, lambda x: CAST(x AS DOUBLE) * x)))) AS distance
  FROM q JOIN valid v USING (dataset_id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id) AS rank FROM pairs)"""

VECTOR_CHECK_SQL = """
WITH t AS (
  SELECT chunk_id, dataset_id, CAST(len(embedding) AS INTEGER) AS dims,
         sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * x))) AS norm
  FROM chunk_store
)
SELECT chunk_id, dataset_id, dims, norm,
       CASE WHEN dims <> 384 THEN 'dimension' ELSE 'norm' END AS reason
FROM t WHERE dims <> 384 OR abs(norm - 1) > 0.001
"""

EXACT_VECTOR_SEARCH_SQL = "WITH " + VALID + """
SELECT question_id, CAST(rank AS INTEGER) AS rank, chunk_id, document_id, filename, page_number, distance
FROM ranked WHERE rank <= 5
"""

RETRIEVED = VALID + """,
kept AS (SELECT * FROM ranked WHERE rank <= 10 AND distance <= 0.75),
kept5 AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY rank) AS r5 FROM kept),
agg AS (SELECT question_id, list(chunk_id ORDER BY rank) AS chunk_ids, list(distance ORDER BY rank) AS distances
        FROM kept5 WHERE r5 <= 5 GROUP BY 1),
nearest AS (SELECT question_id, distance AS nearest_distance FROM ranked WHERE rank = 1),
docs AS (SELECT DISTINCT dataset_id FROM valid),
retrieved AS (
  SELECT q.question_id,
         CASE WHEN q.dataset_id NOT IN (SELECT dataset_id FROM docs) THEN 'no_documents'
              WHEN agg.chunk_ids IS NULL THEN 'no_match' ELSE 'ok' END AS status,
         coalesce(agg.chunk_ids, []::BIGINT[]) AS chunk_ids, coalesce(agg.distances, []::DOUBLE[]) AS distances,
         nearest.nearest_distance
  FROM q LEFT JOIN agg USING (question_id) LEFT JOIN nearest USING (question_id)
)"""

RETRIEVE_PASSAGES_SQL = "WITH " + RETRIEVED + "\nSELECT * FROM retrieved"


DELETE_DATASET_ROWS_SQL = """
WITH pick AS (SELECT dataset_id FROM datasets ORDER BY uploaded_at DESC, dataset_id DESC LIMIT 1)
SELECT 'datasets' AS table_name, count(*) FILTER (WHERE dataset_id IN (SELECT * FROM pick)) AS removed,
       count(*) FILTER (WHERE dataset_id NOT IN (SELECT * FROM pick) OR dataset_id IS NULL) AS remaining FROM datasets
UNION ALL
SELECT 'readings', count(*) FILTER (WHERE dataset_id IN (SELECT * FROM pick)),
       count(*) FILTER (WHERE dataset_id NOT IN (SELECT * FROM pick) OR dataset_id IS NULL) FROM readings
UNION ALL
SELECT 'doc_pages', count(*) FILTER (WHERE dataset_id IN (SELECT * FROM pick)),
       count(*) FILTER (WHERE dataset_id NOT IN (SELECT * FROM pick) OR dataset_id IS NULL) FROM doc_pages
UNION ALL
SELECT 'chunk_store', count(*) FILTER (WHERE dataset_id IN (SELECT * FROM pick)),
       count(*) FILTER (WHERE dataset_id NOT IN (SELECT * FROM pick) OR dataset_id IS NULL) FROM chunk_store
"""

DELETE_DOCUMENT_CASCADE_SQL = """
WITH pick AS (SELECT document_id, dataset_id FROM doc_pages ORDER BY document_id, dataset_id LIMIT 1),
owned AS (SELECT count(*) > 0 AS deleted FROM doc_pages d JOIN pick p USING (document_id, dataset_id))
SELECT owned.deleted,
       CASE WHEN owned.deleted THEN (SELECT count(*) FROM doc_pages WHERE document_id = (SELECT document_id FROM pick)) ELSE 0 END AS pages_removed,
       CASE WHEN owned.deleted THEN (SELECT count(*) FROM chunk_store WHERE document_id = (SELECT document_id FROM pick)) ELSE 0 END AS chunks_removed
FROM owned
"""

# white space as in a Unicode-aware regex: ASCII spaces plus Unicode separators
WS = r"[\s\x{0B}\x{85}\pZ]"

SENTENCE_SPLIT_SQL = "WITH cp AS (" + CLEAN_PAGES_SQL + r"""),
marked AS (
  SELECT page_id, document_id,
         regexp_replace(regexp_replace(text, '([.!?])""" + WS + r"""+', '\1' || chr(1), 'g'), '\n{2,}', chr(1), 'g') AS m
  FROM cp
),
pieces AS (
  SELECT page_id, document_id,
         list_filter(list_transform(string_split(m, chr(1)),
                                    lambda p: regexp_replace(p, '^""" + WS + r"""+|""" + WS + r"""+$', '', 'g')),
                     lambda p: length(p) > 0) AS parts
  FROM marked
)
SELECT page_id, document_id, CAST(i - 1 AS INTEGER) AS sentence_index, parts[i] AS sentence,
       CAST(greatest(1, floor(length(parts[i]) / 4)) AS INTEGER) AS token_estimate
FROM pieces, range(1, len(parts) + 1) r(i)
"""


ITEMS = RETRIEVED + r""",
items AS (
  SELECT r.question_id, r.status, i AS rank, r.chunk_ids[i] AS chunk_id, c.filename, c.page_number, c.content,
         c.filename || CASE WHEN c.page_number IS NOT NULL AND c.page_number <> 0 THEN ', p.' || c.page_number ELSE '' END
           AS src
  FROM retrieved r, range(1, len(r.chunk_ids) + 1) t(i)
  JOIN chunk_store c ON c.chunk_id = r.chunk_ids[i]
)"""

CONTEXT_BLOCKS_SQL = "WITH " + ITEMS + r""",
blocks AS (
  SELECT *, '[Source ' || rank || ': ' || src || ']' || chr(10)
            || regexp_replace(content, '^""" + WS + r"""+|""" + WS + r"""+$', '', 'g') AS block
  FROM items WHERE status = 'ok'
),
budget AS (SELECT *, sum(length(block)) OVER (PARTITION BY question_id ORDER BY rank) AS used FROM blocks),
text AS (
  SELECT question_id, string_agg(block, chr(10) || chr(10) ORDER BY rank) AS context, count(*) AS n
  FROM budget WHERE used <= 8000 GROUP BY 1
),
firsts AS (SELECT question_id, filename, page_number, min(rank) AS first_rank FROM blocks GROUP BY ALL),
sources AS (
  SELECT question_id, list({'filename': filename, 'page_number': page_number} ORDER BY first_rank) AS sources
  FROM firsts GROUP BY 1
)
SELECT r.question_id, coalesce(t.context, '') AS context, CAST(coalesce(t.n, 0) AS INTEGER) AS n_blocks, s.sources
FROM retrieved r LEFT JOIN text t USING (question_id) LEFT JOIN sources s USING (question_id)
WHERE r.status = 'ok'
"""

EXTRACTIVE_ANSWERS_SQL = "WITH " + ITEMS + r""",
snip AS (
  SELECT *, regexp_replace(content, '^""" + WS + r"""+|""" + WS + r"""+$', '', 'g') AS s FROM items WHERE rank <= 3
),
lines AS (
  SELECT question_id, rank,
         '[Source ' || rank || ': ' || src || ']' || chr(10)
         || CASE WHEN length(s) <= 600 THEN s
                 ELSE CASE WHEN regexp_extract(substring(s, 1, 600), '(?s)^(.*) ', 1) = '' THEN substring(s, 1, 600)
                           ELSE regexp_extract(substring(s, 1, 600), '(?s)^(.*) ', 1) END || ' …' END
         || chr(10) AS line
  FROM snip
),
body AS (SELECT question_id, string_agg(line, chr(10) ORDER BY rank) AS joined FROM lines GROUP BY 1)
SELECT r.question_id, r.status = 'ok' AS grounded, CAST(least(3, len(r.chunk_ids)) AS INTEGER) AS n_passages,
       CASE WHEN r.status = 'no_documents' THEN """ + "'" + NO_DOCUMENTS_MESSAGE.replace("'", "''") + "'" + r"""
            WHEN r.status = 'no_match' THEN """ + "'" + NO_MATCH_MESSAGE.replace("'", "''") + "'" + r"""
            ELSE regexp_replace('""" + ANSWER_OPENING + r"""' || chr(10) || chr(10)
                                || b.joined, '^""" + WS + r"""+|""" + WS + r"""+$', '', 'g') END AS answer
FROM retrieved r LEFT JOIN body b USING (question_id)
"""
