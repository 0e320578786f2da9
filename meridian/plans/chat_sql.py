"""Independent DuckDB statements of the chat-log queries (see ``hub_sql``)."""

from meridian.model import DOMAINS
from meridian.operators.chat import ALL_GROUPS, ALWAYS_GROUPS, CAUSAL_WORDS, DOMAIN_SYNONYMS, INTENT_WORDS


def _list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"

CONVERSATION_ROLLUP_SQL = r"""
WITH firstq AS (
  SELECT session_id, arg_min(regexp_replace(regexp_replace(content, '\s+', ' ', 'g'), '^ | $', '', 'g'),
                             (turn_index, message_id)) AS t
  FROM messages WHERE role = 'user' GROUP BY 1
),
agg AS (
  SELECT session_id, count(*) AS message_count, arg_max_null(dataset_id, (turn_index, message_id)) AS dataset_id,
         max(created_at) AS updated_at
  FROM messages GROUP BY 1
)
SELECT a.session_id, message_count, dataset_id,
       CASE WHEN length(t) > 80 THEN substring(t, 1, 79) || '…' ELSE t END AS title, updated_at
FROM agg a LEFT JOIN firstq USING (session_id)
"""

RECENT_TURNS_SQL = """
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY turn_index DESC, message_id DESC) AS r
                 FROM messages) WHERE r <= 6
)
SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY turn_index, message_id) AS INTEGER) AS position,
       turn_index, role, content, message_id
FROM last
"""

NEXT_TURN_INDEX_SQL = """
SELECT session_id, CAST(max(turn_index) + 1 AS INTEGER) AS next_turn FROM messages GROUP BY 1
"""

METRICS_SEEN_SQL = """
WITH e AS (
  SELECT session_id, unnest(json_extract_string(evidence, '$[*].metric')) AS metric
  FROM messages WHERE evidence IS NOT NULL AND json_valid(evidence)
)
SELECT session_id, CAST(count(DISTINCT metric) AS INTEGER) AS metric_count,
       list_sort(list_distinct(list(metric))) AS metrics
FROM e WHERE metric IS NOT NULL GROUP BY 1
"""

TOKENS = r"""
tok AS (
  SELECT message_id, session_id, turn_index,
         regexp_extract_all(lower(coalesce(content, '')), '[a-z][a-z\-]*') AS words
  FROM messages WHERE role = 'user'
),
tok2 AS (
  SELECT *, list_distinct(list_concat(words, flatten(list_transform(words,
            lambda w: list_filter(string_split(w, '-'), lambda p: p <> ''))))) AS toks
  FROM tok
)"""

_HITS = ", ".join(f"len(list_intersect(toks, {_list(ws)})) > 0 AS h_{g}" for g, ws in INTENT_WORDS.items())

QUESTION_ROUTING_SQL = "WITH " + TOKENS + """,
h AS (SELECT *, """ + _HITS + """, len(list_intersect(toks, """ + _list(CAUSAL_WORDS) + """)) > 0 AS causal FROM tok2),
w AS (SELECT *, NOT (causal OR """ + " OR ".join(f"h_{g}" for g in INTENT_WORDS) + """) AND len(toks) >= 3 AS widened FROM h)
SELECT message_id, session_id, turn_index,
       list_filter([""" + ", ".join(
    "CASE WHEN " + ("true" if g in ALWAYS_GROUPS else "false") + f" OR h_{g} OR widened"
    + (" OR causal" if g in ("ml", "intelligence") else "") + f" THEN '{g}' END" for g in ALL_GROUPS) + """],
                   lambda g: g IS NOT NULL) AS groups,
       causal, widened
FROM w
"""

_SYN_WORDS = [w for d in DOMAINS for w in DOMAIN_SYNONYMS[d]]
_SYN_DOMAINS = [d for d in DOMAINS for w in DOMAIN_SYNONYMS[d]]

DOMAIN_NORMALISER_SQL = r"""
WITH m AS (
  SELECT message_id, session_id, turn_index, lower(trim(content)) AS raw FROM messages WHERE role = 'user'
),
t AS (
  SELECT *, list_filter(regexp_split_to_array(regexp_replace(raw, '[_\-.]', ' ', 'g'), '\s+'), lambda x: x <> '') AS toks
  FROM m
),
f AS (
  SELECT *, list_filter(toks, lambda x: list_contains(""" + _list(DOMAINS) + r""", x))[1] AS first_canon,
         list_filter(toks, lambda x: list_contains(""" + _list(_SYN_WORDS) + r""", x))[1] AS first_syn,
         """ + _list(_SYN_DOMAINS) + r"""[list_position(""" + _list(_SYN_WORDS) + r""", raw)] AS raw_syn
  FROM t
)
SELECT message_id, session_id, turn_index,
       CASE WHEN list_contains(""" + _list(DOMAINS) + r""", raw) THEN raw
            WHEN raw_syn IS NOT NULL THEN raw_syn
            WHEN first_canon IS NOT NULL THEN first_canon
            ELSE """ + _list(_SYN_DOMAINS) + r"""[list_position(""" + _list(_SYN_WORDS) + r""", first_syn)] END AS domain,
       CASE WHEN list_contains(""" + _list(DOMAINS) + r""", raw) THEN 'canonical'
            WHEN raw_syn IS NOT NULL THEN 'synonym'
            WHEN first_canon IS NOT NULL THEN 'canonical_token'
            WHEN first_syn IS NOT NULL THEN 'synonym_token' END AS matched_by
FROM f
"""
