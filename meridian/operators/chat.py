"""Assistant chat logs: session rollups, memory windows, evidence metrics, routing, domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.model import DOMAIN_ALIASES, DOMAINS



def _domain_words() -> dict[str, list[str]]:
    """Words that name a domain: the one-word aliases of its columns, singular and plural; the first domain keeps a word."""
    found: dict[str, list[str]] = {}
    taken = set(DOMAINS)
    for domain in DOMAINS:
        words = {form for alias in DOMAIN_ALIASES[domain] if alias.isalpha()
                 for form in (alias, f"{alias}s", alias.removesuffix("s")) if len(form) > 2}
        found[domain] = sorted(words - taken)
        taken |= words
    return found


DOMAIN_SYNONYMS = _domain_words()

# What a question asks for, by the tool group that answers it.
INTENT_WORDS = {
    "hub": ["dataset", "table", "rows", "readings", "values", "entity", "count", "many", "much"],
    "analytics": ["trend", "average", "total", "compare", "highest", "lowest", "changed", "level", "daily", "summary"],
    "ml": ["forecast", "predict", "expected", "soon", "anomaly", "anomalies", "spike", "risk", "risks", "alert", "alerts"],
    "intelligence": ["why", "caused", "depends", "consequence", "consequences", "effect", "effects", "chain", "spreads"],
    "documents": ["document", "manual", "sop", "procedure", "checklist", "instructions", "policy", "page", "summarise"],
}
# Questions about a cause need the models and the dependency graph.
CAUSAL_WORDS = ["why", "cause", "caused", "reason", "because", "explain"]
ALWAYS_GROUPS = ["hub", "analytics"]
ALL_GROUPS = ["hub", "analytics", "ml", "intelligence", "documents"]


def conversation_rollup(messages: DataFrame) -> DataFrame:
    """Per session: message count, dataset of the latest turn, title from the first question, last update."""
    ws = F.regexp_replace(F.col("content"), r"(?U)\s+", " ")
    title = F.regexp_replace(ws, r"^ | $", "")
    agg = messages.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.max_by("dataset_id", F.struct("turn_index", "message_id")).alias("dataset_id"),
        F.max("created_at").alias("updated_at"),
        F.min_by(F.when(F.col("role") == "user", title),
                 F.when(F.col("role") == "user", F.struct("turn_index", "message_id"))).alias("_t"))
    t = F.col("_t")
    short = F.when(F.length(t) > 80, F.concat(F.substring(t, 1, 79), F.lit("…"))).otherwise(t)
    return agg.select("session_id", "message_count", "dataset_id", short.alias("title"), "updated_at")


def recent_turns(messages: DataFrame, n: int = 6) -> DataFrame:
    """Per session the last ``n`` turns, returned in ascending order with positions 1..n."""
    w = Window.partitionBy("session_id").orderBy(F.col("turn_index").desc(), F.col("message_id").desc())
    last = messages.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    w2 = Window.partitionBy("session_id").orderBy("turn_index", "message_id")
    return last.select("session_id", F.row_number().over(w2).cast("int").alias("position"), "turn_index", "role",
                       "content", "message_id")


def next_turn_index(messages: DataFrame) -> DataFrame:
    """Per session the index the next turn gets."""
    return messages.groupBy("session_id").agg((F.max("turn_index") + 1).cast("int").alias("next_turn"))


def metrics_seen(messages: DataFrame) -> DataFrame:
    """Per session the distinct metric names cited in evidence.

    Evidence is parsed as an array of raw JSON elements, so one malformed
    element does not hide the others; null or unparsable evidence, non-object
    elements and elements whose metric isn't a string contribute nothing.
    """
    items = F.from_json(F.col("evidence"), "array<string>")
    def metric(e: F.Column) -> F.Column:
        found = F.try_variant_get(F.try_parse_json(e), "$.metric", "variant")
        return F.when(F.schema_of_variant(found) == "STRING", F.get_json_object(e, "$.metric"))

    metrics = (messages.where(F.col("evidence").isNotNull())
               .select("session_id", F.explode(F.transform(items, metric)).alias("metric"))
               .where(F.col("metric").isNotNull()).distinct())
    return (metrics.groupBy("session_id").agg(F.sort_array(F.collect_list("metric")).alias("metrics"))
            .select("session_id", F.size("metrics").cast("int").alias("metric_count"), "metrics"))


def _lit_array(words: list[str]) -> F.Column:
    return F.array(*[F.lit(w) for w in words])


def question_tokens(text: F.Column) -> F.Column:
    """Lower-case word tokens; hyphenated words also yield their parts."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[a-z][a-z\-]*"), 0)
    parts = F.flatten(F.transform(words, lambda w: F.filter(F.split(w, "-"), lambda p: p != "")))
    return F.array_distinct(F.concat(words, parts))


def question_routing(messages: DataFrame) -> DataFrame:
    """Tool groups each user message needs, from its words; causal words add ml and intelligence."""
    toks = question_tokens(F.col("content"))
    hits = {g: F.arrays_overlap(toks, _lit_array(ws)) for g, ws in INTENT_WORDS.items()}
    causal = F.arrays_overlap(toks, _lit_array(CAUSAL_WORDS))
    any_intent = causal
    for h in hits.values():
        any_intent = any_intent | h
    widened = ~any_intent & (F.size(toks) >= 3)
    groups = F.array(*[F.when(F.lit(g in ALWAYS_GROUPS) | hits.get(g, F.lit(False)) | widened
                              | (causal & F.lit(g in ("ml", "intelligence"))), F.lit(g)) for g in ALL_GROUPS])
    return (messages.where(F.col("role") == "user")
            .select("message_id", "session_id", "turn_index",
                    F.filter(groups, lambda g: g.isNotNull()).alias("groups"),
                    causal.alias("causal"), widened.alias("widened")))


def domain_normaliser(messages: DataFrame) -> DataFrame:
    """Domain named by each user message: canonical name, exact synonym, or the first matching token."""
    raw = F.lower(F.trim(F.col("content")))
    syn = F.create_map(*[x for d, ws in DOMAIN_SYNONYMS.items() for w in ws for x in (F.lit(w), F.lit(d))])
    toks = F.filter(F.split(F.regexp_replace(raw, r"[_\-.]", " "), r"\s+"), lambda t: t != "")
    canon = _lit_array(DOMAINS)
    first_canon = F.get(F.filter(toks, lambda t: F.array_contains(canon, t)), 0)
    first_syn = F.get(F.filter(toks, lambda t: F.array_contains(F.map_keys(syn), t)), 0)
    domain = (F.when(F.array_contains(canon, raw), raw)
              .when(F.element_at(syn, raw).isNotNull(), F.element_at(syn, raw))
              .when(first_canon.isNotNull(), first_canon)
              .otherwise(F.element_at(syn, first_syn)))
    how = (F.when(F.array_contains(canon, raw), "canonical").when(F.element_at(syn, raw).isNotNull(), "synonym")
           .when(first_canon.isNotNull(), "canonical_token").when(first_syn.isNotNull(), "synonym_token"))
    return (messages.where(F.col("role") == "user")
            .select("message_id", "session_id", "turn_index", domain.alias("domain"), how.alias("matched_by")))
