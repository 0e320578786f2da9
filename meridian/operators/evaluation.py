"""Evaluation of every model as batch jobs over all questions, answers and series at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators import risk as R
from meridian.operators.retrieval import NO_DOCUMENTS_MESSAGE, NO_MATCH_MESSAGE, distinct_questions

SCOPES = ["in_scope", "distractor", "out_of_scope"]
ANSWERABLE = ["in_scope", "distractor"]

# Phrases that mark a generated answer as declining to answer.
REFUSAL_PATTERNS = ["could not find", "couldn't find", "not contain enough", "don't know", "do not know", "can't answer",
                    "cannot answer", "no answer"]
NUMBER_PATTERN = r"\d+(?:\.\d+)?"
CITATION_PATTERN = r"(?i)\[\s*source\s*\d+\s*\]"


# ------------------------------------------------------------------ question set

def ground_truth_check(questions: DataFrame) -> DataFrame:
    """Problems in the question set: repeated ids, invalid scopes, document/scope mismatch."""
    dup = (questions.groupBy("question_id").agg(F.count(F.lit(1)).alias("occurrences"))
           .where(F.col("occurrences") > 1).select("question_id", F.lit("duplicate_id").alias("code"), "occurrences"))
    qs = distinct_questions(questions)
    valid = F.coalesce(F.col("scope").isin(SCOPES), F.lit(False))
    bad_scope = qs.where(~valid).select("question_id", F.lit("invalid_scope").alias("code"),
                                        F.lit(1).cast("long").alias("occurrences"))
    mismatch = qs.where(valid & ((F.col("document").isNull() & (F.col("scope") != "out_of_scope"))
                                 | (F.col("document").isNotNull() & (F.col("scope") == "out_of_scope")))) \
        .select("question_id", F.lit("document_mismatch").alias("code"), F.lit(1).cast("long").alias("occurrences"))
    return dup.unionByName(bad_scope).unionByName(mismatch)


def gold_chunk_resolution(questions: DataFrame, chunks: DataFrame) -> DataFrame:
    """Chunks of each answerable question's gold document that contain all its keywords."""
    qs = (distinct_questions(questions).where(F.col("scope").isin(ANSWERABLE) & F.col("document").isNotNull())
          .select("question_id", "document", F.transform("answer_keywords", lambda k: F.lower(k)).alias("_kw")))
    ch = chunks.select(F.col("filename").alias("document"), "chunk_id", F.lower("content").alias("_c"))
    hits = (qs.join(ch, "document")
            .where(F.forall("_kw", lambda k: F.instr(F.col("_c"), k) > 0))
            .groupBy("question_id").agg(F.sort_array(F.collect_list("chunk_id")).alias("gold_chunk_ids")))
    out = qs.join(hits, "question_id", "left").select(
        "question_id", "document", F.coalesce("gold_chunk_ids", F.array().cast("array<bigint>")).alias("gold_chunk_ids"))
    return out.withColumn("gold_count", F.size("gold_chunk_ids").cast("int")) \
        .withColumn("resolved", F.col("gold_count") > 0)


def _retrieval_outcomes(questions: DataFrame, gold: DataFrame, retrieved: DataFrame) -> DataFrame:
    qs = distinct_questions(questions).select("question_id", "scope")
    return (qs.join(gold.select("question_id", "gold_chunk_ids", "resolved"), "question_id", "left")
            .join(retrieved.select("question_id", "status", "chunk_ids"), "question_id", "left"))


def retrieval_metrics(questions: DataFrame, gold: DataFrame, retrieved: DataFrame) -> DataFrame:
    """Hit rate, recall, precision at 1/3/5 and MRR by scope group; abstention for out-of-scope."""
    o = _retrieval_outcomes(questions, gold, retrieved)
    ans = o.where(F.coalesce(F.col("resolved"), F.lit(False)))
    ans = ans.withColumn("_ids", F.coalesce("chunk_ids", F.array().cast("array<bigint>")))
    groups = ans.withColumn("scope_group", F.explode(F.array(F.lit("answerable"), F.col("scope"))))
    ks = groups.withColumn("k", F.explode(F.array(F.lit(1), F.lit(3), F.lit(5))))
    top = F.slice("_ids", 1, F.col("k"))
    n_gold_top = F.size(F.array_intersect(top, F.col("gold_chunk_ids")))
    first_rank = F.array_position(F.transform("_ids", lambda c: F.array_contains(F.col("gold_chunk_ids"), c)), True)
    per = ks.select("scope_group", "k",
                    (n_gold_top > 0).cast("double").alias("_hit"),
                    (n_gold_top / F.size("gold_chunk_ids")).alias("_recall"),
                    (n_gold_top / F.col("k")).alias("_prec"),
                    F.when(first_rank > 0, 1.0 / first_rank).otherwise(F.lit(0.0)).alias("_rr"))
    m = per.groupBy("scope_group", "k").agg(
        F.count(F.lit(1)).alias("questions"), F.avg("_hit").alias("hit_rate"), F.avg("_recall").alias("recall"),
        F.avg("_prec").alias("precision"), F.avg("_rr").alias("mrr"),
        F.lit(None).cast("double").alias("abstention_rate"))
    oos = (o.where(F.col("scope") == "out_of_scope")
           .agg(F.count(F.lit(1)).alias("questions"),
                F.avg((F.coalesce(F.col("status"), F.lit("no_documents")) != "ok").cast("double")).alias("abstention_rate"))
           .select(F.lit("out_of_scope").alias("scope_group"), F.lit(None).cast("int").alias("k"), "questions",
                   *[F.lit(None).cast("double").alias(c) for c in ("hit_rate", "recall", "precision", "mrr")],
                   "abstention_rate"))
    return m.select("scope_group", F.col("k").cast("int"), "questions", "hit_rate", "recall", "precision", "mrr",
                    "abstention_rate").unionByName(oos)


def document_hit_rate(questions: DataFrame, gold: DataFrame, retrieved: DataFrame, chunks: DataFrame) -> DataFrame:
    """Share of questions whose document is among the first 1/3/5 passages, and of those without a gold passage there."""
    asked = gold.where("resolved").join(distinct_questions(questions).select("question_id", "scope"), "question_id")
    passages = retrieved.select("question_id", F.posexplode("chunk_ids").alias("_place", "chunk_id"))
    found = (passages.join(chunks.select("chunk_id", "filename"), "chunk_id")
             .join(asked.select("question_id", "document", "gold_chunk_ids"), "question_id")
             .groupBy("question_id").agg(
                 F.min(F.when(F.col("filename") == F.col("document"), F.col("_place"))).alias("_document"),
                 F.min(F.when(F.array_contains("gold_chunk_ids", F.col("chunk_id")), F.col("_place"))).alias("_gold")))
    ks = F.explode(F.array(F.lit(1), F.lit(3), F.lit(5)))
    per = (asked.join(found, "question_id", "left")
           .withColumn("scope_group", F.explode(F.array(F.lit("answerable"), F.col("scope")))).withColumn("k", ks))
    right = F.coalesce(F.col("_document") < F.col("k"), F.lit(False))
    passage = F.coalesce(F.col("_gold") < F.col("k"), F.lit(False))
    rates = per.groupBy("scope_group", "k").agg(
        F.count(F.lit(1)).alias("questions"), F.avg(right.cast("double")).alias("document_hit_rate"),
        F.avg((right & ~passage).cast("double")).alias("wrong_passage_rate"))
    groups = questions.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, ("answerable", *ANSWERABLE)))).alias("scope_group")).withColumn("k", ks)
    return groups.join(rates, ["scope_group", "k"], "left").select(
        "scope_group", "k", F.coalesce("questions", F.lit(0)).cast("long").alias("questions"),
        "document_hit_rate", "wrong_passage_rate")


def distance_separation(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Nearest-distance statistics for answerable and out-of-scope questions, and the gap."""
    near = hits.where(F.col("rank") == 1).select("question_id", F.col("distance").alias("d"))
    qs = distinct_questions(questions).select(
        "question_id", F.when(F.col("scope").isin(ANSWERABLE), "answerable")
        .when(F.col("scope") == "out_of_scope", "out_of_scope").alias("scope_group"))
    g = (qs.where(F.col("scope_group").isNotNull()).join(near, "question_id")
         .groupBy("scope_group").agg(F.count(F.lit(1)).alias("n"), F.min("d").alias("min_distance"),
                                     F.median("d").alias("median_distance"), F.max("d").alias("max_distance")))
    both = Window.partitionBy(F.lit(1))  # at most two group rows
    gap = (F.min(F.when(F.col("scope_group") == "out_of_scope", F.col("min_distance"))).over(both)
           - F.max(F.when(F.col("scope_group") == "answerable", F.col("max_distance"))).over(both))
    return g.select("scope_group", "n", "min_distance", "median_distance", "max_distance", gap.alias("gap"))


CUTOFFS = [round(0.30 + 0.05 * i, 2) for i in range(11)]


def cutoff_sweep(questions: DataFrame, gold: DataFrame, hits: DataFrame, cutoffs: list[float] | None = None) -> DataFrame:
    """Abstention of out-of-scope and hit@5 of answerable questions for each distance cutoff."""
    cutoffs = cutoffs or CUTOFFS
    qs = distinct_questions(questions).select("question_id", "scope")
    top = hits.where(F.col("rank") <= 5).groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "chunk_id", "distance"))).alias("_h"))
    base = (qs.join(gold.select("question_id", "gold_chunk_ids", "resolved"), "question_id", "left")
            .join(top, "question_id", "left")
            .withColumn("_h", F.coalesce("_h", F.array().cast("array<struct<rank:int,chunk_id:bigint,distance:double>>"))))
    swept = base.withColumn("cutoff", F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])))
    within = F.filter("_h", lambda h: h["distance"] <= F.col("cutoff"))
    abstain = F.size(within) == 0
    hit = F.exists(within, lambda h: F.array_contains(F.col("gold_chunk_ids"), h["chunk_id"]))
    ans = F.coalesce(F.col("resolved"), F.lit(False)) & F.col("scope").isin(ANSWERABLE)
    return swept.groupBy("cutoff").agg(
        F.avg(F.when(F.col("scope") == "out_of_scope", abstain.cast("double"))).alias("abstention_rate"),
        F.avg(F.when(ans, abstain.cast("double"))).alias("false_abstention_rate"),
        F.avg(F.when(ans, hit.cast("double"))).alias("hit_at_5"))


# ------------------------------------------------------------------ generated answers

def is_refusal(answer: F.Column) -> F.Column:
    low = F.lower(F.regexp_replace(answer, r"(?U)^\s+|\s+$", ""))
    fixed = [NO_DOCUMENTS_MESSAGE.lower(), NO_MATCH_MESSAGE.lower()]
    hit = F.lit(False)
    for p in REFUSAL_PATTERNS + fixed:
        hit = hit | (F.instr(low, p) > 0)
    return (low == "") | hit


def answer_scoring(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Refusal, keywords found, correctness, numbers and citation of every generated answer."""
    qs = distinct_questions(questions).select("question_id", "scope", "answer_keywords")
    a = answers.join(qs, "question_id")
    low = F.lower(F.col("answer"))
    found = F.filter("answer_keywords", lambda k: F.instr(low, F.lower(k)) > 0)
    refusal = is_refusal(F.col("answer"))
    correct = F.when(F.col("scope") == "out_of_scope", F.lit(None).cast("boolean")) \
        .otherwise(~refusal & (F.size(found) == F.size("answer_keywords")))
    return a.select("answer_id", "question_id", "run_name", "scope", refusal.alias("refusal"),
                    found.alias("keywords_found"), correct.alias("correct"),
                    F.regexp_extract_all(F.col("answer"), F.lit(NUMBER_PATTERN), 0).alias("numbers"),
                    F.col("answer").rlike(CITATION_PATTERN).alias("cited"))


TRIVIAL_NUMBERS = ["0", "1", "2", "3", "4", "5"]


def answer_groundedness(scored: DataFrame, passages: DataFrame) -> DataFrame:
    """Numbers of each scored answer that its source passages don't hold, and each run's share of grounded answers.

    A number with a decimal part may stand in the sources without its trailing
    zeros.  The numbers 0 to 5 aren't checked.  Refusals have no verdict, and the
    share of a run leaves them and questions out of scope aside.
    """
    sources = passages.select("answer_id", F.array_join("passages", " ").alias("sources"))
    df = scored.join(sources, "answer_id", "left").withColumn("sources", F.coalesce("sources", F.lit("")))

    def missing(n: F.Column) -> F.Column:
        short = F.regexp_replace(F.regexp_replace(n, r"(\.\d*?)0+$", "$1"), r"\.$", "")
        return (F.instr(F.col("sources"), n) == 0) & (F.instr(F.col("sources"), short) == 0)

    df = df.withColumn("checked", F.filter("numbers", lambda n: ~n.isin(TRIVIAL_NUMBERS))).withColumn("unsupported", F.filter("checked", missing))
    df = df.withColumn("grounded", F.when(~F.col("refusal"), F.size("unsupported") == 0))
    counted = F.when(F.col("scope") != "out_of_scope", F.col("grounded").cast("double"))
    rates = df.groupBy("run_name").agg(F.avg(counted).alias("run_rate"))
    return df.join(rates, "run_name").select("answer_id", "run_name", "checked", "unsupported", "grounded", "run_rate")


def generation_rates(scored: DataFrame, answers: DataFrame) -> DataFrame:
    """Per run and scope (and per run overall): refusal, correctness, citation and mean seconds."""
    s = scored.join(answers.select("answer_id", "seconds"), "answer_id")
    s = s.withColumn("scope", F.explode(F.array(F.col("scope"), F.lit("all"))))
    return s.groupBy("run_name", "scope").agg(
        F.count(F.lit(1)).alias("answers"), F.avg(F.col("refusal").cast("double")).alias("refusal_rate"),
        F.avg(F.col("correct").cast("double")).alias("correct_rate"),
        F.avg(F.col("cited").cast("double")).alias("citation_rate"), F.avg("seconds").alias("mean_seconds"))


def retrieval_generation_matrix(scored: DataFrame, gold: DataFrame, retrieved: DataFrame) -> DataFrame:
    """Counts of answers of answerable questions by retrieval hit and answer correctness (2x2 per run)."""
    r = retrieved.select("question_id", "chunk_ids").join(gold.select("question_id", "gold_chunk_ids"), "question_id")
    hit = r.select("question_id", (F.size(F.array_intersect("chunk_ids", "gold_chunk_ids")) > 0).alias("hit"))
    a = (scored.where(F.col("scope").isin(ANSWERABLE)).join(hit, "question_id", "left")
         .select("run_name", F.coalesce("hit", F.lit(False)).alias("hit"), F.coalesce("correct", F.lit(False)).alias("correct")))
    cells = (a.select("run_name").distinct()
             .withColumn("hit", F.explode(F.array(F.lit(True), F.lit(False))))
             .withColumn("correct", F.explode(F.array(F.lit(True), F.lit(False)))))
    counts = a.groupBy("run_name", "hit", "correct").agg(F.count(F.lit(1)).alias("answers"))
    return cells.join(counts, ["run_name", "hit", "correct"], "left") \
        .select("run_name", "hit", "correct", F.coalesce("answers", F.lit(0)).cast("long").alias("answers"))


# ------------------------------------------------------------------ detectors

def detector_profile(points: DataFrame, flags: DataFrame) -> DataFrame:
    """Per domain: series and points the z-score detector examined, flags and flag rate by severity."""
    seen = points.groupBy("domain").agg(
        F.countDistinct("dataset_id", "metric_name").alias("series"), F.count(F.lit(1)).alias("observations"))
    fl = flags.groupBy("domain").agg(
        F.count(F.lit(1)).alias("flags"), F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") == "medium").alias("medium"), F.count_if(F.col("severity") == "low").alias("low"))
    df = seen.join(fl, "domain", "left")
    c = {k: F.coalesce(k, F.lit(0)).cast("long") for k in ("flags", "high", "medium", "low")}
    return df.select("domain", "series", "observations", c["flags"].alias("flags"),
                     F.when(F.col("observations") > 0, c["flags"] / F.col("observations")).alias("flag_rate"),
                     c["high"].alias("high"), c["medium"].alias("medium"), c["low"].alias("low"))


def anomaly_injection_benchmark(points: DataFrame, sigmas: tuple[float, ...] = (2.0, 3.0, 5.0),
                                min_points: int = 15, edge: int = 3, spikes: int = 3) -> DataFrame:
    """Inject spikes of sigma population deviations into long series and score the z-score detector.

    Positions are the ``spikes`` eligible positions (at least ``edge`` from both
    ends) with the smallest hash of (series, position), signs alternate, and a
    flat series uses max(0.1 |mean|, 1) as its deviation.  Flags that the
    detector also raises on the clean series are left out of the adjusted false
    positives.  Rows: one per sigma and one overall (sigma null).
    """
    key = ["dataset_id", "domain", "metric_name"]
    w = Window.partitionBy(*key).orderBy("day")
    p = points.withColumn("pos", F.row_number().over(w) - 1)
    st = p.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mu"),
                             F.stddev_pop("value").alias("sd"))
    st = st.where(F.col("n") >= min_points).withColumn(
        "scale", F.when(F.col("sd") > 0, F.col("sd")).otherwise(F.greatest(0.1 * F.abs("mu"), F.lit(1.0))))
    p = p.join(st, key)
    h = F.xxhash64(*[F.col(k) for k in key], F.col("pos"))
    eligible = p.where((F.col("pos") >= edge) & (F.col("pos") <= F.col("n") - 1 - edge))
    wr = Window.partitionBy(*key).orderBy(h, "pos")
    inj = (eligible.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= spikes)
           .select(*key, "pos", F.when(F.col("_r") % 2 == 1, 1.0).otherwise(-1.0).alias("sign")))
    runs = p.withColumn("sigma", F.explode(F.array(*[F.lit(float(s)) for s in sigmas])))
    runs = runs.join(inj, key + ["pos"], "left")
    runs = runs.withColumn("injected", F.col("sign").isNotNull()).withColumn(
        "v", F.col("value") + F.coalesce("sign", F.lit(0.0)) * F.col("sigma") * F.col("scale"))

    def zflags(df: DataFrame, part: list[str], val: str) -> DataFrame:
        s = df.groupBy(*part).agg(F.avg(val).alias("_m"), F.stddev_pop(val).alias("_s"), F.count(F.lit(1)).alias("_c"))
        j = df.join(s, part)
        return j.withColumn("flag", (j["_c"] >= 4) & (j["_s"] > 0) & (F.abs((F.col(val) - j["_m"]) / j["_s"]) >= 2.5))

    dirty = zflags(runs, key + ["sigma"], "v").select(*key, "sigma", "pos", "injected", "flag")
    clean = zflags(p, key, "value").select(*key, "pos", F.col("flag").alias("clean_flag"))
    j = dirty.join(clean, key + ["pos"])
    per = j.groupBy("sigma").agg(
        F.count_if(F.col("injected") & F.col("flag")).alias("tp"),
        F.count_if(F.col("injected") & ~F.col("flag")).alias("fn"),
        F.count_if(~F.col("injected") & F.col("flag")).alias("fp_raw"),
        F.count_if(~F.col("injected") & F.col("flag") & ~F.col("clean_flag")).alias("fp_adjusted"))
    overall = per.agg(*[F.sum(c).alias(c) for c in ("tp", "fn", "fp_raw", "fp_adjusted")]) \
        .select(F.lit(None).cast("double").alias("sigma"), "tp", "fn", "fp_raw", "fp_adjusted")
    allr = per.unionByName(overall)
    tp, fn, fpr, fpa = (F.col(c).cast("double") for c in ("tp", "fn", "fp_raw", "fp_adjusted"))
    prec_raw = F.when(tp + fpr > 0, tp / (tp + fpr))
    prec_adj = F.when(tp + fpa > 0, tp / (tp + fpa))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when((prec_adj + recall) > 0, 2 * prec_adj * recall / (prec_adj + recall))
    return allr.select(F.lit("zscore").alias("method"), "sigma", "tp", "fn", "fp_raw", "fp_adjusted",
                       prec_raw.alias("precision_raw"), prec_adj.alias("precision_adjusted"),
                       recall.alias("recall"), f1.alias("f1_adjusted"))


# ------------------------------------------------------------------ risk checks

def risk_distribution(scores: DataFrame) -> DataFrame:
    """Per scored domain: distribution of scores, band counts and a small-population flag."""
    return scores.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n"), F.min("risk_score").alias("min_score"),
        F.median("risk_score").alias("median_score"), F.max("risk_score").alias("max_score"),
        F.avg("risk_score").alias("mean_score"), F.stddev_pop("risk_score").alias("std_pop"),
        (F.max("risk_score") - F.min("risk_score")).alias("score_range"),
        F.count_if(F.col("risk_level") == "high").alias("high"),
        F.count_if(F.col("risk_level") == "medium").alias("medium"),
        F.count_if(F.col("risk_level") == "low").alias("low"),
    ).withColumn("small_population", F.col("n") < 6)


def kendall_tau_b(x: np.ndarray, y: np.ndarray) -> float | None:
    """Kendall tau-b in O(n log n): sort by (x, y), count discordant pairs by merge sort."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    if n < 2:
        return None
    order = np.lexsort((y, x))
    xs, ys = x[order], y[order]
    n0 = n * (n - 1) / 2

    def tied(a: np.ndarray) -> float:
        _, c = np.unique(a, return_counts=True)
        return float((c * (c - 1) / 2).sum())

    n1 = tied(x)
    n2 = tied(y)
    _, cxy = np.unique(np.stack([xs, ys], axis=1), axis=0, return_counts=True)
    n3 = float((cxy * (cxy - 1) / 2).sum())

    def merge_count(a: list[float]) -> tuple[list[float], int]:
        if len(a) <= 1:
            return a, 0
        mid = len(a) // 2
        left, cl = merge_count(a[:mid])
        right, cr = merge_count(a[mid:])
        out, i, j, swaps = [], 0, 0, cl + cr
        while i < len(left) and j < len(right):
            if right[j] < left[i]:
                out.append(right[j])
                swaps += len(left) - i
                j += 1
            else:
                out.append(left[i])
                i += 1
        out.extend(left[i:])
        out.extend(right[j:])
        return out, swaps

    _, discordant = merge_count(list(ys))
    concordant = n0 - n1 - n2 + n3 - discordant
    denom = np.sqrt((n0 - n1) * (n0 - n2))
    if denom == 0:
        return None
    return float((concordant - discordant) / denom)


def _score(comp: pd.DataFrame, weights: dict[str, float]) -> np.ndarray:
    def mm(v: np.ndarray) -> np.ndarray:
        rng = v.max() - v.min()
        return np.zeros_like(v) if rng < 1e-12 else (v - v.min()) / rng
    raw = 100.0 * (weights["trend"] * mm(comp["trend"].to_numpy(float))
                   + weights["volatility"] * mm(comp["vol"].to_numpy(float))
                   + weights["anomaly"] * mm(comp["anom"].to_numpy(float)))
    # half-up to two decimals, as the stored risk scores are rounded (scores are never negative)
    return np.floor(raw * 100.0 + 0.5) / 100.0


ABLATION_SCHEMA = "domain string, component string, weight double, tau double, mean_abs_change double"


def _ablate(pdf: pd.DataFrame) -> pd.DataFrame:
    base = _score(pdf, R.WEIGHTS)
    rows = []
    for comp in ("trend", "volatility", "anomaly"):
        w = dict(R.WEIGHTS)
        w[comp] = 0.0
        ab = _score(pdf, w)
        rows.append((pdf["domain"].iloc[0], comp, R.WEIGHTS[comp], kendall_tau_b(base, ab),
                     float(np.mean(np.abs(ab - base)))))
    return pd.DataFrame(rows, columns=["domain", "component", "weight", "tau", "mean_abs_change"])


def weight_ablation(components: DataFrame) -> DataFrame:
    """Per domain and component: rank agreement and mean change when that weight is zeroed.

    One pandas group per domain holds one row per scored entity (three numbers).
    """
    return components.groupBy("domain").applyInPandas(_ablate, ABLATION_SCHEMA)


def _hundredths(components: DataFrame, population: list[str], name: str) -> DataFrame:
    """``components`` with the risk score of each row within its population, in hundredths."""
    parts = {"trend": R.WEIGHTS["trend"], "vol": R.WEIGHTS["volatility"], "anom": R.WEIGHTS["anomaly"]}
    bounds = components.groupBy(*population).agg(*[f(c).alias(f"_{c}_{f.__name__}") for c in parts for f in (F.min, F.max)])
    trend, vol, anom = (F.lit(w) * R.minmax(c) for c, w in parts.items())
    score = F.floor(100.0 * (trend + vol + anom) * 100.0 + 0.5)
    return components.join(F.broadcast(bounds), population).select(*components.columns, score.alias(name))


def _only_extremes(components: DataFrame) -> DataFrame:
    """Entities that alone hold the minimum or maximum of a component in their domain: at most six a domain."""
    ends = [(c, f) for c in ("trend", "vol", "anom") for f in (F.min, F.max)]
    bounds = components.groupBy("domain").agg(*[f(c).alias(f"_{c}_{f.__name__}") for c, f in ends])
    held = F.array_compact(F.array(*[F.when(F.col(c) == F.col(f"_{c}_{f.__name__}"), f"{c}_{f.__name__}") for c, f in ends]))
    return (components.join(F.broadcast(bounds), "domain").select("domain", F.struct("dataset_id", "entity_id").alias("entity"), F.explode(held).alias("end"))
            .groupBy("domain", "end").agg(F.count(F.lit(1)).alias("n"), F.min("entity").alias("entity")).where("n = 1")
            .groupBy("domain", "entity").agg(F.min("end").alias("left_out")).select("domain", "entity.*", "left_out"))


def _discordant(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Number of pairs that x and y order differently, from counts of equal (x, y)."""
    (xs, x), (ys, y) = (np.unique(cells[c].to_numpy(), return_inverse=True) for c in ("x", "y"))
    grid = np.zeros((len(xs), len(ys)), dtype=np.int64)
    grid[x, y] = cells["n"]
    lower = grid.cumsum(axis=1) - grid
    later = lower[::-1].cumsum(axis=0)[::-1] - lower
    return pd.DataFrame([(*key[:2], int((grid * later).sum()))], columns=["domain", "left_out", "discordant"])


def _score_taus(pairs: DataFrame) -> DataFrame:
    """Kendall tau-b of the scores x and y for each domain and entity left out; null where either is constant.

    Scores are whole numbers up to 10,000.  Pairs of one hundred of x are counted
    in a task of their own and pairs of different hundreds in another, so a task
    holds at most 101 by 10,001 counts, whatever the number of entities.
    """
    keys = ["domain", "left_out"]
    cells = pairs.groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).alias("n"))
    within = cells.select(*keys, F.floor(F.col("x") / 100).alias("block"), "x", "y", "n")
    between = within.groupBy(*keys, F.col("block").alias("x"), "y").agg(F.sum("n").alias("n")).withColumn("block", F.lit(-1).cast("long"))
    discordant = (within.unionByName(between).groupBy(*keys, "block")
                  .applyInPandas(_discordant, "domain string, left_out string, discordant long")
                  .groupBy(*keys).agg(F.sum("discordant").alias("discordant")))

    def two(n: str) -> F.Column:
        return F.col(n).cast("double") * (F.col(n) - 1) / 2

    by_x = (cells.groupBy(*keys, "x").agg(F.sum("n").alias("n"), F.sum(two("n")).alias("both"))
            .groupBy(*keys).agg(F.sum(two("n")).alias("tied_x"), F.sum("both").alias("tied_both"), F.sum("n").alias("n")))
    by_y = cells.groupBy(*keys, "y").agg(F.sum("n").alias("n")).groupBy(*keys).agg(F.sum(two("n")).alias("tied_y"))
    left, right = two("n") - F.col("tied_x"), two("n") - F.col("tied_y")
    concordant = left - F.col("tied_y") + F.col("tied_both") - F.col("discordant")
    return by_x.join(by_y, keys).join(discordant, keys).select(
        *keys, F.when((left > 0) & (right > 0), (concordant - F.col("discordant")) / F.sqrt(left * right)).alias("tau"))


def leave_one_out_stability(components: DataFrame) -> DataFrame:
    """Per domain: how far other entities' scores move when one entity leaves the population.

    Only removing a unique minimum or maximum of a component changes anyone
    else's min-max scaling, so at most six drops per domain are rescored.  Every
    other drop contributes zero shift and unchanged ranks: a tau of 1, or none
    where the remaining scores are all equal.
    """
    extremes = F.broadcast(_only_extremes(components))
    scored = _hundredths(components, ["domain"], "x")
    others = extremes.select("domain", "left_out", F.struct("dataset_id", "entity_id").alias("_gone"))
    left = scored.join(others, "domain").where(F.struct("dataset_id", "entity_id") != F.col("_gone")).drop("_gone")
    pairs = _hundredths(left, ["domain", "left_out"], "y")
    shift = F.abs(F.col("y") - F.col("x"))
    shifts = pairs.groupBy("domain").agg(F.sum(shift).alias("total"), F.max(shift).alias("largest"))
    taus = _score_taus(pairs).groupBy("domain").agg(F.sum("tau").alias("tau_sum"), F.count("tau").alias("taus"))
    values = scored.join(extremes, R.ENTITY, "left").groupBy("domain", "x").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("left_out").isNull()).alias("same"))
    totals = values.groupBy("domain").agg(
        F.sum("n").alias("entities"), F.count(F.lit(1)).alias("values"), F.sum("same").alias("same"),
        F.sum(F.when(F.col("n") == 1, F.col("same")).otherwise(0)).alias("lone"))
    ones = F.when(F.col("values") > 2, F.col("same")).when(F.col("values") == 2, F.col("same") - F.col("lone")).otherwise(0)
    sums = {c: F.coalesce(c, F.lit(0)) for c in ("total", "largest", "tau_sum", "taus")}
    return (totals.where("entities >= 3").join(shifts, "domain", "left").join(taus, "domain", "left").select(
        "domain", "entities", (sums["total"] / (F.col("entities") * (F.col("entities") - 1)) / 100).alias("mean_shift"),
        (sums["largest"] / 100).alias("max_shift"), F.try_divide(ones + sums["tau_sum"], ones + sums["taus"]).alias("mean_tau")))


VALIDITY_SCHEMA = "domain string, n long, spearman double, tau double, note string"


def _validity(pdf: pd.DataFrame) -> pd.DataFrame:
    dom, pdf = pdf["domain"].iloc[0], pdf.dropna(subset=["level"])
    n = len(pdf)
    x, y = pdf["risk_score"].to_numpy(float), pdf["level"].to_numpy(float)
    if n < 3:
        return pd.DataFrame([(dom, n, None, None, "too few entities")], columns=VALIDITY_COLS)
    if np.all(x == x[0]) or np.all(y == y[0]):
        return pd.DataFrame([(dom, n, None, None, None)], columns=VALIDITY_COLS)
    rx, ry = pd.Series(x).rank(method="average").to_numpy(), pd.Series(y).rank(method="average").to_numpy()
    rho = float(np.corrcoef(rx, ry)[0, 1])
    return pd.DataFrame([(dom, n, rho, kendall_tau_b(x, y), None)], columns=VALIDITY_COLS)


VALIDITY_COLS = ["domain", "n", "spearman", "tau", "note"]
VALIDITY_METRICS = ["downtime_minutes", "breakdowns"]


def convergent_validity(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Per scored domain: rank correlation of risk score with mean downtime/breakdown level.

    Entities without such a level are left out; a domain with none still has its row.
    """
    level = (features.where(F.col("metric_name").isin(VALIDITY_METRICS))
             .groupBy("dataset_id", F.col("entity_ref").alias("entity_id")).agg(F.avg("avg_value").alias("level")))
    paired = scores.join(level, ["dataset_id", "entity_id"], "left").select("domain", "risk_score", "level")
    return paired.groupBy("domain").applyInPandas(_validity, VALIDITY_SCHEMA)


# ------------------------------------------------------------------ forecast backtest

def forecast_backtest(series: DataFrame, horizon: int = 7, folds: int = 3, min_train: int = 10) -> DataFrame:
    """Rolling-origin backtest of the straight-line forecast and three naive baselines.

    For fold i the last ``horizon * (i + 1)`` days are held out (training needs
    ``min_train`` days).  Baselines: last value, 7-day seasonal naive, training
    mean.  Errors are pooled over folds and reported by method and domain, with
    skill = 1 - MAE / MAE of each baseline.
    """
    key = ["dataset_id", "domain", "metric_name"]
    n = series.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    s = series.join(n, key).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    s = s.withColumn("train_n", F.col("n") - horizon * (F.col("fold") + 1)).where(F.col("train_n") >= min_train)
    train = s.where(F.col("position") < F.col("train_n"))
    test = s.where((F.col("position") >= F.col("train_n")) & (F.col("position") < F.col("train_n") + horizon))
    fk = key + ["fold"]
    fit = train.groupBy(*fk).agg(
        F.regr_slope("value", "position").alias("b"), F.regr_intercept("value", "position").alias("a"),
        F.max_by("value", "position").alias("last"), F.avg("value").alias("mean"),
        F.max("position").alias("_lastpos"))
    resid = train.join(fit, fk).groupBy(*fk).agg(
        F.stddev_pop(F.col("value") - (F.col("a") + F.col("b") * F.col("position"))).alias("s"))
    season = train.select(*fk, F.col("position").alias("_sp"), F.col("value").alias("_sv"))
    t = test.join(fit, fk).join(resid, fk)
    t = t.withColumn("_sp", F.col("train_n") - 7 + F.pmod(F.col("position") - F.col("train_n"), F.lit(7)))
    t = t.join(season, fk + ["_sp"], "left")
    line = F.col("a") + F.col("b") * F.col("position")
    preds = t.select(*fk, "value", F.explode(F.array(
        F.struct(F.lit("linear_trend").alias("method"), line.alias("pred"),
                 # a tolerance of 1e-9 relative keeps exact fits (band of width 0) covered despite rounding
                 (F.abs(F.col("value") - line) <= 1.96 * F.col("s") + 1e-9 * (1 + F.abs(line))).alias("covered")),
        F.struct(F.lit("last_value").alias("method"), F.col("last").alias("pred"), F.lit(None).cast("boolean").alias("covered")),
        F.struct(F.lit("seasonal_naive_7").alias("method"), F.col("_sv").alias("pred"), F.lit(None).cast("boolean").alias("covered")),
        F.struct(F.lit("mean").alias("method"), F.col("mean").alias("pred"), F.lit(None).cast("boolean").alias("covered")),
    )).alias("p")).select(*fk, "value", "p.method", "p.pred", "p.covered").where(F.col("pred").isNotNull())
    err = F.col("value") - F.col("pred")
    denom = (F.abs("value") + F.abs("pred")) / 2
    stats = (preds.withColumn("_series_domain", F.col("domain"))
             .withColumn("domain", F.explode(F.array(F.col("domain"), F.lit("all")))).groupBy("method", "domain").agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("dataset_id", "_series_domain", "metric_name", "fold").alias("folds"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        (100 * F.avg(F.when(F.col("value") != 0, F.abs(err) / F.abs("value")))).alias("mape"),
        F.count_if(F.col("value") == 0).alias("mape_zeros_excluded"),
        (100 * F.avg(F.when(denom > 0, F.abs(err) / denom).otherwise(F.lit(0.0)))).alias("smape"),
        F.avg(F.col("covered").cast("double")).alias("coverage")))
    base = stats.where(F.col("method") != "linear_trend").select(
        "domain", F.col("method").alias("baseline"), F.col("mae").alias("_bmae"))
    skill = (stats.where(F.col("method") == "linear_trend").join(base, "domain")
             .groupBy("domain").pivot("baseline", ["last_value", "seasonal_naive_7", "mean"])
             .agg(F.first(1 - F.try_divide("mae", "_bmae"))))
    skill = skill.select("domain", *[F.col(c).alias(f"skill_vs_{c}") for c in ("last_value", "seasonal_naive_7", "mean")])
    return stats.join(skill, "domain", "left").withColumn(
        "skill_vs_last_value", F.when(F.col("method") == "linear_trend", F.col("skill_vs_last_value"))) \
        .withColumn("skill_vs_seasonal_naive_7", F.when(F.col("method") == "linear_trend", F.col("skill_vs_seasonal_naive_7"))) \
        .withColumn("skill_vs_mean", F.when(F.col("method") == "linear_trend", F.col("skill_vs_mean")))

