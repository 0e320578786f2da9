"""Each operator applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import (context_tree, mixing, negatives, pieces, pii, quality, repeats, secrets, shards, simhash, tiling, toxicity,
                          vectors)
from meridian.session import materialize

PIECE_MODEL = "piece_bpe_32k.model"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def part_of(id_column: str, parts: int) -> Column:
    """A document's part for holding out: the checksum of its id, written as text, by its remainder."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the basic kinds."""
    found = documents(spark, folder).select("doc_id", pii.find_pii(F.col("text")).alias("found"))
    kinds = pii.KINDS[:4]
    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    found_kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(found_kinds) - F.size(F.array_remove(found_kinds, k)) for k in kinds]
    return found.select("doc_id", *[n.cast("long").alias(f"n_{k}") for k, n in zip(kinds, counts)],
                        F.sha2(pii.join_spans(base), 256).alias("base_sha256"), pii.join_spans(F.col("found")).alias("spans"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into pieces and decoded again, as digests."""
    model = piece_model()
    coded = documents(spark, folder).select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2(pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt out to 40 shards in a reproducible random order."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                           F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.shard_rows(rows, 40, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of 35-word windows that occur more than once, as a digest."""
    return repeats.remove_repeats(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a context tree learned from six sevenths of the documents."""
    docs = documents(spark, folder)
    held_out = part_of("doc_id", 7) == 2
    return context_tree.score_texts(docs, F.coalesce(~held_out, F.lit(False))).select(
        F.col("id").alias("doc_id"), (part_of("id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "bits_per_byte")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and whether it is kept."""
    measured = materialize(quality.measure(documents(spark, folder).select("doc_id", "lang", "text")))
    return quality.judge(measured, quality.references(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document, with counts and a digest of those found by pattern."""
    scanned = materialize(secrets.scan(documents(spark, folder).select("doc_id", "text")))
    found = secrets.add_random(scanned.withColumn("base", F.col("spans")), secrets.limits(scanned))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size("base") - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{secrets.KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(secrets.join_spans(F.col("base")), 256).alias("base_sha256"),
                        secrets.join_spans(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items that it holds."""
    leaks = tiling.find_leaks(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return documents(spark, folder).select("doc_id", leaks.alias("leaks")).select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), F.array_sort(F.col("leaks.item_id")).alias("item_ids"),
        F.array_max("leaks.coverage").alias("coverage"))


def learn_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Model:
    """A model of ``labels.toxic``, from three quarters of the labelled documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(part_of("doc_id", 4) != 2)
    return toxicity.fit(*toxicity.labelled_sample(docs, labels, "doc_id", "text", "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be toxic."""
    docs = documents(spark, folder)
    score = toxicity.score_toxicity(F.col("text"), learn_toxicity(spark, docs, folder))
    return docs.select("doc_id", (part_of("doc_id", 4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred; one label in seven is shifted, to stand for wrong labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = embeddings(spark, folder).select("vec_id", label.alias("label"), vectors.whole_numbers("embedding", 256).alias("x"))
    return negatives.mine(rows, F.col("vec_id") % 100 == 0, "vec_id", "label", "x", positives=5, negatives=5, percent=(80, 100))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of one and a half times all words, from sources weighted 5, 2 and 1 in turn; texts of letters are preferred."""
    blank = " \t\n\v\f\r"
    words = F.char_length(F.translate(F.regexp_replace("text", r"[^\x20\x09-\x0D]+", "w"), blank, ""))
    letters = F.char_length(F.regexp_replace("text", r"\P{L}+", "")) / F.greatest(F.lit(1), F.char_length(F.translate("text", blank, "")))
    return mixing.mix(documents(spark, folder), words, letters, (5, 2, 1), share=1.5, most_epochs=2).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
