"""From raw documents to token ids in five stages.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import pieces, pii, simhash, tiling, toxicity
from meridian.llm.queries import learn_toxicity, piece_model
from meridian.session import materialize

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    model = learn_toxicity(spark, docs, folder)
    return docs.where(toxicity.score_toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = tiling.find_leaks(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.where(F.coalesce(F.size(leaks), F.lit(0)) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new length."""
    return docs.withColumn("text", pii.mask_pii(F.col("text"))).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    model = piece_model()
    coded = docs.withColumn("ids", pieces.encode(F.col("text"), model))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                        (pieces.decode(F.col("ids"), model) == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_decontamination", drop_leaks),
    ("personal_data", mask_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in a row, from the ``documents`` of a folder; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
