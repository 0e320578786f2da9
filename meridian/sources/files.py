"""Readers for raw inputs: dropped CSV files, text documents, graph and question JSON."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_drop_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV drops as lines: (line_id, file_name, line_no, line, received_at).

    Files are read as splittable text, so one large file is spread over many
    tasks.  Line numbers come without a per-file sort: within each file block
    the row id increases with position, each (file, block) is reduced to its
    row count and first id, and a prefix sum over a file's blocks (ordered by
    their byte offset) gives every block its starting line number.
    """
    raw = (spark.read.text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_modification_time").alias("received_at"))
           .withColumn("_rid", F.monotonically_increasing_id()))
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    lines = raw.join(blocks.select("file_name", "_block", "_first", "_start"), ["file_name", "_block"])
    line_no = (F.col("_start") + F.col("_rid") - F.col("_first")).cast("int")
    return lines.select(F.xxhash64("file_name", line_no).alias("line_id"), "file_name", line_no.alias("line_no"),
                        "line", "received_at")


SUPPORTED_TEXT = (".txt", ".md")


def read_text_documents(spark: SparkSession, paths: list[str], dataset_id: int, first_document_id: int = 1) -> DataFrame:
    """Plain-text documents as one page each (markdown is read as text; bad bytes replaced).

    Raises ``ValueError`` for an unsupported extension and ``FileNotFoundError``
    for a missing local file.
    """
    for p in paths:
        if not p.lower().endswith(SUPPORTED_TEXT):
            raise ValueError(f"unsupported document type: {os.path.basename(p)}")
        if "://" not in p and not os.path.exists(p):
            raise FileNotFoundError(p)
    docs = (spark.read.text(paths, wholetext=True)
            .select(F.col("_metadata.file_name").alias("filename"), F.col("value").alias("text")))
    w = Window.orderBy("filename")
    return docs.select(
        (F.lit(int(first_document_id)) - 1 + F.row_number().over(w)).cast("long").alias("document_id"),
        F.lit(int(dataset_id)).cast("long").alias("dataset_id"), "filename",
        F.lit(1).alias("page_number"), "text",
        (F.lit(int(first_document_id)) - 1 + F.row_number().over(w)).cast("long").alias("page_id"))


GRAPH_SCHEMA = T.StructType([
    T.StructField("meta", T.MapType(T.StringType(), T.StringType())),
    T.StructField("edges", T.ArrayType(T.StructType([
        T.StructField("source", T.StringType()), T.StructField("target", T.StringType()),
        T.StructField("strength", T.StringType()), T.StructField("effect", T.StringType()),
        T.StructField("label", T.StringType())]))),
    T.StructField("_corrupt_record", T.StringType()),
])


def read_graph_json(spark: SparkSession, path: str) -> DataFrame:
    """Dependency graph from a JSON document ``{"edges": [...]}``, one row per edge in file order.

    A missing file, unparsable JSON or a document without an edge list raises.
    """
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(path)
    doc = spark.read.schema(GRAPH_SCHEMA).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
    first = doc.select(F.col("_corrupt_record").isNotNull().alias("bad"), F.col("edges").isNull().alias("no_edges")).first()
    if first is None or first["bad"] or first["no_edges"]:
        raise ValueError(f"graph file is not a JSON object with a list of edges: {path}")
    return doc.select(F.posexplode("edges").alias("edge_idx", "e")).select(
        F.col("edge_idx").cast("int"), "e.source", "e.target", "e.strength", "e.effect", "e.label")


QUESTION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("scope", T.StringType()),
    T.StructField("question_type", T.StringType()), T.StructField("question", T.StringType()),
    T.StructField("gold_answer", T.StringType()), T.StructField("answer_keywords", T.ArrayType(T.StringType())),
    T.StructField("document", T.StringType()), T.StructField("section", T.StringType()),
    T.StructField("domain", T.StringType()), T.StructField("notes", T.StringType()),
])


def read_ground_truth(spark: SparkSession, path: str, dataset_id: int) -> DataFrame:
    """Evaluation questions from a JSON array file, in the stored question layout (no embedding)."""
    q = spark.read.schema(T.StructType([T.StructField("questions", T.ArrayType(QUESTION_SCHEMA))])) \
        .option("multiLine", True).json(path)
    return q.select(F.explode("questions").alias("q")).select(
        F.col("q.id").alias("question_id"), F.lit(int(dataset_id)).cast("long").alias("dataset_id"),
        "q.scope", "q.question_type", "q.question", "q.gold_answer",
        F.coalesce("q.answer_keywords", F.array().cast("array<string>")).alias("answer_keywords"),
        "q.document", "q.section", "q.domain")
