"""Chat-log jobs over stored assistant messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import chat as C
from meridian.sources.tables import read_table


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "messages")


def conversation_rollup(spark: SparkSession, base: str) -> DataFrame:
    return C.conversation_rollup(_messages(spark, base))


def recent_turns(spark: SparkSession, base: str) -> DataFrame:
    return C.recent_turns(_messages(spark, base))


def next_turn_index(spark: SparkSession, base: str) -> DataFrame:
    return C.next_turn_index(_messages(spark, base))


def metrics_seen(spark: SparkSession, base: str) -> DataFrame:
    return C.metrics_seen(_messages(spark, base))


def question_routing(spark: SparkSession, base: str) -> DataFrame:
    return C.question_routing(_messages(spark, base))


def domain_normaliser(spark: SparkSession, base: str) -> DataFrame:
    return C.domain_normaliser(_messages(spark, base))
