"""Readings that were delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import materialize

CONTENT = ["dataset_id", "domain", "entity_ref", "metric_name", "metric_value", "pairs", "recorded_at", "row_idx"]


def redelivered_readings(readings: DataFrame) -> DataFrame:
    """Every reading to remove as a copy, with the copy that stays (``kept_reading_id``).

    Copies are equal in all but ``reading_id`` and ``ingested_at``; nulls are equal,
    and so are attributes with the same pairs in any order.  The earliest arrival
    stays, on ties the smallest id.

    Most readings have no copy, so a hash of each finds the few that may have one,
    and only those are compared in full.  Copies are never gathered, however many
    one reading has.
    """
    readings = readings.withColumn("pairs", F.array_sort(F.map_entries("attributes")))
    readings = readings.select("reading_id", "ingested_at", *CONTENT, F.xxhash64(*CONTENT).alias("hash"))
    repeated = materialize(readings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    likely = materialize(readings.join(repeated, "hash", "left_semi"))
    first = likely.groupBy("hash", *CONTENT).agg(F.min(F.struct("ingested_at", "reading_id")).alias("kept"))
    first = first.select(F.col("kept.reading_id").alias("kept_reading_id"), *[F.col(c).alias(f"first_{c}") for c in ("hash", *CONTENT)])
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ("hash", *CONTENT)]
    return likely.join(first, same).where("reading_id <> kept_reading_id").select("reading_id", "dataset_id", "kept_reading_id")
