"""Delivered files as uniform records by column name, whatever their kind.

Each kind of source gives the same three things: headers, rows of fields and the
files it rejects.  Cleaning, naming and dropping of columns are then the same for all.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators import uploads as U
from meridian.operators.confirmed import line_chunks, place_lines, split_lines
from meridian.operators.csv_records import csv_records
from meridian.session import materialize


class Source(Protocol):
    """A kind of delivered file.  Every table has ``file``, a text that tells the source's files apart."""

    kind: str

    def files(self) -> DataFrame:
        """file, file_name, file_id, and the ``error`` of a rejected file or null."""

    def headers(self) -> DataFrame:
        """file, position and raw_name of each header field of the accepted files."""

    def rows(self) -> DataFrame:
        """file, row_index from 0 and the fields of each data row of the accepted files."""


class DroppedLines:
    """CSV drops held as numbered lines."""

    kind = "dropped lines"

    def __init__(self, lines: DataFrame):
        self.lines, self.checks = lines, materialize(U.upload_file_check(lines))

    def files(self) -> DataFrame:
        return self.checks.select(F.col("file_name").alias("file"), "file_name", F.lit(None).cast("long").alias("file_id"), "error")

    def headers(self) -> DataFrame:
        accepted = self.lines.where("line_no = 0").join(self.checks.where("error IS NULL").select("file_name", "separator"), "file_name")
        fields = F.when(F.col("separator") == ";", F.split("line", ";", -1)).otherwise(F.split("line", ",", -1))
        return accepted.select(F.col("file_name").alias("file"), F.posexplode(fields).alias("position", "raw_name"))

    def rows(self) -> DataFrame:
        rows = split_lines(self.lines, self.checks.where("error IS NULL").select("file_name", "separator"))
        return place_lines(rows, materialize(line_chunks(self.lines))).select(F.col("file_name").alias("file"), F.col("place").alias("row_index"), "fields")


class RawFiles:
    """CSV files held as bytes."""

    kind = "raw files"

    def __init__(self, files: DataFrame):
        self.raw, self.records = files, materialize(csv_records(files)).withColumn("file", F.col("file_id").cast("string"))

    def files(self) -> DataFrame:
        errors = self.records.where("record_no = 0 OR error IS NOT NULL").select("file", "file_id", "error")
        return self.raw.select("file_id", "file_name").join(errors, "file_id").select("file", "file_name", "file_id", "error")

    def headers(self) -> DataFrame:
        return self.records.where("record_no = 0").select("file", F.posexplode("fields").alias("position", "raw_name"))

    def rows(self) -> DataFrame:
        return self.records.where("record_no > 0").select("file", (F.col("record_no") - 1).alias("row_index"), "fields")


def named_columns(source: Source) -> DataFrame:
    """Per header field of a source: share of missing values, whether it is dropped, and its final name."""
    headers = source.headers().withColumnRenamed("file", "file_name").withColumn("clean_name", U.clean_name(F.col("raw_name")))
    widths = headers.groupBy("file_name").agg(F.count("*").cast("int").alias("width"))
    rows = source.rows().withColumnRenamed("file", "file_name").join(widths, "file_name")
    cells = rows.select("file_name", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("width") - 1), lambda i: U.is_null_value(F.get("fields", i)))).alias("position", "missing"))
    stats = cells.groupBy("file_name", "position").agg((F.count_if("missing") / F.count("*")).alias("null_ratio"))
    return materialize(U.name_columns(headers, stats)).withColumnRenamed("file_name", "file")


def read_records(source: Source) -> DataFrame:
    """All rows of a source's accepted files (file_name, file_id, row_index, record by final column name).

    Missing values are null in the map, and other values stay as written.  Files
    without any kept column have no rows.
    """
    kept = named_columns(source).where(~F.col("dropped")).groupBy("file").agg(F.sort_array(F.collect_list(F.struct("position", "final_name"))).alias("kept"))
    files = source.files().where("error IS NULL").drop("error").join(kept, "file")
    values = F.transform("kept.position", lambda p: F.when(~U.is_null_value(F.get("fields", p)), F.get("fields", p)))
    return source.rows().join(materialize(files), "file").select(
        "file_name", "file_id", "row_index", F.map_from_arrays("kept.final_name", values).alias("record"))


def describe(source: Source) -> DataFrame:
    """One row per file: name, kind, kept columns and number of rows, or the error of a rejected file."""
    columns = named_columns(source).where(~F.col("dropped")).groupBy("file").agg(
        F.sort_array(F.collect_list(F.struct("position", "final_name")))["final_name"].alias("columns"))
    counts = source.rows().groupBy("file").agg(F.count("*").alias("row_count"))
    return source.files().join(columns, "file", "left").join(counts, "file", "left").select(
        "file_name", "file_id", F.lit(source.kind).alias("kind"), "columns", F.coalesce("row_count", F.lit(0)).alias("row_count"), "error")
