"""Loading dropped files by the column decisions that users confirmed.

A submission is the set of decisions on the columns of one file, made for one
dataset at one time.  It is stored whole as the dataset's next mapping version,
or refused whole.  The latest stored submission of a file says how its lines
become readings.  Each line meets the few rows that describe its file and yields
its readings where it lies; lines aren't shuffled as long as those descriptions
are small enough for Spark to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.model import DOMAINS, ROLES
from meridian.operators import uploads as U

SUBMISSION = ["dataset_id", "file_name", "submitted_at"]
CHUNK_BITS = 12
VERSIONS = ("dataset_id long, file_name string, submitted_at timestamp, config_version int, decision_id long, position int, "
            "column_name string, domain string, metric_name string, role string, status string")


def decision_problem() -> F.Column:
    """What is wrong with a decision, or null.  Case and spaces matter."""
    return (F.when(~F.col("role").isin(ROLES), "role is not metric, entity or skip")
            .when((F.col("role") != "skip") & ~F.coalesce(F.col("domain").isin(DOMAINS), F.lit(False)), "domain is not known")
            .when((F.col("role") == "metric") & (F.coalesce("metric_name", F.lit("")) == ""), "metric has no name"))


def check_decisions(decisions: DataFrame, datasets: DataFrame, checks: DataFrame, columns: DataFrame) -> DataFrame:
    """Every decision with the final name of its column and its problem, null where it is right.

    ``column_name`` is null for positions that aren't a kept column of the file.
    """
    known = datasets.select("dataset_id").distinct().withColumn("_known", F.lit(True))
    accepted = checks.where(F.col("status") == "ok").select("file_name", F.lit(True).alias("_accepted"))
    kept = columns.where(~F.col("dropped")).select("file_name", "position", F.col("final_name").alias("column_name"))
    problem = (F.when(F.col("_known").isNull(), "dataset is not known").when(F.col("_accepted").isNull(), "file is not accepted")
               .otherwise(decision_problem()))
    return (decisions.join(known, "dataset_id", "left").join(accepted, "file_name", "left").join(kept, ["file_name", "position"], "left")
            .withColumn("problem", problem).drop("_known", "_accepted"))


def next_versions(checked: DataFrame, mappings: DataFrame, stored: DataFrame) -> DataFrame:
    """Decisions of the submissions to store now, with the versions they get.

    Submissions with any problem are left out, and so are those stored before.
    Numbers go on from the dataset's highest one, by time and then file name.
    """
    sound = (checked.groupBy(*SUBMISSION).agg(F.count("problem").alias("_problems")).where(F.col("_problems") == 0)
             .join(stored.select(*SUBMISSION).distinct(), SUBMISSION, "left_anti"))
    highest = (mappings.select("dataset_id", "config_version").unionByName(stored.select("dataset_id", "config_version"))
               .groupBy("dataset_id").agg(F.max("config_version").alias("_highest")))
    number = F.row_number().over(Window.partitionBy("dataset_id").orderBy("submitted_at", "file_name"))
    versions = sound.join(highest, "dataset_id", "left").select(
        *SUBMISSION, (F.coalesce("_highest", F.lit(0)) + number).cast("int").alias("config_version"))
    status = F.when((F.col("role") == "skip") | F.col("column_name").isNull(), "skipped").otherwise("confirmed")
    return checked.join(versions, SUBMISSION).select(
        *SUBMISSION, "config_version", "decision_id", "position", "column_name", "domain", "metric_name", "role", status.alias("status"))


def submission_report(decisions: DataFrame, stored: DataFrame) -> DataFrame:
    """Per submission: stored or refused, its version, and its kept columns by role."""
    def of_role(role: str, name: str) -> F.Column:
        return F.count_if((F.col("role") == role) & F.col("column_name").isNotNull()).alias(name)

    found = stored.groupBy(*SUBMISSION).agg(F.first("config_version").alias("config_version"), of_role("metric", "metrics"),
                                            of_role("entity", "entities"), of_role("skip", "skipped"))
    return decisions.select(*SUBMISSION).distinct().join(found, SUBMISSION, "left").select(
        *SUBMISSION, F.when(F.col("config_version").isNull(), "refused").otherwise("stored").alias("status"), "config_version",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("metrics", "entities", "skipped")])


def _value(position: F.Column) -> F.Column:
    """The field of a split line at a position; texts that stand for a missing value are null."""
    raw = F.get("fields", position)
    return F.when(~U.is_null_value(raw), raw)


def columns_without_numbers(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of the ``wanted`` columns (file_name, separator, position) in which no data line has a number."""
    files = wanted.groupBy("file_name", "separator").agg(F.collect_set("position").alias("positions"))
    cells = split_lines(lines, files).select("file_name", F.explode(F.transform(
        "positions", lambda p: F.named_struct(F.lit("position"), p, F.lit("number"), U._number(_value(p)).isNotNull()))).alias("cell"))
    return (cells.groupBy("file_name", F.col("cell.position").alias("position")).agg(F.max("cell.number").alias("_any"))
            .where(~F.col("_any")).drop("_any"))


def judge_requests(requests: DataFrame, stored: DataFrame, checks: DataFrame, lines: DataFrame) -> DataFrame:
    """Requests to collect a skipped column, each with its ``outcome``: added, or why not.

    A request refers to the latest stored submission of its file.  Of several
    sound requests for a column the earliest counts, on ties the smallest id.
    """
    latest = latest_submissions(stored).select("dataset_id", "file_name", "position", "role", "column_name")
    empty = columns_without_numbers(lines, requests.join(checks.select("file_name", "separator"), "file_name")).withColumn("_empty", F.lit(True))
    problem = (F.when(F.col("role").isNull(), "column has no stored decision").when(F.col("role") != "skip", "column is collected already")
               .when(F.col("column_name").isNull() | F.col("_empty").isNotNull(), "column holds no number")
               .when(~F.coalesce(F.col("domain").isin(DOMAINS), F.lit(False)), "domain is not known")
               .when(F.coalesce("metric_name", F.lit("")) == "", "metric has no name"))
    order = Window.partitionBy("dataset_id", "file_name", "position", F.col("_problem").isNull()).orderBy("requested_at", "request_id")
    judged = (requests.join(latest, ["dataset_id", "file_name", "position"], "left").join(empty, ["file_name", "position"], "left")
              .withColumn("_problem", problem).withColumn("_place", F.row_number().over(order)))
    outcome = F.coalesce("_problem", F.when(F.col("_place") > 1, "column was asked for before").otherwise("added"))
    return judged.select(*requests.columns, outcome.alias("outcome"))


def versions_with_requests(judged: DataFrame, stored: DataFrame, mappings: DataFrame) -> DataFrame:
    """The next mapping version of each file with added columns: its latest one, in which they are metrics."""
    added = judged.where("outcome = 'added'").select("dataset_id", "file_name", "position", "requested_at", F.col("domain").alias("_domain"),
                                                     F.col("metric_name").alias("_metric"), "request_id")
    times = added.groupBy("dataset_id", "file_name").agg(F.max("requested_at").alias("_asked"))
    rows = latest_submissions(stored).join(times, ["dataset_id", "file_name"]).join(
        added.drop("requested_at"), ["dataset_id", "file_name", "position"], "left")
    new = F.col("request_id").isNotNull()
    changed = rows.select(
        "dataset_id", "file_name", F.greatest("_asked", F.col("submitted_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("submitted_at"),
        F.when(new, -F.col("request_id")).otherwise(F.col("decision_id")).alias("decision_id"), "position", "column_name",
        F.when(new, F.col("_domain")).otherwise(F.col("domain")).alias("domain"),
        F.when(new, F.col("_metric")).otherwise(F.col("metric_name")).alias("metric_name"),
        F.when(new, "metric").otherwise(F.col("role")).alias("role"), F.when(new, "added_later").otherwise(F.col("status")).alias("_status"))
    numbered = next_versions(changed.withColumn("problem", F.lit(None).cast("string")), mappings, stored)
    return numbered.join(changed.select(*SUBMISSION, "decision_id", "_status"), [*SUBMISSION, "decision_id"]).withColumn(
        "status", F.col("_status")).drop("_status")


def latest_submissions(stored: DataFrame) -> DataFrame:
    """The decisions of the latest stored submission of each dataset and file."""
    latest = stored.groupBy("dataset_id", "file_name").agg(F.max("submitted_at").alias("submitted_at"))
    return stored.join(latest, SUBMISSION, "left_semi")


def load_plans(stored: DataFrame, checks: DataFrame, columns: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per dataset and file: how its latest stored submission loads it, or the ``reason`` why it can't."""
    metric, entity = F.col("role") == "metric", F.col("role") == "entity"
    plans = latest_submissions(stored).groupBy(*SUBMISSION).agg(
        F.collect_list(F.when(metric, F.struct("position", "decision_id", "domain", "metric_name"))).alias("metrics"),
        F.array_sort(F.collect_set(F.when(entity, F.struct("position", "column_name")))).alias("entities"),
        F.sort_array(F.collect_set(F.when((metric | entity) & F.col("column_name").isNull(), F.col("position")))).alias("lost"))
    times = (columns.where(~F.col("dropped") & U.substring_time_column(F.col("final_name")))
             .groupBy("file_name").agg(F.min("position").alias("time_position")))
    plans = plans.join(checks.select("file_name", "separator"), "file_name").join(times, "file_name", "left")
    empty = (columns_without_numbers(lines, plans.select("file_name", "separator", F.explode("metrics.position").alias("position")))
             .groupBy("file_name").agg(F.sort_array(F.collect_list("position")).alias("_empty")))
    empty_metrics = F.array_intersect("_empty", F.col("metrics.position"))
    reason = (F.when(F.size("lost") > 0, F.concat(F.lit("no kept column at position "), F.array_join("lost", ", ")))
              .when(F.size(empty_metrics) > 0, F.concat(F.lit("no number in the metric at position "), F.array_join(empty_metrics, ", "))))
    return plans.join(empty, "file_name", "left").select(
        *SUBMISSION, "separator", "metrics", "entities", "time_position", reason.alias("reason"))


def split_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of the given files (with their ``separator``), split into fields."""
    body = lines.where((F.col("line_no") > 0) & (U.strip_ws(F.col("line")) != ""))
    return body.join(files, "file_name").withColumn("fields", U._fields(F.col("line"), F.col("separator")))


def line_chunks(lines: DataFrame) -> DataFrame:
    """For each few thousand lines of a file: data lines before them, and the numbers of the others among them.

    With these few rows every line finds its place among the data lines by
    itself.  Line numbers of a file follow each other without gaps.
    """
    other = (F.col("line_no") == 0) | (U.strip_ws(F.col("line")) == "")
    chunks = lines.groupBy("file_name", F.shiftright("line_no", CHUNK_BITS).alias("chunk")).agg(
        F.count_if(~other).alias("_n"), F.min("line_no").alias("first"), F.collect_list(F.when(other, F.col("line_no"))).alias("others"))
    before = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.withColumn("before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")


def place_lines(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Data lines with their ``place`` among the data lines of their file, from 0."""
    skipped = F.size(F.filter("others", lambda n: n < F.col("line_no")))
    return (rows.withColumn("chunk", F.shiftright("line_no", CHUNK_BITS)).join(chunks, ["file_name", "chunk"])
            .withColumn("place", (F.col("before") + F.col("line_no") - F.col("first") - skipped).cast("long")).drop("chunk", "before", "first", "others"))


def utc_time(text: F.Column) -> F.Column:
    """A date with or without a time of day, read as UTC; null for any other text."""
    full = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    return F.try_to_timestamp(F.concat(full, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def confirmed_readings(lines: DataFrame, plans: DataFrame, chunks: DataFrame) -> DataFrame:
    """One reading for each data line and metric decision of every file that can be loaded.

    The entity is the value in the entity column of lowest position, as written,
    or ``row_N`` with the line's place among the data lines; further entity
    columns become attributes.  Missing and non-numeric values stay as null.
    """
    rows = place_lines(split_lines(lines, plans.where("reason IS NULL").drop("reason")), chunks)
    place = F.col("place")
    rest = F.transform(F.slice("entities", 2, F.greatest(F.size("entities"), F.lit(1))),
                       lambda e: F.named_struct(F.lit("key"), e["column_name"], F.lit("value"), _value(e["position"])))
    attributes = F.map_from_entries(F.filter(rest, lambda e: e["value"].isNotNull()))
    rows = rows.select(
        "line_id", "dataset_id", "file_name", "submitted_at", "fields", place.alias("row_idx"), attributes.alias("attributes"),
        F.coalesce(_value(F.get("entities", F.lit(0))["position"]), F.concat(F.lit("row_"), place.cast("string"))).alias("entity_ref"),
        utc_time(_value(F.col("time_position"))).alias("recorded_at"), F.explode("metrics").alias("m"))
    return rows.select(
        "m.decision_id", "line_id", "dataset_id", "m.domain", "entity_ref", "m.metric_name",
        U._number(_value(F.col("m.position"))).alias("metric_value"),
        F.when(F.size("attributes") > 0, F.col("attributes")).alias("attributes"), "recorded_at", "row_idx", "file_name", "submitted_at")
