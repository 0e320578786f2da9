"""Sinks: partitioned Parquet tables with per-partition replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.functions import spread_groups
from meridian.session import materialize


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str] | tuple[str, ...] = ("dataset_id", "domain"),
                       small: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite: partitions of other datasets (or domains) already
    stored under ``path`` are left as they are, so rerunning one dataset is
    idempotent and never touches the rest of the table.  Rows are rebalanced on
    the partition columns first (adaptive execution splits oversized partitions
    and merges small ones), so each partition gets a few well-sized files rather
    than one file per task.  Thousands of ``small`` partitions would all be merged
    into one task that opens file after file; these are dealt over all cores instead.
    """
    dealt = spread_groups(df, list(partition_cols)) if small else df.hint("rebalance", *partition_cols)
    (dealt.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def append_rows(df: DataFrame, path: str, partition_cols: list[str] | tuple[str, ...] = ()) -> None:
    """Append rows (model registry, run summaries)."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def registry_row(spark: SparkSession, model_name: str, model_type: str, scope: list[int] | None,
                 params: dict, metrics: dict, row_count: int) -> DataFrame:
    """One model-run registry row: name, version ``name-YYYYmmddHHMMSS``, scope, params, metrics."""
    import datetime
    import json
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    version = f"{model_name}-{now:%Y%m%d%H%M%S}"
    scope_text = "all" if scope is None else ",".join(str(int(i)) for i in scope)
    return spark.createDataFrame(
        [(model_name, model_type, version, scope_text, json.dumps(params, sort_keys=True),
          json.dumps(metrics, sort_keys=True), int(row_count), "completed", now)],
        "model_name string, model_type string, model_version string, scope string, params string, "
        "metrics string, row_count long, status string, created_at timestamp")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists; any other trouble with the store raises."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def stored_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A stored table, empty before its first write; a read that fails raises."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def replace_scope(df: DataFrame, path: str, scope: list[int] | None,
                  partition_cols: list[str] | tuple[str, ...] = ("dataset_id", "domain"), within: DataFrame | None = None,
                  small: bool = False, stored: bool = False) -> None:
    """Like :func:`replace_partitions`, and empties partitions in scope that ``df`` no longer holds.

    ``scope`` lists dataset ids; ``None`` is every dataset.  ``within`` narrows the
    scope further, to partitions whose values match one of its rows.  Only
    partition names are gathered on the driver.  ``df`` is stored first, as it may
    read ``path``, unless it is ``stored`` elsewhere already.  ``small`` is as in
    :func:`replace_partitions`.
    """
    spark, stale = df.sparkSession, set()
    df = df if stored else materialize(df)
    if path_exists(spark, path):
        earlier = spark.read.schema(df.schema).parquet(path)  # may hold no rows yet
        if scope is not None:
            earlier = earlier.where(F.col("dataset_id").isin([int(i) for i in scope]))
        if within is not None:
            earlier = earlier.join(within, within.columns, "left_semi")
        stale = {tuple(r) for r in earlier.select(*partition_cols).distinct().collect()}
        stale -= {tuple(r) for r in df.select(*partition_cols).distinct().collect()}
    replace_partitions(df, path, partition_cols, small)
    _clear(spark, path, [dict(zip(partition_cols, values)) for values in stale])


def replace_rows(df: DataFrame, keys: DataFrame, path: str) -> None:
    """Replace the stored rows of the documents in ``keys`` (dataset_id, document_id) by ``df``.

    Other documents of the same datasets stay.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        others = (spark.read.parquet(path).join(keys.select("dataset_id").distinct(), "dataset_id", "left_semi")
                  .join(keys.select("dataset_id", "document_id").distinct(), ["dataset_id", "document_id"], "left_anti"))
        df = others.unionByName(df)
    replace_scope(df, path, [r[0] for r in keys.select("dataset_id").distinct().collect()], ("dataset_id",))


def clear_partitions(spark: SparkSession, path: str, column: str, values: list) -> None:
    """Empty the ``column=value`` partitions of a stored table, leaving every other partition alone."""
    _clear(spark, path, [{column: v} for v in values])


def _clear(spark: SparkSession, path: str, specs: list[dict]) -> None:
    """Empty the partitions named by ``specs``, with all deeper levels.

    Dynamic partition overwrite cannot empty a partition (an empty result writes
    nothing), so this registers the folder as an external table for the length
    of the call and lets Spark's static partition overwrite replace each named
    partition with no rows.
    """
    import uuid
    if not specs:
        return
    stored = spark.read.parquet(path)
    parts = _partition_columns(spark, path)
    if not set(specs[0]) <= set(parts):
        raise ValueError(f"{path} is not partitioned by {', '.join(specs[0])}")
    data_cols = [f for f in stored.schema.fields if f.name not in parts]
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    part_ddl = ", ".join(f"`{p}` {stored.schema[p].dataType.simpleString()}" for p in parts)
    table = f"meridian_clear_{uuid.uuid4().hex[:12]}"
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.sql(f"CREATE TABLE {table} ({cols_ddl}, {part_ddl}) USING parquet "
              f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        rest = [p for p in parts if p not in specs[0]]
        rest_nulls = "".join(f", CAST(NULL AS {stored.schema[p].dataType.simpleString()}) AS `{p}`" for p in rest)
        for named in specs:
            spec = ", ".join([f"`{c}` = {_sql_literal(v)}" for c, v in named.items()] + [f"`{p}`" for p in rest])
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {nulls}{rest_nulls} WHERE false")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return str(v)
    return "'" + str(v).replace("'", "''") + "'"


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Partition columns of a stored folder, outermost first (from its directory names)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    cols = []
    while True:
        subdirs = [s for s in fs.listStatus(p) if s.isDirectory() and "=" in s.getPath().getName()]
        if not subdirs:
            return cols
        name = subdirs[0].getPath().getName()
        cols.append(name.split("=", 1)[0])
        p = subdirs[0].getPath()
