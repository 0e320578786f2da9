"""Mixing sources to target weights.

Each source gets a budget of words.  Whole epochs of a source come first.  For
what is left, documents are drawn without replacement by the keys of Efraimidis
and Spirakis: a random exponential number divided by the document's quality
weight, smallest first, until a running total of words meets the budget.  The
document at the edge is cut, so that the budget is met to the word.

Random numbers come from a hash of id and seed, so that reruns agree.  Running
totals are taken inside ranges of the sorted keys and carried over from range to
range, so that a source with most of the documents spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.shards import number_rows
from meridian.session import materialize


def draw_key(id_column: Column, weight: Column, seed: int = 0) -> Column:
    """An exponential random number divided by ``weight``; rows with a weight of 0 or null come last."""
    chance = (F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 11) + 1) / F.lit(float(1 << 53))
    return F.when(weight > 0, -F.log(chance) / weight).otherwise(float("inf"))


def set_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """``sizes`` (source, source_size) with a number for each source and the words ``target`` that it gives to the mix.

    Sources take ``weights`` in turn, in the order of their names, null last.
    Together they give ``share`` times all words.  A source stops at
    ``most_epochs`` times its size, and the excess is dealt again by weight among
    the others, until none is above.
    """
    ordered, _ = number_rows(sizes.withColumn("unnamed", F.col("source").isNull()), "unnamed", "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("row") % len(weights) + 1).cast("int"))
    sources = materialize(ordered.select("source", "source_size", F.col("row").alias("number"), weight.alias("weight")))
    most, budget = F.col("source_size") * float(most_epochs), share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate, at_most, now = 0.0, -1, 0
    while at_most != now:  # more sources reach their most until the rate holds for the rest
        full, at_most = F.col("weight") * rate >= most, now
        words, weighed, now = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full) + 1).first()
        rate = (budget - (words or 0)) / weighed if weighed else float("inf")
    return sources.select("source", "source_size", "number", F.least(most, F.col("weight") * rate).alias("target"))


def add_before(rows: DataFrame) -> DataFrame:
    """``rows`` with column ``before``: the ``size`` of all rows of the same source ``number`` with a smaller ``key``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried, last = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            number, size = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("number", "size"))
            total = np.cumsum(size) + carried
            first = np.searchsorted(number, number)  # of the row's source, in this batch
            start = np.where(number == last, 0, (total - size)[first])
            carried, last = int(total[-1] - start[-1]), number[-1]
            yield batch.append_column("before", pa.array(total - size - start))

    ordered = rows.repartitionByRange("number", "key", "id").sortWithinPartitions("number", "key", "id").withColumn("part", F.spark_partition_id())
    schema = ", ".join(f"{name} {kind}" for name, kind in ordered.dtypes) + ", before long"
    placed = materialize(ordered.mapInArrow(add, schema))
    parts = placed.groupBy("number", "part").agg(F.sum("size").alias("words"))
    earlier = F.coalesce(F.sum("words").over(Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (placed.join(parts.select("number", "part", earlier.alias("earlier")), ["number", "part"])
            .withColumn("before", F.col("before") + F.col("earlier")).drop("part", "earlier"))


def mix(docs: DataFrame, size: Column, quality: Column, weights: Sequence[float], share: float = 1.0, most_epochs: float = 2.0,
        id_column: str = "doc_id", source_column: str = "source", seed: int = 0) -> DataFrame:
    """What the mix takes of each document.

    Columns: id, source, size, source_size, target (of the source), epochs (whole
    ones) and taken (words, all repeats counted).  ``quality`` weighs a document
    in the draw for the last, partial epoch.  A null size counts as 0; documents
    without a source form one of their own.  Rows with the same id are drawn one
    after the other, and each counts.
    """
    sized = materialize(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                                    draw_key(F.col(id_column), quality, seed).alias("key")))
    targets = set_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_epochs)
    targets = targets.withColumnRenamed("source", "name")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = materialize(targets.withColumn("epochs", epochs).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")))
    numbered = sized.join(budgets.select("name", "number"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    last = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))
    return add_before(numbered).join(budgets.drop("name"), "number").select(
        "id", "source", "size", "source_size", "target", "epochs", (F.col("epochs") * F.col("size") + last).alias("taken"))
