"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.model import DOMAINS


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_domain(c: str | Column = "domain") -> Column:
    """Domain label trimmed and lower-cased."""
    return F.lower(F.trim(col_(c)))


def is_known_domain(c: str | Column) -> Column:
    """True when the (already clean) label is one of the eight domains."""
    return col_(c).isin(DOMAINS)


def utc_day(c: str | Column = "recorded_at") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(c)) / F.lit(86_400_000_000)).cast("int"))


def score_band(score: str | Column, low: float = 33.0, high: float = 66.0,
               labels: tuple[str, str, str] = ("low", "medium", "high")) -> Column:
    """Three-level band: ``high`` at or above ``high``, ``medium`` at or above ``low``."""
    s = col_(score)
    return (F.when(s >= high, F.lit(labels[2]))
            .when(s >= low, F.lit(labels[1]))
            .otherwise(F.lit(labels[0])))


def z_severity(z: str | Column) -> Column:
    """Severity of a z-score: high at |z| >= 3.5, medium at >= 3.0, else low."""
    a = F.abs(col_(z))
    return F.when(a >= 3.5, "high").when(a >= 3.0, "medium").otherwise("low")


def severity_rank(c: str | Column = "severity") -> Column:
    """Sort rank of a severity: high 0, medium 1, low 2, anything else 3."""
    s = col_(c)
    return F.when(s == "high", 0).when(s == "medium", 1).when(s == "low", 2).otherwise(3)


def all_of(conditions: list[Column]) -> Column:
    """Conjunction of optional filters (true when the list is empty)."""
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(col_(a), col_(b), lambda x, y: x * y), F.lit(0.0),
                       lambda acc, v: acc + v)


def norm(a: str | Column) -> Column:
    """Euclidean norm of a numeric array."""
    return F.sqrt(F.aggregate(col_(a), F.lit(0.0), lambda acc, v: acc + v * v))


def token_estimate(text: str | Column) -> Column:
    """Estimated tokens of a text: max(1, floor(characters / 4))."""
    return F.greatest(F.lit(1), F.floor(F.length(col_(text)) / 4).cast("int"))


def median(c: str | Column) -> Column:
    """Exact median (mean of the two middle values for an even count)."""
    return F.median(col_(c))


def spread_groups(df, keys: list[str]):
    """Hash-partition rows by ``keys`` over every core before a pandas group operator.

    Grouped pandas kernels are CPU-bound while their input is small, so adaptive
    execution would otherwise coalesce the shuffle into very few tasks; an explicit
    partition count keeps every core busy and the group-by reuses this partitioning.
    """
    n = max(1, df.sparkSession.sparkContext.defaultParallelism) * 2
    return df.repartition(n, *keys)
