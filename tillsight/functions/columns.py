"""Column expressions shared by the operators; all built-in, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """NULL or NaN (for doubles); both count as missing."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def is_finite(c) -> Column:
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def positive(c) -> Column:
    """Strictly positive and not NaN (Spark orders NaN above every number)."""
    c = col_(c)
    return (c > 0) & ~F.isnan(c.cast("double"))


def ntz_literal(value) -> Column:
    """A naive datetime as a TIMESTAMP_NTZ literal, independent of any time zone setting."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def whole_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floored, not midnights)."""
    return F.timestamp_diff("DAY", col_(start), col_(end)).cast("long")


def seconds_between(start, end) -> Column:
    return F.timestamp_diff("SECOND", col_(start), col_(end)).cast("long")


def signed_log1p(c) -> Column:
    c = col_(c)
    return F.signum(c) * F.log1p(F.abs(c))


def safe_ratio(num, den) -> Column:
    """Division that gives NULL instead of failing on a zero denominator."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def starts_with_capital_c(c) -> Column:
    return F.coalesce(F.substring(col_(c), 1, 1) == F.lit("C"), F.lit(False))


def clock_time(ts) -> Column:
    """HH:mm:ss of a naive timestamp, whatever the session's time zone."""
    return F.substring(col_(ts).cast("string"), 12, 8)


def english_weekday(ts) -> Column:
    return F.date_format(col_(ts), "EEEE")


def weekday_order(ts) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(col_(ts)) + 5) % 7 + 1).cast("int")


REPLACEMENT_CHAR = "\ufffd"


def tidy_description(c, width: int = 35) -> Column:
    """Text without U+FFFD replacement characters, cut to ``width`` with '...' when longer."""
    clean = F.regexp_replace(col_(c), REPLACEMENT_CHAR, "")
    return F.when(F.char_length(clean) > width,
                  F.concat(F.substring(clean, 1, width - 3), F.lit("..."))).otherwise(clean)


def spread(df, *keys):
    """Hash-partition a small input over at least the cluster's default parallelism.

    Iterative jobs reuse their input many times; a table read as one or two
    files would otherwise run every pass in one or two tasks.  Larger inputs
    keep their partitioning.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def hashed_partitions(spark) -> int:
    """Partitions for compute-heavy steps over small rows, which Spark would otherwise merge by their bytes."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
