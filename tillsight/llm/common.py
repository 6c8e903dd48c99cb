"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import run_folder


def save_stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs at most the current step.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), lambda x: body(x)), 1)


def running_sum(values: Column, block: int = 256) -> Column:
    """Inclusive running sums of an array of longs.

    Sums are built within blocks and then shifted by the totals of the blocks
    before, so an array of n values costs about n * block steps, not n * n.
    """
    def within(part: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<long>").alias("sums"))
        return F.aggregate(part, start, lambda acc, x: F.struct(
            (acc["total"] + x).alias("total"), F.concat(acc["sums"], F.array(acc["total"] + x)).alias("sums")))

    def summed(all_values: Column) -> Column:
        last = F.floor(F.greatest(F.size(all_values) - 1, F.lit(0)) / block).cast("int")
        parts = F.transform(F.sequence(F.lit(0), last),
                            lambda b: within(F.slice(all_values, b * block + 1, F.lit(block))))
        return let(parts, lambda p: F.flatten(F.zip_with(
            p, within(F.transform(p, lambda x: x["total"]))["sums"],
            lambda part, upto: F.transform(part["sums"], lambda x: x + upto - part["total"]))))
    return let(values, summed)


def join_hot(many: DataFrame, one: DataFrame, keys: list[str], how: str = "inner", salts: int = 16) -> DataFrame:
    """Join rows with at most one row of ``one`` each, when a key may hold much of ``many``.

    ``one`` is copied once per salt and ``many`` is dealt over the salts, so no task
    gets more than one share of a key.
    """
    dealt = many.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    copied = one.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copied, [*keys, "_salt"], how).drop("_salt")
