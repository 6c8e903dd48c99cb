"""Operators on invoice lines of several years: merging deliveries, cohorts, and returns set against purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.cleaning import KIND_CANCELLATION, KIND_SALE
from tillsight.sources.parts import TASK, PartedTable, deal
from tillsight.sources.schemas import LINE_COLUMNS

MOVE_COLUMNS = ("CustomerID", "StockCode", "InvoiceDate", "Quantity", "Amount")


def day_of_line() -> Column:
    """The part of the history that holds a line: its day."""
    return F.coalesce(F.to_date("InvoiceDate").cast("string"), F.lit("none"))


def _once(lines: DataFrame) -> DataFrame:
    """Each distinct line with the first ``delivery`` that brought it, lying by day."""
    return deal(lines, day_of_line(), "InvoiceNo").groupBy(TASK, *LINE_COLUMNS).agg(F.min("delivery").alias("delivery")).drop(TASK)


def start_history(lines: DataFrame, path: str) -> PartedTable:
    """A new line history, one row per distinct line; ``delivery`` is the number of the merge that brought it."""
    return PartedTable.create(_once(lines.select(*LINE_COLUMNS, F.lit(0).alias("delivery"))), day_of_line(), path, dealt=True)


def merge_delivery(history: PartedTable, lines: DataFrame) -> PartedTable:
    """Add the lines that the history lacks.

    Only days of the delivery are read, and only days that gain lines are written; if none do, the history is returned as it is.
    """
    number = history.read().agg(F.coalesce(F.max("delivery"), F.lit(0))).first()[0] + 1
    lines = lines.select(*LINE_COLUMNS, F.lit(number).alias("delivery"))
    days = {r["day"] for r in lines.select(day_of_line().alias("day")).distinct().collect()}

    def together(chosen: set) -> DataFrame:
        return _once(history.read(chosen).unionByName(lines.where(day_of_line().isin(list(chosen)))))

    # a day that the history lacks gains all its lines; only the others have to be compared
    shared = days & set(history.commits)
    gaining = days - shared
    if shared:
        fresh = together(shared).where(F.col("delivery") == number)
        gaining |= {r["day"] for r in fresh.select(day_of_line().alias("day")).distinct().collect()}
    return history.replace(together(gaining), day_of_line(), gaining, dealt=True) if gaining else history


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of the customers of each first-purchase month who buy in each later month, up to the latest sale."""
    months = sales.select("CustomerID", F.trunc("InvoiceDate", "month").alias("month")).distinct()
    first = months.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    # one row per pair of months from here on
    bought = months.join(first, "CustomerID").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    sizes = bought.where(F.col("month") == F.col("cohort_month")).select("cohort_month", F.col("customers").alias("cohort_size"))
    last = F.broadcast(bought.agg(F.max("month").alias("last")))
    later = F.sequence(F.add_months("cohort_month", 1), F.col("last"), F.expr("INTERVAL 1 MONTH"))
    grid = (sizes.join(last, F.col("cohort_month") < F.col("last"))
            .select("cohort_month", "cohort_size", F.explode(later).alias("month")))
    active = F.coalesce("customers", F.lit(0)).cast("long")
    return grid.join(bought, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", F.round(F.months_between("month", "cohort_month")).cast("int").alias("months_since"), "cohort_size",
        active.alias("active"), (active / F.col("cohort_size")).alias("retention"))


def reconcile_returns(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancelled units matched to earlier purchases of the same customer and product, first come first served."""
    lines = (sales.select(*MOVE_COLUMNS, F.lit(KIND_SALE).alias("kind"))
             .unionAll(cancellations.select(*MOVE_COLUMNS, F.lit(KIND_CANCELLATION).alias("kind"))))
    return match_returns(lines)


def match_returns(lines: DataFrame, *together: str) -> DataFrame:
    """``reconcile_returns`` over sale and cancellation lines in one table, told apart by ``kind``.

    With S and C the units sold and cancelled up to a time, the units matched up to it are C plus the least value
    that S - C has had so far, where that is negative.  So running sums and a running minimum are enough.

    Where all lines of a customer and product already lie in one task, ``together`` names the column with
    its number, and nothing is shuffled.
    """
    key = ["CustomerID", "StockCode", "InvoiceDate"]
    cancelled = F.col("kind") == KIND_CANCELLATION
    value = F.when(F.isnan("Amount"), 0.0).otherwise(F.coalesce(F.abs("Amount"), F.lit(0.0)))
    moves = (lines.where((F.col("kind") == KIND_SALE) | (cancelled & (F.col("Quantity") < 0)))
             .groupBy(*together, *key).agg(F.sum(F.when(cancelled, 0).otherwise(F.col("Quantity"))).alias("sold"),
                                           F.sum(F.when(cancelled, -F.col("Quantity"))).alias("cancelled"),
                                           F.sum(F.when(cancelled, value).otherwise(0.0)).alias("value")))
    so_far = Window.partitionBy(*together, "CustomerID", "StockCode").orderBy("InvoiceDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy(*together, "CustomerID", "StockCode").orderBy("InvoiceDate")
    all_cancelled = F.coalesce(F.sum("cancelled").over(so_far), F.lit(0))
    summed = moves.withColumn("all_cancelled", all_cancelled).withColumn("held", F.sum("sold").over(so_far) - F.col("all_cancelled"))
    matched = summed.withColumn("all_matched", F.col("all_cancelled") + F.least(F.lit(0), F.min("held").over(so_far)))
    matched = matched.withColumn("matched", F.when(F.col("StockCode").isNull(), 0).otherwise(
        F.col("all_matched") - F.lag("all_matched", 1, 0).over(in_order)))
    unmatched = F.col("cancelled") - F.col("matched")
    return matched.where("cancelled is not null").select(
        *key, F.col("cancelled").alias("cancelled_units"), F.col("matched").cast("long").alias("matched_units"),
        unmatched.cast("long").alias("unmatched_units"), F.col("value").alias("cancelled_value"),
        (F.col("value") * unmatched / F.col("cancelled")).alias("unmatched_value"))
