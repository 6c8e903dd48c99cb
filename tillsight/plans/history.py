"""Jobs over the invoice lines together with those of the year before (``invoice_archive``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cleaning, history
from tillsight.plans.workspace import Workspace
from tillsight.sources.parts import TASK, PartedTable
from tillsight.sources.schemas import LINE_COLUMNS
from tillsight.sources.tables import read_invoice_lines, table_path


def _archive(ws: Workspace) -> DataFrame:
    return read_invoice_lines(ws.spark, table_path(ws.data_dir, "invoice_archive"))


def merge_invoice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the archive and the new delivery once; a rerun adds nothing and writes nothing."""
    ws = Workspace.of(spark, data_dir)
    path = ws.path("invoice_history")
    try:
        table = PartedTable.open(spark, path)
    except FileNotFoundError:
        table = history.start_history(_archive(ws), path)
    merged = history.merge_delivery(table, ws.raw_lines())
    return merged.read().select(*LINE_COLUMNS, (F.col("delivery") > 0).alias("added"))


def _all_lines(ws: Workspace) -> DataFrame:
    return _archive(ws).select(*LINE_COLUMNS).unionByName(ws.raw_lines().select(*LINE_COLUMNS))


def _cleaned_history(ws: Workspace) -> DataFrame:
    return ws.stage("history_lines", lambda: cleaning.classify_lines(_all_lines(ws), ws.codes(), ws.bucket()))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers of each first-purchase month who buy again in each later month."""
    lines = _cleaned_history(Workspace.of(spark, data_dir))
    return history.cohort_retention(lines.where(F.col("kind") == cleaning.KIND_SALE))


def reconcile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled units matched to earlier purchases, to find returns without a sale."""
    ws = Workspace.of(spark, data_dir)
    # dealt by customer and product, so that cleaning and matching share one shuffle
    lines = cleaning.classify_lines(_all_lines(ws), ws.codes(), ws.bucket(), "StockCode", keep_task=True)
    return history.match_returns(lines.withColumn("Amount", F.col("Quantity") * F.col("UnitPrice")), TASK)
