"""Jobs that bring nightly export lines into the invoice-line table and the features."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import UNKNOWN_PRODUCT
from tillsight.operators import cleaning
from tillsight.operators import export as exp
from tillsight.operators import features as feat
from tillsight.plans.workspace import Workspace, _exists, describe_lines, input_state
from tillsight.sources.parts import TASK, PartedTable, deal
from tillsight.sources.schemas import LINE_COLUMNS

log = logging.getLogger("tillsight")


def append_lines(spark: SparkSession, parsed: DataFrame, table_path: str,
                 base_lines: DataFrame | None = None) -> int:
    """Append lines that are in neither ``table_path`` nor ``base_lines``; returns rows added.

    Against the large ``base_lines`` only the invoice-number column is
    shuffled; full lines are compared just for invoices found in both.
    """
    existing = spark.read.parquet(table_path) if _exists(spark, table_path) else None
    fresh = exp.new_lines(parsed, existing)
    if base_lines is not None:
        # only invoices present in both sources can hold a repeated line: find
        # them on the invoice number alone, then compare full lines for those
        invoices = parsed.select("InvoiceNo").distinct()
        shared = base_lines.select("InvoiceNo").join(invoices, "InvoiceNo", "left_semi").distinct()
        if shared.limit(1).count():
            overlap = base_lines.join(shared, "InvoiceNo", "left_semi")
            fresh = exp.new_lines(fresh, overlap)
    fresh = fresh.persist()
    try:
        added = fresh.count()
        if added:
            fresh.write.mode("append").parquet(table_path)
        return added
    finally:
        fresh.unpersist()


def _appended_path(ws: Workspace) -> str:
    return ws.path("invoice_lines_from_export")


def ingested(ws: Workspace) -> DataFrame:
    """Parse the export and append its new lines."""
    def run():
        parsed = ws.stage("export_parsed", lambda: exp.parse_export(ws.table("invoice_export")))
        path = _appended_path(ws)
        added = append_lines(ws.spark, parsed, path, ws.raw_lines())
        log.info("export ingest appended %d lines to %s", added, path)
        return parsed
    return ws.value("export_ingested", run)


def ingest_invoice_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, de-duplicated export lines (earliest export kept), appended idempotently."""
    ws = Workspace.of(spark, data_dir)
    return ingested(getattr(ws, "base", ws))


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that do not parse, with the first failing field (written for repair)."""
    ws = Workspace.of(spark, data_dir)
    return ws.stage("export_quarantine", lambda: exp.quarantine(ws.table("invoice_export")))


class RefreshedWorkspace(Workspace):
    """Stages over the invoice lines and the export lines together, built as an update of the stages without them.

    Lines lie in buckets by customer.  Export lines are written beside those of their bucket, and only the customers of such
    buckets are aggregated again.  The snapshot and the price cap are global, so the last step,
    one row per customer, runs over all customers.
    """

    def __init__(self, base: Workspace):
        super().__init__(base.spark, base.data_dir, base.params, base.model_path, base.store,
                         ("with exports", input_state(base.spark, base.data_dir)))
        self.base = base

    def appended(self) -> DataFrame:
        """The export lines that the invoice lines do not hold yet."""
        ingested(self.base)
        path = _appended_path(self.base)
        if not _exists(self.spark, path):
            return self.base.raw_lines().select(*LINE_COLUMNS).limit(0)
        return self.spark.read.parquet(path).select(*LINE_COLUMNS)

    def raw_lines(self) -> DataFrame:
        return self.base.raw_lines().select(*LINE_COLUMNS).unionByName(self.appended())

    def bucket(self) -> Column:
        return self.base.bucket()

    def touched(self) -> list[str]:
        """Buckets of customers with export lines."""
        def find():
            rows = self.appended().where("CustomerID is not null").select(self.bucket().cast("string").alias("part")).distinct()
            return sorted(r["part"] for r in rows.collect())
        return self.value("touched", find)

    def line_table(self) -> PartedTable:
        def build():
            old = self.base.line_table()
            new = cleaning.handle_missing(self.appended())
            # equal lines were left out as they came; filling a missing description can still make two equal, which are merged
            filled = F.col("Description") == UNKNOWN_PRODUCT
            before, added = old.read(self.touched()).where(filled), new.where(filled)
            equal = before.join(added, exp.null_safe_key(before, added), "left_semi")
            mixed = [r["part"] for r in equal.select(self.bucket().cast("string").alias("part")).distinct().collect()]
            in_mixed = self.bucket().cast("string").isin(mixed)
            table = old.add(describe_lines(cleaning.classify_lines(new.where(~in_mixed), self.codes(), self.bucket())), self.bucket(), dealt=True)
            if not mixed:
                return table
            again = cleaning.classify_lines(new.where(in_mixed), self.codes())
            together = old.read(mixed).select(*again.columns).unionByName(again)
            merged = (deal(together, self.bucket(), "InvoiceNo").groupBy(TASK, *LINE_COLUMNS, "kind")
                      .agg(F.sum("_copies").alias("_copies")).drop(TASK))
            return table.replace(describe_lines(merged), self.bucket(), mixed, dealt=True)
        return self.value("line_table", build)

    def measures(self) -> DataFrame:
        def build():
            lines = self.line_table().read(self.touched())
            again = feat.customer_measures(*(lines.where(F.col("kind") == kind) for kind in (cleaning.KIND_SALE, cleaning.KIND_CANCELLATION)))
            if set(self.touched()) >= set(self.base.line_table().commits):
                return again   # every customer is aggregated again
            kept = self.base.measures().where(~self.bucket().cast("string").isin(self.touched()))
            return kept.unionByName(again)
        return self.stage("customer_measures", build)

    def snapshot(self):
        def latest():
            last = self.measures().agg(F.max("LastPurchase").alias("m")).first()["m"]
            return None if last is None else last + dt.timedelta(days=1)
        return self.value("snapshot", latest)

    def refreshed(self) -> Workspace:
        return self


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features over invoice lines plus parsed export lines, with the line stages updated to match."""
    ws = Workspace.of(spark, data_dir).refreshed()
    ws.sales(), ws.cancellations()
    return ws.features()
