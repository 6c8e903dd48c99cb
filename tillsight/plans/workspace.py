"""Stage tables of one input folder, written once per session and read back.

Every stage a job needs (classified lines, sales, cancellations, customer
features, PC scores, segment assignments, the fitted model) is computed once,
written as Parquet under the cluster's checkpoint folder and read back.  The
read-back cuts lineage, so a lost executor recomputes from the nearest stage
rather than from the raw lines, and later jobs in the same session reuse the
stage instead of recomputing it.

With a ``store`` folder, stages are written there instead: later sessions find and use them as
long as the input tables have not changed, and the sales, cancellation and feature
tables are also published in ``store`` as new versions, which replace the ones before.
"""

from __future__ import annotations

import hashlib
import logging
import os
import threading
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import DEFAULT_PARAMS, SegmentationParams
from tillsight.functions.columns import clock_time
from tillsight.operators import cleaning, features as feat
from tillsight.sources import tables
from tillsight.sources.parts import PartedTable, hash_bucket
from tillsight.sources.schemas import CANCELLATION_COLUMNS, SALES_COLUMNS
from tillsight.sources.stages import write_stage
from tillsight.session import run_folder, size_tasks

log = logging.getLogger("tillsight")

_LOCK = threading.RLock()
_WORKSPACES: dict = {}
_SETTINGS: dict = {}
# Lines are laid out by customer in buckets of about so many lines.
BUCKET_LINES = 2_000_000
MIN_BUCKETS, MAX_BUCKETS = 16, 8192
INPUT_TABLES = ("invoice_lines", "invoice_archive", "invoice_export", "scoring_requests", "segment_personas", "non_product_codes")


@dataclass(frozen=True)
class Settings:
    """What jobs on a folder use: parameters, a saved model to score with, a lasting folder, and whether export lines count."""
    params: SegmentationParams = DEFAULT_PARAMS
    model_path: str | None = None
    store: str | None = None
    with_exports: bool = False


class Workspace:
    """Memoised stage tables for one (session, input folder)."""

    def __init__(self, spark: SparkSession, data_dir: str, params: SegmentationParams = DEFAULT_PARAMS,
                 model_path: str | None = None, store: str | None = None, state: tuple = ()):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.params = params
        self.model_path = model_path
        self.store = store and store.rstrip("/")
        place = hashlib.sha1(repr((os.path.abspath(self.data_dir), *((params, state) if self.store else ()))).encode()).hexdigest()[:16]
        self.root = f"{self.store}/stages/{place}" if self.store else run_folder(spark, f"stages-{place}")
        self._stages: dict[str, DataFrame] = {}
        self._values: dict[str, object] = {}
        self.lock = threading.RLock()

    @classmethod
    def configure(cls, spark: SparkSession, data_dir: str, params: SegmentationParams = DEFAULT_PARAMS,
                  model_path: str | None = None, store: str | None = None, with_exports: bool = False) -> None:
        """Set what later jobs on this folder use.

        ``model_path`` names a saved model to score with instead of fitting one.  ``store`` is a lasting
        folder for stages.  ``with_exports`` makes jobs read the lines refreshed with the export.
        """
        with _LOCK:
            _SETTINGS[_session_folder(spark, data_dir)] = Settings(params, model_path, store, with_exports)

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """The stages of a folder; new ones once its tables or the settings have changed."""
        size_tasks(spark)
        place = _session_folder(spark, data_dir)
        with _LOCK:
            settings = _SETTINGS.get(place, Settings())
            tables_now = input_state(spark, data_dir)
            state = (settings, tables_now)
            if place not in _WORKSPACES or _WORKSPACES[place][0] != state:
                ws = cls(spark, data_dir, settings.params, settings.model_path, settings.store, tables_now)
                _WORKSPACES[place] = (state, ws.refreshed() if settings.with_exports else ws)
            return _WORKSPACES[place][1]

    def refreshed(self) -> "Workspace":
        """The same stages over the invoice lines and the export lines together."""
        from tillsight.plans.ingest import RefreshedWorkspace
        return self.value("refreshed", lambda: RefreshedWorkspace(self))

    # ---- generic helpers -------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def stage(self, name: str, build, partition_by: str | None = None) -> DataFrame:
        """Write ``build()`` once as Parquet (replacing any earlier copy) and read it back."""
        with self.lock:
            if name not in self._stages and self.store and _exists(self.spark, f"{self.path(name)}/_SUCCESS"):
                self._stages[name] = self.spark.read.parquet(self.path(name))
            if name not in self._stages:
                df = build()
                writer = df.write.mode("overwrite")
                if partition_by:
                    writer = writer.partitionBy(partition_by)
                writer.parquet(self.path(name))
                self._stages[name] = self.spark.read.parquet(self.path(name))
            return self._stages[name]

    def value(self, name: str, compute):
        with self.lock:
            if name not in self._values:
                self._values[name] = compute()
            return self._values[name]

    def values(self, names, compute) -> dict:
        """Several values by name; ``compute`` gets the names of those still missing and works them out together."""
        with self.lock:
            missing = [name for name in dict.fromkeys(names) if name not in self._values]
            if missing:
                self._values |= compute(missing)
            return {name: self._values[name] for name in names}

    # ---- data stage ------------------------------------------------------
    def raw_lines(self) -> DataFrame:
        return tables.read_invoice_lines(self.spark, tables.table_path(self.data_dir, "invoice_lines"))

    def codes(self) -> DataFrame:
        return self.table("non_product_codes")

    def line_table(self) -> PartedTable:
        """Distinct customer lines tagged with the cleaning step that keeps or removes them, in buckets by customer."""
        def build():
            if self.store:
                try:
                    return PartedTable.open(self.spark, self.path("lines"))
                except FileNotFoundError:
                    pass
            lines = describe_lines(cleaning.classify_lines(self.raw_lines(), self.codes(), self.bucket()))
            return PartedTable.create(lines, self.bucket(), self.path("lines"), dealt=True)
        return self.value("line_table", build)

    def bucket(self) -> Column:
        """The bucket of a customer's lines."""
        return hash_bucket("CustomerID", max(MIN_BUCKETS, min(MAX_BUCKETS, self.raw_count() // BUCKET_LINES)))

    def classified_lines(self) -> DataFrame:
        return self.line_table().read()

    def _lines_of(self, name: str, kind: str, columns) -> DataFrame:
        with self.lock:
            if name not in self._stages:
                self._stages[name] = self.classified_lines().where(F.col("kind") == kind).select(*columns)
                self._publish(name)
            return self._stages[name]

    def _publish(self, name: str) -> None:
        """Make a stage the newest version of its table in the store."""
        if self.store:
            done = self.path(f"published_{name}")
            if not _exists(self.spark, done):
                write_stage(self._stages[name], f"{self.store}/{name}")
                self.spark.range(0).write.parquet(done)

    def sales(self) -> DataFrame:
        """The sales stage: positive, non-cancelled product lines of known customers."""
        sales = self._lines_of("sales", cleaning.KIND_SALE, SALES_COLUMNS)
        self.value("sales_logged", lambda: log.info("sales stage written to %s; %d duplicate lines removed",
                                                    self.path("lines"), self.duplicates_removed()))
        return sales

    def cancellations(self) -> DataFrame:
        return self._lines_of("cancellations", cleaning.KIND_CANCELLATION, CANCELLATION_COLUMNS)

    def raw_count(self) -> int:
        return self.value("raw_count", lambda: self.raw_lines().count())

    def cleaning_counts(self) -> DataFrame:
        return cleaning.cleaning_counts(self.raw_count(), self.classified_lines())

    def duplicates_removed(self) -> int:
        return self.value("duplicates", lambda: self.classified_lines().agg(
            (F.sum("_copies") - F.count(F.lit(1))).alias("d")).first()["d"] or 0)

    def measures(self) -> DataFrame:
        return self.stage("customer_measures", lambda: feat.customer_measures(self.sales(), self.cancellations()))

    def snapshot(self):
        return self.value("snapshot", lambda: feat.snapshot_of(self.sales()))

    def price_cap(self) -> float:
        return self.value("price_cap", lambda: feat.price_cap_of(self.measures(), self.params.winsor_quantile))

    def features(self) -> DataFrame:
        def build():
            return feat.finish_features(self.measures(), self.snapshot(), self.price_cap())
        df = self.stage("features", build)
        self.value("features_checked", lambda: check_features(df))
        self.value("features_published", lambda: self._publish("features"))
        return df


def describe_lines(classified: DataFrame) -> DataFrame:
    """Add the amount and the calendar fields."""
    ts = F.col("InvoiceDate")
    return (classified.withColumn("Amount", F.col("Quantity") * F.col("UnitPrice"))
            .withColumn("Date", F.to_date(ts))
            .withColumn("Time", clock_time(ts))
            .withColumn("Hour", F.hour(ts).cast("int"))
            .withColumn("DOW", F.date_format(ts, "EEEE"))
            .withColumn("Month", F.month(ts).cast("int")))


def _session_folder(spark: SparkSession, data_dir: str) -> tuple:
    return spark.sparkContext.applicationId, data_dir.rstrip("/")


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Size and modification time of every input table that exists."""
    found = []
    for name in INPUT_TABLES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables.table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            found.append((name, fs.getContentSummary(path).getLength(), fs.getFileStatus(path).getModificationTime()))
    return tuple(found)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def check_features(features: DataFrame) -> bool:
    """Fail when a CustomerID repeats or any feature cell is NULL or NaN."""
    from tillsight.operators.quality import feature_table_problems
    problems = feature_table_problems(features)
    if problems:
        raise ValueError(f"customer feature table is invalid: {problems}")
    return True
