"""Export files as a stream: parse, quarantine, de-duplicate across files, keep results current.

Each micro-batch is handled in ``foreachBatch``: unparseable rows go to the
quarantine table; parsed lines are de-duplicated within the batch (earliest
export kept) and against the lines of earlier batches (NULL-safe, restricted to
the batch's InvoiceDate range so Parquet statistics prune old files); the new
lines are written to ``lines/batch=<id>``.  Writing a batch id's own folder in
overwrite mode makes a replayed batch after a restart idempotent, and the
stream checkpoint records which files were consumed, so nothing is lost or
counted twice.  The stream keeps no unbounded state of its own.

Daily revenue is kept current per batch: the new sales lines are reduced to
(Date, InvoiceNo) partial sums, and the per-day result adds up the partials, so
a line that arrives weeks late lands on its own day.  Customer measures have
their own stream in ``customer_state``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import ntz_literal
from tillsight.operators import cleaning
from tillsight.operators import export as exp
from tillsight.sources.schemas import EXPORT_CSV, INVOICE_EXPORT, LINE_COLUMNS

LATE_DAYS = 35


def read_export_stream(spark: SparkSession, path: str, fmt: str = "parquet", files_per_trigger: int = 8) -> DataFrame:
    """Export files as a stream with a declared schema, oldest file first."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("latestFirst", "false")
    if fmt == "csv":
        return (reader.option("header", True).schema(EXPORT_CSV).csv(path).fillna("", ["CustomerId"])
                .withColumn("source_file", F.col("_metadata.file_path"))
                .withColumn("exported_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz")))
    return reader.schema(INVOICE_EXPORT).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class ExportStreamState:
    """Folders of one export stream: lines, quarantine, partials and the current results."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.lines = f"{self.root}/lines"
        self.quarantine = f"{self.root}/quarantine"
        self.daily_partials = f"{self.root}/daily_partials"
        self.checkpoint = f"{self.root}/checkpoint"


def _earlier_lines(spark: SparkSession, state: ExportStreamState, epoch: int, lo, hi) -> DataFrame | None:
    if not _exists(spark, state.lines):
        return None
    lines = spark.read.parquet(state.lines)
    in_range = F.col("InvoiceDate").between(ntz_literal(lo), ntz_literal(hi))
    return lines.where((F.col("batch") != epoch) & in_range).select(*LINE_COLUMNS)


def ingest_batch(batch: DataFrame, epoch: int, state: ExportStreamState) -> DataFrame:
    """Write the batch's quarantine and new lines; returns the new lines of this batch."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        exp.quarantine(batch).write.mode("overwrite").parquet(f"{state.quarantine}/batch={epoch}")
        parsed = exp.parse_export(batch)
        rng = parsed.agg(F.min("InvoiceDate").alias("lo"), F.max("InvoiceDate").alias("hi")).first()
        fresh = parsed
        if rng["lo"] is not None:
            # a re-exported copy carries the same InvoiceDate as the first copy
            earlier = _earlier_lines(spark, state, epoch, rng["lo"], rng["hi"])
            if earlier is not None:
                fresh = exp.new_lines(parsed, earlier)
        fresh.write.mode("overwrite").parquet(f"{state.lines}/batch={epoch}")
    finally:
        batch.unpersist()
    return spark.read.parquet(f"{state.lines}/batch={epoch}")


def daily_partials(batch_lines: DataFrame, earlier: DataFrame | None, codes) -> DataFrame:
    """(Date, InvoiceNo) revenue and line counts of the batch's new sales lines.

    Sales cleaning fills a missing description before de-duplicating, so a
    line equal to an earlier one after the fill is dropped here as well.
    """
    cleaned = cleaning.classify_lines(batch_lines, codes).where(F.col("kind") == cleaning.KIND_SALE)
    cleaned = cleaned.select(*LINE_COLUMNS)
    if earlier is not None:
        prior = cleaning.handle_missing(earlier)
        cleaned = exp.new_lines(cleaned, prior)
    sales = cleaning.enrich_lines(cleaned)
    return sales.groupBy("Date", "InvoiceNo").agg(F.sum("Amount").alias("revenue"),
                                                  F.count(F.lit(1)).alias("lines"))


def run_export_stream(spark: SparkSession, source: str, state_dir: str, codes, fmt: str = "parquet",
                      files_per_trigger: int = 8, until_caught_up: bool = True):
    """Start (or resume from the checkpoint) the export stream; returns the query handle.

    With ``until_caught_up`` the stream processes every file present and stops
    (an available-now trigger), which is how a nightly job runs it.
    """
    state = ExportStreamState(state_dir)
    stream = read_export_stream(spark, source, fmt, files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        lines = ingest_batch(batch, epoch, state)
        rng = lines.agg(F.min("InvoiceDate").alias("lo"), F.max("InvoiceDate").alias("hi")).first()
        earlier = None
        if rng["lo"] is not None:
            earlier = _earlier_lines(spark, state, epoch, rng["lo"], rng["hi"])
        daily_partials(lines.select(*LINE_COLUMNS), earlier, codes).write.mode("overwrite").parquet(
            f"{state.daily_partials}/batch={epoch}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", state.checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    """Revenue, distinct invoices and lines per day from the stream's partials."""
    state = ExportStreamState(state_dir)
    parts = spark.read.parquet(state.daily_partials)
    return parts.groupBy("Date").agg(F.sum("revenue").alias("revenue"),
                                     F.count_distinct("InvoiceNo").alias("invoices"),
                                     F.sum("lines").cast("long").alias("lines"))
