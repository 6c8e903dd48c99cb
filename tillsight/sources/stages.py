"""Lasting stage tables: written as new versions, read back typed and validated.

A table's folder holds one subfolder per version.  Readers take the newest
complete one, so a rerun replaces the table for them while jobs that still read
the version before can finish.  Nothing is deleted here; how long old versions stay
is up to the owner of the folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.sources.schemas import CANCELLATION_COLUMNS, FEATURE_COLUMNS, INVOICE_LINES, SALES_COLUMNS

_LINE_TYPES = {f.name: f.dataType for f in INVOICE_LINES.fields}
_EXTRA_TYPES = {"Amount": T.DoubleType(), "Date": T.DateType(), "Time": T.StringType(), "Hour": T.IntegerType(),
                "DOW": T.StringType(), "Month": T.IntegerType(), "cluster": T.StringType()}
_FEATURE_TYPES = {
    "CustomerID": T.LongType(), "Recency": T.LongType(), "Frequency": T.LongType(), "TotalQuantity": T.LongType(),
    "UniqueProducts": T.LongType(), "FirstPurchase": T.TimestampNTZType(), "LastPurchase": T.TimestampNTZType(),
    "TenureDays": T.LongType(), "SinglePurchase": T.IntegerType(), "ReturnInvoices": T.LongType(),
    "Country": T.StringType(),
}


def _schema(cols, types: dict) -> T.StructType:
    return T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in cols])


STAGE_SCHEMAS = {
    "sales": _schema(SALES_COLUMNS, {**_LINE_TYPES, **_EXTRA_TYPES}),
    "cancellations": _schema(CANCELLATION_COLUMNS, {**_LINE_TYPES, **_EXTRA_TYPES}),
    "features": _schema(FEATURE_COLUMNS, _FEATURE_TYPES),
}


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a new version of the table in folder ``path`` (CSV with a header when asked); returns where it is."""
    version = f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if fmt == "csv":
        df.write.option("header", True).csv(version)
    else:
        df.write.parquet(version)
    return version


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest version that was written completely."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    for name in sorted((n for n in names if n.startswith("v")), reverse=True):
        version = f"{path.rstrip('/')}/{name}"
        if fs.exists(hadoop.Path(f"{version}/_SUCCESS")):
            return version
    raise FileNotFoundError(f"no complete version of a table in {path}")


def read_stage(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Read the newest version of a stage table with its declared schema and check its basic rules.

    ``kind`` is ``sales``, ``cancellations``, ``features`` or ``scores`` (as many
    PC columns as were kept); a broken rule (non-positive sales, a cancellation
    without the 'C' prefix, a repeated or missing customer id, a missing score)
    raises ``ValueError``.
    """
    def read(reader) -> DataFrame:
        return reader.option("header", True).csv(version) if fmt == "csv" else reader.parquet(version)
    version = latest_version(spark, path)
    schema = STAGE_SCHEMAS[kind] if kind != "scores" else _schema(read(spark.read).columns, _FEATURE_TYPES)
    df = read(spark.read.schema(schema))
    if kind == "sales":
        bad = df.where((F.col("Quantity") <= 0) | (F.col("UnitPrice") <= 0) | F.isnan("UnitPrice")).limit(1).count()
    elif kind == "cancellations":
        bad = df.where(~F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))).limit(1).count()
    else:
        needed = ["CustomerID", *(["PC1", *(c for c in df.columns if c.startswith("PC"))] if kind == "scores" else [])]
        if absent := set(needed) - set(df.columns):
            raise ValueError(f"stage table {path} has no column {', '.join(sorted(absent))}")
        row = df.agg((F.count(F.lit(1)) - F.count_distinct("CustomerID")).alias("rep"),
                     F.count_if(F.greatest(*(F.col(c).isNull() for c in needed), F.lit(False))).alias("nul")).first()
        bad = (row["rep"] or 0) + (row["nul"] or 0)
    if bad:
        raise ValueError(f"stage table {path} breaks the rules of a {kind} stage")
    return df
