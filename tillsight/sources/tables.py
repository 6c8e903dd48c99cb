"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.export import parsed_fields
from tillsight.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of Parquet files.

    Known tables are read with their declared schema so that a drifting file
    fails loudly instead of changing types downstream.
    """
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw invoice lines with a declared schema; ``CustomerId`` is renamed.

    Fields of CSV files are parsed like those of the export; one that does not parse is null.
    """
    if fmt == "csv":
        fields = parsed_fields(read_export_csv(spark, path))
        return fields.select("InvoiceNo", "StockCode", "Description", F.col("_q").alias("Quantity"), F.col("_d").alias("InvoiceDate"),
                             F.col("_p").alias("UnitPrice"), F.col("_c").alias("CustomerID"), "Country")
    df = spark.read.schema(schemas.INVOICE_LINES).parquet(path)
    return normalise_customer_column(df)


def normalise_customer_column(df: DataFrame) -> DataFrame:
    if "CustomerId" in df.columns and "CustomerID" not in df.columns:
        df = df.withColumnRenamed("CustomerId", "CustomerID")
    return df


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Nightly export CSV files, every field as text, with the file they came from.

    ``exported_at`` is the file's modification time, the order in which files arrive.
    """
    return (spark.read.option("header", True).schema(schemas.EXPORT_CSV).csv(path)
            .fillna("", ["CustomerId"])   # an unknown customer is an empty field, which the reader turns into null
            .withColumn("source_file", F.col("_metadata.file_path"))
            .withColumn("exported_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz")))


def read_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "non_product_codes")
