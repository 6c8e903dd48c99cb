"""Customer measures kept current as a stream, without reading earlier lines again.

Each parsed export line yields up to three items: the line itself, its
invoice and its product.  Spark's streaming de-duplication keeps the items it
has seen in its state store and lets only new ones pass, so a line exported
twice counts once however late the second copy is, and a batch costs what its own
lines cost.  State is dealt by item, not by customer: an account with a large part
of all lines is spread over all tasks.

New items add up: they are summed per customer and country into one small
table per batch, and the measures are the sums over all batches.  A batch
that is repeated after a stop replaces its own table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cleaning
from tillsight.operators import export as exp
from tillsight.operators import features as feat
from tillsight.sources.schemas import LINE_COLUMNS

_SUMS = {"lines": "long", "invoices": "long", "gross": "double", "quantity": "long", "products": "long",
         "returns": "long", "returned": "double"}
_INCREMENTS = ("CustomerID long, Country string, " + ", ".join(f"{c} {t}" for c, t in _SUMS.items())
               + ", first timestamp_ntz, last timestamp_ntz, batch long")


def new_items(export: DataFrame, codes) -> DataFrame:
    """Lines, invoices and products per customer that the stream of export rows has not held before."""
    tagged = cleaning.tag_lines(cleaning.handle_missing(exp.parse_lines(export).select(*LINE_COLUMNS)), codes)
    counted = tagged.where(F.col("kind").isin(cleaning.KIND_SALE, cleaning.KIND_CANCELLATION))
    # text forms that are equal exactly where the columns are; adding 0.0 turns -0.0 into 0.0
    exact = {"InvoiceDate": F.col("InvoiceDate").cast("string"), "UnitPrice": F.col("UnitPrice") + F.lit(0.0)}
    line = F.md5(F.to_json(F.struct(*[exact.get(c, F.col(c)).alias(c) for c in LINE_COLUMNS])))

    def item(what: str, value):
        return F.struct(F.lit(what).alias("what"), value.alias("item"))

    items = F.array(item("line", line), item("invoice", F.col("InvoiceNo")))
    sold = (F.col("kind") == cleaning.KIND_SALE) & F.col("StockCode").isNotNull()
    items = F.when(sold, F.concat(items, F.array(item("product", F.col("StockCode"))))).otherwise(items)
    return (counted.select("CustomerID", "Country", "kind", "Quantity", "InvoiceDate",
                           (F.col("Quantity") * F.col("UnitPrice")).alias("Amount"), F.explode(items).alias("_item"))
            .select("*", "_item.*").drop("_item").dropDuplicates(["CustomerID", "kind", "what", "item"]))


def increments(items: DataFrame) -> DataFrame:
    """What a batch's new items add to the measures of each customer, per country."""
    sale, what = F.col("kind") == cleaning.KIND_SALE, F.col("what")
    sold, amount = sale & (what == "line"), F.col("Amount")
    return items.groupBy("CustomerID", "Country").agg(
        F.count_if(sold).alias("lines"),
        F.count_if(sale & (what == "invoice")).alias("invoices"),
        F.sum(F.when(sold, amount)).alias("gross"),
        F.sum(F.when(sold, F.col("Quantity"))).alias("quantity"),
        F.count_if(what == "product").alias("products"),
        F.count_if(~sale & (what == "invoice")).alias("returns"),
        F.sum(F.when(~sale & (what == "line") & ~F.isnan(amount), F.abs(amount))).alias("returned"),
        F.min(F.when(sold, F.col("InvoiceDate"))).alias("first"),
        F.max(F.when(sold, F.col("InvoiceDate"))).alias("last"))


def run_customer_stream(export: DataFrame, state_dir: str, codes, until_caught_up: bool = True) -> list:
    """Start (or resume) the stream of customer measures and that of unparseable rows; returns both handles.

    With ``until_caught_up`` both process every file present and stop.  The state
    holds every item seen; where it outgrows the executors' memory, set the session's
    ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider first.
    """
    spark, root = export.sparkSession, state_dir.rstrip("/")
    trigger = {"availableNow": True} if until_caught_up else {"processingTime": "1 minute"}

    def write(batch: DataFrame, epoch: int) -> None:
        increments(batch).write.mode("overwrite").parquet(f"{root}/increments/batch={epoch}")

    measures = (new_items(export, codes).writeStream.foreachBatch(write)
                .option("checkpointLocation", f"{root}/increments-checkpoint").trigger(**trigger).start())
    rejected = (exp.quarantine(export).writeStream.format("parquet").option("path", f"{root}/quarantine")
                .option("checkpointLocation", f"{root}/quarantine-checkpoint").trigger(**trigger).start())
    return [measures, rejected]


def customer_measures(spark: SparkSession, state_dir: str) -> DataFrame:
    """Measures per customer with at least one sale, summed over all finished batches."""
    added = spark.read.schema(_INCREMENTS).parquet(f"{state_dir.rstrip('/')}/increments")
    ends = [F.min("first").alias("FirstPurchase"), F.max("last").alias("LastPurchase")]
    per_country = added.groupBy("CustomerID", "Country").agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.min("first").alias("first"), F.max("last").alias("last"))
    # most lines first, then the smallest country name
    country = F.min(F.when(F.col("lines") > 0, F.struct((-F.col("lines")).alias("n"), F.col("Country").alias("c"))))
    total = per_country.groupBy("CustomerID").agg(*[F.sum(c).alias(f"_{c}") for c in _SUMS], *ends,
                                                  country.alias("_country"))
    return total.where(F.col("_invoices") > 0).select(
        "CustomerID", F.col("_invoices").alias("Frequency"), F.col("_gross").alias("GrossMonetary"),
        F.col("_quantity").alias("TotalQuantity"), F.col("_products").alias("UniqueProducts"),
        "FirstPurchase", "LastPurchase", (F.col("_gross") / F.col("_invoices")).alias("AvgOrderValue"),
        (F.col("_quantity") / F.col("_invoices")).alias("AvgOrderItems"), F.col("_returns").alias("ReturnInvoices"),
        F.coalesce("_returned", F.lit(0.0)).alias("ReturnValueAbs"), "_country")


def customer_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """The customer feature table as of the last finished batch, one row per customer with a sale."""
    measures = customer_measures(spark, state_dir)
    last = measures.agg(F.max("LastPurchase").alias("m")).first()["m"]
    snapshot = None if last is None else last + dt.timedelta(days=1)
    return feat.finish_features(measures, snapshot, feat.price_cap_of(measures))
