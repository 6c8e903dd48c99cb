"""Per-customer recency, frequency, spend, return and price features.

All per-customer measures are built with one shuffle on ``CustomerID``: the
sales and cancellation lines are first reduced per (customer, invoice),
(customer, product) and (customer, country) - keys that spread a very large
account over many tasks - and the reduced rows are unioned and aggregated
once per customer.  This replaces the chain of customer-level joins.

Two global scalars, the snapshot (latest sale + 1 day) and the winsorising
cap, are computed first and folded in as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import ntz_literal, safe_ratio, signed_log1p, whole_days
from tillsight.operators.ordering import exact_quantile_values
from tillsight.sources.schemas import FEATURE_COLUMNS


def snapshot_of(sales: DataFrame) -> dt.datetime | None:
    """Latest sale time + 1 day."""
    last = sales.agg(F.max("InvoiceDate").alias("m")).first()["m"]
    return None if last is None else last + dt.timedelta(days=1)


def customer_measures(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Aggregates per customer with at least one sale (no global scalars yet)."""
    invoices = sales.groupBy("CustomerID", "InvoiceNo").agg(
        F.sum("Amount").alias("inv_amount"), F.sum("Quantity").alias("inv_qty"),
        F.min("InvoiceDate").alias("inv_first"), F.max("InvoiceDate").alias("inv_last"))
    products = sales.where(F.col("StockCode").isNotNull()).select("CustomerID", "StockCode").distinct()
    countries = sales.groupBy("CustomerID", "Country").agg(F.count(F.lit(1)).alias("country_lines"))
    returns = cancellations.groupBy("CustomerID", "InvoiceNo").agg(
        F.sum(F.when(~F.isnan("Amount"), F.abs("Amount"))).alias("ret_abs"))

    def part(df: DataFrame, tag: int, **cols) -> DataFrame:
        names = ["inv_amount", "inv_qty", "inv_first", "inv_last", "Country", "country_lines", "ret_abs"]
        types = ["double", "long", "timestamp_ntz", "timestamp_ntz", "string", "long", "double"]
        exprs = [F.col("CustomerID"), F.lit(tag).alias("part")]
        for n, t in zip(names, types):
            exprs.append((F.col(cols[n]) if n in cols else F.lit(None)).cast(t).alias(n))
        return df.select(*exprs)

    parts = (part(invoices, 0, inv_amount="inv_amount", inv_qty="inv_qty", inv_first="inv_first",
                  inv_last="inv_last")
             .unionByName(part(products, 1))
             .unionByName(part(countries, 2, Country="Country", country_lines="country_lines"))
             .unionByName(part(returns, 3, ret_abs="ret_abs")))
    is_inv = F.col("part") == 0
    agg = parts.groupBy("CustomerID").agg(
        F.count_if(is_inv).alias("Frequency"),
        F.sum("inv_amount").alias("GrossMonetary"),
        F.sum("inv_qty").alias("TotalQuantity"),
        F.count_if(F.col("part") == 1).alias("UniqueProducts"),
        F.min("inv_first").alias("FirstPurchase"),
        F.max("inv_last").alias("LastPurchase"),
        F.avg("inv_amount").alias("AvgOrderValue"),
        F.avg("inv_qty").alias("AvgOrderItems"),
        F.count_if(F.col("part") == 3).alias("ReturnInvoices"),
        F.coalesce(F.sum("ret_abs"), F.lit(0.0)).alias("ReturnValueAbs"),
        # most lines first, then the smallest country name
        F.min(F.when(F.col("part") == 2, F.struct((-F.col("country_lines")).alias("n"),
                                                  F.col("Country").alias("c")))).alias("_country"),
    )
    return agg.where(F.col("Frequency") > 0)


def finish_features(measures: DataFrame, snapshot, price_cap: float) -> DataFrame:
    """Add the snapshot- and cap-dependent columns and the logs; 29 columns in order."""
    snap = ntz_literal(snapshot)
    df = (measures
          .withColumn("Recency", whole_days("LastPurchase", snap))
          .withColumn("TenureDays", whole_days("FirstPurchase", "LastPurchase"))
          .withColumn("SinglePurchase", (F.col("Frequency") == 1).cast("int"))
          .withColumn("AvgUnitPrice", safe_ratio("GrossMonetary", "TotalQuantity"))
          .withColumn("Country", F.col("_country.c"))
          .withColumn("NetMonetary", F.col("GrossMonetary") - F.col("ReturnValueAbs"))
          .withColumn("ReturnRate", safe_ratio("ReturnInvoices", F.col("Frequency") + F.col("ReturnInvoices")))
          .withColumn("ReturnValueRate", safe_ratio("ReturnValueAbs", "GrossMonetary")))
    cap = F.lit(price_cap).cast("double")
    df = df.withColumn("AvgUnitPrice_winsor",
                       F.when(F.col("AvgUnitPrice").isNull() | cap.isNull(), F.col("AvgUnitPrice"))
                       .otherwise(F.least(F.col("AvgUnitPrice"), cap)))
    for c in ("Recency", "Frequency", "GrossMonetary", "TotalQuantity", "UniqueProducts", "AvgOrderValue"):
        df = df.withColumn(f"log_{c}", F.log1p(F.col(c)))
    df = (df.withColumn("log_NetMonetary", signed_log1p("NetMonetary"))
          .withColumn("Monetary", F.col("GrossMonetary"))
          .withColumn("log_Monetary", F.col("log_GrossMonetary")))
    casts = {"Recency": "long", "Frequency": "long", "TotalQuantity": "long", "UniqueProducts": "long",
             "TenureDays": "long", "ReturnInvoices": "long", "SinglePurchase": "int"}
    return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in FEATURE_COLUMNS])


def price_cap_of(measures: DataFrame, q: float = 0.99) -> float | None:
    """Linearly interpolated ``q`` quantile of AvgUnitPrice over customers (exact)."""
    prices = measures.select("CustomerID", safe_ratio("GrossMonetary", "TotalQuantity").alias("AvgUnitPrice"))
    return exact_quantile_values(prices, "AvgUnitPrice", [q]).get(round(q, 12))


def customer_features(sales: DataFrame, cancellations: DataFrame, winsor_q: float = 0.99,
                      snapshot=None, price_cap: float | None = None) -> DataFrame:
    """The 29-column customer feature table from the sales and cancellation stages."""
    measures = customer_measures(sales, cancellations)
    if snapshot is None:
        snapshot = snapshot_of(sales)
    if price_cap is None:
        price_cap = price_cap_of(measures, winsor_q)
    return finish_features(measures, snapshot, price_cap)


def line_mean_features(sales: DataFrame) -> DataFrame:
    """Older variant: plain mean unit price and mean line amount per customer."""
    return sales.groupBy("CustomerID").agg(
        F.avg("UnitPrice").alias("AvgUnitPrice"),
        F.avg("Amount").alias("AvgBasketValue"),
        F.sum("Amount").alias("Monetary"),
        F.timestamp_diff("SECOND", F.min("InvoiceDate"), F.max("InvoiceDate")).cast("long").alias("TenureSeconds"))


def modelling_matrix(features: DataFrame, feature_cols, monetary_source: str = "net", attributes=()) -> DataFrame:
    """Customer id plus model features in order, then other columns to keep; the caller checks completeness."""
    exprs = [F.col("CustomerID")]
    for c in feature_cols:
        src = c
        if c == "log_NetMonetary" and monetary_source == "gross":
            src = "log_GrossMonetary"
        exprs.append(F.col(src).cast("double").alias(c))
    return features.select(*exprs, *attributes)
