"""Local quadratic (LOESS-style) trend of a daily series and the days that spike above it.

For each day x0 the fit uses the q = floor(span * n) nearest days (itself
included) with tricube weights.  Sorted by x, those neighbours always lie
within q - 1 positions of x0, so a join on position finds them without
pairing every day with every other day.  The weighted least-squares fit is
solved per day in closed form from its weighted moments (Cramer's rule),
falling back to degree 1, then 0, when the system is singular.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SINGULAR = 1e-9


def _det3(a, b, c, d, e, f, g, h, i):
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def loess(series: DataFrame, x_col: str, y_col: str, span: float = 0.2, keys=()) -> DataFrame:
    """Add ``trend`` and ``resid`` to a series with one row per x (per key)."""
    keys = list(keys)
    # one row per day: a series is bounded by its calendar span, not by the data
    w_pos = Window.partitionBy(*keys).orderBy(x_col)
    base = (series.withColumn("_x", F.col(x_col).cast("double")).withColumn("_y", F.col(y_col).cast("double"))
            .withColumn("_pos", F.row_number().over(w_pos))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    base = base.withColumn("_q", F.greatest(F.floor(F.col("_n") * F.lit(float(span))), F.lit(1)).cast("long"))
    reach = F.sequence(F.greatest(F.col("_pos") - F.col("_q") + 1, F.lit(1)), F.least(F.col("_pos") + F.col("_q") - 1, F.col("_n")))
    tgt = base.select(*keys, F.col("_pos").alias("_tp"), F.col("_x").alias("_x0"), "_q", F.explode(reach).alias("_np"))
    nbr = base.select(*keys, F.col("_pos").cast("long").alias("_np"), F.col("_x").alias("_xi"), F.col("_y").alias("_yi"))
    pairs = tgt.join(nbr, [*keys, "_np"]).drop("_np")
    pairs = pairs.withColumn("_d", F.abs(F.col("_xi") - F.col("_x0")))
    rank = Window.partitionBy(*keys, "_tp").orderBy("_d", "_xi")
    pairs = pairs.withColumn("_r", F.row_number().over(rank))
    h = pairs.where(F.col("_r") == F.col("_q")).select(*keys, "_tp", F.col("_d").alias("_h"))
    wts = pairs.join(h, [*keys, "_tp"])
    # a span of one day has no width: the day itself is its trend
    width = F.when(F.col("_h") > 0, F.col("_h")).otherwise(1.0)
    ratio = F.col("_d") / width
    wts = (wts.withColumn("_w", F.when(F.col("_d") < width, F.pow(1 - F.pow(ratio, 3), 3)).otherwise(0.0))
           .where((F.col("_h") > 0) | (F.col("_d") == 0))
           .withColumn("_u", (F.col("_xi") - F.col("_x0")) / width))
    u, w, y = F.col("_u"), F.col("_w"), F.col("_yi")
    m = wts.groupBy(*keys, "_tp").agg(
        *[F.sum(w * F.pow(u, j)).alias(f"s{j}") for j in range(5)],
        *[F.sum(w * F.pow(u, j) * y).alias(f"r{j}") for j in range(3)])
    s0, s1, s2, s3, s4 = (F.col(f"s{j}") for j in range(5))
    r0, r1, r2 = (F.col(f"r{j}") for j in range(3))
    det2 = _det3(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    num2 = _det3(r0, s1, s2, r1, s2, s3, r2, s3, s4)
    det1 = s0 * s2 - s1 * s1
    num1 = r0 * s2 - r1 * s1
    trend = (F.when(F.abs(det2) > F.lit(SINGULAR) * F.pow(s0, 3), num2 / det2)
             .when(F.abs(det1) > F.lit(SINGULAR) * F.pow(s0, 2), num1 / det1)
             .otherwise(r0 / s0))
    fitted = m.select(*keys, "_tp", trend.alias("trend"))
    out = base.join(fitted.withColumnRenamed("_tp", "_pos"), [*keys, "_pos"])
    return (out.withColumn("resid", F.col("_y") - F.col("trend"))
            .drop("_x", "_y", "_pos", "_n", "_q"))


def daily_trend(daily: DataFrame, span: float = 0.2) -> DataFrame:
    """Date, revenue, invoices, trend and residual of a daily revenue table."""
    series = daily.withColumn("_day", F.unix_date("Date"))
    return loess(series, "_day", "revenue", span).select("Date", "revenue", "invoices", "trend", "resid")


def spike_days(trend: DataFrame, n: int = 6) -> DataFrame:
    top = trend.orderBy(F.col("resid").desc(), F.col("Date").asc()).limit(n)
    w = Window.orderBy(F.col("resid").desc(), F.col("Date").asc())
    return top.select(F.row_number().over(w).cast("int").alias("spike_rank"), "Date", "revenue", "trend", "resid")


def spike_invoices(sales: DataFrame, days: DataFrame, n: int = 10) -> DataFrame:
    # the spike days are a handful of rows: broadcast for the semi join
    on_days = sales.join(F.broadcast(days.select("Date")), "Date", "left_semi")
    per = on_days.groupBy("Date", "InvoiceNo", "CustomerID", "Country").agg(
        F.sum("Amount").alias("invoice_revenue"), F.count(F.lit(1)).alias("line_items"))
    order = [F.col("invoice_revenue").desc(), F.col("Date").asc(), F.col("InvoiceNo").asc(),
             F.col("CustomerID").asc(), F.col("Country").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("inv_rank"), "Date", "InvoiceNo",
                      "CustomerID", "Country", "invoice_revenue", F.col("line_items").cast("long"))


def spike_products(sales: DataFrame, days: DataFrame, n: int = 8) -> DataFrame:
    on_days = sales.join(F.broadcast(days.select("Date")), "Date", "left_semi")
    per = on_days.groupBy("StockCode", "Description").agg(
        F.sum("Amount").alias("revenue"), F.sum("Quantity").alias("quantity"),
        F.count_distinct("InvoiceNo").alias("invoices"))
    order = [F.col("revenue").desc(), F.col("StockCode").asc_nulls_last(), F.col("Description").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("prod_rank"), "StockCode",
                      "Description", "revenue", F.col("quantity").cast("long"), F.col("invoices").cast("long"))
