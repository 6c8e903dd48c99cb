"""Letter labels, assignments and per-segment profiles of a clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.ordering import exact_quantiles


def _median_by(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Exact medians (mean of the two middle values) per group, one column per input column."""
    long = df.select(group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_f"), F.col(c).cast("double").alias("_x")) for c in cols])).alias("s")
    ).select(group, "s._f", "s._x")
    q = exact_quantiles(long, "_x", [0.5], [group, "_f"])
    return q.groupBy(group).agg(*[F.max(F.when(F.col("_f") == c, F.col("value"))).alias(c) for c in cols])


def label_map(assign: DataFrame, features: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    """raw_cluster -> letter, by descending median NetMonetary (ties by raw number)."""
    joined = assign.select(id_col, "raw_cluster").join(features.select(id_col, "NetMonetary"), id_col)
    med = _median_by(joined, "raw_cluster", ["NetMonetary"]).withColumnRenamed("NetMonetary", "median_net")
    sizes = joined.groupBy("raw_cluster").agg(F.count(F.lit(1)).alias("customers"))
    # k rows: a global window over them is cheap
    w = Window.orderBy(F.col("median_net").desc(), F.col("raw_cluster").asc())
    return (med.join(sizes, "raw_cluster").withColumn("_r", F.row_number().over(w))
            .select(F.col("raw_cluster").cast("int"), F.expr("char(64 + _r)").alias("label"), "median_net",
                    F.col("customers").cast("long")))


def assignments(assign: DataFrame, labels: DataFrame, k: int, source: str = "kmeans",
                id_col: str = "CustomerID") -> DataFrame:
    """(CustomerID, cluster, raw_cluster, cluster_source, k); the label map has k rows, broadcast."""
    lm = F.broadcast(labels.select("raw_cluster", F.col("label").alias("cluster")))
    return (assign.select(id_col, "raw_cluster").join(lm, "raw_cluster")
            .select(id_col, "cluster", F.col("raw_cluster").cast("int"), F.lit(source).alias("cluster_source"),
                    F.lit(int(k)).cast("int").alias("k")))


def attach(df: DataFrame, assign: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    """Inner join of segment letters."""
    return df.join(assign.select(id_col, "cluster"), id_col).select(*df.columns, "cluster")


def check_attached(attached: DataFrame, df: DataFrame) -> DataFrame:
    """``attached``, which must have as many rows as the table that got the letters."""
    expected, got = df.count(), attached.count()
    if got != expected:
        raise ValueError(f"attaching segments changed the row count: {expected} -> {got}")
    return attached


def centroids_table(scores: DataFrame, assign: DataFrame, pcs: Sequence[str], key: str = "cluster") -> DataFrame:
    j = scores.select("CustomerID", *pcs).join(assign.select("CustomerID", key), "CustomerID")
    means = j.groupBy(key).agg(F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in pcs])
    m = means.select(key, *[F.col(c).alias(f"_m_{c}") for c in pcs])
    ss = sum([(F.col(c) - F.col(f"_m_{c}")) ** 2 for c in pcs], F.lit(0.0))
    w = j.join(F.broadcast(m), key).groupBy(key).agg(F.sum(ss).alias("wcss"))
    return means.join(w, key).select(key, F.col("customers").cast("long"), *pcs, "wcss")


def segment_headline(cust: DataFrame) -> DataFrame:
    med = _median_by(cust, "cluster", ["NetMonetary", "Frequency", "Recency"])
    agg = cust.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), F.sum("NetMonetary").alias("revenue_net"),
                                      F.sum("GrossMonetary").alias("revenue_gross"))
    w = Window.partitionBy()
    return (agg.join(med, "cluster")
            .withColumn("pct_customers", F.col("customers") / F.sum("customers").over(w))
            .withColumn("pct_revenue", F.col("revenue_net") / F.sum("revenue_net").over(w))
            .select("cluster", F.col("customers").cast("long"), "revenue_net", "revenue_gross",
                    F.col("NetMonetary").alias("median_net_spend"), F.col("Frequency").alias("median_orders"),
                    F.col("Recency").alias("median_recency_d"), "pct_customers", "pct_revenue"))


PROFILE_FEATURES = ("Recency", "Frequency", "NetMonetary", "AvgOrderValue", "UniqueProducts", "ReturnRate",
                    "ReturnValueRate")


def segment_profile(cust: DataFrame) -> DataFrame:
    med_cols = list(PROFILE_FEATURES) + ["AvgUnitPrice_winsor", "TenureDays"]
    med = _median_by(cust, "cluster", med_cols)
    means = cust.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                        *[F.avg(c).alias(f"{c}_mean") for c in PROFILE_FEATURES],
                                        F.avg("SinglePurchase").alias("SinglePurchase_share"))
    j = means.join(med, "cluster")
    cols = ["cluster", F.col("n").cast("long")]
    for c in ("Recency", "Frequency", "NetMonetary", "AvgOrderValue", "UniqueProducts"):
        cols += [F.col(c).alias(f"{c}_med"), F.col(f"{c}_mean")]
    cols += [F.col("AvgUnitPrice_winsor").alias("AvgUnitPrice_med"), F.col("TenureDays").alias("TenureDays_med"),
             "SinglePurchase_share"]
    for c in ("ReturnRate", "ReturnValueRate"):
        cols += [F.col(c).alias(f"{c}_med"), F.col(f"{c}_mean")]
    return j.select(*cols)


def segment_top_products(seg_sales: DataFrame, n: int = 5, exclude_code: str = "23843") -> DataFrame:
    """The n products with most revenue per segment, with and without one code; ties share a rank."""
    per = seg_sales.groupBy("cluster", "StockCode", "Description").agg(F.sum("Amount").alias("revenue"))
    excluded = F.coalesce(F.col("StockCode") == exclude_code, F.lit(False))
    variants = F.when(excluded, F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.lit(f"without_{exclude_code}")))
    w = Window.partitionBy("variant", "cluster").orderBy(F.col("revenue").desc())
    return (per.withColumn("variant", F.explode(variants)).withColumn("product_rank", F.rank().over(w).cast("int"))
            .where(F.col("product_rank") <= n)
            .select("variant", "cluster", "StockCode", "Description", "revenue", "product_rank"))


BOX_FEATURES = ("log_Recency", "log_Frequency", "log_NetMonetary", "log_AvgOrderValue", "log_UniqueProducts")


def segment_boxplots(cust: DataFrame, cols: Sequence[str] = BOX_FEATURES) -> DataFrame:
    long = cust.select("cluster", "CustomerID", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols])).alias("s")
    ).select("cluster", "CustomerID", "s.feature", "s.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["cluster", "feature"])
    wide = q.groupBy("cluster", "feature").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"))
    wide = (wide.withColumn("iqr", F.col("q3") - F.col("q1"))
            .withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr")))
    # one row per (segment, feature): bounded by k x features, broadcast
    j = long.join(F.broadcast(wide), ["cluster", "feature"])
    stats = j.groupBy("cluster", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("outliers"))
    return (stats.join(wide, ["cluster", "feature"])
            .select("cluster", "feature", F.col("n").cast("long"), "q1", "median", "q3", "lower_whisker",
                    "upper_whisker", F.col("outliers").cast("long")))


SIGNATURE_FEATURES = ("log_Recency", "log_Frequency", "log_NetMonetary", "log_AvgOrderValue", "log_UniqueProducts",
                      "AvgUnitPrice_winsor", "TenureDays", "ReturnValueRate")


def segment_signature(cust: DataFrame, cols: Sequence[str] = SIGNATURE_FEATURES) -> DataFrame:
    """Segment means of population z-scores: (mean_seg - mean_all) / sd_all, from one aggregate per level."""
    overall = cust.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                       *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    seg = cust.groupBy("cluster").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])
    structs = [F.struct(F.lit(c).alias("feature"),
                        F.try_divide(F.col(c) - F.lit(overall[f"m_{c}"]), F.lit(overall[f"s_{c}"])).alias("z"))
               for c in cols]
    return seg.select("cluster", F.explode(F.array(*structs)).alias("s")).select("cluster", "s.feature", "s.z")


def segment_country_mix(cust: DataFrame, n: int = 6) -> DataFrame:
    per_country = cust.groupBy("Country").agg(F.count(F.lit(1)).alias("_c"))
    # one row per country: small, ranked with a global window
    top = (per_country.withColumn("_r", F.rank().over(Window.orderBy(F.col("_c").desc())))
           .where(F.col("_r") <= n).select("Country", F.lit(True).alias("_top")))
    grouped = (cust.join(F.broadcast(top), "Country", "left")
               .withColumn("Country", F.when(F.col("_top"), F.col("Country")).otherwise(F.lit("Other"))))
    counts = grouped.groupBy("cluster", "Country").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("cluster")
    return counts.select("cluster", "Country", F.col("n").cast("long"), (F.col("n") / F.sum("n").over(w)).alias("share"))


def persona_summary(cust: DataFrame, personas: DataFrame) -> DataFrame:
    med = _median_by(cust, "cluster", ["Recency"])
    agg = cust.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), F.sum("NetMonetary").alias("revenue_net"))
    w = Window.partitionBy()
    p = personas.select("cluster", "persona").dropDuplicates(["cluster"])
    return (agg.join(med, "cluster").join(F.broadcast(p), "cluster", "left")
            .select("cluster", "persona", F.col("customers").cast("long"),
                    (F.col("customers") / F.sum("customers").over(w)).alias("pct_customers"), "revenue_net",
                    (F.col("revenue_net") / F.sum("revenue_net").over(w)).alias("pct_revenue"),
                    F.col("Recency").alias("median_recency_d")))


def segment_daily_revenue(seg_sales: DataFrame) -> DataFrame:
    return seg_sales.groupBy("Date", "cluster").agg(F.sum("Amount").alias("revenue"),
                                                   F.count_distinct("InvoiceNo").alias("invoices"),
                                                   F.count_distinct("CustomerID").alias("customers"))


def contingency(a: DataFrame, b: DataFrame, a_col: str, b_col: str, id_col: str = "CustomerID") -> DataFrame:
    """Counts per label pair over customers present in both labellings, with row shares."""
    j = a.select(id_col, F.col(a_col).alias("a")).join(b.select(id_col, F.col(b_col).alias("b")), id_col)
    t = j.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    return t.withColumn("row_share", F.col("n") / F.sum("n").over(Window.partitionBy("a")))


def adjusted_rand(table: DataFrame) -> float:
    """ARI from a (a, b, n) contingency DataFrame; the table is k x k, so it is aggregated in Spark."""
    def c2(c):
        return c * (c - 1) / 2.0
    ra = table.groupBy("a").agg(F.sum("n").alias("m")).agg(F.sum(c2(F.col("m"))).alias("sa"))
    rb = table.groupBy("b").agg(F.sum("n").alias("m")).agg(F.sum(c2(F.col("m"))).alias("sb"))
    rij = table.agg(F.sum(c2(F.col("n"))).alias("sij"), F.sum("n").alias("n"))
    sa, sb, r = ra.first()["sa"], rb.first()["sb"], rij.first()
    n, sij = float(r["n"]), float(r["sij"])
    e = sa * sb / (n * (n - 1) / 2.0) if n > 1 else 0.0
    den = 0.5 * (sa + sb) - e
    return float((sij - e) / den) if den != 0 else 1.0
