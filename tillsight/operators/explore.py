"""Exploratory revenue and customer reports, each returned as a table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import is_missing, tidy_description, weekday_order
from tillsight.operators.ordering import mid_ranks, ordered_positions
from tillsight.session import ship_package

CORRELATION_FEATURES = ("Recency", "Frequency", "GrossMonetary", "NetMonetary", "TotalQuantity",
                        "UniqueProducts", "AvgUnitPrice_winsor", "AvgOrderValue", "AvgOrderItems",
                        "TenureDays", "ReturnInvoices", "ReturnRate", "ReturnValueRate")


def revenue_kpis(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    s = sales.agg(F.count_distinct("CustomerID").alias("customers"),
                  F.count_distinct("InvoiceNo").alias("invoices"),
                  F.count_distinct("StockCode").alias("unique_products"),
                  F.count(F.lit(1)).alias("line_items"),
                  F.sum("Amount").alias("gross_revenue"))
    c = cancellations.agg(F.count_distinct("InvoiceNo").alias("cancelled_invoices"),
                          F.coalesce(F.sum(F.when(~F.isnan("Amount"), F.abs("Amount"))), F.lit(0.0))
                          .alias("return_value_abs"))
    row = s.withColumn("_k", F.lit(1)).join(F.broadcast(c.withColumn("_k", F.lit(1))), "_k")
    gross = F.coalesce(F.col("gross_revenue"), F.lit(0.0))
    metrics = [("customers", F.col("customers")), ("invoices", F.col("invoices")),
               ("cancelled_invoices", F.col("cancelled_invoices")),
               ("unique_products", F.col("unique_products")), ("line_items", F.col("line_items")),
               ("gross_revenue", gross), ("return_value_abs", F.col("return_value_abs")),
               ("net_revenue", gross - F.col("return_value_abs")),
               ("return_value_rate", F.try_divide(F.col("return_value_abs"), gross))]
    structs = [F.struct(F.lit(n).alias("metric"), v.cast("double").alias("value")) for n, v in metrics]
    return row.select(F.explode(F.array(*structs)).alias("m")).select("m.*")


def histograms(df: DataFrame, features: Sequence[str], bins: int = 50, log_axis: bool = False,
               id_col: str = "CustomerID") -> DataFrame:
    """Equal-width histograms per feature; every bin present; the last bin holds the maximum."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                                        for f in features])).alias("s")).select("s.*")
    long = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
    if log_axis:
        long = long.where(F.col("v") > -1).withColumn("v", F.log1p("v"))
    return _binned(long, ["feature"], bins)


def _binned(long: DataFrame, keys: list[str], bins: int) -> DataFrame:
    """Counts per equal-width bin of ``v`` within each key; one row per bin."""
    ranges = long.groupBy(*keys).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    ranges = ranges.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # one row per key: bounded by the number of features, safe to broadcast
    binned = long.join(F.broadcast(ranges), keys).withColumn(
        "bin", F.when(F.col("width") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(bins))))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("customers"))
    grid = ranges.select(*keys, "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(*keys, F.col("bin").cast("int"),
                      (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                      (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                      F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"))


def net_spend_histogram(features: DataFrame, bins: int = 60) -> DataFrame:
    kept = features.where(F.col("NetMonetary") > -1).select(F.log1p("NetMonetary").alias("v"))
    dropped = features.agg(F.count_if(~(F.col("NetMonetary") > -1) | F.col("NetMonetary").isNull()).alias("dropped"))
    hist = _binned(kept.withColumn("_k", F.lit(1)), ["_k"], bins)
    return (hist.join(F.broadcast(dropped.withColumn("_k", F.lit(1))), "_k")
            .select("bin", "lower", "upper", "customers", F.col("dropped").cast("long")))


def _correlate(pairs: DataFrame, out_col: str) -> DataFrame:
    """Pearson r per pair over complete rows, with both orientations in the output."""
    complete = pairs.where(~is_missing("x") & ~is_missing("y"))
    agg = complete.groupBy("feature_a", "feature_b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    r = F.when((F.col("n") < 2) | (F.col("sx") == 0) | (F.col("sy") == 0) | F.col("sx").isNull(), F.lit(None)) \
        .when(F.col("feature_a") == F.col("feature_b"), F.lit(1.0)) \
        .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))))
    res = agg.select("feature_a", "feature_b", r.cast("double").alias(out_col), F.col("n").cast("long"))
    # both orientations from the one aggregate (the diagonal once)
    same = F.struct(F.col("feature_a"), F.col("feature_b"), F.col(out_col), F.col("n"))
    swapped = F.struct(F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"),
                       F.col(out_col), F.col("n"))
    pairs = F.when(F.col("feature_a") == F.col("feature_b"), F.array(same)).otherwise(F.array(same, swapped))
    return res.select(F.explode(pairs).alias("p")).select("p.*")


def _with_all_pairs(res: DataFrame, features: Sequence[str], out_col: str) -> DataFrame:
    """Pairs without any complete row still get a row (n = 0, NULL coefficient)."""
    spark = res.sparkSession
    grid = spark.createDataFrame([(a, b) for a in features for b in features], "feature_a string, feature_b string")
    # features x features rows: a bounded grid, broadcast against the result
    return F.broadcast(grid).join(res, ["feature_a", "feature_b"], "left").select(
        "feature_a", "feature_b", out_col, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def co_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sums over the rows in which both of two features are known, for every ordered pair (``i``, ``j``).

    Each task adds up matrices, so no row is copied per pair.  Values are taken relative to the
    feature's minimum, which keeps the sums of constant features exact.
    """
    ship_package(df.sparkSession)
    values = [F.when(~is_missing(F.col(f).cast("double")), F.col(f).cast("double")).alias(f"v{i}") for i, f in enumerate(features)]
    known = df.select(*values)
    base = np.array([low or 0.0 for low in known.agg(*[F.min(c) for c in known.columns]).first()])
    names = ["n", "x", "xx", "xy", "low", "high"]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            x = pdf.to_numpy(float) - base
            there = ~np.isnan(x)
            zero, mask = np.where(there, x, 0.0), there.astype(float)
            sums = np.stack([mask.T @ mask, zero.T @ mask, (zero ** 2).T @ mask, zero.T @ zero])
            # the range of each feature where the other is known
            low, high = (np.stack([reduce(np.where(there[:, [j]] & there, x, empty), 0, initial=empty) for j in range(len(base))], 1)
                         for reduce, empty in ((np.min, np.inf), (np.max, -np.inf)))
            total = (sums, low, high) if total is None else (total[0] + sums, np.minimum(total[1], low), np.maximum(total[2], high))
        if total is not None:
            i, j = np.indices((len(base), len(base)))
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), **{c: m.ravel() for c, m in zip(names, [*total[0], *total[1:]])}})
    parts = known.mapInPandas(add_up, "i int, j int, " + ", ".join(f"{c} double" for c in names))
    return parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in names[:4]], F.min("low").alias("low"), F.max("high").alias("high"))


def _matrix(df: DataFrame, features: Sequence[str], out_col: str) -> DataFrame:
    """Pearson r of every pair of features over the rows that have both."""
    m = co_moments(df, features)
    other = m.select(F.col("i").alias("j"), F.col("j").alias("i"), F.col("x").alias("y"), F.col("xx").alias("yy"),
                     (F.col("low") < F.col("high")).alias("y_varies"))
    both = m.join(other, ["i", "j"])
    n = F.col("n")
    spread = F.sqrt((F.col("xx") - F.col("x") ** 2 / n) * (F.col("yy") - F.col("y") ** 2 / n))
    r = (F.when((n < 2) | (F.col("low") >= F.col("high")) | ~F.col("y_varies"), F.lit(None)).when(F.col("i") == F.col("j"), F.lit(1.0))
         .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col("xy") - F.col("x") * F.col("y") / n, spread)))))
    name = F.array(*map(F.lit, features))
    return both.select(F.get(name, F.col("i")).alias("feature_a"), F.get(name, F.col("j")).alias("feature_b"),
                       r.cast("double").alias(out_col), n.cast("long").alias("n"))


def pearson_matrix(df: DataFrame, features: Sequence[str] = CORRELATION_FEATURES) -> DataFrame:
    return _with_all_pairs(_matrix(df, features, "r"), features, "r")


def spearman_matrix(df: DataFrame, features: Sequence[str] = CORRELATION_FEATURES,
                    id_col: str = "CustomerID") -> DataFrame:
    """Pearson correlation of average ranks, ranked within each pair's complete rows.

    Features without missing values are ranked once and shared by all their
    pairs; only pairs touching a feature with missing values are re-ranked on
    their own complete rows.
    """
    missing = df.agg(*[F.count_if(is_missing(F.col(f).cast("double"))).alias(f) for f in features]).first()
    full = [f for f in features if missing[f] == 0]
    partial = [f for f in features if missing[f] > 0]
    frames = []
    if full:
        long = df.select(id_col, F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                              F.col(f).cast("double").alias("v"))
                                                     for f in full])).alias("s")).select(id_col, "s.*")
        ranks = mid_ranks(long, "v", ["feature"])
        wide = ranks.groupBy(id_col).pivot("feature", list(full)).agg(F.first("rank"))
        frames.append(_matrix(wide, full, "rho"))
    if partial:
        structs = []
        for a in features:
            for b in features:
                if features.index(b) < features.index(a) or (a in full and b in full):
                    continue
                structs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                        F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")))
        long = (df.select(id_col, F.explode(F.array(*structs)).alias("p")).select(id_col, "p.*")
                .where(~is_missing("x") & ~is_missing("y")))
        rx = mid_ranks(long, "x", ["feature_a", "feature_b"], "rx")
        rxy = mid_ranks(rx.drop("x").withColumnRenamed("y", "yv"), "yv", ["feature_a", "feature_b"], "ry")
        frames.append(_correlate(rxy.select("feature_a", "feature_b", F.col("rx").alias("x"), F.col("ry").alias("y")),
                                 "rho"))
    res = frames[0]
    for f in frames[1:]:
        res = res.unionByName(f)
    return _with_all_pairs(res, features, "rho")


def sample_customers(features: DataFrame, n: int = 1000, seed: int = 1,
                     cols: Sequence[str] = ("log_Recency", "log_Frequency", "log_NetMonetary",
                                            "log_UniqueProducts", "log_AvgOrderValue")) -> DataFrame:
    """Repeatable uniform sample without replacement: the n smallest seeded id hashes."""
    key = F.xxhash64(F.col("CustomerID"), F.lit(int(seed)))
    return (features.select("CustomerID", *cols, key.alias("_h"))
            .orderBy("_h", "CustomerID").limit(int(n)).drop("_h"))


def daily_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("Date").agg(F.sum("Amount").alias("revenue"),
                                     F.count_distinct("InvoiceNo").alias("invoices"))


def revenue_by_weekday(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(weekday_order("InvoiceDate").alias("dow_order"))
            .agg(F.sum("Amount").alias("revenue"), F.first("DOW").alias("DOW"))
            .select(F.col("dow_order").cast("int"), "DOW", "revenue"))


def revenue_by_hour(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.col("Hour").cast("int").alias("Hour")).agg(F.sum("Amount").alias("revenue"))


def top_countries(sales: DataFrame, n: int = 10) -> DataFrame:
    """Countries by gross revenue with their share, ties at the cut kept.

    The per-country table is tiny (one row per country), so its global window
    is cheap; the heavy work is the partial aggregation of the lines.
    """
    per = sales.groupBy("Country").agg(F.sum("Amount").alias("revenue"))
    w_all = Window.partitionBy()
    ranked = (per.withColumn("share", F.col("revenue") / F.sum("revenue").over(w_all))
              .withColumn("country_rank", F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int")))
    return ranked.where(F.col("country_rank") <= n).select("Country", "revenue", "share", "country_rank")


def revenue_concentration(features: DataFrame) -> DataFrame:
    """Running share of net revenue by descending net spend (global order, distributed)."""
    total = features.agg(F.sum("NetMonetary").alias("_tot"), F.count(F.lit(1)).alias("_n"))
    pos = ordered_positions(features.select("CustomerID", "NetMonetary"), [F.col("NetMonetary").desc()],
                            tiebreak=["CustomerID"], sum_cols=["NetMonetary"])
    return (pos.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
            .select("CustomerID", "position", "NetMonetary",
                    (F.col("position") / F.col("_n")).alias("rank_pct"),
                    F.try_divide(F.col("cum_NetMonetary"), F.col("_tot")).alias("cum_rev")))


def top_customer_share(features: DataFrame, top_pcts: Sequence[float] = (0.05, 0.25)) -> DataFrame:
    pos = ordered_positions(features.select("CustomerID", "NetMonetary", "GrossMonetary"),
                            [F.col("NetMonetary").desc()], tiebreak=["CustomerID"], with_group_size=True)
    rows = []
    for p in top_pcts:
        cut = F.ceil(F.lit(float(p)) * F.col("group_size"))
        rows.append(pos.agg(F.lit(float(p)).alias("top_pct"),
                            F.max(cut).cast("long").alias("customers"),
                            F.try_divide(F.sum(F.when(F.col("position") <= cut, F.col("NetMonetary"))),
                                         F.sum("NetMonetary")).alias("net_share"),
                            F.try_divide(F.sum(F.when(F.col("position") <= cut, F.col("GrossMonetary"))),
                                         F.sum("GrossMonetary")).alias("gross_share")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def product_listing(sales: DataFrame, width: int = 35) -> DataFrame:
    """Distinct (code, description) pairs with a tidy display text of at most ``width`` characters."""
    per = sales.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("lines"),
                                                         F.sum("Amount").alias("revenue"))
    display = tidy_description("Description", width)
    return per.select("StockCode", "Description", display.alias("display"), F.col("lines").cast("long"), "revenue")


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs=(0.25, 0.5, 0.75, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Quantile sketches (rank error about n / accuracy) with exact counts; one pass."""
    aggs = []
    for c in cols:
        v = F.when(~is_missing(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs.append(F.percentile_approx(v, list(probs), accuracy).alias(f"q_{c}"))
        aggs.append(F.count(v).alias(f"n_{c}"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                        F.col(f"q_{c}")[i].alias("value"), F.col(f"n_{c}").cast("long").alias("n"))
               for c in cols for i, p in enumerate(probs)]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def approx_price_cap(features: DataFrame, q: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    cap = features.agg(F.percentile_approx("AvgUnitPrice", q, accuracy).alias("price_cap"))
    return (features.withColumn("_k", F.lit(1)).join(F.broadcast(cap.withColumn("_k", F.lit(1))), "_k")
            .groupBy("price_cap").agg(F.count_if(F.col("AvgUnitPrice") > F.col("price_cap")).alias("capped"))
            .select("price_cap", F.col("capped").cast("long")))
