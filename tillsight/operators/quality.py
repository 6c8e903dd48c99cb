"""Data-quality rules, each reported as (rule, violations) from a single aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.config import MODEL_FEATURES
from tillsight.functions.columns import is_finite, is_missing, starts_with_capital_c
from tillsight.operators.ordering import exact_quantiles


class ValidationError(ValueError):
    """Raised when a rule table has a non-zero violation count."""


def rules_frame(values: Sequence[tuple[str, object]], agg_row: DataFrame) -> DataFrame:
    """(rule, violations) rows from literal counts or columns of a one-row aggregate."""
    structs = [F.struct(F.lit(name).alias("rule"), (v if not isinstance(v, int) else F.lit(v))
                        .cast("long").alias("violations")) for name, v in values]
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def raise_on_violations(rules: DataFrame, what: str) -> DataFrame:
    broken = [(r["rule"], r["violations"]) for r in rules.where(F.col("violations") != 0).collect()]
    if broken:
        raise ValidationError(f"{what} broke rules: " + ", ".join(f"{n}={v}" for n, v in broken))
    return rules


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, c: str):
    return is_missing(c) if _is_numeric(df, c) else F.col(c).isNull()


def feature_table_problems(features: DataFrame) -> dict:
    """Repeated ids and NULL/NaN cells of the feature table (one pass)."""
    cells = [F.sum(_missing(features, c).cast("long")) for c in features.columns]
    row = features.agg(
        (F.count(F.lit(1)) - F.count_distinct("CustomerID")).alias("repeated"),
        F.count_if(F.col("CustomerID").isNull()).alias("null_ids"),
        sum(cells, F.lit(0)).alias("missing")).first()
    return {k: row[k] for k in ("repeated", "null_ids", "missing") if row[k]}


def validate_features(features: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    required = ["CustomerID", "Recency", "Frequency", "GrossMonetary", "NetMonetary", *feature_cols]
    missing_cols = [c for c in required if c not in features.columns]
    present = [c for c in feature_cols if c in features.columns]

    def col_or_null(c):
        return F.col(c) if c in features.columns else F.lit(None)

    any_missing = F.lit(False)
    for c in present:
        any_missing = any_missing | _missing(features, c)
    agg = features.agg(
        F.count_if(col_or_null("CustomerID").isNull()).alias("id_null"),
        (F.count(F.lit(1)) - F.count_distinct(col_or_null("CustomerID"))).alias("id_repeated"),
        F.count_if(col_or_null("Frequency") < 1).alias("frequency_below_1"),
        F.count_if(col_or_null("Recency") < 0).alias("recency_negative"),
        F.count_if(any_missing).alias("feature_missing"),
        F.count_if(~is_finite(col_or_null("GrossMonetary").cast("double"))).alias("gross_not_finite"),
        F.count_if(~is_finite(col_or_null("NetMonetary").cast("double"))).alias("net_not_finite"),
    )
    names = ["id_null", "id_repeated", "frequency_below_1", "recency_negative", "feature_missing",
             "gross_not_finite", "net_not_finite"]
    return rules_frame([("required_columns", len(missing_cols))]
                       + [(n, F.col(n)) for n in names], agg)


def validate_lines(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    sales_req = ["CustomerID", "InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice", "Amount"]
    canc_req = ["CustomerID", "InvoiceNo", "Quantity", "UnitPrice", "Amount"]

    def column(df, name):
        return F.col(name) if name in df.columns else F.lit(None)

    price = column(sales, "UnitPrice").cast("double")
    s = sales.agg(F.count_if(column(sales, "Quantity") <= 0).alias("sales_quantity"),
                  F.count_if((price <= 0) | F.isnan(price)).alias("sales_price"))
    known = F.lit("InvoiceNo" in cancellations.columns)
    c = cancellations.agg(F.count_if(known & ~starts_with_capital_c(column(cancellations, "InvoiceNo").cast("string")))
                          .alias("cancellation_prefix"))
    srow, crow = s.first(), c.first()
    values = [
        ("sales_columns", len([x for x in sales_req if x not in sales.columns])),
        ("sales_quantity", int(srow["sales_quantity"])),
        ("sales_price", int(srow["sales_price"])),
        ("cancellation_columns", len([x for x in canc_req if x not in cancellations.columns])),
        ("cancellation_prefix", int(crow["cancellation_prefix"])),
    ]
    return sales.sparkSession.createDataFrame(values, "rule string, violations bigint")


def validate_scoring_input(requests: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    required = ["CustomerID", *feature_cols]
    missing_cols = len([c for c in required if c not in requests.columns])
    if "CustomerID" not in requests.columns:
        requests = requests.withColumn("CustomerID", F.monotonically_increasing_id())   # nothing to repeat
    per_id = requests.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("_n"))
    ids = per_id.agg(F.count_if(F.col("_n") > 1).alias("repeated_ids"),
                     F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("rows_with_repeated_id"))
    miss = requests.agg(*[F.count_if(is_missing(F.col(c).cast("double"))).alias(f"missing_{c}")
                          for c in feature_cols if c in requests.columns])
    irow, mrow = ids.first(), miss.first()
    values = [("missing_columns", missing_cols), ("repeated_ids", int(irow["repeated_ids"])),
              ("rows_with_repeated_id", int(irow["rows_with_repeated_id"]))]
    values += [(f"missing_{c}", int(mrow[f"missing_{c}"]) if c in requests.columns else 0) for c in feature_cols]
    return requests.sparkSession.createDataFrame(values, "rule string, violations bigint")


def validate_segment_outputs(scores: DataFrame, assignments: DataFrame, features: DataFrame, k: int) -> DataFrame:
    pcs = [c for c in scores.columns if c.startswith("PC") and c[2:].isdigit()]
    incomplete = F.col("CustomerID").isNull()
    for c in pcs:
        incomplete = incomplete | is_missing(c)
    srow = scores.agg((F.count(F.lit(1)) - F.count_distinct("CustomerID")).alias("rep"),
                      F.count_if(incomplete).alias("inc")).first()
    s_ids = scores.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct()
    f_ids = features.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct()
    mismatch = s_ids.join(f_ids, "CustomerID", "left_anti").count() + f_ids.join(s_ids, "CustomerID", "left_anti").count()
    arow = assignments.agg((F.count(F.lit(1)) - F.count_distinct("CustomerID")).alias("rep"),
                           F.count_if(F.col("cluster").isNull()).alias("nul"),
                           F.count_distinct("cluster").alias("labels")).first()
    values = [("scores_id_repeated", int(srow["rep"])), ("scores_incomplete", int(srow["inc"])),
              ("scores_id_mismatch", int(mismatch)), ("assign_id_repeated", int(arow["rep"])),
              ("assign_label_null", int(arow["nul"])), ("label_count_off", abs(k - int(arow["labels"])))]
    return scores.sparkSession.createDataFrame(values, "rule string, violations bigint")


def reconcile_keys(features: DataFrame, others: dict[str, DataFrame], left_name: str = "features") -> DataFrame:
    """Id-set comparison of the feature table with each named table (one full outer join each)."""
    left = features.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct().withColumn("_l", F.lit(1))
    frames = []
    for name, other in others.items():
        right = other.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct().withColumn("_r", F.lit(1))
        j = left.join(right, "CustomerID", "full_outer").agg(
            F.count_if(F.col("_r").isNull()).alias("left_only"),
            F.count_if(F.col("_l").isNull()).alias("right_only"),
            F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("both"))
        frames.append(j.select(F.lit(left_name).alias("left"), F.lit(name).alias("right"),
                               "left_only", "right_only", "both"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column, in schema order: rows, NULL count and NaN count (one aggregate)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x{i}"))
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.col("_rows").alias("rows"), F.col(f"n{i}").cast("long").alias("nulls"),
                        F.col(f"x{i}").cast("long").alias("nans"))
               for i, f in enumerate(df.schema.fields)]
    return (agg.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
            .withColumn("columns_total", F.lit(len(df.columns)).cast("int")))


def quality_summary(sales: DataFrame, cancellations: DataFrame, features: DataFrame, price_cap: float) -> DataFrame:
    """One-row summary of the cleaned stages and the feature table."""
    s = sales.agg(F.min("InvoiceDate").alias("first_sale"), F.max("InvoiceDate").alias("last_sale"),
                  F.count(F.lit(1)).alias("sales_lines"),
                  F.count_distinct("InvoiceNo").alias("sales_invoices"),
                  F.count_distinct("StockCode").alias("products"),
                  F.count_distinct("CustomerID").alias("customers"),
                  F.count_distinct("Country").alias("countries"))
    c = cancellations.agg(F.count(F.lit(1)).alias("cancellation_lines"))
    missing = sum([F.sum(_missing(features, col).cast("long")) for col in features.columns], F.lit(0))
    f = features.agg(F.count(F.lit(1)).alias("feature_rows"),
                     (F.count(F.lit(1)) == F.count_distinct("CustomerID")).alias("id_unique"),
                     missing.alias("missing_cells"),
                     F.count_if(F.col("NetMonetary") <= 0).alias("net_nonpositive"),
                     F.count_if(F.col("SinglePurchase") == 1).alias("single_purchase"))
    out = _side_by_side(s, c, f)
    return out.select(
        "first_sale", "last_sale", F.col("sales_lines").cast("long"), F.col("cancellation_lines").cast("long"),
        F.col("sales_invoices").cast("long"), F.col("products").cast("long"), F.col("customers").cast("long"),
        F.col("countries").cast("long"), F.col("feature_rows").cast("long"),
        F.lit(len(features.columns)).cast("int").alias("feature_columns"), "id_unique",
        F.col("missing_cells").cast("long"), F.lit(price_cap).cast("double").alias("price_cap"),
        F.col("net_nonpositive").cast("long"), F.col("single_purchase").cast("long"))


def _side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row (equi-join on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def describe_columns(df: DataFrame, cols: Sequence[str], probs=(0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Count, mean, sample sd, min, exact interpolated quantiles and max per column."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                                for c in cols])).alias("s")
    long = df.select(stack).select("s.*")
    long = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(long, "v", probs, ["column_name"])
    names = {p: f"p{int(round(p * 100))}" for p in probs}
    wide = q.groupBy("column_name").agg(*[F.max(F.when(F.abs(F.col("p") - p) < 1e-12, F.col("value"))).alias(n)
                                          for p, n in names.items()])
    out = moments.join(wide, "column_name")
    return out.select("column_name", F.col("n").cast("long"), "mean", "sd", "min", *names.values(), "max")
