"""Cleaning of raw invoice lines into the sales and cancellation stages.

The cleaning steps, in order: drop lines without a customer, fill a
missing description, drop exact duplicates, drop non-product codes, split off
cancellations, keep positive quantity and price.  Every step after the fill is a
row-level predicate, so it commutes with de-duplication.  The fused path below
therefore tags each line with the step that removes it (``kind``) and runs a
single aggregation over the eight line columns; sales, cancellations and the
audit counts all come from that one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import NON_PRODUCT_CODES, UNKNOWN_PRODUCT
from tillsight.functions.columns import clock_time, english_weekday, positive, spread, starts_with_capital_c, tidy_description
from tillsight.sources.parts import TASK, deal
from tillsight.sources.schemas import CANCELLATION_COLUMNS, LINE_COLUMNS, SALES_COLUMNS

KIND_SALE = "sale"
KIND_CANCELLATION = "cancellation"
KIND_NON_PRODUCT = "non_product"
KIND_NON_POSITIVE = "non_positive"

# A lookup table of non-product codes larger than this is joined with a shuffle
# instead of being broadcast.
MAX_BROADCAST_CODES = 100_000


def handle_missing(lines: DataFrame) -> DataFrame:
    """Drop lines without a customer; a missing description becomes 'Unknown Product'."""
    return (lines.where(F.col("CustomerID").isNotNull())
            .withColumn("Description", F.coalesce(F.col("Description"), F.lit(UNKNOWN_PRODUCT))))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Keep one copy of lines equal in all eight columns (NULL = NULL, NaN = NaN)."""
    return lines.dropDuplicates(list(LINE_COLUMNS))


def _code_table(codes) -> DataFrame | None:
    if codes is None or isinstance(codes, (list, tuple, set)):
        return None
    return codes


def non_product_flag(lines: DataFrame, codes=None) -> DataFrame:
    """Add ``_non_product``: the upper-cased StockCode is a listed code (NULL code: false).

    ``codes`` is either a list of codes or a DataFrame with a ``code`` column.  A
    table is broadcast only after its size has been checked.
    """
    table = _code_table(codes)
    if table is None:
        listed = [c.upper() for c in (codes or NON_PRODUCT_CODES)]
        return lines.withColumn("_non_product",
                                F.coalesce(F.upper(F.col("StockCode")).isin(listed), F.lit(False)))
    lookup = (table.select(F.upper(F.col("code")).alias("_code")).where(F.col("_code").isNotNull())
              .distinct().withColumn("_hit", F.lit(True)))
    if lookup.count() <= MAX_BROADCAST_CODES:
        lookup = F.broadcast(lookup)
    joined = lines.join(lookup, F.upper(lines["StockCode"]) == lookup["_code"], "left")
    return joined.withColumn("_non_product", F.coalesce(F.col("_hit"), F.lit(False))).drop("_code", "_hit")


def drop_non_products(lines: DataFrame, codes=None) -> DataFrame:
    return non_product_flag(lines, codes).where(~F.col("_non_product")).drop("_non_product")


def split_cancellations(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(non-cancelled lines, cancellation lines with signed Amount)."""
    is_cancel = starts_with_capital_c("InvoiceNo")
    cancelled = lines.where(is_cancel).withColumn("Amount", F.col("Quantity") * F.col("UnitPrice"))
    return lines.where(~is_cancel), cancelled.select(*CANCELLATION_COLUMNS)


def positive_sales(lines: DataFrame) -> DataFrame:
    return lines.where(positive("Quantity") & positive("UnitPrice"))


def enrich_lines(sales: DataFrame) -> DataFrame:
    """Amount, Date, Time, Hour, DOW and Month of each sales line."""
    ts = F.col("InvoiceDate")
    return (sales.withColumn("Amount", F.col("Quantity") * F.col("UnitPrice"))
            .withColumn("Date", F.to_date(ts))
            .withColumn("Time", clock_time(ts))
            .withColumn("Hour", F.hour(ts).cast("int"))
            .withColumn("DOW", english_weekday(ts))
            .withColumn("Month", F.month(ts).cast("int"))
            .select(*SALES_COLUMNS))


def tidy_descriptions(df: DataFrame, width: int = 35, col: str = "Description") -> DataFrame:
    """Add ``display``: the description without broken characters, cut to ``width`` for listings."""
    return df.withColumn("display", tidy_description(col, width))


def tag_lines(lines: DataFrame, codes=None) -> DataFrame:
    """Add ``kind``: sale / cancellation / non_product / non_positive."""
    kind = (F.when(F.col("_non_product"), F.lit(KIND_NON_PRODUCT))
            .when(starts_with_capital_c("InvoiceNo"), F.lit(KIND_CANCELLATION))
            .when(positive("Quantity") & positive("UnitPrice"), F.lit(KIND_SALE))
            .otherwise(F.lit(KIND_NON_POSITIVE)))
    return non_product_flag(lines, codes).withColumn("kind", kind).drop("_non_product")


def classify_lines(raw: DataFrame, codes=None, part: Column | None = None, within: str = "InvoiceNo", keep_task: bool = False) -> DataFrame:
    """Distinct customer lines with their copy count and the step that removes them.

    Output: the eight line columns, ``_copies`` (identical input rows) and
    ``kind`` in sale / cancellation / non_product / non_positive.  One shuffle,
    keyed by all eight columns, with map-side partial counting.

    With ``part``, which names the part of a line, the lines are dealt by part and invoice instead (``deal``): equal lines meet
    all the same, an invoice's lines stay together, which packs them better, and the result lies by part.  Dealt by another
    column (``within``), lines alike in it stay together; with ``keep_task`` the result has ``TASK``, so that grouping
    by it, the part's column and ``within`` needs no other shuffle.
    """
    lines = handle_missing(raw.select(*LINE_COLUMNS))
    if part is not None:
        dealt = (tag_lines(deal(lines, part, within), codes)
                 .groupBy(TASK, *LINE_COLUMNS, "kind").agg(F.count(F.lit(1)).alias("_copies")))
        return dealt if keep_task else dealt.drop(TASK)
    # a scan with fewer splits than cores is hash-spread on the de-duplication
    # key; the aggregation below then needs no further exchange
    lines = spread(lines, *LINE_COLUMNS)
    tagged = tag_lines(lines, codes)
    return tagged.groupBy(*LINE_COLUMNS, "kind").agg(F.count(F.lit(1)).alias("_copies"))


def sales_from_classified(classified: DataFrame) -> DataFrame:
    return enrich_lines(classified.where(F.col("kind") == KIND_SALE))


def cancellations_from_classified(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("kind") == KIND_CANCELLATION)
            .withColumn("Amount", F.col("Quantity") * F.col("UnitPrice"))
            .select(*CANCELLATION_COLUMNS))


def clean_lines(raw: DataFrame, codes=None) -> tuple[DataFrame, DataFrame]:
    """(sales, cancellations) from raw invoice lines, applying the cleaning steps in order."""
    classified = classify_lines(raw, codes)
    return sales_from_classified(classified), cancellations_from_classified(classified)


def cleaning_counts(raw_rows, classified: DataFrame) -> DataFrame:
    """Rows entering, removed by and leaving each cleaning step.

    ``raw_rows`` is the raw line count (an int or a one-column DataFrame count);
    every other figure comes from one aggregate over the classified lines.
    """
    agg = classified.agg(
        F.sum("_copies").alias("customer_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("kind") == KIND_NON_PRODUCT).alias("non_product"),
        F.count_if(F.col("kind") == KIND_CANCELLATION).alias("cancellations"),
        F.count_if(F.col("kind") == KIND_NON_POSITIVE).alias("non_positive"),
    )
    raw = F.lit(int(raw_rows)).cast("long")
    cust = F.coalesce(F.col("customer_rows"), F.lit(0)).cast("long")
    dist = F.col("distinct_rows").cast("long")
    after_np = dist - F.col("non_product")
    after_c = after_np - F.col("cancellations")
    steps = [
        (1, "missing_customer", raw, raw - cust),
        (2, "duplicates", cust, cust - dist),
        (3, "non_product", dist, F.col("non_product")),
        (4, "cancellations", after_np, F.col("cancellations")),
        (5, "non_positive", after_c, F.col("non_positive")),
    ]
    structs = [F.struct(F.lit(i).cast("int").alias("step_order"), F.lit(name).alias("step"),
                        rin.cast("long").alias("rows_in"), rem.cast("long").alias("rows_removed"))
               for i, name, rin, rem in steps]
    return (agg.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
            .withColumn("rows_out", F.col("rows_in") - F.col("rows_removed")))
