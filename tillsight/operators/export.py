"""Parsing and idempotent ingestion of the nightly export lines.

Export rows arrive as text.  Four fields are parsed (surrounding white space
ignored); a row whose field does not parse is quarantined with the first
failing field.  Parsed lines are de-duplicated over the eight line columns,
keeping the earliest export, and appended to a line table only when they are
not already there (NULL-safe comparison), so a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.sources.schemas import EXPORT_TEXT_COLUMNS, LINE_COLUMNS

QUANTITY_RE = r"^[+-]?[0-9]+$"
PRICE_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{2})$"
CUSTOMER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
BLANKS = " \t\n\r\f\x0b"


def parsed_fields(df: DataFrame) -> DataFrame:
    """Add typed ``_q``, ``_p``, ``_d``, ``_c`` and the first failing field as ``reason``."""
    q, p, d, c = (F.btrim(F.col(name), F.lit(BLANKS)) for name in ("Quantity", "UnitPrice", "InvoiceDate", "CustomerId"))
    q_val = F.when(q.rlike(QUANTITY_RE), q.try_cast("bigint"))
    p_val = F.when(p.rlike(PRICE_RE), p.try_cast("double"))
    # read as a naive time, so that no session time zone can shift it
    d_val = F.when(d.rlike(DATE_RE), F.regexp_replace(d, DATE_RE, "$3-$1-$2 $4").try_cast("timestamp_ntz"))
    c_num = F.when(c.rlike(CUSTOMER_RE), c.try_cast("double"))
    c_whole = c_num.isNotNull() & (c_num == F.floor(c_num)) & (F.abs(c_num) < F.lit(9.0e15))
    c_val = F.when(c == "", F.lit(None).cast("long")).when(c_whole, c_num.cast("long"))
    c_ok = F.coalesce(c == "", F.lit(False)) | c_whole
    reason = (F.when(q_val.isNull(), F.lit("Quantity"))
              .when(p_val.isNull(), F.lit("UnitPrice"))
              .when(d_val.isNull(), F.lit("InvoiceDate"))
              .when(~c_ok, F.lit("CustomerId")))
    return df.select("*", q_val.alias("_q"), p_val.alias("_p"), d_val.alias("_d"), c_val.alias("_c"),
                     reason.alias("reason"))


def quarantine(export: DataFrame) -> DataFrame:
    """Rows that do not parse, all ten input columns unchanged, with the first failing field."""
    return (parsed_fields(export).where(F.col("reason").isNotNull())
            .select(*EXPORT_TEXT_COLUMNS, "exported_at", "reason"))


def parse_lines(export: DataFrame) -> DataFrame:
    """Typed invoice lines of the rows that parse, before de-duplication."""
    p = parsed_fields(export).where(F.col("reason").isNull())
    return p.select("InvoiceNo", "StockCode", "Description", F.col("_q").alias("Quantity"),
                    F.col("_d").alias("InvoiceDate"), F.col("_p").alias("UnitPrice"),
                    F.col("_c").alias("CustomerID"), "Country", "source_file", "exported_at")


def first_exports(lines: DataFrame) -> DataFrame:
    """One row per distinct line, with the earliest export (ties: smallest file name)."""
    first = F.min(F.struct("exported_at", "source_file")).alias("_first")
    return (lines.groupBy(*LINE_COLUMNS).agg(first)
            .select(*LINE_COLUMNS, F.col("_first.source_file").alias("source_file"),
                    F.col("_first.exported_at").alias("exported_at")))


def parse_export(export: DataFrame) -> DataFrame:
    return first_exports(parse_lines(export))


def null_safe_key(left: DataFrame, right: DataFrame, cols=LINE_COLUMNS) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def new_lines(parsed: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Parsed lines not yet in ``existing`` (compared NULL-safe over the eight columns)."""
    if existing is None:
        return parsed
    ex = existing.select(*[F.col(c).alias(c) for c in LINE_COLUMNS]).distinct()
    return parsed.join(ex, null_safe_key(parsed, ex), "left_anti")
