"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

LINE_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                "UnitPrice", "CustomerID", "Country")

INVOICE_LINES = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
])

# Nightly export rows: everything arrives as text.
EXPORT_TEXT_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                       "UnitPrice", "CustomerId", "Country", "source_file")

EXPORT_CSV = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_TEXT_COLUMNS[:8]])

INVOICE_EXPORT = T.StructType(
    [T.StructField(c, T.StringType()) for c in EXPORT_TEXT_COLUMNS]
    + [T.StructField("exported_at", T.TimestampNTZType())]
)

SCORING_REQUESTS = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("log_Recency", T.DoubleType()),
    T.StructField("log_Frequency", T.DoubleType()),
    T.StructField("log_NetMonetary", T.DoubleType()),
    T.StructField("log_UniqueProducts", T.DoubleType()),
    T.StructField("log_AvgOrderValue", T.DoubleType()),
    T.StructField("AvgUnitPrice_winsor", T.DoubleType()),
    T.StructField("TenureDays", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SEGMENT_PERSONAS = T.StructType([
    T.StructField("cluster", T.StringType()),
    T.StructField("persona", T.StringType()),
    T.StructField("description", T.StringType()),
])

NON_PRODUCT_CODES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("meaning", T.StringType()),
])

SALES_EXTRA = ("Amount", "Date", "Time", "Hour", "DOW", "Month")
SALES_COLUMNS = LINE_COLUMNS + SALES_EXTRA
CANCELLATION_COLUMNS = LINE_COLUMNS + ("Amount",)

FEATURE_COLUMNS = (
    "CustomerID", "Recency", "Frequency", "GrossMonetary", "TotalQuantity", "UniqueProducts",
    "FirstPurchase", "LastPurchase", "TenureDays", "SinglePurchase", "AvgUnitPrice",
    "AvgOrderValue", "AvgOrderItems", "ReturnInvoices", "ReturnValueAbs", "Country",
    "NetMonetary", "ReturnRate", "ReturnValueRate", "AvgUnitPrice_winsor", "log_Recency",
    "log_Frequency", "log_GrossMonetary", "log_TotalQuantity", "log_UniqueProducts",
    "log_AvgOrderValue", "log_NetMonetary", "Monetary", "log_Monetary",
)

TABLE_SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "invoice_export": INVOICE_EXPORT,
    "scoring_requests": SCORING_REQUESTS,
    "segment_personas": SEGMENT_PERSONAS,
    "non_product_codes": NON_PRODUCT_CODES,
}
