"""Independent SQL statements of what the deterministic jobs return.

Each constant is a self-contained DuckDB query over the input tables
registered as views under their own names (``invoice_lines``,
``non_product_codes``, ``scoring_requests``, ...).  The tests run them next to
the Spark jobs and compare the results; they are written from the job
definitions, not from the Spark code.
"""

# Cleaning, shared by every statement below: the sales and cancellation stages
# over a ``raw_lines`` relation (the invoice lines unless stated otherwise).
_STAGES_BODY = """
codes AS (SELECT DISTINCT upper(code) AS code FROM non_product_codes WHERE code IS NOT NULL),
known AS (
  SELECT InvoiceNo, StockCode, coalesce(Description, 'Unknown Product') AS Description, Quantity,
         InvoiceDate, UnitPrice, CustomerID, Country
  FROM raw_lines WHERE CustomerID IS NOT NULL),
distinct_lines AS (SELECT DISTINCT * FROM known),
products AS (
  SELECT * FROM distinct_lines
  WHERE StockCode IS NULL OR upper(StockCode) NOT IN (SELECT code FROM codes)),
sales AS (
  SELECT *, Quantity * UnitPrice AS Amount, CAST(InvoiceDate AS DATE) AS "Date",
         strftime(InvoiceDate, '%H:%M:%S') AS "Time", CAST(hour(InvoiceDate) AS INTEGER) AS "Hour",
         dayname(InvoiceDate) AS DOW, CAST(month(InvoiceDate) AS INTEGER) AS "Month"
  FROM products
  WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0 AND NOT (lower(CAST(UnitPrice AS VARCHAR)) = 'nan')),
cancellations AS (
  SELECT *, Quantity * UnitPrice AS Amount FROM products WHERE starts_with(InvoiceNo, 'C'))
"""

_STAGES = "\nraw_lines AS (SELECT * FROM invoice_lines)," + _STAGES_BODY

# Customer features on top of the stages.
_FEATURES_BODY = """,
base AS (
  SELECT CustomerID, count(DISTINCT InvoiceNo) AS Frequency, sum(Amount) AS GrossMonetary,
         CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, count(DISTINCT StockCode) AS UniqueProducts,
         min(InvoiceDate) AS FirstPurchase, max(InvoiceDate) AS LastPurchase
  FROM sales GROUP BY CustomerID),
orders AS (
  SELECT CustomerID, avg(a) AS AvgOrderValue, avg(q) AS AvgOrderItems
  FROM (SELECT CustomerID, InvoiceNo, sum(Amount) AS a, CAST(sum(Quantity) AS DOUBLE) AS q
        FROM sales GROUP BY CustomerID, InvoiceNo) GROUP BY CustomerID),
returns AS (
  SELECT CustomerID, count(DISTINCT InvoiceNo) AS ReturnInvoices,
         coalesce(sum(CASE WHEN NOT (lower(CAST(Amount AS VARCHAR)) = 'nan') THEN abs(Amount) END), 0.0) AS ReturnValueAbs
  FROM cancellations GROUP BY CustomerID),
country AS (
  SELECT CustomerID, Country FROM (
    SELECT CustomerID, Country,
           row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, Country ASC) AS rn
    FROM sales GROUP BY CustomerID, Country) WHERE rn = 1),
snapshot AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS s FROM sales),
assembled AS (
  SELECT b.*, o.AvgOrderValue, o.AvgOrderItems,
         CAST(coalesce(r.ReturnInvoices, 0) AS BIGINT) AS ReturnInvoices,
         coalesce(r.ReturnValueAbs, 0.0) AS ReturnValueAbs, c.Country,
         (epoch_us(snapshot.s) - epoch_us(b.LastPurchase)) // 86400000000 AS Recency,
         (epoch_us(b.LastPurchase) - epoch_us(b.FirstPurchase)) // 86400000000 AS TenureDays,
         b.GrossMonetary / b.TotalQuantity AS AvgUnitPrice
  FROM base b JOIN orders o USING (CustomerID) LEFT JOIN returns r USING (CustomerID)
       JOIN country c USING (CustomerID) CROSS JOIN snapshot),
cap AS (SELECT quantile_cont(AvgUnitPrice, 0.99) AS cap FROM assembled),
features AS (
  SELECT CustomerID, CAST(Recency AS BIGINT) AS Recency, CAST(Frequency AS BIGINT) AS Frequency,
         GrossMonetary, TotalQuantity, CAST(UniqueProducts AS BIGINT) AS UniqueProducts,
         FirstPurchase, LastPurchase, CAST(TenureDays AS BIGINT) AS TenureDays,
         CAST(Frequency = 1 AS INTEGER) AS SinglePurchase, AvgUnitPrice, AvgOrderValue, AvgOrderItems,
         ReturnInvoices, ReturnValueAbs, Country, GrossMonetary - ReturnValueAbs AS NetMonetary,
         ReturnInvoices / (Frequency + ReturnInvoices) AS ReturnRate,
         ReturnValueAbs / GrossMonetary AS ReturnValueRate,
         least(AvgUnitPrice, cap) AS AvgUnitPrice_winsor,
         ln(1 + Recency) AS log_Recency, ln(1 + Frequency) AS log_Frequency,
         ln(1 + GrossMonetary) AS log_GrossMonetary, ln(1 + TotalQuantity) AS log_TotalQuantity,
         ln(1 + UniqueProducts) AS log_UniqueProducts, ln(1 + AvgOrderValue) AS log_AvgOrderValue,
         sign(GrossMonetary - ReturnValueAbs) * ln(1 + abs(GrossMonetary - ReturnValueAbs)) AS log_NetMonetary,
         GrossMonetary AS Monetary, ln(1 + GrossMonetary) AS log_Monetary
  FROM assembled CROSS JOIN cap)
"""
_FEATURES = _STAGES + _FEATURES_BODY

CLEAN_SALES_LINES_SQL = "WITH " + _STAGES + " SELECT * FROM sales"

CANCELLATION_LINES_SQL = "WITH " + _STAGES + " SELECT * FROM cancellations"

CUSTOMER_FEATURES_SQL = "WITH " + _FEATURES + " SELECT * FROM features"

CLEANING_COUNTS_SQL = "WITH " + _STAGES + """,
counts AS (
  SELECT (SELECT count(*) FROM invoice_lines) AS raw, (SELECT count(*) FROM known) AS known,
         (SELECT count(*) FROM distinct_lines) AS dist, (SELECT count(*) FROM products) AS prod,
         (SELECT count(*) FROM cancellations) AS canc, (SELECT count(*) FROM sales) AS sales)
SELECT CAST(s.step_order AS INTEGER) AS step_order, s.step, CAST(s.rows_in AS BIGINT) AS rows_in,
       CAST(s.rows_in - s.rows_out AS BIGINT) AS rows_removed, CAST(s.rows_out AS BIGINT) AS rows_out
FROM counts, LATERAL (VALUES
  (1, 'missing_customer', raw, known), (2, 'duplicates', known, dist), (3, 'non_product', dist, prod),
  (4, 'cancellations', prod, prod - canc), (5, 'non_positive', prod - canc, sales)
) AS s(step_order, step, rows_in, rows_out)
"""

DATA_QUALITY_SUMMARY_SQL = "WITH " + _FEATURES + """
SELECT (SELECT min(InvoiceDate) FROM sales) AS first_sale, (SELECT max(InvoiceDate) FROM sales) AS last_sale,
       (SELECT count(*) FROM sales) AS sales_lines, (SELECT count(*) FROM cancellations) AS cancellation_lines,
       (SELECT count(DISTINCT InvoiceNo) FROM sales) AS sales_invoices,
       (SELECT count(DISTINCT StockCode) FROM sales) AS products,
       (SELECT count(DISTINCT CustomerID) FROM sales) AS customers,
       (SELECT count(DISTINCT Country) FROM sales) AS countries,
       (SELECT count(*) FROM features) AS feature_rows, CAST(29 AS INTEGER) AS feature_columns,
       (SELECT count(*) = count(DISTINCT CustomerID) FROM features) AS id_unique,
       CAST(0 AS BIGINT) AS missing_cells,
       (SELECT cap FROM cap) AS price_cap,
       (SELECT count(*) FROM features WHERE NetMonetary <= 0) AS net_nonpositive,
       (SELECT count(*) FROM features WHERE SinglePurchase = 1) AS single_purchase
"""

MISSING_PROFILE_SQL = """
SELECT CAST(position AS INTEGER) AS position, column_name, (SELECT count(*) FROM invoice_lines) AS rows,
       CAST(nulls AS BIGINT) AS nulls, CAST(nans AS BIGINT) AS nans, CAST(8 AS INTEGER) AS columns_total
FROM (
  SELECT 1 AS position, 'InvoiceNo' AS column_name, count(*) - count(InvoiceNo) AS nulls, 0 AS nans FROM invoice_lines
  UNION ALL SELECT 2, 'StockCode', count(*) - count(StockCode), 0 FROM invoice_lines
  UNION ALL SELECT 3, 'Description', count(*) - count(Description), 0 FROM invoice_lines
  UNION ALL SELECT 4, 'Quantity', count(*) - count(Quantity), 0 FROM invoice_lines
  UNION ALL SELECT 5, 'InvoiceDate', count(*) - count(InvoiceDate), 0 FROM invoice_lines
  UNION ALL SELECT 6, 'UnitPrice', count(*) - count(UnitPrice), count(*) FILTER (WHERE (lower(CAST(UnitPrice AS VARCHAR)) = 'nan')) FROM invoice_lines
  UNION ALL SELECT 7, 'CustomerID', count(*) - count(CustomerID), 0 FROM invoice_lines
  UNION ALL SELECT 8, 'Country', count(*) - count(Country), 0 FROM invoice_lines)
"""

LINE_MEAN_FEATURES_SQL = "WITH " + _STAGES + """
SELECT CustomerID, avg(UnitPrice) AS AvgUnitPrice, avg(Amount) AS AvgBasketValue, sum(Amount) AS Monetary,
       (epoch_us(max(InvoiceDate)) - epoch_us(min(InvoiceDate))) // 1000000 AS TenureSeconds
FROM sales GROUP BY CustomerID
"""

MODELLING_MATRIX_SQL = "WITH " + _FEATURES + """
SELECT CustomerID, log_Recency, log_Frequency, log_NetMonetary, log_UniqueProducts, log_AvgOrderValue,
       AvgUnitPrice_winsor, CAST(TenureDays AS DOUBLE) AS TenureDays
FROM features
"""

VALIDATE_FEATURES_SQL = "WITH " + _FEATURES + """
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'required_columns' AS rule, 0 AS violations
  UNION ALL SELECT 'id_null', count(*) FILTER (WHERE CustomerID IS NULL) FROM features
  UNION ALL SELECT 'id_repeated', count(*) - count(DISTINCT CustomerID) FROM features
  UNION ALL SELECT 'frequency_below_1', count(*) FILTER (WHERE Frequency < 1) FROM features
  UNION ALL SELECT 'recency_negative', count(*) FILTER (WHERE Recency < 0) FROM features
  UNION ALL SELECT 'feature_missing', count(*) FILTER (WHERE log_Recency IS NULL OR (lower(CAST(log_Recency AS VARCHAR)) = 'nan')
      OR log_Frequency IS NULL OR (lower(CAST(log_Frequency AS VARCHAR)) = 'nan') OR log_NetMonetary IS NULL OR (lower(CAST(log_NetMonetary AS VARCHAR)) = 'nan')
      OR log_UniqueProducts IS NULL OR (lower(CAST(log_UniqueProducts AS VARCHAR)) = 'nan') OR log_AvgOrderValue IS NULL
      OR (lower(CAST(log_AvgOrderValue AS VARCHAR)) = 'nan') OR AvgUnitPrice_winsor IS NULL OR (lower(CAST(AvgUnitPrice_winsor AS VARCHAR)) = 'nan')
      OR TenureDays IS NULL) FROM features
  UNION ALL SELECT 'gross_not_finite', count(*) FILTER (WHERE NOT isfinite(GrossMonetary) OR GrossMonetary IS NULL) FROM features
  UNION ALL SELECT 'net_not_finite', count(*) FILTER (WHERE NOT isfinite(NetMonetary) OR NetMonetary IS NULL) FROM features)
"""

VALIDATE_LINES_SQL = "WITH " + _STAGES + """
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'sales_columns' AS rule, 0 AS violations
  UNION ALL SELECT 'sales_quantity', count(*) FILTER (WHERE Quantity <= 0) FROM sales
  UNION ALL SELECT 'sales_price', count(*) FILTER (WHERE UnitPrice <= 0 OR (lower(CAST(UnitPrice AS VARCHAR)) = 'nan')) FROM sales
  UNION ALL SELECT 'cancellation_columns', 0
  UNION ALL SELECT 'cancellation_prefix', count(*) FILTER (WHERE NOT starts_with(InvoiceNo, 'C')) FROM cancellations)
"""

VALIDATE_SCORING_INPUT_SQL = """
WITH per_id AS (SELECT CustomerID, count(*) AS n FROM scoring_requests GROUP BY CustomerID)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'missing_columns' AS rule, 0 AS violations
  UNION ALL SELECT 'repeated_ids', count(*) FILTER (WHERE n > 1) FROM per_id
  UNION ALL SELECT 'rows_with_repeated_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM per_id
  UNION ALL SELECT 'missing_log_Recency', count(*) FILTER (WHERE log_Recency IS NULL OR (lower(CAST(log_Recency AS VARCHAR)) = 'nan')) FROM scoring_requests
  UNION ALL SELECT 'missing_log_Frequency', count(*) FILTER (WHERE log_Frequency IS NULL OR (lower(CAST(log_Frequency AS VARCHAR)) = 'nan')) FROM scoring_requests
  UNION ALL SELECT 'missing_log_NetMonetary', count(*) FILTER (WHERE log_NetMonetary IS NULL OR (lower(CAST(log_NetMonetary AS VARCHAR)) = 'nan')) FROM scoring_requests
  UNION ALL SELECT 'missing_log_UniqueProducts', count(*) FILTER (WHERE log_UniqueProducts IS NULL OR (lower(CAST(log_UniqueProducts AS VARCHAR)) = 'nan')) FROM scoring_requests
  UNION ALL SELECT 'missing_log_AvgOrderValue', count(*) FILTER (WHERE log_AvgOrderValue IS NULL OR (lower(CAST(log_AvgOrderValue AS VARCHAR)) = 'nan')) FROM scoring_requests
  UNION ALL SELECT 'missing_AvgUnitPrice_winsor', count(*) FILTER (WHERE AvgUnitPrice_winsor IS NULL OR (lower(CAST(AvgUnitPrice_winsor AS VARCHAR)) = 'nan')) FROM scoring_requests
  UNION ALL SELECT 'missing_TenureDays', count(*) FILTER (WHERE TenureDays IS NULL) FROM scoring_requests)
"""

RECONCILE_CUSTOMER_KEYS_SQL = "WITH " + _FEATURES + """,
f AS (SELECT DISTINCT CustomerID FROM features WHERE CustomerID IS NOT NULL),
s AS (SELECT DISTINCT CustomerID FROM sales WHERE CustomerID IS NOT NULL),
c AS (SELECT DISTINCT CustomerID FROM cancellations WHERE CustomerID IS NOT NULL)
SELECT 'features' AS "left", 'sales' AS "right",
       (SELECT count(*) FROM f WHERE CustomerID NOT IN (SELECT CustomerID FROM s)) AS left_only,
       (SELECT count(*) FROM s WHERE CustomerID NOT IN (SELECT CustomerID FROM f)) AS right_only,
       (SELECT count(*) FROM f WHERE CustomerID IN (SELECT CustomerID FROM s)) AS both
UNION ALL
SELECT 'features', 'cancellations',
       (SELECT count(*) FROM f WHERE CustomerID NOT IN (SELECT CustomerID FROM c)),
       (SELECT count(*) FROM c WHERE CustomerID NOT IN (SELECT CustomerID FROM f)),
       (SELECT count(*) FROM f WHERE CustomerID IN (SELECT CustomerID FROM c))
"""

DESCRIBE_FEATURES_SQL = "WITH " + _FEATURES + """,
long AS (
  SELECT 'AvgUnitPrice' AS column_name, AvgUnitPrice AS v FROM features
  UNION ALL SELECT 'GrossMonetary', GrossMonetary FROM features
  UNION ALL SELECT 'NetMonetary', NetMonetary FROM features
  UNION ALL SELECT 'ReturnValueAbs', ReturnValueAbs FROM features)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.99) AS p99, max(v) AS max
FROM long WHERE v IS NOT NULL AND NOT (lower(CAST(v AS VARCHAR)) = 'nan') GROUP BY column_name
"""

REVENUE_KPIS_SQL = "WITH " + _STAGES + """
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'customers' AS metric, CAST(count(DISTINCT CustomerID) AS DOUBLE) AS value FROM sales
  UNION ALL SELECT 'invoices', count(DISTINCT InvoiceNo) FROM sales
  UNION ALL SELECT 'cancelled_invoices', count(DISTINCT InvoiceNo) FROM cancellations
  UNION ALL SELECT 'unique_products', count(DISTINCT StockCode) FROM sales
  UNION ALL SELECT 'line_items', count(*) FROM sales
  UNION ALL SELECT 'gross_revenue', sum(Amount) FROM sales
  UNION ALL SELECT 'return_value_abs', coalesce(sum(abs(Amount)) FILTER (WHERE NOT (lower(CAST(Amount AS VARCHAR)) = 'nan')), 0) FROM cancellations
  UNION ALL SELECT 'net_revenue', (SELECT sum(Amount) FROM sales)
      - (SELECT coalesce(sum(abs(Amount)) FILTER (WHERE NOT (lower(CAST(Amount AS VARCHAR)) = 'nan')), 0) FROM cancellations)
  UNION ALL SELECT 'return_value_rate',
      (SELECT coalesce(sum(abs(Amount)) FILTER (WHERE NOT (lower(CAST(Amount AS VARCHAR)) = 'nan')), 0) FROM cancellations)
      / (SELECT sum(Amount) FROM sales))
"""


def _histogram_sql(source: str, bins: int, keys: str = "feature") -> str:
    return f"""
ranges AS (SELECT {keys}, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / {float(bins)} AS width
           FROM {source} GROUP BY {keys}),
binned AS (
  SELECT l.{keys}, CASE WHEN r.width = 0 THEN 1
                   ELSE least(CAST(floor((l.v - r.lo) / r.width) AS INTEGER) + 1, {bins}) END AS bin
  FROM {source} l JOIN ranges r USING ({keys})),
counts AS (SELECT {keys}, bin, count(*) AS customers FROM binned GROUP BY {keys}, bin),
grid AS (SELECT r.{keys}, r.lo, r.width, CAST(b.bin AS INTEGER) AS bin
         FROM ranges r CROSS JOIN range(1, {bins + 1}) AS b(bin))
SELECT g.{keys}, g.bin, g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper,
       CAST(coalesce(c.customers, 0) AS BIGINT) AS customers
FROM grid g LEFT JOIN counts c USING ({keys}, bin)
"""


FEATURE_HISTOGRAMS_SQL = "WITH " + _FEATURES + """,
long AS (
  SELECT 'Recency' AS feature, CAST(Recency AS DOUBLE) AS v FROM features
  UNION ALL SELECT 'Frequency', CAST(Frequency AS DOUBLE) FROM features
  UNION ALL SELECT 'GrossMonetary', GrossMonetary FROM features
  UNION ALL SELECT 'log_Recency', log_Recency FROM features
  UNION ALL SELECT 'log_Frequency', log_Frequency FROM features
  UNION ALL SELECT 'log_NetMonetary', log_NetMonetary FROM features),
clean AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT (lower(CAST(v AS VARCHAR)) = 'nan')),
""" + _histogram_sql("clean", 50)

NET_SPEND_HISTOGRAM_SQL = "WITH " + _FEATURES + """,
clean AS (SELECT 1 AS k, ln(1 + NetMonetary) AS v FROM features WHERE NetMonetary > -1),
hist AS (""" + "WITH " + _histogram_sql("clean", 60, "k") + """)
SELECT bin, lower, upper, customers,
       (SELECT count(*) FROM features WHERE NOT (NetMonetary > -1)) AS dropped
FROM hist
"""

_CORR_FEATURES = ("Recency", "Frequency", "GrossMonetary", "NetMonetary", "TotalQuantity", "UniqueProducts",
                  "AvgUnitPrice_winsor", "AvgOrderValue", "AvgOrderItems", "TenureDays", "ReturnInvoices",
                  "ReturnRate", "ReturnValueRate")


def _correlation_sql(value_of, out_col: str, prelude: str) -> str:
    parts = []
    for a in _CORR_FEATURES:
        for b in _CORR_FEATURES:
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST({value_of(a)} AS DOUBLE) AS x, "
                         f"CAST({value_of(b)} AS DOUBLE) AS y FROM ranked")
    pairs = "\n  UNION ALL ".join(parts)
    return prelude + f""",
pairs AS ({pairs}),
agg AS (SELECT feature_a, feature_b, count(*) AS n, covar_samp(x, y) AS cov,
               stddev_samp(x) AS sx, stddev_samp(y) AS sy
        FROM pairs WHERE x IS NOT NULL AND NOT (lower(CAST(x AS VARCHAR)) = 'nan') AND y IS NOT NULL AND NOT (lower(CAST(y AS VARCHAR)) = 'nan')
        GROUP BY feature_a, feature_b)
SELECT feature_a, feature_b,
       CASE WHEN n < 2 OR sx = 0 OR sy = 0 OR sx IS NULL THEN NULL
            WHEN feature_a = feature_b THEN 1.0
            ELSE greatest(-1.0, least(1.0, cov / (sx * sy))) END AS {out_col},
       CAST(n AS BIGINT) AS n
FROM agg
"""


PEARSON_MATRIX_SQL = _correlation_sql(lambda c: c, "r", "WITH " + _FEATURES + ", ranked AS (SELECT * FROM features)")

# The feature table has no missing values, so ranking each feature over all rows
# is the same as ranking it within each pair's complete rows.
SPEARMAN_MATRIX_SQL = _correlation_sql(
    lambda c: f"r_{c}", "rho",
    "WITH " + _FEATURES + ", ranked AS (SELECT "
    + ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS r_{c}"
                for c in _CORR_FEATURES) + " FROM features)")

DAILY_REVENUE_SQL = "WITH " + _STAGES + """
SELECT "Date", sum(Amount) AS revenue, count(DISTINCT InvoiceNo) AS invoices FROM sales GROUP BY "Date"
"""

REVENUE_BY_WEEKDAY_SQL = "WITH " + _STAGES + """
SELECT CAST(isodow(InvoiceDate) AS INTEGER) AS dow_order, dayname(InvoiceDate) AS DOW, sum(Amount) AS revenue
FROM sales GROUP BY 1, 2
"""

REVENUE_BY_HOUR_SQL = "WITH " + _STAGES + """
SELECT "Hour", sum(Amount) AS revenue FROM sales GROUP BY "Hour"
"""

TOP_COUNTRIES_SQL = "WITH " + _STAGES + """,
per AS (SELECT Country, sum(Amount) AS revenue FROM sales GROUP BY Country),
ranked AS (SELECT Country, revenue, revenue / sum(revenue) OVER () AS share,
                  CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS country_rank FROM per)
SELECT * FROM ranked WHERE country_rank <= 10
"""

REVENUE_CONCENTRATION_SQL = "WITH " + _FEATURES + """
SELECT CustomerID, CAST(row_number() OVER w AS BIGINT) AS position, NetMonetary,
       row_number() OVER w / count(*) OVER () AS rank_pct,
       sum(NetMonetary) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(NetMonetary) OVER () AS cum_rev
FROM features WINDOW w AS (ORDER BY NetMonetary DESC, CustomerID ASC)
"""

TOP_CUSTOMER_SHARE_SQL = "WITH " + _FEATURES + """,
ordered AS (SELECT NetMonetary, GrossMonetary,
                   row_number() OVER (ORDER BY NetMonetary DESC, CustomerID ASC) AS pos,
                   count(*) OVER () AS n FROM features),
pcts AS (SELECT * FROM (VALUES (0.05), (0.25)) AS t(top_pct))
SELECT top_pct, CAST(ceil(top_pct * max(n)) AS BIGINT) AS customers,
       sum(NetMonetary) FILTER (WHERE pos <= ceil(top_pct * n)) / sum(NetMonetary) AS net_share,
       sum(GrossMonetary) FILTER (WHERE pos <= ceil(top_pct * n)) / sum(GrossMonetary) AS gross_share
FROM ordered CROSS JOIN pcts GROUP BY top_pct
"""

PRODUCT_LISTING_SQL = "WITH " + _STAGES + """,
per AS (SELECT StockCode, Description, count(*) AS lines, sum(Amount) AS revenue
        FROM sales GROUP BY StockCode, Description),
tidy AS (SELECT *, replace(Description, chr(65533), '') AS clean FROM per)
SELECT StockCode, Description,
       CASE WHEN length(clean) > 35 THEN substring(clean, 1, 32) || '...' ELSE clean END AS display,
       CAST(lines AS BIGINT) AS lines, revenue
FROM tidy
"""


# Parsing of the export rows: typed fields and the first field that fails.
_EXPORT_PARSED = r"""
parsed_fields AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+') THEN try_cast(trim(Quantity) AS BIGINT) END AS q,
    CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN try_cast(trim(UnitPrice) AS DOUBLE) END AS p,
    CASE WHEN regexp_full_match(trim(InvoiceDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(trim(InvoiceDate), '%m/%d/%Y %H:%M') END AS d,
    trim(CustomerId) AS c,
    CASE WHEN regexp_full_match(trim(CustomerId), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN try_cast(trim(CustomerId) AS DOUBLE) END AS cn
  FROM invoice_export),
export_checked AS (
  SELECT *, CASE WHEN q IS NULL THEN 'Quantity' WHEN p IS NULL THEN 'UnitPrice' WHEN d IS NULL THEN 'InvoiceDate'
                 WHEN NOT (c = '' OR (cn IS NOT NULL AND cn = floor(cn))) THEN 'CustomerId' END AS reason
  FROM parsed_fields),
export_lines AS (
  SELECT InvoiceNo, StockCode, Description, q AS Quantity, d AS InvoiceDate, p AS UnitPrice,
         CASE WHEN c = '' THEN NULL ELSE CAST(cn AS BIGINT) END AS CustomerID, Country, source_file, exported_at,
         row_number() OVER (PARTITION BY InvoiceNo, StockCode, Description, q, d, p,
                                         CASE WHEN c = '' THEN NULL ELSE CAST(cn AS BIGINT) END, Country
                            ORDER BY exported_at, source_file) AS copy_rank
  FROM export_checked WHERE reason IS NULL)
"""

EXPORT_QUARANTINE_SQL = "WITH " + _EXPORT_PARSED + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerId, Country, source_file,
       exported_at, reason
FROM export_checked WHERE reason IS NOT NULL
"""

INGEST_INVOICE_EXPORT_SQL = "WITH " + _EXPORT_PARSED + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file,
       exported_at
FROM export_lines WHERE copy_rank = 1
"""

REFRESH_CUSTOMER_FEATURES_SQL = "WITH " + _EXPORT_PARSED + """,
raw_lines AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines
  UNION ALL
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM export_lines WHERE copy_rank = 1),""" + _STAGES_BODY + _FEATURES_BODY + " SELECT * FROM features"

# Local quadratic trend of daily revenue: q nearest days, tricube weights,
# closed-form weighted least squares at each day.
_LOESS = "WITH " + _STAGES + """,
daily AS (SELECT "Date", sum(Amount) AS revenue, count(DISTINCT InvoiceNo) AS invoices FROM sales GROUP BY "Date"),
pts AS (SELECT *, CAST(date_diff('day', DATE '1970-01-01', "Date") AS DOUBLE) AS x,
               count(*) OVER () AS n FROM daily),
qs AS (SELECT *, greatest(floor(n * 0.2), 1) AS q FROM pts),
pairs AS (SELECT t."Date", t.x AS x0, t.q, p.x AS xi, p.revenue AS yi, abs(p.x - t.x) AS d,
                 row_number() OVER (PARTITION BY t."Date" ORDER BY abs(p.x - t.x), p.x) AS r
          FROM qs t JOIN qs p ON true),
bw AS (SELECT "Date", d AS h FROM pairs WHERE r = q),
wts AS (SELECT p."Date", CASE WHEN p.d < b.h THEN pow(1 - pow(p.d / b.h, 3), 3) ELSE 0 END AS w,
               (p.xi - p.x0) / b.h AS u, p.yi FROM pairs p JOIN bw b USING ("Date")),
m AS (SELECT "Date", sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2, sum(w * pow(u, 3)) AS s3,
             sum(w * pow(u, 4)) AS s4, sum(w * yi) AS r0, sum(w * u * yi) AS r1, sum(w * u * u * yi) AS r2
      FROM wts GROUP BY "Date"),
dets AS (SELECT "Date", s0, r0,
           s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det2,
           r0 * (s2 * s4 - s3 * s3) - s1 * (r1 * s4 - s3 * r2) + s2 * (r1 * s3 - s2 * r2) AS num2,
           s0 * s2 - s1 * s1 AS det1, r0 * s2 - r1 * s1 AS num1 FROM m),
fit AS (SELECT "Date", CASE WHEN abs(det2) > 1e-9 * pow(s0, 3) THEN num2 / det2
                            WHEN abs(det1) > 1e-9 * pow(s0, 2) THEN num1 / det1 ELSE r0 / s0 END AS trend FROM dets),
trend AS (SELECT d."Date", d.revenue, d.invoices, f.trend, d.revenue - f.trend AS resid
          FROM daily d JOIN fit f USING ("Date")),
spikes AS (SELECT CAST(row_number() OVER (ORDER BY resid DESC, "Date") AS INTEGER) AS spike_rank, "Date", revenue,
                  trend, resid FROM trend ORDER BY resid DESC, "Date" LIMIT 6)
"""

LOESS_TREND_SQL = _LOESS + " SELECT * FROM trend"

SPIKE_DAYS_SQL = _LOESS + " SELECT * FROM spikes"

SPIKE_INVOICES_SQL = _LOESS + """,
per AS (SELECT "Date", InvoiceNo, CustomerID, Country, sum(Amount) AS invoice_revenue, count(*) AS line_items
        FROM sales WHERE "Date" IN (SELECT "Date" FROM spikes) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY invoice_revenue DESC, "Date", InvoiceNo, CustomerID, Country) AS INTEGER)
       AS inv_rank, "Date", InvoiceNo, CustomerID, Country, invoice_revenue, line_items
FROM per ORDER BY invoice_revenue DESC, "Date", InvoiceNo, CustomerID, Country LIMIT 10
"""

SPIKE_PRODUCTS_SQL = _LOESS + """,
per AS (SELECT StockCode, Description, sum(Amount) AS revenue, CAST(sum(Quantity) AS BIGINT) AS quantity,
               count(DISTINCT InvoiceNo) AS invoices
        FROM sales WHERE "Date" IN (SELECT "Date" FROM spikes) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, StockCode NULLS LAST, Description) AS INTEGER) AS prod_rank,
       StockCode, Description, revenue, quantity, invoices
FROM per ORDER BY revenue DESC, StockCode NULLS LAST, Description LIMIT 8
"""

MERGE_INVOICE_HISTORY_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, bool_and(fresh) AS added
FROM (SELECT *, false AS fresh FROM invoice_archive UNION ALL BY NAME SELECT *, true AS fresh FROM invoice_lines)
GROUP BY ALL
"""

COHORT_RETENTION_SQL = "WITH raw_lines AS (SELECT * FROM invoice_archive UNION ALL BY NAME SELECT * FROM invoice_lines)," + _STAGES_BODY + """,
bought AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month FROM sales),
cohorts AS (SELECT CustomerID, min(month) AS cohort_month FROM bought GROUP BY CustomerID),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
grid AS (SELECT cohort_month, cohort_size, CAST(unnest(range(CAST(cohort_month + INTERVAL 1 MONTH AS TIMESTAMP),
           (SELECT max(month) FROM bought) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes)
SELECT g.cohort_month, g.month, CAST(datediff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, cohort_size,
       count(b.CustomerID) AS active, count(b.CustomerID) / cohort_size AS retention
FROM grid g JOIN cohorts c ON c.cohort_month = g.cohort_month
LEFT JOIN bought b ON b.CustomerID = c.CustomerID AND b.month = g.month
GROUP BY g.cohort_month, g.month, cohort_size
"""
