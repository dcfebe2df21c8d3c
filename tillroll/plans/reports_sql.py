"""Reference SQL for the reports, in DuckDB's dialect.

Each constant states what one report returns, over views named after the
input tables (``invoice_lines``, ``stock_submissions``). The tests run them
in DuckDB and compare with the Spark reports; they are an independent
statement of the rules, not a second implementation to run in production.
"""

from __future__ import annotations

# Characters trimmed from text: space, tab, CR and LF.
_WS = "(' ' || chr(9) || chr(13) || chr(10))"


def _trim(col: str) -> str:
    return f"nullif(trim({col}, {_WS}), '')"


def _date_from_parts(p: str) -> str:
    """A timestamp from a struct of month/day/year/hour/minute texts, NULL if impossible."""
    mo, d, y, h, mi = (f"try_cast(nullif({p}.{f}, '') AS BIGINT)" for f in ("mo", "d", "y", "h", "mi"))
    safe_y = f"(CASE WHEN {y} BETWEEN 1 AND 9999 THEN {y} ELSE 2000 END)"
    safe_mo = f"(CASE WHEN {mo} BETWEEN 1 AND 12 THEN {mo} ELSE 1 END)"
    return (
        f"CASE WHEN {mo} BETWEEN 1 AND 12 AND {d} >= 1 AND {h} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59 "
        f"AND {y} BETWEEN 1 AND 9999 AND {d} <= day(last_day(make_date({safe_y}, {safe_mo}, 1))) "
        f"THEN make_timestamp({safe_y}, {safe_mo}, {d}, {h}, {mi}, 0) END"
    )


_PART_NAMES = "['mo', 'd', 'y', 'h', 'mi']"


def lenient_date_sql(text: str) -> str:
    """The lenient date rule applied to a text expression."""
    parts = f"regexp_extract(ltrim({text}, {_WS}), '^(\\d+)/(\\d+)/(\\d+) +(\\d+):(\\d+)', {_PART_NAMES})"
    return _date_from_parts(parts)


def strict_date_sql(text: str) -> str:
    """The strict date rule applied to a text expression."""
    parts = f"regexp_extract({text}, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}}) (\\d{{1,2}}):(\\d{{2}})$', {_PART_NAMES})"
    return _date_from_parts(parts)


# Raw lines with text trimmed and the date parsed; lineage and raw date kept.
NORMALISED_LINES = f"""
normalised AS (
  SELECT {_trim('InvoiceNo')} AS InvoiceNo, {_trim('StockCode')} AS StockCode,
         {_trim('Description')} AS Description, Quantity,
         {lenient_date_sql(_trim('InvoiceDate'))} AS InvoiceDate,
         UnitPrice, CustomerID, {_trim('Country')} AS Country,
         src_file, src_line, InvoiceDate AS raw_invoice_date
  FROM invoice_lines
)"""

# Normalised lines that carry every key column (before dedup).
KEPT_LINES = (
    NORMALISED_LINES
    + """,
kept AS (
  SELECT * FROM normalised
  WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Quantity IS NOT NULL
    AND InvoiceDate IS NOT NULL AND CustomerID IS NOT NULL
)"""
)

# One row per line key: the first by Description, UnitPrice, Country, NULLs last.
CLEAN_LINES = (
    KEPT_LINES
    + """,
clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID
      ORDER BY Description ASC NULLS LAST, UnitPrice ASC NULLS LAST, Country ASC NULLS LAST) AS rn
    FROM kept)
  WHERE rn = 1
)"""
)

STOCK_ROWS = CLEAN_LINES + """,
stock AS (SELECT DISTINCT StockCode, Description, UnitPrice FROM clean)"""

CUSTOMER_ROWS = CLEAN_LINES + """,
customers AS (SELECT DISTINCT CustomerID, Country FROM clean)"""

_AMOUNT = "coalesce(sum(CASE WHEN NOT isnan(UnitPrice) THEN Quantity * UnitPrice END), 0)::DOUBLE"

_RAW_COLS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
             "Country", "src_file", "src_line"]
_KEY = ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID"]
_RAW_KEY_PRESENT = " AND ".join(f"{k} IS NOT NULL" for k in _KEY)


def _nulls(where: str) -> str:
    return ", ".join(f"count(*) FILTER (WHERE {c} IS NULL {where})::BIGINT AS {c}" for c in _RAW_COLS)


NULL_PROFILE = f"""
SELECT 'before' AS stage, {_nulls('')} FROM invoice_lines
UNION ALL
SELECT 'after' AS stage, {_nulls('AND ' + _RAW_KEY_PRESENT)} FROM invoice_lines
"""

NULL_KEY_ROWS = " UNION ".join(
    f"SELECT '{k}' AS null_column, {', '.join(_RAW_COLS)} FROM invoice_lines WHERE {k} IS NULL" for k in _KEY
)

DUPLICATE_GROUPS = f"""
WITH {KEPT_LINES}
SELECT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID, count(*)::BIGINT AS count
FROM kept GROUP BY ALL HAVING count(*) > 1
"""

RAW_VIOLATION_COUNTS = f"""
WITH {KEPT_LINES},
groups AS (SELECT count(*) AS n FROM kept GROUP BY InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID)
SELECT
  (SELECT count(*) FROM invoice_lines)::BIGINT AS total_rows,
  (SELECT count(*) FROM invoice_lines WHERE NOT ({_RAW_KEY_PRESENT}))::BIGINT AS null_key_rows,
  (SELECT count(*) FROM normalised WHERE raw_invoice_date IS NOT NULL AND InvoiceDate IS NULL)::BIGINT
    AS bad_date_rows,
  ((SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM kept))::BIGINT AS rejected_rows,
  (SELECT count(*) FROM groups WHERE n > 1)::BIGINT AS duplicate_groups,
  (SELECT coalesce(sum(n - 1), 0) FROM groups WHERE n > 1)::BIGINT AS surplus_rows,
  (SELECT count(*) FROM groups)::BIGINT AS clean_rows
"""

_REASONS = (
    "list_filter(["
    + ", ".join(f"CASE WHEN {k} IS NULL THEN '{k}' END" for k in _KEY)
    + "], lambda x: x IS NOT NULL)"
)

REJECT_REASONS = f"""
WITH {NORMALISED_LINES}
SELECT DISTINCT src_file, src_line, raw_invoice_date, {_REASONS} AS reasons
FROM normalised
WHERE len({_REASONS}) > 0
"""

INVOICE_DATE_PARSE_AUDIT = f"""
SELECT InvoiceDate AS raw_text, count(*)::BIGINT AS rows,
       {strict_date_sql('InvoiceDate')} AS strict,
       {lenient_date_sql('InvoiceDate')} AS lenient
FROM invoice_lines WHERE InvoiceDate IS NOT NULL
GROUP BY InvoiceDate
"""

INVOICE_PREVIEW = f"""
SELECT {', '.join(_RAW_COLS)} FROM invoice_lines
ORDER BY InvoiceNo ASC NULLS FIRST, src_file, src_line
LIMIT 5
"""

CLEAN_ACCOUNTING = f"""
WITH {KEPT_LINES},
files AS (
  SELECT n.src_file, count(*)::BIGINT AS raw_rows, count(DISTINCT n.src_line)::BIGINT AS distinct_lines,
         count(*) FILTER (WHERE NOT (n.InvoiceNo IS NOT NULL AND n.StockCode IS NOT NULL AND n.Quantity IS NOT NULL
             AND n.InvoiceDate IS NOT NULL AND n.CustomerID IS NOT NULL))::BIGINT AS rejected_rows
  FROM normalised n GROUP BY n.src_file
),
firsts AS (
  SELECT src_file, count(*)::BIGINT AS first_keys FROM (
    SELECT src_file, row_number() OVER (
      PARTITION BY InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID ORDER BY src_file, src_line) AS rn
    FROM kept) WHERE rn = 1 GROUP BY src_file
)
SELECT f.src_file, raw_rows, distinct_lines, rejected_rows, (raw_rows - rejected_rows)::BIGINT AS kept_rows,
       coalesce(first_keys, 0)::BIGINT AS first_keys
FROM files f LEFT JOIN firsts USING (src_file)
"""

CROSS_FILE_DUPLICATES = f"""
WITH {KEPT_LINES}
SELECT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID,
       list_sort(list(DISTINCT src_file)) AS files, count(*)::BIGINT AS rows
FROM kept GROUP BY InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID
HAVING count(DISTINCT src_file) >= 2
"""

LATE_LINES = f"""
WITH days AS (
  SELECT src_file, src_line, InvoiceNo,
         CAST({lenient_date_sql(_trim('InvoiceDate'))} AS DATE) AS invoice_day,
         try_cast(regexp_extract(regexp_extract(src_file, '[^/]*$'), '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)
           AS file_day
  FROM invoice_lines
)
SELECT DISTINCT src_file, src_line, InvoiceNo, invoice_day, file_day,
       CAST(date_diff('day', invoice_day, file_day) AS INTEGER) AS days_late
FROM days WHERE date_diff('day', invoice_day, file_day) >= 1
"""

QUARANTINE_SUMMARY = f"""
WITH reasons AS ({REJECT_REASONS})
SELECT src_file, reasons, array_to_string(reasons, ',') AS reason_key, count(DISTINCT src_line)::BIGINT AS lines
FROM reasons GROUP BY src_file, reasons
"""

FACT_ORDERS = f"""
WITH {CLEAN_LINES}
SELECT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID FROM clean
"""

DIM_STOCK = f"""
WITH {STOCK_ROWS}
SELECT * FROM stock
"""

DIM_CUSTOMERS = f"""
WITH {CUSTOMER_ROWS}
SELECT * FROM customers
"""

STOCK_LOOKUP = f"""
WITH {STOCK_ROWS}
SELECT * FROM stock WHERE StockCode = 'SHIP'
"""

ORDERS_WITH_STOCK = f"""
WITH {STOCK_ROWS},
one AS (
  SELECT StockCode, Description, UnitPrice FROM (
    SELECT *, row_number() OVER (PARTITION BY StockCode
      ORDER BY Description ASC NULLS LAST, UnitPrice ASC NULLS LAST) AS rn FROM stock) WHERE rn = 1
)
SELECT c.InvoiceNo, c.StockCode, c.Quantity, c.InvoiceDate, c.CustomerID, one.Description, one.UnitPrice
FROM clean c LEFT JOIN one ON c.StockCode = one.StockCode
"""

ORDERS_WITH_CUSTOMER = f"""
WITH {CUSTOMER_ROWS},
one AS (
  SELECT CustomerID, Country FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY Country ASC NULLS LAST) AS rn FROM customers)
  WHERE rn = 1
)
SELECT c.InvoiceNo, c.StockCode, c.Quantity, c.InvoiceDate, c.CustomerID, one.Country
FROM clean c LEFT JOIN one ON c.CustomerID = one.CustomerID
"""

STOCK_PRICE_VARIANTS = f"""
WITH {STOCK_ROWS}
SELECT StockCode, count(*)::BIGINT AS variants, count(DISTINCT Description)::BIGINT AS descriptions,
       count(DISTINCT CASE WHEN NOT isnan(UnitPrice) THEN UnitPrice END)::BIGINT AS prices,
       min(CASE WHEN NOT isnan(UnitPrice) THEN UnitPrice END) AS min_price,
       max(CASE WHEN NOT isnan(UnitPrice) THEN UnitPrice END) AS max_price
FROM stock GROUP BY StockCode HAVING count(*) > 1
"""

CUSTOMER_COUNTRY_CONFLICTS = f"""
WITH {CUSTOMER_ROWS}
SELECT CustomerID, list_sort(list(Country), 'ASC', 'NULLS LAST') AS countries
FROM customers GROUP BY CustomerID HAVING count(*) >= 2
"""

DAILY_SALES = f"""
WITH {CLEAN_LINES}
SELECT CAST(InvoiceDate AS DATE) AS day, count(DISTINCT InvoiceNo)::BIGINT AS invoices, count(*)::BIGINT AS lines,
       sum(Quantity)::BIGINT AS units, {_AMOUNT} AS amount, count(DISTINCT CustomerID)::BIGINT AS customers,
       count(*) FILTER (WHERE Quantity < 0)::BIGINT AS cancelled_lines
FROM clean GROUP BY 1
"""

COUNTRY_SALES = f"""
WITH {CLEAN_LINES}
SELECT Country, count(*)::BIGINT AS lines, count(DISTINCT InvoiceNo)::BIGINT AS invoices,
       count(DISTINCT CustomerID)::BIGINT AS customers, sum(Quantity)::BIGINT AS units, {_AMOUNT} AS amount
FROM clean GROUP BY Country
"""

PRODUCT_SALES = f"""
WITH {CLEAN_LINES}
SELECT StockCode, count(*)::BIGINT AS lines, count(DISTINCT InvoiceNo)::BIGINT AS invoices,
       count(DISTINCT CustomerID)::BIGINT AS customers, sum(Quantity)::BIGINT AS units, {_AMOUNT} AS amount
FROM clean GROUP BY StockCode
"""

CUSTOMER_SUMMARY = f"""
WITH {CLEAN_LINES}
SELECT CustomerID, min(InvoiceDate) AS first_time, max(InvoiceDate) AS last_time,
       count(DISTINCT InvoiceNo) FILTER (WHERE NOT starts_with(InvoiceNo, 'C'))::BIGINT AS invoices,
       count(DISTINCT InvoiceNo) FILTER (WHERE starts_with(InvoiceNo, 'C'))::BIGINT AS cancellations,
       count(*)::BIGINT AS lines, sum(Quantity)::BIGINT AS units, {_AMOUNT} AS amount
FROM clean GROUP BY CustomerID
"""

INVOICE_SUMMARY = f"""
WITH {CLEAN_LINES}
SELECT InvoiceNo, count(*)::BIGINT AS lines, count(DISTINCT StockCode)::BIGINT AS products,
       sum(Quantity)::BIGINT AS units, {_AMOUNT} AS amount, count(DISTINCT CustomerID)::BIGINT AS customers,
       min(InvoiceDate) AS invoice_time, starts_with(InvoiceNo, 'C') AS is_cancellation
FROM clean GROUP BY InvoiceNo
"""

CANCELLED_INVOICES = f"""
WITH {CLEAN_LINES}
SELECT InvoiceNo, count(*)::BIGINT AS lines, sum(Quantity)::BIGINT AS units, {_AMOUNT} AS amount,
       count(DISTINCT CustomerID)::BIGINT AS customers, min(InvoiceDate) AS first_time
FROM clean WHERE starts_with(InvoiceNo, 'C') GROUP BY InvoiceNo
"""

TOP_PRODUCTS_BY_COUNTRY = f"""
WITH {CLEAN_LINES},
per_code AS (
  SELECT Country, StockCode,
         coalesce(sum(CASE WHEN NOT isnan(UnitPrice)
                           THEN Quantity::BIGINT * CAST(round(UnitPrice * 100) AS BIGINT) END), 0)::BIGINT
           AS amount_cents
  FROM clean WHERE Country IS NOT NULL GROUP BY Country, StockCode
)
SELECT Country, rank, StockCode, amount_cents FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY amount_cents DESC, StockCode ASC) AS INTEGER)
    AS rank FROM per_code)
WHERE rank <= 10
"""

MONTHLY_CUSTOMER_ACTIVITY = f"""
WITH {CLEAN_LINES},
m AS (SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, CustomerID, InvoiceNo FROM clean),
firsts AS (SELECT CustomerID, min(month) AS month FROM m GROUP BY CustomerID),
new AS (SELECT month, count(*) AS n FROM firsts GROUP BY month)
SELECT m.month, count(DISTINCT CustomerID)::BIGINT AS active_customers,
       coalesce(any_value(new.n), 0)::BIGINT AS new_customers,
       count(DISTINCT InvoiceNo)::BIGINT AS invoices, count(*)::BIGINT AS lines
FROM m LEFT JOIN new USING (month) GROUP BY m.month
"""

PRICE_HISTORY = f"""
WITH {CLEAN_LINES}
SELECT StockCode, UnitPrice, min(InvoiceDate) AS first_time, max(InvoiceDate) AS last_time,
       count(*)::BIGINT AS lines
FROM clean WHERE UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) GROUP BY StockCode, UnitPrice
"""

NONPOSITIVE_PRICE_LINES = f"""
WITH {CLEAN_LINES}
SELECT *, CASE WHEN UnitPrice IS NULL THEN 'null' WHEN isnan(UnitPrice) THEN 'nan'
               WHEN UnitPrice = 0 THEN 'zero' ELSE 'negative' END AS issue
FROM clean WHERE UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice <= 0
"""

CUSTOMER_LINES = f"""
WITH {CLEAN_LINES}
SELECT * FROM clean WHERE CustomerID = 14000
"""

INVOICE_LOOKUP = f"""
WITH {CLEAN_LINES}
SELECT * FROM clean WHERE InvoiceNo = '500001'
"""

STOCK_CODE_CASE_VARIANTS = f"""
WITH {CLEAN_LINES}
SELECT upper(StockCode) AS code_upper, list_sort(list(DISTINCT StockCode)) AS spellings, count(*)::BIGINT AS lines
FROM clean GROUP BY upper(StockCode) HAVING count(DISTINCT StockCode) >= 2
"""

INVOICE_CONSISTENCY = f"""
WITH {CLEAN_LINES},
g AS (
  SELECT InvoiceNo, count(DISTINCT CustomerID)::BIGINT AS customers,
         (count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END))::BIGINT AS countries,
         count(DISTINCT InvoiceDate)::BIGINT AS times, count(*)::BIGINT AS lines
  FROM clean GROUP BY InvoiceNo
)
SELECT * FROM g WHERE customers > 1 OR countries > 1 OR times > 1
"""

CLEAN_AND_QUARANTINE = f"""
WITH {CLEAN_LINES}
SELECT * FROM clean
"""

APPROX_FREQUENT_PRODUCTS = f"""
WITH {CLEAN_LINES}
SELECT StockCode, count(*)::DOUBLE AS lines_est
FROM clean GROUP BY StockCode HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean)
"""

STAR_LOAD = f"""
WITH {CLEAN_LINES}
SELECT 'orders_table' AS table_name, count(*)::BIGINT AS row_count FROM clean
UNION ALL SELECT 'stock_table', count(*)::BIGINT FROM (SELECT DISTINCT StockCode, Description, UnitPrice FROM clean)
UNION ALL SELECT 'customers_table', count(*)::BIGINT FROM (SELECT DISTINCT CustomerID, Country FROM clean)
"""


def _pk(table: str, source: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column,
       (SELECT count(*) FROM {source} WHERE {key} IS NULL)::BIGINT AS null_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {source} WHERE {key} IS NOT NULL GROUP BY {key}
                              HAVING count(*) > 1))::BIGINT AS duplicate_keys,
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {source} WHERE {key} IS NOT NULL
                                             GROUP BY {key} HAVING count(*) > 1))::BIGINT AS surplus_rows"""


CHECK_PRIMARY_KEYS = f"""
WITH {CLEAN_LINES},
stock AS (SELECT DISTINCT StockCode, Description, UnitPrice FROM clean),
customers AS (SELECT DISTINCT CustomerID, Country FROM clean),
pk AS ({_pk('orders_table', 'clean', 'InvoiceNo')}
  UNION ALL {_pk('stock_table', 'stock', 'StockCode')}
  UNION ALL {_pk('customers_table', 'customers', 'CustomerID')})
SELECT *, (null_keys + duplicate_keys + surplus_rows = 0) AS passed FROM pk
"""


def _len(table: str, source: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"count(*) FILTER (WHERE length({column}) > 255)::BIGINT AS over_limit, "
        f"max(length({column}))::INTEGER AS max_length FROM {source}"
    )


CHECK_LENGTHS = f"""
WITH {CLEAN_LINES},
stock AS (SELECT DISTINCT StockCode, Description, UnitPrice FROM clean),
customers AS (SELECT DISTINCT CustomerID, Country FROM clean),
l AS ({_len('orders_table', 'clean', 'InvoiceNo')}
  UNION ALL {_len('orders_table', 'clean', 'StockCode')}
  UNION ALL {_len('stock_table', 'stock', 'StockCode')}
  UNION ALL {_len('stock_table', 'stock', 'Description')}
  UNION ALL {_len('customers_table', 'customers', 'Country')})
SELECT *, over_limit = 0 AS passed FROM l
"""

_GATES_ON = """
SELECT 'not_null' AS "check", k AS subject, n::BIGINT AS violations, n = 0 AS passed FROM (
  SELECT 'InvoiceNo' AS k, count(*) FILTER (WHERE InvoiceNo IS NULL) AS n FROM {src}
  UNION ALL SELECT 'StockCode', count(*) FILTER (WHERE StockCode IS NULL) FROM {src}
  UNION ALL SELECT 'Quantity', count(*) FILTER (WHERE Quantity IS NULL) FROM {src}
  UNION ALL SELECT 'InvoiceDate', count(*) FILTER (WHERE InvoiceDate IS NULL) FROM {src}
  UNION ALL SELECT 'CustomerID', count(*) FILTER (WHERE CustomerID IS NULL) FROM {src})
UNION ALL
SELECT 'duplicate_groups', 'InvoiceNo,StockCode,Quantity,InvoiceDate,CustomerID', count(*)::BIGINT, count(*) = 0
FROM (SELECT count(*) AS n FROM {src} GROUP BY InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID
      HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_surplus', 'InvoiceNo,StockCode,Quantity,InvoiceDate,CustomerID',
       coalesce(sum(n - 1), 0)::BIGINT, coalesce(sum(n - 1), 0) = 0
FROM (SELECT count(*) AS n FROM {src} GROUP BY InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID
      HAVING count(*) > 1)
UNION ALL
SELECT 'schema', 'transactions', 0::BIGINT, true
"""

FULL_REFRESH = f"""
WITH {CLEAN_LINES}
{_GATES_ON.format(src='clean')}
"""

# Raw-key-first cleaning: drop raw NULL or empty keys, one row per raw
# key, then trim and parse. Which row of a raw key survives does not change
# the gate counts, since every key column is part of the raw key.
RAW_KEY_FIRST_STAGED = f"""
raw_kept AS (
  SELECT DISTINCT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID FROM invoice_lines
  WHERE InvoiceNo IS NOT NULL AND InvoiceNo <> '' AND StockCode IS NOT NULL AND StockCode <> ''
    AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND InvoiceDate <> '' AND CustomerID IS NOT NULL
),
staged AS (
  SELECT {_trim('InvoiceNo')} AS InvoiceNo, {_trim('StockCode')} AS StockCode, Quantity,
         {lenient_date_sql(_trim('InvoiceDate'))} AS InvoiceDate, CustomerID
  FROM raw_kept
)"""

VALIDATE_TRANSACTIONS = f"""
WITH {RAW_KEY_FIRST_STAGED}
{_GATES_ON.format(src='staged')}
"""

# Stock API requests: one per submission_id, with the first failing field.
_FIELD_TYPE = "json_type(j, '$.{f}')"


def _problem(field: str) -> str:
    t = _FIELD_TYPE.format(f=field)
    if field == "UnitPrice":
        ok = (
            f"({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR ({t} = 'VARCHAR' AND "
            f"regexp_full_match(json_extract_string(j, '$.{field}'), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')))"
        )
    else:
        ok = f"{t} = 'VARCHAR'"
    return f"CASE WHEN {t} IS NULL THEN 'missing' WHEN {t} = 'NULL' THEN 'null' WHEN NOT {ok} THEN 'wrong_type' END"


SUBMISSION_CHECKS = f"""
requests AS (
  SELECT DISTINCT submission_id, received_at, api_user, body,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM stock_submissions
),
checked AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN 1 ELSE 0 END AS is_object,
         {_problem('StockCode')} AS p_code, {_problem('Description')} AS p_desc, {_problem('UnitPrice')} AS p_price
  FROM requests
),
decided AS (
  SELECT *,
    CASE WHEN is_object = 0 THEN 'invalid_json' ELSE coalesce(p_code, p_desc, p_price) END AS reason,
    CASE WHEN is_object = 0 THEN NULL WHEN p_code IS NOT NULL THEN 'StockCode'
         WHEN p_desc IS NOT NULL THEN 'Description' WHEN p_price IS NOT NULL THEN 'UnitPrice' END AS field
  FROM checked
),
accepted AS (
  SELECT submission_id, json_extract_string(j, '$.StockCode') AS StockCode,
         json_extract_string(j, '$.Description') AS Description,
         CAST(json_extract_string(j, '$.UnitPrice') AS DOUBLE) AS UnitPrice
  FROM decided WHERE reason IS NULL
)"""

STOCK_SUBMISSION_REJECTS = f"""
WITH {SUBMISSION_CHECKS}
SELECT submission_id, received_at, api_user, body, reason, field FROM decided WHERE reason IS NOT NULL
"""

STOCK_ITEM_APPEND = f"""
WITH {SUBMISSION_CHECKS}
SELECT * FROM accepted
"""

STOCK_SUBMISSION_EXISTING_CODES = f"""
WITH {STOCK_ROWS}, {SUBMISSION_CHECKS}
SELECT a.submission_id, a.StockCode, a.UnitPrice, count(*)::BIGINT AS existing_rows,
       bool_or(coalesce(s.UnitPrice = a.UnitPrice, false)) AS price_known
FROM accepted a JOIN stock s ON a.StockCode = s.StockCode
GROUP BY a.submission_id, a.StockCode, a.UnitPrice
"""

STOCK_TABLE_AFTER_APPENDS = f"""
WITH {STOCK_ROWS}, {SUBMISSION_CHECKS}
SELECT StockCode, Description, UnitPrice FROM stock
UNION ALL SELECT StockCode, Description, UnitPrice FROM accepted
"""

STOCK_LOOKUP_BATCH = f"""
WITH {STOCK_ROWS}, {SUBMISSION_CHECKS}
SELECT * FROM stock WHERE StockCode IN (SELECT StockCode FROM accepted)
"""

_PURCHASES = """
purchases AS (SELECT * FROM clean WHERE Quantity > 0 AND NOT starts_with(InvoiceNo, 'C'))"""

CUSTOMER_SEGMENTS = f"""
WITH {CLEAN_LINES}, {_PURCHASES},
customers AS (
  SELECT CustomerID, max(InvoiceDate) AS last_time, count(DISTINCT InvoiceNo)::BIGINT AS invoices,
         coalesce(sum(CASE WHEN NOT isnan(UnitPrice)
                           THEN Quantity::BIGINT * CAST(round(UnitPrice * 100) AS BIGINT) END), 0)::BIGINT
           AS amount_cents
  FROM purchases GROUP BY CustomerID
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_time) - 1) // count(*) OVER ())::INT AS recency,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INT AS frequency,
       (1 + 5 * (rank() OVER (ORDER BY amount_cents) - 1) // count(*) OVER ())::INT AS monetary
FROM customers
"""

MATCH_CANCELLATIONS = f"""
WITH {CLEAN_LINES}, {_PURCHASES},
cancelled AS (
  SELECT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID
  FROM clean WHERE Quantity < 0 AND starts_with(InvoiceNo, 'C')
)
SELECT c.*, p.InvoiceNo AS purchase_invoice, p.InvoiceDate AS purchase_time, p.Quantity AS purchase_quantity
FROM cancelled c LEFT JOIN purchases p
  ON p.CustomerID = c.CustomerID AND p.StockCode = c.StockCode
 AND p.InvoiceDate <= c.InvoiceDate AND p.Quantity >= -c.Quantity::BIGINT
QUALIFY row_number() OVER (
  PARTITION BY c.InvoiceNo, c.StockCode, c.Quantity, c.InvoiceDate, c.CustomerID
  ORDER BY p.InvoiceDate DESC NULLS LAST, p.InvoiceNo DESC, p.Quantity) = 1
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {CLEAN_LINES}, {_PURCHASES},
items AS (SELECT DISTINCT InvoiceNo, StockCode FROM purchases),
codes AS (SELECT StockCode, count(*) AS baskets FROM items GROUP BY StockCode),
total AS (SELECT count(DISTINCT InvoiceNo) AS baskets FROM items),
pairs AS (
  SELECT a.StockCode AS code_a, b.StockCode AS code_b, count(*)::BIGINT AS baskets
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
  GROUP BY ALL
)
SELECT code_a, code_b, p.baskets, p.baskets / a.baskets AS confidence_ab, p.baskets / b.baskets AS confidence_ba,
       p.baskets / a.baskets / (b.baskets / total.baskets) AS lift
FROM pairs p JOIN codes a ON a.StockCode = code_a JOIN codes b ON b.StockCode = code_b CROSS JOIN total
WHERE p.baskets * 100 >= total.baskets
"""

PRODUCT_VERSIONS = f"""
WITH {CLEAN_LINES}, pairs AS (
  SELECT StockCode, CAST(InvoiceDate AS DATE) AS day, Description, UnitPrice, count(*) AS n
  FROM clean GROUP BY ALL
), daily AS (
  SELECT *, row_number() OVER (
    PARTITION BY StockCode, day ORDER BY n DESC, Description NULLS LAST, UnitPrice NULLS LAST
  ) AS place
  FROM pairs
), marked AS (
  SELECT *, lag(day) OVER w IS NULL
            OR lag(Description) OVER w IS DISTINCT FROM Description
            OR lag(UnitPrice) OVER w IS DISTINCT FROM UnitPrice AS starts
  FROM daily WHERE place = 1
  WINDOW w AS (PARTITION BY StockCode ORDER BY day)
)
SELECT StockCode, day AS valid_from, lead(day) OVER (PARTITION BY StockCode ORDER BY day) AS valid_to,
       Description, UnitPrice
FROM marked WHERE starts
"""

INVOICE_NUMBER_GAPS = f"""
WITH {CLEAN_LINES}, numbers AS (
  SELECT DISTINCT CAST(regexp_extract(InvoiceNo, '^[A-Za-z]?([0-9]+)$', 1) AS BIGINT) AS number
  FROM clean WHERE regexp_full_match(InvoiceNo, '[A-Za-z]?[0-9]{{1,18}}')
), delivered AS (
  SELECT DISTINCT CAST(regexp_extract(InvoiceNo, '^[A-Za-z]?([0-9]+)$', 1) AS BIGINT) AS number
  FROM normalised WHERE regexp_full_match(InvoiceNo, '[A-Za-z]?[0-9]{{1,18}}')
), gaps AS (
  SELECT lag(number) OVER (ORDER BY number) + 1 AS first_number, number - 1 AS last_number FROM numbers
)
SELECT first_number, last_number, last_number - first_number + 1 AS missing,
       (SELECT count(*) FROM delivered WHERE number BETWEEN first_number AND last_number) AS delivered
FROM gaps WHERE first_number <= last_number
"""

DELIVERY_DRIFT = """
WITH cells AS (
  SELECT src_file, 'Quantity' AS column_name, Quantity::DOUBLE AS value FROM invoice_lines
  UNION ALL SELECT src_file, 'UnitPrice', CASE WHEN NOT isnan(UnitPrice) THEN UnitPrice END FROM invoice_lines
), files AS (
  SELECT src_file, column_name, count(value) AS present, 1 - count(value) / count(*) AS missing_share,
         lag(src_file) OVER (
           PARTITION BY regexp_extract(src_file, '^(?s:.*/)?'), column_name ORDER BY src_file
         ) AS previous_file
  FROM cells GROUP BY src_file, column_name
), pairs AS (
  SELECT f.*, p.present AS previous_present, p.missing_share AS previous_missing_share
  FROM files f JOIN files p ON p.src_file = f.previous_file AND p.column_name = f.column_name
), steps AS (
  SELECT p.src_file, p.column_name, value,
         count(*) FILTER (c.src_file = p.src_file) AS own, count(*) FILTER (c.src_file = p.previous_file) AS earlier
  FROM pairs p JOIN cells c ON c.column_name = p.column_name AND c.src_file IN (p.src_file, p.previous_file)
  WHERE value IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT src_file, column_name, sum(own) OVER w AS own, sum(earlier) OVER w AS earlier
  FROM steps WINDOW w AS (PARTITION BY src_file, column_name ORDER BY value)
)
SELECT p.src_file, p.column_name, any_value(previous_file), any_value(missing_share), any_value(previous_missing_share),
       max(abs(own / nullif(present, 0) - earlier / nullif(previous_present, 0)))
FROM pairs p LEFT JOIN shares s ON s.src_file = p.src_file AND s.column_name = p.column_name
GROUP BY p.src_file, p.column_name
"""

SIMILAR_PRODUCTS = f"""
WITH {CLEAN_LINES}, described AS (
  SELECT DISTINCT StockCode, list_sort(list_distinct(
    list_transform(regexp_extract_all(Description, '[\\p{{L}}\\p{{N}}]+'), lambda w: lower(w)))) AS words
  FROM clean
), sets AS (
  SELECT words, row_number() OVER () AS id FROM (SELECT DISTINCT words FROM described WHERE len(words) > 0)
), each AS (
  SELECT id, len(words) AS size, unnest(words) AS word FROM sets
), pairs AS (
  SELECT a.id AS a, b.id AS b, count(*) / (a.size + b.size - count(*)) AS similarity
  FROM each a JOIN each b ON a.word = b.word
  GROUP BY a.id, b.id, a.size, b.size HAVING count(*) * 100 >= (a.size + b.size - count(*)) * 80
), codes AS (SELECT id, StockCode FROM described JOIN sets USING (words))
SELECT x.StockCode AS code_a, y.StockCode AS code_b, max(similarity) AS similarity
FROM pairs JOIN codes x ON x.id = a JOIN codes y ON y.id = b
WHERE x.StockCode < y.StockCode GROUP BY ALL
"""

# Exact counts; the report estimates them.
DISTINCT_CUSTOMERS_ANY_PERIOD = f"""
WITH {CLEAN_LINES}, daily AS (SELECT DISTINCT CAST(InvoiceDate AS DATE) AS day, CustomerID FROM clean),
periods AS (SELECT DISTINCT day AS last_day, unnest([7, 28, 91])::INT AS days FROM daily)
SELECT last_day, days, count(DISTINCT CustomerID)::DOUBLE AS customers
FROM periods JOIN daily ON day BETWEEN last_day - (days - 1) AND last_day
GROUP BY last_day, days
"""

# Weights and periods as in the forecast: 0.85 a period of 28 days, scaled to the three latest known periods.
DEMAND_FORECAST = f"""
WITH {CLEAN_LINES}, periods AS (
  SELECT StockCode, date_diff('day', CAST(InvoiceDate AS DATE), DATE '2026-12-31') // 28 AS period, sum(Quantity)::BIGINT AS units
  FROM clean WHERE Quantity > 0 AND InvoiceNo NOT LIKE 'C%' AND InvoiceDate < TIMESTAMP '2027-01-01' GROUP BY ALL
), levels AS (
  SELECT StockCode, k, coalesce(sum(units) FILTER (period = k), 0)::BIGINT AS units,
         coalesce(sum(units * pow(0.85, period - k)) FILTER (period >= k), 0) * 0.15 AS level
  FROM periods CROSS JOIN range(5) t(k) GROUP BY ALL
), fits AS (
  SELECT a.k, sum(b.level * a.units) AS fit, sum(b.level * b.level) AS size
  FROM levels a JOIN levels b ON a.StockCode = b.StockCode AND b.k = a.k + 1 GROUP BY a.k
), scales AS (
  SELECT coalesce(sum(fit) FILTER (k < 3) / nullif(sum(size) FILTER (k < 3), 0), 1) AS now,
         coalesce(sum(fit) FILTER (k > 0) / nullif(sum(size) FILTER (k > 0), 0), 1) AS before
  FROM fits
)
SELECT a.StockCode, a.units AS actual, b.level * before AS backtest, a.level * now AS forecast
FROM levels a JOIN levels b ON a.StockCode = b.StockCode AND a.k = 0 AND b.k = 1 CROSS JOIN scales
"""

_ERASED = "count(*), count(*) FILTER (CustomerID = 14000)"
_ONLY_ERASED = "count(*), count(*) FILTER (others = 0) FROM (SELECT count(*) FILTER (CustomerID <> 14000) AS others FROM clean GROUP BY"

# A line's key holds its customer, so erasing one customer changes no other line.
ERASE_CUSTOMERS = f"""
WITH {CLEAN_LINES}, sizes(table_name, rows_before, rows_removed) AS (
  SELECT 'raw_lines', {_ERASED} FROM invoice_lines
  UNION ALL SELECT 'clean_lines', {_ERASED} FROM clean
  UNION ALL SELECT 'quarantine', {_ERASED} FROM normalised WHERE NOT ({' AND '.join(f'{k} IS NOT NULL' for k in _KEY)})
  UNION ALL SELECT 'orders_table', {_ERASED} FROM clean
  UNION ALL SELECT 'stock_table', {_ONLY_ERASED} StockCode, Description, UnitPrice)
  UNION ALL SELECT 'customers_table', {_ONLY_ERASED} CustomerID, Country)
)
SELECT *, rows_before - rows_removed AS rows_after FROM sizes
"""
