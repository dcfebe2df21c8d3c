"""Column names, keys and declared schemas of the retail transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The five columns that identify one invoice line. They are also the columns a
# line must carry to be kept, the dedup key and the whole fact table.
KEY: tuple[str, ...] = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID")
KEY_SUBJECT = ",".join(KEY)

# The eight transaction columns, in file order.
TRANSACTION_COLUMNS: tuple[str, ...] = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Delivery lineage carried by raw lines: the delivered file and the line in it.
LINEAGE_COLUMNS: tuple[str, ...] = ("src_file", "src_line")
RAW_COLUMNS: tuple[str, ...] = TRANSACTION_COLUMNS + LINEAGE_COLUMNS

# Text columns that cleaning trims. InvoiceDate is trimmed before it is parsed.
TRIMMED_COLUMNS: tuple[str, ...] = ("InvoiceNo", "StockCode", "Description", "InvoiceDate", "Country")

# Raw invoice lines as delivered: the date is still text.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("Country", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
    ]
)

# Clean, staged transaction lines: the declared schema of the staging area.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("Country", T.StringType()),
    ]
)

# The star tables the load publishes, with their columns in published order.
FACT_TABLE = "orders_table"
STOCK_TABLE = "stock_table"
CUSTOMERS_TABLE = "customers_table"
STAR_COLUMNS: dict[str, tuple[str, ...]] = {
    FACT_TABLE: KEY,
    STOCK_TABLE: ("StockCode", "Description", "UnitPrice"),
    CUSTOMERS_TABLE: ("CustomerID", "Country"),
}

# Declared primary keys of the star tables. The load does not enforce them;
# the key check reports how far the data is from them.
PRIMARY_KEYS: dict[str, str] = {
    FACT_TABLE: "InvoiceNo",
    STOCK_TABLE: "StockCode",
    CUSTOMERS_TABLE: "CustomerID",
}

# Declared bounded-text columns of the star tables, and their limit.
TEXT_LIMIT = 255
BOUNDED_TEXT_COLUMNS: tuple[tuple[str, str], ...] = (
    (FACT_TABLE, "InvoiceNo"),
    (FACT_TABLE, "StockCode"),
    (STOCK_TABLE, "StockCode"),
    (STOCK_TABLE, "Description"),
    (CUSTOMERS_TABLE, "Country"),
)

# A stock item as the stock API accepts it.
STOCK_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
    ]
)
