"""Declared schemas and fixed vocabularies of the invoice-line data model."""

from pyspark.sql import types as T

# Landed invoice line, one row per physical line; no key, repeats are valid.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
# Columns of a landed line that come from the source (everything but the load stamp).
SOURCE_COLUMNS = RAW_COLUMNS[:-1]

# Hidden partition column of month-partitioned tables (yyyymm of the event date).
MONTH_PARTITION = "invoice_yyyymm"

# Classification lookup of non-merchandise codes; any other code is merchandise.
LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("product_type", T.StringType()),
    ]
)

# Workbook sheet rows as decoded from the spreadsheet, one row per sheet row.
WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

# Sheet names of the source workbook, in period order.
SHEET_NAMES = ["Y2009-2010", "Y2010-2011"]

# The seven product types a lookup row may carry.
LOOKUP_PRODUCT_TYPES = ["postage", "fee", "adjustment", "charity", "voucher", "test", "other"]
# Product type of every code absent from the lookup.
MERCHANDISE = "merchandise"
PRODUCT_TYPES = LOOKUP_PRODUCT_TYPES + [MERCHANDISE]
# Line transaction types besides the lookup types.
RETURN, SALE, ADJUSTMENT = "return", "sale", "adjustment"
TRANSACTION_TYPES = [RETURN, SALE, ADJUSTMENT] + LOOKUP_PRODUCT_TYPES

# Customer segments of the RFM mart.
SEGMENTS = ["Champions", "Recent/New", "At Risk", "Others"]

# Customer id that stands for guest checkouts in facts and dimensions.
UNKNOWN_CUSTOMER_ID = -1
UNKNOWN_COUNTRY = "UNKNOWN"

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
