"""Declared schemas of the raw retail tables.

Reading with a declared schema means no inference pass over the files and a
clear error when a landing file drifts from the agreed layout.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(3, 2)
TS = T.TimestampNTZType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


RETAIL_TRANSACTIONS = T.StructType(
    [
        _f("transaction_id", T.LongType()),
        _f("customer_id", T.LongType()),
        _f("product_id", T.LongType()),
        _f("category", T.StringType()),
        _f("quantity", T.LongType()),
        _f("unit_price", MONEY),
        _f("discount", FRACTION),
        _f("transaction_time", TS),
        _f("region", T.StringType()),
        _f("payment_method", T.StringType()),
        _f("customer_segment", T.StringType()),
        _f("ingested_at", TS),
        _f("batch_id", T.LongType()),
    ]
)

CUSTOMER_ACCOUNTS = T.StructType(
    [
        _f("customer_id", T.LongType()),
        _f("signup_time", TS),
        _f("home_region", T.StringType()),
        _f("segment", T.StringType()),
        _f("loyalty_member", T.BooleanType()),
    ]
)

ACCOUNT_UPDATES = T.StructType(
    [
        _f("update_id", T.LongType()),
        _f("customer_id", T.LongType()),
        _f("changed_at", TS),
        _f("segment", T.StringType()),
        _f("home_region", T.StringType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        _f("product_id", T.LongType()),
        _f("product_name", T.StringType()),
        _f("category", T.StringType()),
        _f("list_price", MONEY),
        _f("launched_on", T.DateType()),
        _f("discontinued_on", T.DateType()),
    ]
)

TRANSACTION_CORRECTIONS = T.StructType(
    [
        _f("correction_id", T.LongType()),
        _f("transaction_id", T.LongType()),
        _f("op", T.StringType()),
        _f("quantity", T.LongType()),
        _f("unit_price", MONEY),
        _f("discount", FRACTION),
        _f("corrected_at", TS),
    ]
)

LOAD_BATCHES = T.StructType(
    [
        _f("batch_id", T.LongType()),
        _f("source", T.StringType()),
        _f("file_path", T.StringType()),
        _f("started_at", TS),
        _f("finished_at", TS),
        _f("status", T.StringType()),
        _f("declared_rows", T.LongType()),
    ]
)

RAW_SCHEMAS = {
    "retail_transactions": RETAIL_TRANSACTIONS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "account_updates": ACCOUNT_UPDATES,
    "product_catalog": PRODUCT_CATALOG,
    "transaction_corrections": TRANSACTION_CORRECTIONS,
    "load_batches": LOAD_BATCHES,
}
