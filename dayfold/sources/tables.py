"""Loading the data-set tables with explicit schemas.

Every table is read with ``spark.read.parquet`` and then projected to its
declared schema, so downstream jobs see stable types whatever the writer
used, and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One record of a daily shortage export, as landed in the feed table.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("export_date", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("drug_name", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("manufacturer_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("shortage_reason", T.StringType()),
        T.StructField("related_treatments", T.ArrayType(T.StringType())),
        T.StructField("first_reported_date", T.StringType()),
        T.StructField("estimated_resolution_date", T.StringType()),
        T.StructField("actual_resolution_date", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("export_date", T.StringType()),
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("export_date", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]
)

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("export_date", T.StringType()),
        T.StructField("archive", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_total", T.DecimalType(10, 2)),
    ]
)

ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("item_price", T.DecimalType(10, 2)),
        T.StructField("order_date", T.StringType()),
    ]
)

EMPLOYEES_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("salary", T.DecimalType(12, 2)),
        T.StructField("department_id", T.LongType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("bonus", T.DecimalType(10, 2)),
        T.StructField("join_date", T.DateType()),
    ]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

MANAGERS_SCHEMA = T.StructType(
    [
        T.StructField("manager_name", T.StringType()),
        T.StructField("team", T.StringType()),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("holder_name", T.StringType()),
        T.StructField("balance", T.DecimalType(12, 2)),
        T.StructField("opened_date", T.DateType()),
    ]
)

TRANSFERS_SCHEMA = T.StructType(
    [
        T.StructField("transfer_id", T.LongType()),
        T.StructField("from_account", T.LongType()),
        T.StructField("to_account", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "shortage_feed": FEED_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "export_manifest": MANIFEST_SCHEMA,
    "export_archives": ARCHIVES_SCHEMA,
    "retail_orders": ORDERS_SCHEMA,
    "retail_order_items": ORDER_ITEMS_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "managers": MANAGERS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "transfers": TRANSFERS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` to ``schema``: same names, order and types (a no-op cast when equal)."""
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one data-set table; known tables are conformed to their declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df
