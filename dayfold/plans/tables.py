"""Catalog jobs: databases, typed and text tables, views, inserts, updates, deletes, DDL.

Each job works in a database of its own, created with a location below the
shared checkpoint folder, so repeated runs in one session never collide and
nothing is written to the working directory.  Changes Parquet tables do not
support in place (UPDATE, DELETE, DROP COLUMN, type changes) are rewrites
into a new table that then takes the old name.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.operators.rewrite import delete_where, update_where
from dayfold.session import scratch_path, unique_name
from dayfold.sources.tables import read_table


def work_database(spark: SparkSession, label: str) -> str:
    """Create a fresh database located below the checkpoint folder; return its name."""
    name = unique_name(label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{scratch_path(spark, name)}'")
    return name


@contextmanager
def _view(df: DataFrame, label: str) -> Iterator[str]:
    """A uniquely named temporary view of ``df`` for SQL statements, dropped afterwards."""
    name = unique_name(label)
    df.createOrReplaceTempView(name)
    try:
        yield name
    finally:
        df.sparkSession.catalog.dropTempView(name)


STAFF_DDL = (
    "employee_id BIGINT, name STRING, email STRING, salary DECIMAL(12,2), department_id BIGINT, "
    "manager_id BIGINT, bonus DECIMAL(10,2), join_date DATE"
)

# Literal rows appended by the insert example: (employee_id, name, salary).
NEW_EMPLOYEE_ROWS = [
    (900000000001, "Alice Example", "60000.00"),
    (900000000002, "Bob Example", "55000.00"),
    (900000000003, "Charlie Example", "58000.00"),
]


def insert_employee_rows(spark: SparkSession, root: str) -> DataFrame:
    """Copy staff into a new typed table, then INSERT literal rows with a column list."""
    db = work_database(spark, "staff_insert")
    spark.sql(f"CREATE TABLE {db}.employees ({STAFF_DDL}) USING parquet")
    with _view(read_table(spark, root, "employees"), "employees_src") as src:
        spark.sql(f"INSERT INTO {db}.employees SELECT * FROM {src}")
    values = ", ".join(f"({i}, '{n}', {s})" for i, n, s in NEW_EMPLOYEE_ROWS)
    spark.sql(f"INSERT INTO {db}.employees (employee_id, name, salary) VALUES {values}")
    return spark.table(f"{db}.employees")


def archive_closed_orders(spark: SparkSession, root: str) -> DataFrame:
    """SELECT ... INTO: create the archive from a query, then INSERT ... SELECT more rows."""
    db = work_database(spark, "order_archive")
    with _view(read_table(spark, root, "retail_orders"), "orders_src") as src:
        spark.sql(
            f"CREATE TABLE {db}.closed_orders USING parquet AS SELECT * FROM {src} WHERE order_status = 'CLOSED'"
        )
        spark.sql(f"INSERT INTO {db}.closed_orders SELECT * FROM {src} WHERE order_status = 'COMPLETE'")
    return spark.table(f"{db}.closed_orders")


def salary_updates(spark: SparkSession, root: str) -> DataFrame:
    """Three UPDATE statements in order, each a rewrite of the previous result."""
    e = read_table(spark, root, "employees")
    s1 = update_where(e, {"salary": F.lit("65000.00")}, F.col("employee_id") == 1)
    s2 = update_where(s1, {"department_id": F.lit(40)}, F.col("salary") > 60000)
    s3 = update_where(s2, {"bonus": F.lit("1000.00")}, F.col("salary") > 60000)
    path = scratch_path(spark, "employees_updated")
    s3.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("employee_id", "name", "salary", "department_id", "bonus")


def cancelled_order_delete(spark: SparkSession, root: str) -> DataFrame:
    """DELETE FROM a copy of orders WHERE order_status = 'CANCELED'."""
    kept = delete_where(read_table(spark, root, "retail_orders"), F.col("order_status") == "CANCELED")
    path = scratch_path(spark, "orders_after_delete")
    kept.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _rewrite_table(spark: SparkSession, db: str, table: str, select_sql: str) -> None:
    """Replace ``table`` by ``SELECT select_sql FROM table`` through a new table and a rename."""
    tmp = unique_name(f"{table}_next")
    spark.sql(f"CREATE TABLE {db}.{tmp} USING parquet AS SELECT {select_sql} FROM {db}.{table}")
    spark.sql(f"DROP TABLE {db}.{table}")
    spark.sql(f"ALTER TABLE {db}.{tmp} RENAME TO {db}.{table}")


def staff_table_evolution(spark: SparkSession, root: str) -> DataFrame:
    """CREATE, INSERT, ADD COLUMN, widen a type, DROP COLUMN, RENAME, TRUNCATE and DROP."""
    db = work_database(spark, "staff_ddl")
    spark.sql(
        f"CREATE TABLE {db}.staff (ID BIGINT, Name VARCHAR(100), Salary DECIMAL(10,2), Department VARCHAR(50)) "
        "USING parquet"
    )
    with _view(read_table(spark, root, "employees"), "employees_src") as src:
        spark.sql(
            f"INSERT INTO {db}.staff SELECT employee_id, name, salary, CAST(department_id AS STRING) FROM {src}"
        )
    spark.sql(f"ALTER TABLE {db}.staff ADD COLUMNS (JoinDate DATE)")
    _rewrite_table(spark, db, "staff", "ID, Name, CAST(Salary AS DECIMAL(12,2)) AS Salary, Department, JoinDate")
    _rewrite_table(spark, db, "staff", "ID, Name, Salary, JoinDate")
    spark.sql(f"ALTER TABLE {db}.staff RENAME TO {db}.staff_v2")
    scratch_db = work_database(spark, "staff_scratch")
    spark.sql(f"CREATE TABLE {scratch_db}.staff_scratch (ID BIGINT, Note STRING) USING parquet")
    spark.sql(f"INSERT INTO {scratch_db}.staff_scratch SELECT ID, Name FROM {db}.staff_v2")
    spark.sql(f"TRUNCATE TABLE {scratch_db}.staff_scratch")
    spark.sql(f"DROP TABLE {scratch_db}.staff_scratch")
    spark.sql(f"DROP DATABASE {scratch_db}")
    return spark.table(f"{db}.staff_v2").select(
        "ID", F.col("Name").cast("string").alias("Name"), "Salary", "JoinDate"
    )


def retail_database_views(spark: SparkSession, root: str, database: str = "retail_db") -> DataFrame:
    """Create the retail database if absent, make it current, and define / redefine a view.

    The view reads the orders' files themselves: it follows later changes, and
    tables that the database already holds are left alone.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{scratch_path(spark, database)}'")
    spark.catalog.setCurrentDatabase(database)
    path = f"{root.rstrip('/')}/retail_orders.parquet"
    spark.sql(
        "CREATE OR REPLACE VIEW open_orders AS "
        f"SELECT order_id, customer_id, order_status FROM parquet.`{path}` WHERE order_status = 'PENDING'"
    )
    spark.sql(
        "CREATE OR REPLACE VIEW open_orders AS "
        f"SELECT order_id, customer_id, order_status FROM parquet.`{path}` "
        "WHERE order_status IN ('PENDING', 'PENDING_PAYMENT')"
    )
    return spark.table(f"{database}.open_orders")


ORDER_LOOKUP_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(c BIGINT, f DATE, t DATE)
RETURNS TABLE (order_id BIGINT, order_date TIMESTAMP_NTZ, order_status STRING, order_total DECIMAL(10,2))
RETURN SELECT order_id, order_date, order_status, order_total
       FROM {table}
       WHERE customer_id = c AND order_date >= CAST(f AS TIMESTAMP_NTZ)
         AND order_date < CAST(date_add(t, 1) AS TIMESTAMP_NTZ)
"""


def register_order_lookup(spark: SparkSession, orders_table: str, name: str = "customer_orders_between") -> str:
    """Save the parameterized customer-order lookup as a SQL table function; return its name."""
    spark.sql(ORDER_LOOKUP_FUNCTION.format(name=name, table=orders_table))
    return name


def parameterized_order_lookup(spark: SparkSession, root: str, customer: int = 7,
                               date_from: str = "2024-03-01", date_to: str = "2024-03-31") -> DataFrame:
    """Run the saved lookup with arguments bound as parameters, not spliced into SQL text."""
    db = work_database(spark, "order_lookup")
    path = f"{root.rstrip('/')}/retail_orders.parquet"
    spark.sql(f"CREATE TABLE {db}.retail_orders USING parquet OPTIONS (path '{path}')")
    fn = register_order_lookup(spark, f"{db}.retail_orders", unique_name("customer_orders_between"))
    return spark.sql(
        f"SELECT * FROM {fn}(:c, to_date(:f), to_date(:t))", args={"c": customer, "f": date_from, "t": date_to}
    )


def column_default_insert(spark: SparkSession, root: str) -> DataFrame:
    """A DEFAULT column value fills omitted statuses; an explicit NULL stays NULL."""
    db = work_database(spark, "order_intake")
    spark.sql(
        f"CREATE TABLE {db}.order_intake (order_id BIGINT, customer_id BIGINT, "
        "order_status STRING DEFAULT 'PENDING') USING parquet"
    )
    with _view(read_table(spark, root, "retail_orders"), "orders_src") as src:
        spark.sql(
            f"INSERT INTO {db}.order_intake (order_id, customer_id) "
            f"SELECT order_id, customer_id FROM {src} WHERE order_status IS NOT NULL"
        )
        spark.sql(
            f"INSERT INTO {db}.order_intake SELECT order_id, customer_id, order_status FROM {src} "
            "WHERE order_status IS NULL"
        )
    # Later inserts must name a status again; rows already stored keep theirs.
    spark.sql(f"ALTER TABLE {db}.order_intake ALTER COLUMN order_status DROP DEFAULT")
    return spark.table(f"{db}.order_intake")


# CSV options that keep text exactly: no whitespace trimming, empty text apart from NULL, microsecond timestamps.
TEXT_TABLE_OPTIONS = (
    "OPTIONS (header 'false', sep ',', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
    "timestampNTZFormat 'yyyy-MM-dd HH:mm:ss.SSSSSS', escapeQuotes 'true', multiLine 'true', "
    "nullValue '\\\\N')"
)


def create_text_tables(spark: SparkSession, db: str) -> None:
    """Typed, commented comma-delimited tables; order lines partitioned by order day text."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.orders (order_id BIGINT, order_date TIMESTAMP_NTZ, customer_id BIGINT, "
        f"order_status STRING, order_total DECIMAL(10,2)) USING csv {TEXT_TABLE_OPTIONS} "
        "COMMENT 'Retail order headers as comma-delimited text'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.order_items (order_item_id BIGINT, order_id BIGINT, product_id BIGINT, "
        f"quantity INT, item_price DECIMAL(10,2), order_date STRING) USING csv {TEXT_TABLE_OPTIONS} "
        "PARTITIONED BY (order_date) COMMENT 'Retail order lines as comma-delimited text, one folder per day'"
    )


def retail_text_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store orders and order lines as text tables and read the lines back."""
    db = work_database(spark, "retail_text")
    create_text_tables(spark, db)
    with _view(read_table(spark, root, "retail_orders"), "orders_src") as orders:
        spark.sql(f"INSERT OVERWRITE TABLE {db}.orders SELECT * FROM {orders}")
    with _view(read_table(spark, root, "retail_order_items"), "items_src") as items:
        spark.sql(
            f"INSERT OVERWRITE TABLE {db}.order_items SELECT /*+ REBALANCE(order_date) */ order_item_id, "
            f"order_id, product_id, quantity, item_price, order_date FROM {items}"
        )
    return spark.table(f"{db}.order_items").select(
        "order_item_id", "order_id", "product_id", "quantity", "item_price", "order_date"
    )


def read_text_orders(spark: SparkSession, db: str) -> DataFrame:
    return spark.table(f"{db}.orders")




# ------------------------------------------------------------ reference SQL (DuckDB)

INSERT_EMPLOYEE_ROWS_SQL = """
SELECT * FROM employees
UNION ALL SELECT 900000000001, 'Alice Example', NULL, 60000.00, NULL, NULL, NULL, NULL
UNION ALL SELECT 900000000002, 'Bob Example', NULL, 55000.00, NULL, NULL, NULL, NULL
UNION ALL SELECT 900000000003, 'Charlie Example', NULL, 58000.00, NULL, NULL, NULL, NULL
"""
ARCHIVE_CLOSED_ORDERS_SQL = "SELECT * FROM retail_orders WHERE order_status IN ('CLOSED', 'COMPLETE')"
SALARY_UPDATES_SQL = """
WITH s1 AS (SELECT * REPLACE (CASE WHEN employee_id = 1 THEN 65000.00 ELSE salary END::DECIMAL(12,2) AS salary)
            FROM employees)
SELECT employee_id, name, salary,
       CASE WHEN salary > 60000 THEN 40 ELSE department_id END AS department_id,
       CASE WHEN salary > 60000 THEN 1000.00 ELSE bonus END::DECIMAL(10,2) AS bonus
FROM s1
"""
CANCELLED_ORDER_DELETE_SQL = "SELECT * FROM retail_orders WHERE NOT coalesce(order_status = 'CANCELED', false)"
STAFF_TABLE_EVOLUTION_SQL = """
SELECT employee_id AS ID, name AS Name, CAST(salary AS DECIMAL(12,2)) AS Salary, CAST(NULL AS DATE) AS JoinDate
FROM employees
"""
RETAIL_DATABASE_VIEWS_SQL = """
SELECT order_id, customer_id, order_status FROM retail_orders WHERE order_status IN ('PENDING', 'PENDING_PAYMENT')
"""
PARAMETERIZED_ORDER_LOOKUP_SQL = """
SELECT order_id, order_date, order_status, order_total FROM retail_orders
WHERE customer_id = 7 AND CAST(order_date AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""
COLUMN_DEFAULT_INSERT_SQL = """
SELECT order_id, customer_id, 'PENDING' AS order_status FROM retail_orders WHERE order_status IS NOT NULL
UNION ALL SELECT order_id, customer_id, order_status FROM retail_orders WHERE order_status IS NULL
"""
RETAIL_TEXT_TABLES_SQL = (
    "SELECT order_item_id, order_id, product_id, quantity, item_price, order_date FROM retail_order_items"
)
