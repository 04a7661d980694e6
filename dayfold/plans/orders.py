"""Jobs over retail orders that clean, browse, sample and relate them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.functions.strings import binary
from dayfold.operators import windows
from dayfold.operators.sampling import weighted_sample
from dayfold.plans import retail

# ----------------------------------------------------------------------- cleaning


def _once(orders: DataFrame) -> DataFrame:
    """Distinct rows, with the number of different rows that share their order_id."""
    rows = orders.distinct()
    return rows.join(rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions")), "order_id")


def contradictory_orders(orders: DataFrame) -> DataFrame:
    """The different rows of orders that were delivered with more than one content."""
    return _once(orders).where("versions > 1").select(orders.columns)


def cleaned_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order without contradictions: one spelling of the status, missing totals from the order's lines."""
    single = _once(orders).where("versions = 1")
    lines = items.distinct().groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("item_price")).cast("decimal(22,2)").alias("lines"))
    status = F.upper(F.trim("order_status"))
    total = F.coalesce(F.col("order_total").cast("decimal(22,2)"), F.col("lines"))
    source = F.when(F.col("order_total").isNotNull(), "order").when(F.col("lines").isNotNull(), "lines")
    return single.join(lines, "order_id", "left").select(
        "order_id", "order_date", "customer_id", status.alias("status"),
        F.coalesce(binary(status) != binary("order_status"), F.lit(False)).alias("status_changed"),
        total.alias("total"), source.alias("total_source"))


def clean_retail_orders(spark: SparkSession, root: str) -> DataFrame:
    """The delivered order headers as one clean row per order; contradictory ones are left to ``contradictory_orders``."""
    return cleaned_orders(retail.orders(spark, root), retail.items(spark, root))


CLEAN_RETAIL_ORDERS_SQL = """
WITH o AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS versions FROM (SELECT DISTINCT * FROM retail_orders)),
lines AS (SELECT order_id, sum(quantity * item_price) AS total FROM (SELECT DISTINCT * FROM retail_order_items) GROUP BY order_id)
SELECT order_id, order_date, customer_id, upper(trim(order_status, ' ')) AS status,
       coalesce(upper(trim(order_status, ' ')) <> order_status, false) AS status_changed,
       CAST(coalesce(order_total, total) AS DECIMAL(22,2)) AS total,
       CASE WHEN order_total IS NOT NULL THEN 'order' WHEN total IS NOT NULL THEN 'lines' END AS total_source
FROM o LEFT JOIN lines USING (order_id) WHERE versions = 1
"""

# ----------------------------------------------------------------------- browsing


def orders_per_day(orders: DataFrame) -> list[tuple[dt.date | None, int]]:
    """Number of rows of each order day, in order: an index by which a page is found without reading the days before it."""
    days = orders.groupBy(F.to_date("order_date").alias("day")).count().collect()  # one row per calendar day
    return sorted(((r["day"], r["count"]) for r in days), key=lambda x: (x[0] is not None, x[0]))


def page_of_orders(orders: DataFrame, index: list[tuple[dt.date | None, int]], page: int, size: int) -> DataFrame:
    """Rows (page - 1) * size + 1 to page * size in the order of date, id and the other columns.

    Only the days that the page touches are read, and of them no more rows are
    sorted than lie before the end of the page.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    first, last = (page - 1) * size, page * size
    before, days, skipped = 0, [], 0
    for day, n in index:
        if before < last and before + n > first:
            days.append(day)
        elif before + n <= first:
            skipped += n
        before += n
    order = [F.col(c).asc_nulls_first() for c in ["order_date", "order_id", "customer_id", "order_status", "order_total"]]
    dated = [d for d in days if d is not None]
    chosen = F.lit(False) if None not in days else F.col("order_date").isNull()
    if dated:
        begin, end = (dt.datetime.combine(d, dt.time()) for d in (dated[0], dated[-1] + dt.timedelta(days=1)))
        inside = (F.col("order_date") >= F.lit(begin)) & (F.col("order_date") < F.lit(end))
        chosen = inside if None not in days else chosen | inside
    rows = orders.where(chosen).orderBy(*order).limit(last - skipped)
    numbered = windows.global_row_number(rows, order, "position", num_partitions=1).withColumn("position", F.col("position") + skipped)
    return numbered.where((F.col("position") > first)).select(
        F.col("position").cast("bigint"), "order_id", "order_date", "order_status", "order_total").orderBy("position")


def order_page(spark: SparkSession, root: str, page: int = 3, size: int = 50) -> DataFrame:
    """One stable page of all orders in date order."""
    orders = retail.orders(spark, root)
    return page_of_orders(orders, orders_per_day(orders), page, size)


ORDER_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (
           ORDER BY order_date, order_id, customer_id, order_status NULLS FIRST, order_total NULLS FIRST) AS position,
         order_id, order_date, order_status, order_total
  FROM retail_orders
) t WHERE position BETWEEN 101 AND 150
"""

# ----------------------------------------------------------------------- sampling


def value_weighted_order_sample(spark: SparkSession, root: str, n: int = 500, seed: int = 42) -> DataFrame:
    """An audit sample of ``n`` orders by value; ``represented_value`` sums up to about the value of all orders."""
    population = retail.orders(spark, root).where("order_total > 0").distinct()
    return weighted_sample(population, "order_total", n, seed, "represented_value")


# -------------------------------------------------------------------- association


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every two products that share an order, with the orders of both and of each, and their lift over chance."""
    held = retail.items(spark, root).where("quantity > 0").select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    every = held.agg(F.count_distinct("order_id").alias("n"))
    a, b = (held.select("order_id", F.col("product_id").alias(f"product_{s}")) for s in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    for s in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}")), f"product_{s}")
    lift = F.col("orders").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(F.broadcast(every)).select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM retail_order_items WHERE quantity > 0),
n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, pairs.orders, x.orders AS orders_a, y.orders AS orders_b,
       CAST(pairs.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM pairs JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b
"""
