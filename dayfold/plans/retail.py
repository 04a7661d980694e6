"""Jobs over retail order headers and order lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.functions import conditional as cf
from dayfold.functions import dates as df_
from dayfold.functions import numeric as nf
from dayfold.functions import strings as sf
from dayfold.operators import quality, windows
from dayfold.sources.tables import read_table, table_path

ORDER_COLUMNS = ["order_id", "order_date", "customer_id", "order_status", "order_total"]


def orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_orders")


def items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_order_items")


# -------------------------------------------------------------- filters and projections

def orders_missing_totals(spark: SparkSession, root: str) -> DataFrame:
    """IS NULL detail rows plus one IS NOT NULL summary row."""
    o = orders(spark, root)
    missing = o.where(F.col("order_total").isNull()).select(
        "order_id", F.lit(False).alias("has_total"), F.lit(1).cast("bigint").alias("rows")
    )
    present = o.agg(F.count("order_total").alias("rows")).select(
        F.lit(None).cast("bigint").alias("order_id"), F.lit(True).alias("has_total"), "rows"
    )
    return missing.unionByName(present)


def large_open_orders(spark: SparkSession, root: str, threshold: int = 1000, excluded_customer: int = 7) -> DataFrame:
    """AND / OR / NOT under three-valued logic: only a true condition keeps a row."""
    s = F.col("order_status")
    cond = (F.col("order_total") > threshold) & ((s == "PENDING") | (s == "PROCESSING")) & ~(
        F.col("customer_id") == excluded_customer
    )
    return orders(spark, root).where(cond).select("order_id", "customer_id", "order_status", "order_total")


def distinct_order_statuses(spark: SparkSession, root: str) -> DataFrame:
    return orders(spark, root).select("order_status").distinct()


def random_order_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample: each row keeps its own uniform draw in [0, 1).

    The draw follows from the seed and the row's place in its file, so it
    doesn't change with the way files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    draw = F.pmod(place, F.lit(1 << 53)) / float(1 << 53)
    drawn = spark.read.parquet(table_path(root, "retail_orders")).withColumn("draw", draw)
    return drawn.select(*orders(spark, root).columns, "draw").where(F.col("draw") < fraction)


# ----------------------------------------------------------------------- aggregates

def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer aggregates; partial aggregation absorbs a customer with many orders."""
    return orders(spark, root).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("spent"),
        (F.sum("order_total").cast("double") / F.nullif(F.count("order_total"), F.lit(0))).alias("avg_total"),
        F.max("order_total").alias("max_total"),
        F.min("order_total").alias("min_total"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_status").alias("statuses"),
    )


def _line_amount():
    return F.col("quantity") * F.col("item_price")


def daily_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per day revenue and distinct orders, with a running total over days.

    The running total is a window over the per-day table, which has one row
    per calendar day, so its single ordering partition stays tiny.
    """
    per_day = items(spark, root).groupBy("order_date").agg(
        F.sum(_line_amount()).cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "order_date", "revenue", "orders", F.sum("revenue").over(w).cast("decimal(32,2)").alias("running_revenue")
    )


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Order totals against their lines, matched on order id and order day.

    Lines are aggregated per (order id, day) before the join, so a huge order
    is one row by the time it meets its header.
    """
    heads = orders(spark, root).distinct().withColumn("_day", F.date_format("order_date", "yyyy-MM-dd"))
    lines = items(spark, root).groupBy("order_id", F.col("order_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_line_amount()).alias("_total")
    )
    joined = heads.join(lines, ["order_id", "_day"])
    total = F.col("_total").cast("decimal(22,2)")
    diff = (F.col("order_total") - total).cast("decimal(23,2)")
    return joined.select(
        "order_id", "order_total", "lines", total.alias("lines_total"), diff.alias("difference"),
        (diff == 0).alias("matches"),
    )


# ---------------------------------------------------------------------- semi / anti

def orders_with_items(spark: SparkSession, root: str) -> DataFrame:
    """EXISTS: a left semi join keeps each order row once, repeats of the row kept."""
    return orders(spark, root).join(items(spark, root).select("order_id"), "order_id", "left_semi").select(
        *ORDER_COLUMNS
    )


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """NOT EXISTS: a left anti join."""
    return orders(spark, root).join(items(spark, root).select("order_id"), "order_id", "left_anti").select(
        *ORDER_COLUMNS
    )


# ------------------------------------------------------------------ whole-table order

def orders_by_value(spark: SparkSession, root: str) -> DataFrame:
    """ORDER BY order_total DESC NULLS LAST, order_id, numbered 1..n in a distributed way."""
    order = [F.col("order_total").desc_nulls_last(), F.col("order_id").asc_nulls_last()]
    o = orders(spark, root).select("order_id", "order_total")
    return windows.global_row_number(o, order, "position").select(
        F.col("position").cast("bigint"), "order_id", "order_total"
    ).orderBy("position")


# ------------------------------------------------------------------------ functions

def order_text_formatting(spark: SparkSession, root: str) -> DataFrame:
    """CONCAT, FORMAT, FIELD, FIND_IN_SET, INSERT, STRCMP, ASCII and CONCAT_WS."""
    s = F.col("order_status")
    total_text = sf.format_number("order_total", 2)
    return orders(spark, root).select(
        "order_id",
        F.concat(F.lit("ORD-"), F.col("order_id").cast("string")).alias("order_label"),
        total_text.alias("total_text"),
        sf.field(s, "PENDING", "PROCESSING", "COMPLETE", "CLOSED").alias("status_field"),
        sf.find_in_set(s, "PENDING,PROCESSING,ON_HOLD").alias("status_in_set"),
        sf.insert(F.col("customer_id").cast("string"), 2, 3, "***").alias("masked_customer"),
        sf.strcmp(s, F.lit("PENDING")).alias("status_cmp"),
        sf.first_code(s).alias("first_code"),
        F.concat_ws(" | ", s, total_text).alias("summary"),
    )


def line_amount_math(spark: SparkSession, root: str) -> DataFrame:
    """ABS, SIGN, CEIL, FLOOR, ROUND, TRUNCATE, MOD, DIV, GREATEST, LEAST and POWER."""
    q, p = F.col("quantity"), F.col("item_price")
    return items(spark, root).select(
        "order_item_id",
        (q * p).cast("decimal(21,2)").alias("line_amount"),
        F.abs(q).cast("int").alias("abs_quantity"),
        nf.sign_int(q).alias("quantity_sign"),
        F.ceil(p).cast("bigint").alias("price_ceil"),
        F.floor(p).cast("bigint").alias("price_floor"),
        F.round(p, 1).cast("decimal(11,1)").alias("price_round1"),
        nf.truncate(p, 1).cast("decimal(11,1)").alias("price_trunc1"),
        (q % 3).cast("int").alias("quantity_mod3"),
        nf.int_div(p, q).alias("price_div_qty"),
        F.greatest(q, F.lit(1)).cast("int").alias("at_least_one"),
        F.least(q, F.lit(3)).cast("int").alias("at_most_three"),
        F.pow(p.cast("double"), F.lit(2.0)).alias("price_squared"),
    )


def order_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of the order day: names, numbers, week numbers, month end, day number."""
    d = F.to_date("order_date")
    return orders(spark, root).select(
        "order_id",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        df_.month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        df_.day_name(d).alias("day_name"),
        F.dayofweek(d).alias("day_of_week"),
        df_.weekday_monday0(d).alias("weekday"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"),
        df_.iso_yearweek(d).alias("iso_yearweek"),
        df_.sunday_week(d).alias("sunday_week"),
        F.last_day(d).alias("last_day"),
        df_.to_days(d).alias("to_days"),
        df_.date_format(d, "%W, %M %d, %Y").alias("long_date"),
    )


def order_date_arithmetic(spark: SparkSession, root: str, period_end: str = "2024-06-30",
                          target_period: int = 202406) -> DataFrame:
    """DATE_ADD, month shifts, DATEDIFF, PERIOD_ADD / PERIOD_DIFF, MAKEDATE, FROM_DAYS, interval math."""
    d = F.to_date("order_date")
    per = df_.period(d)
    return orders(spark, root).select(
        "order_id",
        F.date_add(d, 10).alias("plus_10_days"),
        F.add_months(d, -1).alias("minus_1_month"),
        F.datediff(F.to_date(F.lit(period_end)), d).alias("days_to_end"),
        per.alias("period"),
        df_.period_add(per, 3).alias("period_plus_3"),
        df_.period_diff(F.lit(target_period), per).alias("months_to_june"),
        df_.makedate(F.year(d), 100).alias("makedate_100"),
        df_.from_days(df_.to_days(d) + 1).alias("next_day_from_number"),
        (F.col("order_date") + F.expr("INTERVAL 36 HOURS")).alias("ts_plus_36h"),
    )


def order_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """HOUR, MINUTE, SECOND, MICROSECOND, TIME, TIME_TO_SEC, SEC_TO_TIME, TIMEDIFF, ADDTIME, SUBTIME."""
    ts = F.col("order_date")
    tod = df_.time_of_day(ts)
    secs = df_.duration_seconds(tod)
    return orders(spark, root).select(
        "order_id",
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        F.second(ts).cast("int").alias("second"),
        df_.microsecond(ts).alias("microsecond"),
        tod.alias("time_of_day"),
        secs.alias("seconds_of_day"),
        df_.sec_to_time(secs + 90).alias("from_seconds"),
        (tod - df_.maketime(12, 0, 0)).alias("gap_to_noon"),
        (ts + df_.maketime(1, 30, 0)).alias("plus_90_min"),
        (ts - df_.maketime(0, 0, 30.5)).alias("minus_30_5_s"),
        F.date_format(ts, "HH:mm:ss").alias("time_text"),
    )


def line_number_conversions(spark: SparkSession, root: str) -> DataFrame:
    """BIN, CONV to octal, HEX, CAST to text and safe date casts."""
    return items(spark, root).select(
        "order_item_id",
        cf.to_base("product_id", 2).alias("product_bin"),
        cf.to_base("product_id", 8).alias("product_oct"),
        cf.to_base("product_id", 16).alias("product_hex"),
        F.col("quantity").cast("string").alias("quantity_text"),
        df_.iso_date("order_date").alias("order_day"),
        F.col("item_price").cast("decimal(10,2)").cast("string").alias("price_text"),
    )


# --------------------------------------------------------------------------- checks

def orphan_items_check(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key checks: lines without an order, staff without a department."""
    lines = quality.check_foreign_key(items(spark, root), "order_id", orders(spark, root), "order_id").select(
        F.lit("item_order").alias("relation"), F.col("order_item_id").alias("child_id"),
        F.col("order_id").alias("parent_key"),
    )
    emps = read_table(spark, root, "employees")
    depts = read_table(spark, root, "departments")
    staff = quality.check_foreign_key(emps, "department_id", depts, "department_id").select(
        F.lit("employee_department").alias("relation"), F.col("employee_id").alias("child_id"),
        F.col("department_id").alias("parent_key"),
    )
    return lines.unionByName(staff)


def business_rule_check(spark: SparkSession, root: str) -> DataFrame:
    """CHECK rules on lines and transfers; only a false rule is a violation."""
    lines = quality.rule_violations(
        items(spark, root), "order_item_id",
        {"item_quantity_positive": F.col("quantity") > 0, "item_price_positive": F.col("item_price") > 0},
    )
    transfers = quality.rule_violations(
        read_table(spark, root, "transfers"), "transfer_id",
        {
            "transfer_amount_positive": F.col("amount") > 0,
            "transfer_distinct_accounts": F.col("from_account") != F.col("to_account"),
        },
    )
    return lines.unionByName(transfers)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violating_rows"))


def _repeated(df: DataFrame, key: str, null_violates: bool) -> DataFrame:
    return quality.repeated_key_rows(df, key, null_violates)


# What must hold for every row of a table; all rules of one table are counted in one pass.
# Adding or dropping a constraint is adding or removing an entry.
ROW_RULES: dict[str, dict[str, Callable[[], Column]]] = {
    "employees": {"employee_name_not_null": lambda: F.col("name").isNotNull(), "employee_salary_positive": lambda: F.col("salary") > 0},
    "retail_order_items": {"item_quantity_positive": lambda: F.col("quantity") > 0},
    "accounts": {"account_balance_not_null": lambda: F.col("balance").isNotNull()},
    "transfers": {"transfer_amount_positive": lambda: F.col("amount") > 0},
}

# Other rules: name -> (table names, check returning one row with violating_rows).
QUALITY_RULES: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame]]] = {
    "employee_pk": (("employees",), lambda e: _repeated(e, "employee_id", True)),
    "employee_email_unique": (
        ("employees",),
        lambda e: e.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select(F.sum("_n").alias("violating_rows")),
    ),
    "employee_department_fk": (
        ("employees", "departments"),
        lambda e, d: _count(quality.check_foreign_key(e, "department_id", d, "department_id")),
    ),
    "order_pk": (("retail_orders",), lambda o: _repeated(o, "order_id", False)),
    "item_order_fk": (
        ("retail_order_items", "retail_orders"),
        lambda i, o: _count(i.join(o.select("order_id").distinct(), "order_id", "left_anti")),
    ),
}


def quality_report(spark: SparkSession, root: str, rules: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame]]] | None = None,
                   row_rules: dict[str, dict[str, Callable[[], Column]]] | None = None) -> DataFrame:
    """Violating-row counts for a rule list over staff, retail and account tables, one small row for each rule."""
    parts = [quality.count_violations(read_table(spark, root, table), {name: rule() for name, rule in own.items()})
             for table, own in (ROW_RULES if row_rules is None else row_rules).items()]
    for name, (tables, check) in (QUALITY_RULES if rules is None else rules).items():
        found = check(*[read_table(spark, root, table) for table in tables])
        parts.append(found.select(F.lit(name).alias("rule_name"), F.coalesce("violating_rows", F.lit(0)).alias("violating_rows")))
    return reduce(DataFrame.unionByName, parts)


def weekly_customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per Sunday-first week: customers who ordered, by whether and when they had ordered before, and those lost."""
    day = F.to_date("order_date")
    weeks = orders(spark, root).where("order_date IS NOT NULL").select(
        "customer_id", F.date_sub(day, F.dayofweek(day) - 1).alias("week_start")
    ).distinct()
    before = F.lag("week_start").over(Window.partitionBy("customer_id").orderBy("week_start"))
    seen = weeks.withColumn("before", before).withColumn("last_week", F.date_sub("week_start", 7))
    known = F.col("customer_id").isNotNull()

    def customers(when: Column) -> Column:
        return F.count(F.when(known & when, 1))

    counts = seen.groupBy("week_start").agg(
        customers(F.lit(True)).alias("customers"),
        customers(F.col("before").isNull()).alias("new_customers"),
        customers(F.col("before") == F.col("last_week")).alias("returning_customers"),
        customers(F.col("before") < F.col("last_week")).alias("comeback_customers"),
    )
    earlier = counts.select(F.date_add("week_start", 7).alias("week_start"), F.col("customers").alias("_had"))
    lost = F.coalesce(F.col("_had") - F.col("returning_customers"), F.lit(0))
    return counts.join(earlier, "week_start", "left").select(
        df_.sunday_yearweek("week_start").alias("year_week"), "week_start", "customers", "new_customers",
        "returning_customers", "comeback_customers", lost.alias("lost_customers"),
    )


# ------------------------------------------------------------ reference SQL (DuckDB)

ORDERS_MISSING_TOTALS_SQL = """
SELECT order_id, false AS has_total, 1 AS rows FROM retail_orders WHERE order_total IS NULL
UNION ALL SELECT NULL, true, count(order_total) FROM retail_orders
"""
LARGE_OPEN_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_total FROM retail_orders
WHERE order_total > 1000 AND (order_status = 'PENDING' OR order_status = 'PROCESSING') AND NOT customer_id = 7
"""
DISTINCT_ORDER_STATUSES_SQL = "SELECT DISTINCT order_status FROM retail_orders"
CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(*) AS orders, sum(order_total) AS spent, CAST(avg(order_total) AS DOUBLE) AS avg_total,
       max(order_total) AS max_total, min(order_total) AS min_total, min(order_date) AS first_order,
       max(order_date) AS last_order, count(DISTINCT order_status) AS statuses
FROM retail_orders GROUP BY customer_id
"""
DAILY_ORDER_REVENUE_SQL = """
SELECT order_date, revenue, orders, CAST(sum(revenue) OVER (ORDER BY order_date) AS DECIMAL(32,2)) AS running_revenue
FROM (SELECT order_date, CAST(sum(quantity * item_price) AS DECIMAL(22,2)) AS revenue,
             count(DISTINCT order_id) AS orders
      FROM retail_order_items GROUP BY order_date) d
"""
ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
l AS (SELECT order_id, order_date AS day, count(*) AS lines, CAST(sum(quantity * item_price) AS DECIMAL(22,2)) AS total
      FROM retail_order_items GROUP BY 1, 2)
SELECT o.order_id, o.order_total, l.lines, l.total AS lines_total,
       CAST(o.order_total - l.total AS DECIMAL(23,2)) AS difference, o.order_total - l.total = 0 AS matches
FROM o JOIN l ON o.order_id = l.order_id AND strftime(o.order_date, '%Y-%m-%d') = l.day
"""
ORDERS_WITH_ITEMS_SQL = """
SELECT * FROM retail_orders o WHERE EXISTS (SELECT 1 FROM retail_order_items i WHERE i.order_id = o.order_id)
"""
ORDERS_WITHOUT_ITEMS_SQL = """
SELECT * FROM retail_orders o WHERE NOT EXISTS (SELECT 1 FROM retail_order_items i WHERE i.order_id = o.order_id)
"""
ORDERS_BY_VALUE_SQL = """
SELECT row_number() OVER (ORDER BY order_total DESC NULLS LAST, order_id) AS position, order_id, order_total
FROM retail_orders
"""
ORDER_TEXT_FORMATTING_SQL = """
SELECT order_id, 'ORD-' || order_id AS order_label, total_text,
       CAST(coalesce(list_position(['PENDING', 'PROCESSING', 'COMPLETE', 'CLOSED'], order_status), 0) AS INTEGER)
           AS status_field,
       CAST(CASE WHEN order_status IS NULL THEN NULL
                 ELSE coalesce(list_position(['PENDING', 'PROCESSING', 'ON_HOLD'], order_status), 0) END AS INTEGER)
           AS status_in_set,
       CASE WHEN length(c) >= 2 THEN left(c, 1) || '***' || substr(c, 5) ELSE c END AS masked_customer,
       CAST(CASE WHEN order_status < 'PENDING' THEN -1 WHEN order_status > 'PENDING' THEN 1
                 WHEN order_status = 'PENDING' THEN 0 END AS INTEGER) AS status_cmp,
       CAST(CASE WHEN order_status = '' THEN 0 ELSE unicode(order_status) END AS INTEGER) AS first_code,
       concat_ws(' | ', order_status, total_text) AS summary
FROM (SELECT *, CAST(customer_id AS VARCHAR) AS c,
             CASE WHEN order_total IS NOT NULL THEN format('{:,.2f}', order_total) END AS total_text
      FROM retail_orders) t
"""
LINE_AMOUNT_MATH_SQL = """
SELECT order_item_id, CAST(quantity * item_price AS DECIMAL(21,2)) AS line_amount,
       CAST(abs(quantity) AS INTEGER) AS abs_quantity, CAST(sign(quantity) AS INTEGER) AS quantity_sign,
       CAST(ceil(item_price) AS BIGINT) AS price_ceil, CAST(floor(item_price) AS BIGINT) AS price_floor,
       CAST(round(item_price, 1) AS DECIMAL(11,1)) AS price_round1,
       CAST(trunc(item_price * 10) / 10 AS DECIMAL(11,1)) AS price_trunc1,
       CAST(quantity % 3 AS INTEGER) AS quantity_mod3,
       CAST(CASE WHEN quantity <> 0 THEN trunc(item_price / quantity) END AS BIGINT) AS price_div_qty,
       CAST(greatest(quantity, 1) AS INTEGER) AS at_least_one, CAST(least(quantity, 3) AS INTEGER) AS at_most_three,
       pow(CAST(item_price AS DOUBLE), 2) AS price_squared
FROM retail_order_items
"""
ORDER_CALENDAR_PARTS_SQL = """
SELECT order_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_name, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST((dayofweek(d) + 6) % 7 AS INTEGER) AS weekday, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS iso_week, CAST(isoyear(d) * 100 + weekofyear(d) AS INTEGER) AS iso_yearweek,
       CAST((dayofyear(d) + 7 - (dayofweek(d) + 1)) // 7 AS INTEGER) AS sunday_week,
       last_day(d) AS last_day, CAST(d - DATE '0001-01-01' + 366 AS INTEGER) AS to_days,
       strftime(d, '%A, %B %d, %Y') AS long_date
FROM (SELECT order_id, CAST(order_date AS DATE) AS d FROM retail_orders) t
"""
ORDER_DATE_ARITHMETIC_SQL = """
SELECT order_id, CAST(d + 10 AS DATE) AS plus_10_days, CAST(d - INTERVAL 1 MONTH AS DATE) AS minus_1_month,
       CAST(DATE '2024-06-30' - d AS INTEGER) AS days_to_end, p AS period,
       CAST(strftime(make_date(p // 100, p % 100, 1) + INTERVAL 3 MONTH, '%Y%m') AS INTEGER) AS period_plus_3,
       CAST((2024 - p // 100) * 12 + 6 - p % 100 AS INTEGER) AS months_to_june,
       CAST(make_date(year(d), 1, 1) + 99 AS DATE) AS makedate_100, CAST(d + 1 AS DATE) AS next_day_from_number,
       order_date + INTERVAL 36 HOUR AS ts_plus_36h
FROM (SELECT order_id, order_date, CAST(order_date AS DATE) AS d,
             CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS p FROM retail_orders) t
"""
LINE_NUMBER_CONVERSIONS_SQL = """
SELECT order_item_id, bin(product_id) AS product_bin,
       CASE WHEN product_id = 0 THEN '0' ELSE
         ltrim(concat_ws('', list_transform(range(20, -1, -1), lambda k: CAST((product_id // CAST(pow(8, k) AS BIGINT)) % 8 AS VARCHAR))), '0')
       END AS product_oct,
       upper(hex(product_id)) AS product_hex, CAST(quantity AS VARCHAR) AS quantity_text,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_day,
       CAST(item_price AS VARCHAR) AS price_text
FROM retail_order_items
"""
ORPHAN_ITEMS_CHECK_SQL = """
SELECT 'item_order' AS relation, order_item_id AS child_id, order_id AS parent_key FROM retail_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'employee_department', employee_id, department_id FROM employees e
WHERE department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = e.department_id)
"""
BUSINESS_RULE_CHECK_SQL = """
SELECT 'item_quantity_positive' AS rule_name, order_item_id AS row_id FROM retail_order_items WHERE NOT (quantity > 0)
UNION ALL SELECT 'item_price_positive', order_item_id FROM retail_order_items WHERE NOT (item_price > 0)
UNION ALL SELECT 'transfer_amount_positive', transfer_id FROM transfers WHERE NOT (amount > 0)
UNION ALL SELECT 'transfer_distinct_accounts', transfer_id FROM transfers WHERE NOT (from_account <> to_account)
"""
QUALITY_REPORT_SQL = """
SELECT 'employee_pk' AS rule_name, count(*) AS violating_rows FROM employees
  WHERE employee_id IS NULL OR employee_id IN (SELECT employee_id FROM employees GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'employee_email_unique', count(*) FROM employees
  WHERE email IN (SELECT email FROM employees WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'employee_name_not_null', count(*) FROM employees WHERE name IS NULL
UNION ALL SELECT 'employee_department_fk', count(*) FROM employees e
  WHERE department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = e.department_id)
UNION ALL SELECT 'employee_salary_positive', count(*) FROM employees WHERE NOT (salary > 0)
UNION ALL SELECT 'order_pk', count(*) FROM retail_orders
  WHERE order_id IN (SELECT order_id FROM retail_orders GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'item_order_fk', count(*) FROM retail_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'item_quantity_positive', count(*) FROM retail_order_items WHERE NOT (quantity > 0)
UNION ALL SELECT 'account_balance_not_null', count(*) FROM accounts WHERE balance IS NULL
UNION ALL SELECT 'transfer_amount_positive', count(*) FROM transfers WHERE NOT (amount > 0)
"""
ORDER_TIME_OF_DAY_SQL = """
SELECT order_id, CAST(hour(order_date) AS INTEGER) AS hour, CAST(minute(order_date) AS INTEGER) AS minute,
       CAST(second(order_date) AS INTEGER) AS second, CAST(microsecond(order_date) % 1000000 AS INTEGER) AS microsecond,
       tod AS time_of_day, CAST(floor(epoch(tod)) AS BIGINT) AS seconds_of_day,
       to_seconds(CAST(floor(epoch(tod)) AS BIGINT) + 90) AS from_seconds, tod - INTERVAL 12 HOUR AS gap_to_noon,
       order_date + INTERVAL 90 MINUTE AS plus_90_min, order_date - INTERVAL 30500 MILLISECOND AS minus_30_5_s,
       strftime(order_date, '%H:%M:%S') AS time_text
FROM (SELECT *, order_date - CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS tod FROM retail_orders) t
"""

WEEKLY_CUSTOMER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT customer_id AS c, CAST(order_date AS DATE) - CAST(dayofweek(order_date) AS INTEGER) AS s
           FROM retail_orders),
k AS (SELECT c, s, EXISTS (SELECT 1 FROM w x WHERE x.c = w.c AND x.s < w.s) AS earlier,
             EXISTS (SELECT 1 FROM w x WHERE x.c = w.c AND x.s = w.s - 7) AS week_before FROM w)
SELECT CAST(strftime(s, '%Y%U') AS INTEGER) AS year_week, s AS week_start, count(c) AS customers,
       count(c) FILTER (WHERE NOT earlier) AS new_customers, count(c) FILTER (WHERE week_before) AS returning_customers,
       count(c) FILTER (WHERE earlier AND NOT week_before) AS comeback_customers,
       (SELECT count(*) FROM w p WHERE p.s = k.s - 7 AND NOT EXISTS (SELECT 1 FROM w n WHERE n.c = p.c AND n.s = k.s))
           AS lost_customers
FROM k GROUP BY s
"""
