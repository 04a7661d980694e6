"""Jobs over the staff tables: employees, departments and managers.

Whole-table orderings (running totals, row numbers, ranks) use the
distributed helpers of :mod:`dayfold.operators.windows` instead of a window
without PARTITION BY; per-department averages are aggregated first and
joined back, so one very large department never lands in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.functions import conditional as cf
from dayfold.functions import strings as sf
from dayfold.operators import hierarchy, quality, relational, windows
from dayfold.sources.tables import read_table

EMPLOYEE_COLUMNS = ["employee_id", "name", "email", "salary", "department_id", "manager_id", "bonus", "join_date"]


def employees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def departments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


def managers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "managers")


# -------------------------------------------------------------- filters and projections

def employees_in_departments(spark: SparkSession, root: str, ids: Sequence[int] = (10, 20, 30)) -> DataFrame:
    """IN list: NULL departments never match."""
    return employees(spark, root).where(F.col("department_id").isin(list(ids))).select(
        "employee_id", "name", "department_id"
    )


def employees_outside_departments(spark: SparkSession, root: str, ids: Sequence[int] = (10, 20, 30)) -> DataFrame:
    """NOT IN list: NULL departments are unknown and drop out as well."""
    return employees(spark, root).where(~F.col("department_id").isin(list(ids))).select(
        "employee_id", "name", "department_id"
    )


def salary_range(spark: SparkSession, root: str, low: int = 50000, high: int = 100000) -> DataFrame:
    """BETWEEN, both ends included."""
    return employees(spark, root).where(F.col("salary").between(low, high)).select("name", "salary")


def employee_name_patterns(spark: SparkSession, root: str, prefix: str = "A", fragment: str = "Rosa") -> DataFrame:
    """Case-sensitive LIKE 'prefix%' OR LIKE '%fragment%'."""
    starts = F.col("name").startswith(prefix)
    has = F.col("name").contains(fragment)
    return employees(spark, root).where(starts | has).select(
        "employee_id", "name", F.coalesce(starts, F.lit(False)).alias("starts_with"),
        F.coalesce(has, F.lit(False)).alias("contains"),
    )


def salary_bands(spark: SparkSession, root: str) -> DataFrame:
    """CASE: High above 80000, Medium from 50000 to 80000, else (NULL included) Low."""
    s = F.col("salary")
    band = F.when(s > 80000, "High").when(s.between(50000, 80000), "Medium").otherwise("Low")
    return employees(spark, root).select("name", "salary", band.alias("salary_category"))


def employee_directory(spark: SparkSession, root: str) -> DataFrame:
    return employees(spark, root).select(
        F.col("employee_id").alias("id"), F.col("name").alias("full_name"), F.col("email").alias("mail")
    )


# --------------------------------------------------------------------------- checks

def employee_key_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_key(employees(spark, root), "employee_id", EMPLOYEE_COLUMNS)


def email_unique_check(spark: SparkSession, root: str) -> DataFrame:
    out = quality.check_unique(employees(spark, root), "email", "employee_id")
    return out.select("email", "rows", F.col("ids").alias("employees"))


def required_fields_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(employees(spark, root), "employee_id", ["name", "salary", "department_id"])


# ---------------------------------------------------------------------------- joins

def employee_department_inner(spark: SparkSession, root: str) -> DataFrame:
    e, d = employees(spark, root), departments(spark, root)
    return e.join(d, "department_id").select("employee_id", "name", "department_id", "department_name")


def employee_department_left(spark: SparkSession, root: str) -> DataFrame:
    e, d = employees(spark, root), departments(spark, root)
    return e.join(d, "department_id", "left").select("employee_id", "name", "department_id", "department_name")


def department_employees_right(spark: SparkSession, root: str) -> DataFrame:
    e, d = employees(spark, root), departments(spark, root)
    return e.join(d, e["department_id"] == d["department_id"], "right").select(
        d["department_id"], "department_name", "employee_id", "name"
    )


def employee_department_full(spark: SparkSession, root: str) -> DataFrame:
    e, d = employees(spark, root), departments(spark, root)
    return e.join(d, e["department_id"] == d["department_id"], "full_outer").select(
        "employee_id",
        "name",
        e["department_id"].alias("emp_department_id"),
        d["department_id"].alias("dept_department_id"),
        "department_name",
    )


def employee_manager_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Self-join one level up: e.manager_id = m.employee_id."""
    e = employees(spark, root).alias("e")
    m = employees(spark, root).alias("m")
    return e.join(m, F.col("e.manager_id") == F.col("m.employee_id")).select(
        F.col("e.employee_id").alias("employee_id"),
        F.col("e.name").alias("employee"),
        F.col("e.manager_id").alias("manager_id"),
        F.col("m.name").alias("manager"),
    )


def salary_above_all_in_department(spark: SparkSession, root: str, department: int = 30) -> DataFrame:
    """salary > ALL / > ANY (salaries of one department), SQL null rules included."""
    e = employees(spark, root)
    subset = e.where(F.col("department_id") == department).select("salary")
    withs = relational.with_summary(e, subset, "salary")
    s = F.col("salary")
    out = withs.select(
        "employee_id", "salary",
        relational.greater_than_all(s).alias("above_all"),
        relational.greater_than_any(s).alias("above_any"),
    )
    return out.where(F.coalesce(F.col("above_all"), F.lit(False)) | F.coalesce(F.col("above_any"), F.lit(False)))


# ----------------------------------------------------------------------- aggregates

def department_salary_stats(spark: SparkSession, root: str) -> DataFrame:
    return employees(spark, root).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").alias("salary_sum"),
        F.avg("salary").cast("double").alias("salary_avg"),
        F.min("salary").alias("salary_min"),
        F.max("salary").alias("salary_max"),
        F.count_distinct("salary").alias("distinct_salaries"),
    )


def large_departments(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """GROUP BY with HAVING count(*) >= n."""
    return (
        employees(spark, root)
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("headcount"), F.avg("salary").cast("double").alias("avg_salary"))
        .where(F.col("headcount") >= n)
    )


def _department_averages(e: DataFrame) -> DataFrame:
    return e.groupBy("department_id").agg(F.avg("salary").cast("double").alias("_avg"))


def department_salary_vs_average(spark: SparkSession, root: str) -> DataFrame:
    """Named department averages (a CTE) joined back to the detail rows."""
    e = employees(spark, root).where(F.col("department_id").isNotNull())
    avgs = _department_averages(e)
    return e.join(avgs, "department_id").select("name", "department_id", "salary", F.col("_avg").alias("avg_salary"))


def department_average_on_rows(spark: SparkSession, root: str) -> DataFrame:
    """AVG(salary) OVER (PARTITION BY department_id), computed as aggregate + join.

    The aggregate combines map-side, so a department holding most rows is one
    small row before the join instead of one huge window partition.
    """
    e = employees(spark, root)
    avgs = _department_averages(e).withColumnRenamed("department_id", "_d")
    return e.join(avgs, e["department_id"].eqNullSafe(avgs["_d"]), "left").select(
        "employee_id", "name", "department_id", "salary", F.col("_avg").alias("dept_avg_salary")
    )


# ------------------------------------------------------------------ whole-table order

def salary_running_total(spark: SparkSession, root: str) -> DataFrame:
    """SUM(salary) OVER (ORDER BY salary): RANGE frame, so tied salaries share a total."""
    e = employees(spark, root).select("employee_id", "name", "salary")
    out = windows.value_ranks(e, "salary", descending=False, nulls_last=False, rank=None, dense_rank=None,
                              running_total="running_total")
    return out.select("employee_id", "name", "salary", F.col("running_total").cast("decimal(22,2)"))


def salary_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """ROW_NUMBER() OVER (ORDER BY salary DESC NULLS LAST, employee_id)."""
    e = employees(spark, root).select("employee_id", "name", "salary")
    out = windows.global_row_number(e, [F.col("salary").desc_nulls_last(), F.col("employee_id").asc_nulls_last()])
    return out.select("employee_id", "name", "salary", F.col("row_number").cast("int"))


def salary_ranks(spark: SparkSession, root: str) -> DataFrame:
    """RANK and DENSE_RANK by salary, highest first, NULLs last and tied."""
    e = employees(spark, root).select("employee_id", "salary")
    out = windows.value_ranks(e, "salary", descending=True, nulls_last=True)
    return out.select("employee_id", "salary", "rank", "dense_rank")


def top_paid_employees(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top-n by salary: planned as a distributed take-ordered (each task keeps n rows)."""
    if n < 1:
        raise ValueError("n starts at 1")
    top = (
        employees(spark, root)
        .select("employee_id", "name", "salary")
        .orderBy(F.col("salary").desc_nulls_last(), F.col("employee_id").asc_nulls_last())
        .limit(n)
    )
    out = windows.global_row_number(top, [F.col("salary").desc_nulls_last(), F.col("employee_id").asc_nulls_last()],
                                    "position", num_partitions=1)
    return out.select(F.col("position").cast("int"), "employee_id", "name", "salary")


# ------------------------------------------------------------------------ set ops

def people_names_distinct(spark: SparkSession, root: str) -> DataFrame:
    """UNION: distinct names of employees and managers together."""
    e = employees(spark, root).select("name")
    m = managers(spark, root).select(F.col("manager_name").alias("name"))
    return e.union(m).distinct()


def people_names_all(spark: SparkSession, root: str) -> DataFrame:
    """UNION ALL: every name, duplicates and NULLs kept."""
    e = employees(spark, root).select("name")
    m = managers(spark, root).select(F.col("manager_name").alias("name"))
    return e.unionAll(m)


# ------------------------------------------------------------------------ functions

def staff_name_text(spark: SparkSession, root: str) -> DataFrame:
    """Trims, case mapping, lengths in characters and bytes, parts and padding of names."""
    n = F.col("name")
    return employees(spark, root).select(
        "employee_id",
        F.trim(n).alias("trimmed"),
        F.ltrim(n).alias("ltrimmed"),
        F.rtrim(n).alias("rtrimmed"),
        F.upper(n).alias("upper_name"),
        F.lower(n).alias("lower_name"),
        sf.char_length(n).alias("char_count"),
        sf.byte_length(n).alias("byte_count"),
        sf.first_word(n).alias("first_word"),
        sf.left(n, 4).alias("left4"),
        sf.right(n, 3).alias("right3"),
        F.reverse(n).alias("reversed"),
        (n == F.upper(n)).alias("is_all_caps"),
        sf.pad_left(F.col("employee_id").cast("string"), 14).alias("padded_id"),
    )


def staff_null_handling(spark: SparkSession, root: str) -> DataFrame:
    """COALESCE / IFNULL / NULLIF / IF over staff columns."""
    return employees(spark, root).select(
        "employee_id",
        cf.ifnull("bonus", F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)").alias("bonus_or_zero"),
        cf.ifnull("department_id", F.lit(-1).cast("bigint")).alias("department_or_unknown"),
        F.nullif(F.col("salary"), F.lit(60000).cast("decimal(12,2)")).alias("salary_unless_60k"),
        cf.if_(F.col("bonus").isNotNull(), F.lit("yes"), F.lit("no")).alias("has_bonus"),
        F.coalesce(F.col("email"), F.col("name"), F.lit("n/a")).alias("first_contact"),
    )


def staff_fixed_width_export(spark: SparkSession, root: str) -> DataFrame:
    """The staff directory as fixed-width text lines for loaders that read column positions.

    Layout: id (14, zero-padded), a space, name (30), a space, department id
    (6, zero-padded, blanks when unknown), a space, the first 3 letters of the
    e-mail domain in upper case (3).  A column is wider where its longest value needs it, so no
    value is cut and every line has the same length.
    """
    rows = employees(spark, root)
    longest = rows.agg(*[F.max(F.length(F.col(c).cast("string"))).alias(c) for c in ("employee_id", "name", "department_id")]).first()
    id_width, name_width, dept_width = (
        max(width, longest[c] or 0) for c, width in (("employee_id", 14), ("name", 30), ("department_id", 6))
    )
    domain = F.substring_index(F.col("email"), "@", -1)
    dept = F.when(F.col("department_id").isNotNull(), F.lpad(F.col("department_id").cast("string"), dept_width, "0"))
    line = F.concat(
        F.lpad(F.col("employee_id").cast("string"), id_width, "0"),
        sf.space(1),
        sf.fixed_width("name", name_width),
        sf.space(1),
        sf.fixed_width(dept, dept_width),
        sf.space(1),
        sf.fixed_width(F.upper(sf.substring(domain, 1, 3)), 3),
    )
    return rows.select("employee_id", line.alias("line"))


# ------------------------------------------------------------------- reporting lines and peers

def management_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Per manager: direct reports, everyone below at any depth, and how many levels that spans."""
    e = employees(spark, root)
    known = e.select(F.col("employee_id").alias("above")).distinct()
    steps = e.select(F.col("employee_id").alias("below"), F.col("manager_id").alias("above")).where("below <> above")
    below = hierarchy.totals_below(steps.join(known, "above", "left_semi"))
    return below.select(
        F.col("id").alias("employee_id"), F.col("direct").alias("direct_reports"), F.col("total").alias("all_reports"), "levels"
    )


def manager_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """Whether each listed manager is found among the staff: exactly, up to case and spaces, or not."""
    def loose(name: str) -> Column:
        return F.lower(F.trim(F.col(name)))

    listed = managers(spark, root).groupBy("manager_name").agg(F.count_distinct("team").alias("teams"))
    staff = employees(spark, root).where("name IS NOT NULL").select("employee_id", "name").distinct()
    exact = staff.groupBy("name").agg(F.count_distinct("employee_id").alias("exact"))
    similar = staff.groupBy(loose("name").alias("key")).agg(F.count_distinct("employee_id").alias("loose"))
    found = listed.join(exact, F.col("manager_name") == F.col("name"), "left").join(similar, loose("manager_name") == F.col("key"), "left")
    match = F.when(F.col("exact") > 0, "exact").when(F.col("loose") > 0, "loose").otherwise("none")
    return found.select(
        "manager_name", "teams", F.coalesce("exact", F.lit(0)).cast("bigint").alias("exact_matches"),
        F.coalesce("loose", F.lit(0)).cast("bigint").alias("loose_matches"), match.alias("match"),
    )


def salary_against_colleagues(spark: SparkSession, root: str) -> DataFrame:
    """Each salary compared with ANY and ALL salaries of the department's other employees.

    The comparisons need no pairs of colleagues: the lowest and highest salary
    of two different employees and the number of employees with the same salary
    settle all of them.
    """
    e = employees(spark, root)
    paid = e.where("salary IS NOT NULL AND department_id IS NOT NULL AND employee_id IS NOT NULL")
    each = paid.groupBy("department_id", "employee_id").agg(F.min("salary").alias("low"), F.max("salary").alias("high"))
    ends = each.groupBy("department_id").agg(F.min(F.struct("low", "employee_id")).alias("l"), F.max(F.struct("high", "employee_id")).alias("h"))
    others = each.join(ends, "department_id").groupBy("department_id").agg(
        F.first("l").alias("l"), F.first("h").alias("h"),
        F.min(F.when(F.col("employee_id") != F.col("l.employee_id"), F.col("low"))).alias("next_low"),
        F.max(F.when(F.col("employee_id") != F.col("h.employee_id"), F.col("high"))).alias("next_high"),
    )
    shared = paid.groupBy("department_id", "salary").agg(F.count_distinct("employee_id").alias("sharing"))
    s, me = F.col("salary"), F.col("employee_id")
    low = F.when(me == F.col("l.employee_id"), F.col("next_low")).when(me.isNotNull(), F.col("l.low"))
    high = F.when(me == F.col("h.employee_id"), F.col("next_high")).when(me.isNotNull(), F.col("h.high"))
    rows = e.join(others, "department_id", "left").join(shared, ["department_id", "salary"], "left").withColumns({"_low": low, "_high": high})
    low, high, equal = F.col("_low"), F.col("_high"), F.col("sharing") > 1
    alone = low.isNull()

    def compared(name: str, any_: Column, all_: Column) -> list[Column]:
        return [F.when(alone, F.lit(empty)).when(s.isNotNull(), holds).alias(f"{name}_{word}")
                for word, holds, empty in (("any", any_, False), ("all", all_, True))]

    same = (s == low) & (s == high)
    return rows.select(
        "employee_id", "department_id", "salary", *compared("equal", equal, same), *compared("unequal", ~same, ~equal),
        *compared("at_least", s >= low, s >= high), *compared("at_most", s <= high, s <= low),
    )


# ------------------------------------------------------------ reference SQL (DuckDB)

EMPLOYEES_IN_DEPARTMENTS_SQL = (
    "SELECT employee_id, name, department_id FROM employees WHERE department_id IN (10, 20, 30)"
)
EMPLOYEES_OUTSIDE_DEPARTMENTS_SQL = (
    "SELECT employee_id, name, department_id FROM employees WHERE department_id NOT IN (10, 20, 30)"
)
SALARY_RANGE_SQL = "SELECT name, salary FROM employees WHERE salary BETWEEN 50000 AND 100000"
EMPLOYEE_NAME_PATTERNS_SQL = """
SELECT employee_id, name, coalesce(name LIKE 'A%', false) AS starts_with, coalesce(name LIKE '%Rosa%', false) AS contains
FROM employees WHERE name LIKE 'A%' OR name LIKE '%Rosa%'
"""
SALARY_BANDS_SQL = """
SELECT name, salary, CASE WHEN salary > 80000 THEN 'High' WHEN salary BETWEEN 50000 AND 80000 THEN 'Medium'
                          ELSE 'Low' END AS salary_category
FROM employees
"""
EMPLOYEE_DIRECTORY_SQL = "SELECT employee_id AS id, name AS full_name, email AS mail FROM employees"
EMPLOYEE_KEY_CHECK_SQL = """
SELECT employee_id, count(*) AS occurrences, count(DISTINCT to_json(e)) = 1 AS identical_copies
FROM employees e GROUP BY employee_id HAVING employee_id IS NULL OR count(*) > 1
"""
EMAIL_UNIQUE_CHECK_SQL = """
SELECT email, count(*) AS rows, count(DISTINCT employee_id) AS employees
FROM employees WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""
REQUIRED_FIELDS_CHECK_SQL = """
SELECT employee_id, 'name' AS column_name FROM employees WHERE name IS NULL
UNION ALL SELECT employee_id, 'salary' FROM employees WHERE salary IS NULL
UNION ALL SELECT employee_id, 'department_id' FROM employees WHERE department_id IS NULL
"""
EMPLOYEE_DEPARTMENT_INNER_SQL = """
SELECT e.employee_id, e.name, e.department_id, d.department_name
FROM employees e JOIN departments d ON e.department_id = d.department_id
"""
EMPLOYEE_DEPARTMENT_LEFT_SQL = """
SELECT e.employee_id, e.name, e.department_id, d.department_name
FROM employees e LEFT JOIN departments d ON e.department_id = d.department_id
"""
DEPARTMENT_EMPLOYEES_RIGHT_SQL = """
SELECT d.department_id, d.department_name, e.employee_id, e.name
FROM employees e RIGHT JOIN departments d ON e.department_id = d.department_id
"""
EMPLOYEE_DEPARTMENT_FULL_SQL = """
SELECT e.employee_id, e.name, e.department_id AS emp_department_id, d.department_id AS dept_department_id,
       d.department_name
FROM employees e FULL OUTER JOIN departments d ON e.department_id = d.department_id
"""
EMPLOYEE_MANAGER_PAIRS_SQL = """
SELECT e.employee_id, e.name AS employee, e.manager_id, m.name AS manager
FROM employees e JOIN employees m ON e.manager_id = m.employee_id
"""
SALARY_ABOVE_ALL_IN_DEPARTMENT_SQL = """
SELECT * FROM (
  SELECT employee_id, salary,
         salary > ALL (SELECT salary FROM employees WHERE department_id = 30) AS above_all,
         salary > ANY (SELECT salary FROM employees WHERE department_id = 30) AS above_any
  FROM employees
) t WHERE above_all OR above_any
"""
DEPARTMENT_SALARY_STATS_SQL = """
SELECT department_id, count(*) AS headcount, sum(salary) AS salary_sum, CAST(avg(salary) AS DOUBLE) AS salary_avg,
       min(salary) AS salary_min, max(salary) AS salary_max, count(DISTINCT salary) AS distinct_salaries
FROM employees GROUP BY department_id
"""
LARGE_DEPARTMENTS_SQL = """
SELECT department_id, count(*) AS headcount, CAST(avg(salary) AS DOUBLE) AS avg_salary
FROM employees GROUP BY department_id HAVING count(*) >= 5
"""
DEPARTMENT_SALARY_VS_AVERAGE_SQL = """
WITH a AS (SELECT department_id, avg(salary) AS avg_salary FROM employees WHERE department_id IS NOT NULL GROUP BY 1)
SELECT e.name, e.department_id, e.salary, CAST(a.avg_salary AS DOUBLE) AS avg_salary
FROM employees e JOIN a ON e.department_id = a.department_id
"""
DEPARTMENT_AVERAGE_ON_ROWS_SQL = """
SELECT employee_id, name, department_id, salary,
       CAST(avg(salary) OVER (PARTITION BY department_id) AS DOUBLE) AS dept_avg_salary
FROM employees
"""
SALARY_RUNNING_TOTAL_SQL = """
SELECT employee_id, name, salary,
       CASE WHEN salary IS NOT NULL THEN
         CAST(sum(salary) OVER (ORDER BY salary ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DECIMAL(22,2)) END AS running_total
FROM employees
"""
SALARY_ROW_NUMBERS_SQL = """
SELECT employee_id, name, salary,
       CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, employee_id ASC) AS INTEGER) AS row_number
FROM employees
"""
SALARY_RANKS_SQL = """
SELECT employee_id, salary, CAST(rank() OVER (ORDER BY salary DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (ORDER BY salary DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM employees
"""
TOP_PAID_EMPLOYEES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, employee_id) AS INTEGER) AS position,
       employee_id, name, salary
FROM employees ORDER BY salary DESC NULLS LAST, employee_id LIMIT 10
"""
PEOPLE_NAMES_DISTINCT_SQL = "SELECT name FROM employees UNION SELECT manager_name FROM managers"
PEOPLE_NAMES_ALL_SQL = "SELECT name FROM employees UNION ALL SELECT manager_name FROM managers"
STAFF_NAME_TEXT_SQL = """
SELECT employee_id, trim(name, ' ') AS trimmed, ltrim(name, ' ') AS ltrimmed, rtrim(name, ' ') AS rtrimmed,
       upper(name) AS upper_name, lower(name) AS lower_name, CAST(length(name) AS INTEGER) AS char_count,
       CAST(octet_length(encode(name)) AS INTEGER) AS byte_count,
       split_part(trim(name, ' '), ' ', 1) AS first_word, left(name, 4) AS left4, right(name, 3) AS right3,
       reverse(name) AS reversed, name = upper(name) AS is_all_caps,
       lpad(CAST(employee_id AS VARCHAR), 14, '0') AS padded_id
FROM employees
"""
STAFF_NULL_HANDLING_SQL = """
SELECT employee_id, coalesce(bonus, 0.00)::DECIMAL(10,2) AS bonus_or_zero, coalesce(department_id, -1) AS department_or_unknown,
       nullif(salary, 60000) AS salary_unless_60k, CASE WHEN bonus IS NOT NULL THEN 'yes' ELSE 'no' END AS has_bonus,
       coalesce(email, name, 'n/a') AS first_contact
FROM employees
"""
STAFF_FIXED_WIDTH_EXPORT_SQL = """
SELECT employee_id,
       lpad(CAST(employee_id AS VARCHAR), 14, '0') || ' ' || rpad(coalesce(name, ''), 30, ' ') || ' '
       || rpad(coalesce(lpad(CAST(department_id AS VARCHAR), 6, '0'), ''), 6, ' ') || ' '
       || rpad(coalesce(upper(substr(split_part(email, '@', -1), 1, 3)), ''), 3, ' ') AS line
FROM employees
"""

MANAGEMENT_HEADCOUNT_SQL = """
WITH RECURSIVE step AS (SELECT DISTINCT employee_id AS b, manager_id AS m FROM employees
                        WHERE manager_id IN (SELECT employee_id FROM employees)),
up AS (SELECT b, m, 1 AS n FROM step UNION SELECT up.b, step.m, n + 1 FROM up JOIN step ON step.b = up.m
       WHERE n < (SELECT count(DISTINCT m) + 1 FROM step) AND n < 60),
ways AS (SELECT b, m, min(n) AS n FROM up WHERE b <> m GROUP BY 1, 2)
SELECT m AS employee_id, count(*) FILTER (WHERE n = 1) AS direct_reports, count(*) AS all_reports, max(n) AS levels
FROM ways GROUP BY 1
"""

MANAGER_NAME_MATCHES_SQL = """
SELECT manager_name, teams, exact_matches, loose_matches,
       CASE WHEN exact_matches > 0 THEN 'exact' WHEN loose_matches > 0 THEN 'loose' ELSE 'none' END AS match
FROM (SELECT manager_name, count(DISTINCT team) AS teams,
             (SELECT count(DISTINCT employee_id) FROM employees e WHERE e.name = m.manager_name) AS exact_matches,
             (SELECT count(DISTINCT employee_id) FROM employees e
              WHERE lower(trim(e.name, ' ')) = lower(trim(m.manager_name, ' '))) AS loose_matches
      FROM managers m GROUP BY manager_name)
"""

SALARY_AGAINST_COLLEAGUES_SQL = """
WITH e AS (SELECT row_number() OVER () AS r, employee_id, department_id, salary FROM employees),
p AS (SELECT e.r, count(c.salary) AS n, bool_or(e.salary = c.salary) AS eq_any, bool_and(e.salary = c.salary) AS eq_all,
             bool_or(e.salary >= c.salary) AS ge_any, bool_and(e.salary >= c.salary) AS ge_all,
             bool_or(e.salary <= c.salary) AS le_any, bool_and(e.salary <= c.salary) AS le_all
      FROM e LEFT JOIN e c ON c.department_id = e.department_id AND c.employee_id <> e.employee_id AND c.salary IS NOT NULL
      GROUP BY e.r)
SELECT employee_id, department_id, salary,
       CASE WHEN n = 0 THEN false ELSE eq_any END AS equal_any, CASE WHEN n = 0 THEN true ELSE eq_all END AS equal_all,
       CASE WHEN n = 0 THEN false ELSE NOT eq_all END AS unequal_any, CASE WHEN n = 0 THEN true ELSE NOT eq_any END AS unequal_all,
       CASE WHEN n = 0 THEN false ELSE ge_any END AS at_least_any, CASE WHEN n = 0 THEN true ELSE ge_all END AS at_least_all,
       CASE WHEN n = 0 THEN false ELSE le_any END AS at_most_any, CASE WHEN n = 0 THEN true ELSE le_all END AS at_most_all
FROM e JOIN p USING (r)
"""
