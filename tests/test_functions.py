"""Printed function examples and documented edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dayfold.functions import dates, numeric, strings
from dayfold.operators import relational, rewrite
from dayfold.operators.nested import column_profile, flatten_structs
from dayfold.sources import landed


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_printed_string_examples(spark):
    assert one(spark, F.ascii(F.lit("A"))) == 65
    assert one(spark, strings.char_length(F.lit("Hello"))) == 5
    assert one(spark, F.concat(F.lit("Hello"), F.lit(" "), F.lit("World"))) == "Hello World"
    assert one(spark, F.concat_ws("-", F.lit("2025"), F.lit("04"), F.lit("14"))) == "2025-04-14"
    assert one(spark, strings.field(F.lit("B"), "A", "B", "C")) == 2
    assert one(spark, strings.find_in_set(F.lit("B"), "A,B,C")) == 2
    assert one(spark, strings.format_number(F.lit(1234567.89), 2)) == "1,234,567.89"
    assert one(spark, strings.insert(F.lit("Hello World"), 7, 5, "SQL")) == "Hello SQL"
    assert one(spark, F.lower(F.lit("HELLO"))) == "hello"
    assert one(spark, F.replace(F.lit("Hello World"), F.lit("World"), F.lit("SQL"))) == "Hello SQL"
    assert one(spark, F.trim(F.lit("   Hello   "))) == "Hello"
    assert one(spark, F.upper(F.lit("hello"))) == "HELLO"


def test_bytes_and_characters(spark):
    assert one(spark, strings.byte_length(F.lit("né"))) == 3
    assert one(spark, strings.char_length(F.lit("né"))) == 2


def test_insert_outside_the_text_leaves_it(spark):
    assert one(spark, strings.insert(F.lit("7"), 2, 3, "***")) == "7"
    assert one(spark, strings.insert(F.lit("75"), 2, 3, "***")) == "7***"


def test_printed_math_examples(spark):
    assert one(spark, F.abs(F.lit(-10))) == 10
    assert one(spark, F.ceil(F.lit(10.2))) == 11
    assert one(spark, F.floor(F.lit(10.8))) == 10
    assert float(one(spark, F.round(F.lit(10.567), 2))) == 10.57
    assert one(spark, numeric.safe_sqrt(F.lit(-1.0))) is None
    assert one(spark, numeric.safe_log(F.lit(0.0))) is None
    assert one(spark, numeric.safe_cot(F.lit(0.0))) is None
    assert one(spark, numeric.int_div(F.lit(-7), F.lit(2))) == -3
    assert one(spark, numeric.int_div(F.lit(7), F.lit(0))) is None


def test_printed_date_examples(spark):
    d = F.to_date(F.lit("2025-04-14"))
    assert one(spark, F.datediff(d, F.to_date(F.lit("2025-04-01")))) == 13
    assert one(spark, F.date_add(d, 10)) == dt.date(2025, 4, 24)
    assert one(spark, dates.date_format(d, "%W, %M %d, %Y")) == "Monday, April 14, 2025"
    assert one(spark, F.year(d)) == 2025
    assert one(spark, dates.to_days(d)) == 739720
    assert one(spark, dates.from_days(dates.to_days(d))) == dt.date(2025, 4, 14)
    assert one(spark, dates.period_add(F.lit(202411), 3)) == 202502
    assert one(spark, dates.period_diff(F.lit(202406), F.lit(202311))) == 7
    assert one(spark, dates.makedate(F.lit(2024), 100)) == dt.date(2024, 4, 9)


def test_str_to_date_needs_the_exact_layout(spark):
    assert one(spark, dates.str_to_date(F.lit("03/05/2024"), "%m/%d/%Y")) == dt.date(2024, 3, 5)
    assert one(spark, dates.str_to_date(F.lit("3/5/2024"), "%m/%d/%Y")) is None
    assert one(spark, dates.str_to_date(F.lit("02/30/2024"), "%m/%d/%Y")) is None
    assert one(spark, dates.iso_date(F.lit("TBD"))) is None


def test_printed_conditional_examples(spark):
    assert one(spark, F.coalesce(F.lit(None).cast("string"), F.lit("Default"), F.lit("Fallback"))) == "Default"
    assert one(spark, F.nullif(F.lit(10), F.lit(10))) is None


def test_all_and_any_on_an_empty_subquery(spark):
    df = spark.createDataFrame([(1, 5)], "id int, x int")
    empty = spark.createDataFrame([], "y int")
    out = relational.with_summary(df, empty, "y").select(
        relational.greater_than_all(F.col("x")).alias("all"), relational.greater_than_any(F.col("x")).alias("any")
    ).first()
    assert (out["all"], out["any"]) == (True, False)


def test_all_and_any_with_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, 50), (3, None)], "id int, x int")
    s = spark.createDataFrame([(10,), (None,)], "y int")
    out = relational.with_summary(df, s, "y").select(
        "id", relational.greater_than_all(F.col("x")).alias("all"), relational.greater_than_any(F.col("x")).alias("any")
    ).orderBy("id").collect()
    assert [(r["all"], r["any"]) for r in out] == [(False, None), (None, True), (None, None)]


def test_delete_keeps_rows_where_the_predicate_is_null(spark):
    df = spark.createDataFrame([(1, "CANCELED"), (2, None), (3, "OPEN")], "id int, s string")
    kept = rewrite.delete_where(df, F.col("s") == "CANCELED").orderBy("id").collect()
    assert [r["id"] for r in kept] == [2, 3]


def test_update_assignments_see_the_old_row(spark):
    df = spark.createDataFrame([(1, 70000, 1)], "id int, salary int, dept int")
    out = rewrite.update_where(df, {"salary": F.lit(10), "dept": F.when(F.col("salary") > 60000, 40)},
                               F.col("id") == 1).first()
    assert (out["salary"], out["dept"]) == (10, 40)


def test_empty_results_explode(spark):
    # Made-up envelopes for the test: one empty, one truncated, one with two records.
    bodies = [
        (1, "shortages", "a.json", '{"results": []}'),
        (2, "shortages", "b.json", '{"results": [{"drug_name": "X"'),
        (3, "shortages", "c.json", '{\n  "results": [{"drug_name": "Y"}, {"status": "Active"}]\n}'),
        (4, "shortages", "dir/", None),
    ]
    df = spark.createDataFrame(bodies, "file_id long, dataset string, member string, body string")
    parsed = landed.parse_envelopes(df, landed.SHORTAGE_RECORD)
    assert landed.explode_records(parsed).count() == 2
    assert landed.explode_records(parsed, keep_empty=True).count() == 3
    assert [r["file_id"] for r in landed.unreadable(df).collect()] == [2]


def test_flatten_and_profile(spark):
    df = spark.createDataFrame([(1, (2, (3,)), [1])], "a int, b struct<c:int, d:struct<e:int>>, f array<int>")
    flat = flatten_structs(df)
    assert flat.columns == ["a", "b.c", "b.d.e", "f"]
    prof = {r["column_name"]: r["non_null_count"] for r in column_profile(flat).collect()}
    assert prof == {"a": 1, "b.c": 1, "b.d.e": 1, "f": 1}


def test_substring_binary_and_fixed_width(spark):
    assert one(spark, strings.substring(F.lit("Hello"), 0, 2)) == "He"
    assert one(spark, strings.substring(F.lit("Hello"), 2, 3)) == "ell"
    assert one(spark, strings.binary(F.lit("a")) == strings.binary(F.lit("A"))) is False
    assert one(spark, strings.fixed_width(F.lit("abc"), 5)) == "abc  "
    assert one(spark, strings.fixed_width(F.lit("abcdefg"), 5)) == "abcde"
    assert one(spark, strings.space(3)) == "   "


def test_less_than_all_and_any(spark):
    df = spark.createDataFrame([(1, 5), (2, 50), (3, None)], "id int, x int")
    s = spark.createDataFrame([(10,), (20,)], "y int")
    out = relational.with_summary(df, s, "y").select(
        "id", relational.less_than_all(F.col("x")).alias("all"), relational.less_than_any(F.col("x")).alias("any")
    ).orderBy("id").collect()
    assert [(r["all"], r["any"]) for r in out] == [(True, True), (False, False), (None, None)]
    empty = spark.createDataFrame([], "y int")
    row = relational.with_summary(df, empty, "y").select(
        relational.less_than_all(F.col("x")).alias("all"), relational.less_than_any(F.col("x")).alias("any")
    ).first()
    assert (row["all"], row["any"]) == (True, False)
