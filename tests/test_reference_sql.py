"""Every query that has reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from dayfold.plans import accounts, exports, landing, retail, shortages, staff, tables
from tests.conftest import data_sets
from tests.oracle import assert_same_rows, duckdb_for

CASES = [
    (staff.employees_in_departments, staff.EMPLOYEES_IN_DEPARTMENTS_SQL),
    (staff.employees_outside_departments, staff.EMPLOYEES_OUTSIDE_DEPARTMENTS_SQL),
    (staff.salary_range, staff.SALARY_RANGE_SQL),
    (staff.employee_name_patterns, staff.EMPLOYEE_NAME_PATTERNS_SQL),
    (staff.salary_bands, staff.SALARY_BANDS_SQL),
    (staff.employee_directory, staff.EMPLOYEE_DIRECTORY_SQL),
    (staff.employee_key_check, staff.EMPLOYEE_KEY_CHECK_SQL),
    (staff.email_unique_check, staff.EMAIL_UNIQUE_CHECK_SQL),
    (staff.required_fields_check, staff.REQUIRED_FIELDS_CHECK_SQL),
    (staff.employee_department_inner, staff.EMPLOYEE_DEPARTMENT_INNER_SQL),
    (staff.employee_department_left, staff.EMPLOYEE_DEPARTMENT_LEFT_SQL),
    (staff.department_employees_right, staff.DEPARTMENT_EMPLOYEES_RIGHT_SQL),
    (staff.employee_department_full, staff.EMPLOYEE_DEPARTMENT_FULL_SQL),
    (staff.employee_manager_pairs, staff.EMPLOYEE_MANAGER_PAIRS_SQL),
    (staff.salary_above_all_in_department, staff.SALARY_ABOVE_ALL_IN_DEPARTMENT_SQL),
    (staff.department_salary_stats, staff.DEPARTMENT_SALARY_STATS_SQL),
    (staff.large_departments, staff.LARGE_DEPARTMENTS_SQL),
    (staff.department_salary_vs_average, staff.DEPARTMENT_SALARY_VS_AVERAGE_SQL),
    (staff.department_average_on_rows, staff.DEPARTMENT_AVERAGE_ON_ROWS_SQL),
    (staff.salary_running_total, staff.SALARY_RUNNING_TOTAL_SQL),
    (staff.salary_row_numbers, staff.SALARY_ROW_NUMBERS_SQL),
    (staff.salary_ranks, staff.SALARY_RANKS_SQL),
    (staff.top_paid_employees, staff.TOP_PAID_EMPLOYEES_SQL),
    (staff.people_names_distinct, staff.PEOPLE_NAMES_DISTINCT_SQL),
    (staff.people_names_all, staff.PEOPLE_NAMES_ALL_SQL),
    (staff.staff_name_text, staff.STAFF_NAME_TEXT_SQL),
    (staff.staff_null_handling, staff.STAFF_NULL_HANDLING_SQL),
    (retail.orders_missing_totals, retail.ORDERS_MISSING_TOTALS_SQL),
    (retail.large_open_orders, retail.LARGE_OPEN_ORDERS_SQL),
    (retail.distinct_order_statuses, retail.DISTINCT_ORDER_STATUSES_SQL),
    (retail.customer_order_summary, retail.CUSTOMER_ORDER_SUMMARY_SQL),
    (retail.daily_order_revenue, retail.DAILY_ORDER_REVENUE_SQL),
    (retail.order_reconciliation, retail.ORDER_RECONCILIATION_SQL),
    (retail.orders_with_items, retail.ORDERS_WITH_ITEMS_SQL),
    (retail.orders_without_items, retail.ORDERS_WITHOUT_ITEMS_SQL),
    (retail.orders_by_value, retail.ORDERS_BY_VALUE_SQL),
    (retail.order_text_formatting, retail.ORDER_TEXT_FORMATTING_SQL),
    (retail.line_amount_math, retail.LINE_AMOUNT_MATH_SQL),
    (retail.order_calendar_parts, retail.ORDER_CALENDAR_PARTS_SQL),
    (retail.order_date_arithmetic, retail.ORDER_DATE_ARITHMETIC_SQL),
    (retail.line_number_conversions, retail.LINE_NUMBER_CONVERSIONS_SQL),
    (retail.orphan_items_check, retail.ORPHAN_ITEMS_CHECK_SQL),
    (retail.business_rule_check, retail.BUSINESS_RULE_CHECK_SQL),
    (retail.quality_report, retail.QUALITY_REPORT_SQL),
    (accounts.account_transfers, accounts.ACCOUNT_TRANSFERS_SQL),
    (accounts.transfer_amount_transcendental, accounts.TRANSFER_AMOUNT_TRANSCENDENTAL_SQL),
    (landing.unreadable_documents, landing.UNREADABLE_DOCUMENTS_SQL),
    (landing.landed_shortage_records, landing.LANDED_SHORTAGE_RECORDS_SQL),
    (landing.application_records, landing.APPLICATION_RECORDS_SQL),
    (landing.application_submissions, landing.APPLICATION_SUBMISSIONS_SQL),
    (landing.application_products_outer, landing.APPLICATION_PRODUCTS_OUTER_SQL),
    (landing.stacked_document_records, landing.STACKED_DOCUMENT_RECORDS_SQL),
    (landing.ingest_summary, landing.INGEST_SUMMARY_SQL),
    (landing.manifest_archives, landing.MANIFEST_ARCHIVES_SQL),
    (landing.bronze_landing, landing.BRONZE_LANDING_SQL),
    (landing.manifest_record_reconciliation, landing.MANIFEST_RECORD_RECONCILIATION_SQL),
    (shortages.silver_daily_snapshots, shortages.SILVER_DAILY_SNAPSHOTS_SQL),
    (shortages.manufacturer_daily_changes, shortages.MANUFACTURER_DAILY_CHANGES_SQL),
    (shortages.silver_partition_read, shortages.SILVER_PARTITION_READ_SQL),
    (shortages.gold_star_schema, shortages.GOLD_STAR_SCHEMA_SQL),
    (shortages.fact_reject_rows, shortages.FACT_REJECTS_SQL),
    (shortages.drug_dimension, shortages.DRUG_DIMENSION_SQL),
    (shortages.manufacturer_dimension, shortages.MANUFACTURER_DIMENSION_SQL),
    (shortages.current_shortages, shortages.CURRENT_SHORTAGES_SQL),
    (shortages.status_transitions, shortages.STATUS_TRANSITIONS_SQL),
    (shortages.manufacturer_active_ranking, shortages.MANUFACTURER_ACTIVE_RANKING_SQL),
    (shortages.open_shortage_age, shortages.OPEN_SHORTAGE_AGE_SQL),
    (shortages.daily_snapshot_totals, shortages.DAILY_SNAPSHOT_TOTALS_SQL),
    (shortages.first_load_changes, shortages.FIRST_LOAD_CHANGES_SQL),
    (shortages.change_detection_pair, shortages.CHANGE_DETECTION_PAIR_SQL),
    (shortages.previous_export_lookup, shortages.PREVIOUS_EXPORT_LOOKUP_SQL),
    (shortages.shortage_record_keys, shortages.SHORTAGE_RECORD_KEYS_SQL),
    (shortages.shortage_date_parsing, shortages.SHORTAGE_DATE_PARSING_SQL),
    (shortages.repeated_export_keys, shortages.REPEATED_EXPORT_KEYS_SQL),
    (shortages.shortage_episodes, shortages.SHORTAGE_EPISODES_SQL),
    (shortages.shortage_status_history, shortages.SHORTAGE_STATUS_HISTORY_SQL),
    (shortages.shortage_date_text, shortages.SHORTAGE_DATE_TEXT_SQL),
    (shortages.ndc_text_parts, shortages.NDC_TEXT_PARTS_SQL),
    (retail.order_time_of_day, retail.ORDER_TIME_OF_DAY_SQL),
    (landing.document_field_profile, landing.DOCUMENT_FIELD_PROFILE_SQL),
    (tables.insert_employee_rows, tables.INSERT_EMPLOYEE_ROWS_SQL),
    (tables.archive_closed_orders, tables.ARCHIVE_CLOSED_ORDERS_SQL),
    (tables.salary_updates, tables.SALARY_UPDATES_SQL),
    (tables.cancelled_order_delete, tables.CANCELLED_ORDER_DELETE_SQL),
    (tables.staff_table_evolution, tables.STAFF_TABLE_EVOLUTION_SQL),
    (tables.retail_database_views, tables.RETAIL_DATABASE_VIEWS_SQL),
    (tables.parameterized_order_lookup, tables.PARAMETERIZED_ORDER_LOOKUP_SQL),
    (tables.column_default_insert, tables.COLUMN_DEFAULT_INSERT_SQL),
    (tables.retail_text_tables, tables.RETAIL_TEXT_TABLES_SQL),
    (shortages.manufacturer_name_variants, shortages.MANUFACTURER_NAME_VARIANTS_SQL),
    (accounts.transfer_rejects, accounts.TRANSFER_REJECTS_SQL),
    (shortages.silver_replayed_daily, shortages.SILVER_REPLAYED_DAILY_SQL),
    (staff.staff_fixed_width_export, staff.STAFF_FIXED_WIDTH_EXPORT_SQL),
    (shortages.shortage_fact_report, shortages.SHORTAGE_FACT_REPORT_SQL),
    (accounts.account_statements, accounts.ACCOUNT_STATEMENTS_SQL),
    (staff.management_headcount, staff.MANAGEMENT_HEADCOUNT_SQL),
    (staff.manager_name_matches, staff.MANAGER_NAME_MATCHES_SQL),
    (staff.salary_against_colleagues, staff.SALARY_AGAINST_COLLEAGUES_SQL),
    (retail.weekly_customer_retention, retail.WEEKLY_CUSTOMER_RETENTION_SQL),
    (exports.archive_landing_latency, exports.ARCHIVE_LANDING_LATENCY_SQL),
    (exports.application_catalog, exports.APPLICATION_CATALOG_SQL),
    (exports.related_treatment_supply, exports.RELATED_TREATMENT_SUPPLY_SQL),
    (shortages.silver_backfill_refresh, shortages.SILVER_BACKFILL_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", data_sets(), ids=lambda p: p.rstrip("/").rsplit("/", 1)[-1])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    assert_same_rows(query(spark, folder), duckdb_for(folder), sql)
