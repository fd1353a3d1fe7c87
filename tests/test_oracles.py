"""Every job whose result SQL can state, compared with that SQL on real tables."""

from __future__ import annotations

import pytest

from rentflow.operators import billing, histories, integrity, reports, requests, stock, text, views
from rentflow.plans import catalog, streams, tables
from rentflow.plans import requests as request_jobs
from rentflow.sources import sinks
from rentflow.streaming import rentals as image_stream
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

PAIRS = {
    "film_stockouts": (catalog.film_stockouts, histories.FILM_STOCKOUTS_SQL),
    "build_lookup_tables": (tables.build_lookup_tables, views.LOOKUP_TABLES_SQL),
    "copies_rented_while_out": (catalog.copies_rented_while_out, histories.COPIES_RENTED_WHILE_OUT_SQL),
    "next_film_rented": (catalog.next_film_rented, histories.NEXT_FILM_RENTED_SQL),
    "customer_retention": (catalog.customer_retention, histories.CUSTOMER_RETENTION_SQL),
    "customer_statement": (catalog.customer_statement, histories.CUSTOMER_STATEMENT_SQL),
    "reconcile_rental_payments": (catalog.reconcile_rental_payments, billing.RECONCILE_RENTAL_PAYMENTS_SQL),
    "customer_late_fee_exposure": (catalog.customer_late_fee_exposure, billing.CUSTOMER_LATE_FEE_EXPOSURE_SQL),
    "staff_activity_by_month": (catalog.staff_activity_by_month, reports.STAFF_ACTIVITY_BY_MONTH_SQL),
    "copy_turnover_by_store": (catalog.copy_turnover_by_store, reports.COPY_TURNOVER_BY_STORE_SQL),
    "top_customers": (catalog.top_customers, reports.TOP_CUSTOMERS_SQL),
    "top_films_per_store": (catalog.top_films_per_store, reports.TOP_FILMS_PER_STORE_SQL),
    "available_inventory": (catalog.available_inventory, reports.AVAILABLE_INVENTORY_SQL),
    "late_rentals_by_category": (
        catalog.late_rentals_by_category, reports.LATE_RENTALS_BY_CATEGORY_SQL),
    "duplicate_payments": (catalog.duplicate_payments, reports.DUPLICATE_PAYMENTS_SQL),
    "at_risk_customers": (catalog.at_risk_customers, reports.AT_RISK_CUSTOMERS_SQL),
    "double_booked_inventory": (
        catalog.double_booked_inventory, reports.DOUBLE_BOOKED_INVENTORY_SQL),
    "overdue_open_rentals": (catalog.overdue_open_rentals, reports.OVERDUE_OPEN_RENTALS_SQL),
    "copy_utilization": (catalog.copy_utilization, reports.COPY_UTILIZATION_SQL),
    "inactive_renters_holding_copies": (
        catalog.inactive_renters_holding_copies, reports.INACTIVE_RENTERS_HOLDING_COPIES_SQL),
    "monthly_revenue_by_store": (
        catalog.monthly_revenue_by_store, reports.MONTHLY_REVENUE_BY_STORE_SQL),
    "unpaid_returned_rentals": (
        catalog.unpaid_returned_rentals, reports.UNPAID_RETURNED_RENTALS_SQL),
    "customer_rental_summary": (
        catalog.customer_rental_summary, reports.CUSTOMER_RENTAL_SUMMARY_SQL),
    "film_revenue_rank_per_category": (
        catalog.film_revenue_rank_per_category, reports.FILM_REVENUE_RANK_PER_CATEGORY_SQL),
    "late_return_rate_by_store": (
        catalog.late_return_rate_by_store, reports.LATE_RETURN_RATE_BY_STORE_SQL),
    "daily_store_activity": (catalog.daily_store_activity, reports.DAILY_STORE_ACTIVITY_SQL),
    "current_rental_snapshot": (
        tables.current_rental_snapshot, reports.CURRENT_RENTAL_SNAPSHOT_SQL),
    "inventory_in_stock": (catalog.inventory_in_stock, stock.INVENTORY_IN_STOCK_SQL),
    "inventory_held_by_customer": (
        catalog.inventory_held_by_customer, stock.INVENTORY_HELD_BY_CUSTOMER_SQL),
    "film_in_stock": (catalog.film_in_stock, stock.FILM_IN_STOCK_SQL),
    "film_not_in_stock": (catalog.film_not_in_stock, stock.FILM_NOT_IN_STOCK_SQL),
    "film_stock_counts": (catalog.film_stock_counts, stock.FILM_STOCK_COUNTS_SQL),
    "customer_balance": (catalog.customer_balance, billing.CUSTOMER_BALANCE_SQL),
    "rewards_report": (catalog.rewards_report, billing.REWARDS_REPORT_SQL),
    "payment_month_last_day": (catalog.payment_month_last_day, billing.PAYMENT_MONTH_LAST_DAY_SQL),
    "actor_info": (catalog.actor_info, views.ACTOR_INFO_SQL),
    "film_list": (catalog.film_list, views.FILM_LIST_SQL),
    "film_list_formatted": (catalog.film_list_formatted, views.FILM_LIST_FORMATTED_SQL),
    "sales_by_film_category": (catalog.sales_by_film_category, views.SALES_BY_FILM_CATEGORY_SQL),
    "refresh_rental_by_category": (
        tables.refresh_rental_by_category, views.SALES_BY_FILM_CATEGORY_SQL),
    "sales_by_store": (catalog.sales_by_store, views.SALES_BY_STORE_SQL),
    "customer_list": (catalog.customer_list, views.CUSTOMER_LIST_SQL),
    "staff_list": (catalog.staff_list, views.STAFF_LIST_SQL),
    "category_title_list": (catalog.category_title_list, views.CATEGORY_TITLE_LIST_SQL),
    "build_film_term_index": (catalog.build_film_term_index, text.BUILD_FILM_TERM_INDEX_SQL),
    "search_films": (catalog.search_films, text.SEARCH_FILMS_SQL),
    "check_not_null": (tables.check_not_null, integrity.CHECK_NOT_NULL_SQL),
    "check_domains": (tables.check_domains, integrity.CHECK_DOMAINS_SQL),
    "check_unique_keys": (tables.check_unique_keys, integrity.CHECK_UNIQUE_KEYS_SQL),
    "check_one_open_rental_per_copy": (
        tables.check_one_open_rental_per_copy, integrity.CHECK_ONE_OPEN_RENTAL_PER_COPY_SQL),
    "check_foreign_keys": (tables.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    "restrict_delete": (tables.restrict_delete, integrity.RESTRICT_DELETE_SQL),
    "write_payments_by_month": (tables.write_payments_by_month, sinks.WRITE_PAYMENTS_BY_MONTH_SQL),
    "scan_payments_range": (tables.scan_payments_range, sinks.SCAN_PAYMENTS_RANGE_SQL),
    "apply_return_requests": (
        request_jobs.apply_return_requests, requests.APPLY_RETURN_REQUESTS_SQL),
    "stamp_last_update": (request_jobs.stamp_last_update, requests.STAMP_LAST_UPDATE_SQL),
    "apply_payment_requests": (
        request_jobs.apply_payment_requests, requests.APPLY_PAYMENT_REQUESTS_SQL),
    "check_open_rental_cap": (
        request_jobs.check_open_rental_cap, requests.CHECK_OPEN_RENTAL_CAP_SQL),
    "insert_rental_if_absent": (
        request_jobs.insert_rental_if_absent, requests.INSERT_RENTAL_IF_ABSENT_SQL),
    "validate_rental_requests": (
        request_jobs.validate_rental_requests, requests.VALIDATE_RENTAL_REQUESTS_SQL),
    "stream_open_rental_counts": (
        streams.stream_open_rental_counts, image_stream.STREAM_OPEN_RENTAL_COUNTS_SQL),
    "stream_available_inventory": (
        streams.stream_available_inventory, image_stream.STREAM_AVAILABLE_INVENTORY_SQL),
    "stream_payments_by_month": (
        streams.stream_payments_by_month, sinks.WRITE_PAYMENTS_BY_MONTH_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder_and_db(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, folder_and_db, name):
    folder, con = folder_and_db
    job, sql = PAIRS[name]
    n = assert_same(job(spark, folder), con, sql)
    assert n > 0

