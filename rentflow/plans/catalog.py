"""Jobs over a folder of rental tables: reports, views, stock, billing and search.

Each job takes a session and the folder holding the tables, reads what it
needs with the declared schemas and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentflow.operators import billing, histories, reports, stock, text, views
from rentflow.operators.rentals import current_rentals
from rentflow.session import use_utc
from rentflow.sources.tables import scan_table


class Tables:
    """Lazy access to the tables of a folder, or of several, newest first; the rental log is reduced once."""

    def __init__(self, spark: SparkSession, folder: str | Sequence[str]):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            if name == "current":
                self._cache[name] = current_rentals(self.rental)
            else:
                self._cache[name] = scan_table(self.spark, self.folder, name)
        return self._cache[name]


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_customers(t.payment, t.renter, n=10)


def top_films_per_store(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_films_per_store(t.current, t.inventory, t.film, k=3)


def available_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.available_inventory(t.inventory, t.current)


def late_rentals_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.late_rentals_by_category(t.current, t.inventory, t.film, t.film_category)


def duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_payments(Tables(spark, folder).payment)


def at_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.at_risk_customers(t.current, t.inventory, t.film, t.renter, min_late=3)


def double_booked_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.double_booked_inventory(Tables(spark, folder).current)


def overdue_open_rentals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.overdue_open_rentals(t.current, t.inventory, t.film, "2022-08-01 00:00:00")


def copy_utilization(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.copy_utilization(t.inventory, t.current)


def inactive_renters_holding_copies(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.inactive_renters_holding_copies(t.renter, t.current)


def monthly_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_revenue_by_store(t.payment, t.current, t.inventory)


def unpaid_returned_rentals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.unpaid_returned_rentals(t.current, t.payment)


def customer_rental_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.customer_rental_summary(t.renter, t.current, t.inventory, t.film, t.payment)


def film_revenue_rank_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.film_revenue_rank_per_category(
        t.payment, t.current, t.inventory, t.film, t.film_category, k=5
    )


def late_return_rate_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.late_return_rate_by_store(t.current, t.inventory, t.film)


def daily_store_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.daily_store_activity(t.current, t.inventory)


def inventory_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock.inventory_in_stock(t.inventory, t.current)


def inventory_held_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock.inventory_held_by_customer(t.inventory, t.current)


def film_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock.film_in_stock(t.inventory, t.current)


def film_not_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock.film_not_in_stock(t.inventory, t.current)


def film_stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock.film_stock_counts(t.inventory, t.current)


def customer_balance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return billing.customer_balance(
        t.renter, t.current, t.inventory, t.film, t.payment, "2022-08-01 00:00:00"
    )


def rewards_report(spark: SparkSession, folder: str) -> DataFrame:
    import datetime as dt

    t = Tables(spark, folder)
    return billing.rewards_report(t.renter, t.payment, 2, "15.00", dt.date(2022, 7, 15))


def payment_month_last_day(spark: SparkSession, folder: str) -> DataFrame:
    return billing.payment_month_last_day(Tables(spark, folder).payment)


def actor_info(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.actor_info(t.actor, t.film_actor, t.film_category, t.film)


def film_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.film_list(t.film, t.film_category, t.film_actor, t.actor)


def film_list_formatted(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.film_list_formatted(t.film, t.film_category, t.film_actor, t.actor)


def sales_by_film_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.sales_by_film_category(t.payment, t.current, t.inventory, t.film_category)


def sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.sales_by_store(t.payment, t.current, t.inventory, t.store, t.address, t.staff)


def category_title_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.category_title_list(t.film_category, t.film)


def customer_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.customer_list(t.renter, t.address)


def staff_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.staff_list(t.staff, t.address)


def build_film_term_index(spark: SparkSession, folder: str) -> DataFrame:
    return text.build_term_index(Tables(spark, folder).film)


def search_films(spark: SparkSession, folder: str) -> DataFrame:
    return text.search_films(Tables(spark, folder).film, ["lantern", "detective"])


def reconcile_rental_payments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return billing.reconcile_rental_payments(t.current, t.inventory, t.film, t.payment)


def customer_late_fee_exposure(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return billing.customer_late_fee_exposure(t.current, t.inventory, t.film, "2022-08-01 00:00:00")


def staff_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.staff_activity_by_month(t.staff, t.current, t.payment)


def copy_turnover_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.copy_turnover_by_store(t.inventory, t.current)


def copies_rented_while_out(spark: SparkSession, folder: str) -> DataFrame:
    return histories.copies_rented_while_out(Tables(spark, folder).current)


def next_film_rented(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return histories.next_film_rented(t.current, t.inventory, t.film, k=5)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return histories.customer_retention(Tables(spark, folder).current)


def customer_statement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return histories.customer_statement(t.current, t.inventory, t.film, t.payment)


def film_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return histories.film_stockouts(t.inventory, t.current)
