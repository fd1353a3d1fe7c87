"""Make the tables, views, reports and functions callable by name from Spark SQL.

Views are temporary views over the job frames. Functions are SQL functions
(``CREATE TEMPORARY FUNCTION ... RETURN``), which Spark inlines into the
calling query: a per-row lookup such as ``inventory_in_stock(id)`` over a
whole table is decorrelated into a join, not run row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators import billing, reports, stock, views
from rentflow.operators.rentals import current_rentals, open_rentals, unique_payments, with_due

VIEW_NAMES = [
    "rental_current", "open_rental", "payment_unique",
    "actor_info", "customer_list", "film_list", "nicer_but_slower_film_list",
    "sales_by_film_category", "sales_by_store", "staff_list",
    "top_customers", "top_films_per_store", "available_inventory",
    "late_rentals_by_category", "duplicate_payments", "at_risk_customers",
    "double_booked_inventory", "rental_by_category", "rental_fee", "monthly_purchases",
    "overdue_open_rentals", "copy_utilization", "inactive_renters_holding_copies",
    "monthly_revenue_by_store", "unpaid_returned_rentals", "customer_rental_summary",
    "film_revenue_rank_per_category", "late_return_rate_by_store", "daily_store_activity",
    "category_title_list", "customer_balance", "film_stock_counts",
]

#: Moment up to which the overdue report counts, as in the exports' snapshot.
AS_OF = "2022-08-01 00:00:00"

FUNCTIONS_SQL = [
    """CREATE OR REPLACE TEMPORARY FUNCTION inventory_in_stock(p_inventory_id BIGINT)
       RETURNS BOOLEAN
       RETURN NOT EXISTS (SELECT 1 FROM open_rental o WHERE o.inventory_id = p_inventory_id)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION inventory_held_by_customer(p_inventory_id BIGINT)
       RETURNS BIGINT
       RETURN (SELECT min_by(o.customer_id, o.rental_id) FROM open_rental o
               WHERE o.inventory_id = p_inventory_id)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION film_in_stock(p_film_id BIGINT, p_store_id BIGINT)
       RETURNS TABLE (inventory_id BIGINT)
       RETURN SELECT i.inventory_id FROM inventory i
              WHERE i.film_id = p_film_id AND i.store_id = p_store_id
                AND NOT EXISTS (SELECT 1 FROM open_rental o WHERE o.inventory_id = i.inventory_id)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION film_not_in_stock(p_film_id BIGINT, p_store_id BIGINT)
       RETURNS TABLE (inventory_id BIGINT)
       RETURN SELECT i.inventory_id FROM inventory i
              WHERE i.film_id = p_film_id AND i.store_id = p_store_id
                AND EXISTS (SELECT 1 FROM open_rental o WHERE o.inventory_id = i.inventory_id)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION last_day_of_month(ts TIMESTAMP)
       RETURNS DATE
       RETURN last_day(to_date(ts))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION rental_due(rental_date TIMESTAMP, rental_duration INT)
       RETURNS TIMESTAMP
       RETURN rental_date + make_dt_interval(rental_duration)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION get_customer_balance(p_customer_id BIGINT, p_as_of TIMESTAMP)
       RETURNS DECIMAL(18,2)
       RETURN coalesce((SELECT sum(f.rental_rate) + sum(f.days_late) FROM rental_fee f
                        WHERE f.customer_id = p_customer_id AND f.rental_date <= p_as_of), 0)
            - coalesce((SELECT sum(p.amount) FROM payment_unique p
                        WHERE p.customer_id = p_customer_id AND p.payment_date <= p_as_of), 0)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION rewards_report(
           p_min_purchases INT, p_min_amount DECIMAL(18,2), p_as_of DATE)
       RETURNS TABLE (customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, email STRING,
                      address_id BIGINT, activebool BOOLEAN, create_date DATE, active INT, last_update TIMESTAMP)
       RETURN SELECT r.*
              FROM renter r JOIN monthly_purchases m ON m.customer_id = r.customer_id
              WHERE m.month = CASE WHEN p_min_purchases = 0 THEN raise_error('min_purchases must not be 0')
                                   WHEN p_min_amount = 0 THEN raise_error('min_amount must not be 0')
                                   ELSE add_months(trunc(p_as_of, 'MM'), -3) END
                AND m.purchases > p_min_purchases AND m.amount > p_min_amount""",
]

FUNCTION_NAMES = [
    "inventory_in_stock", "inventory_held_by_customer", "film_in_stock", "film_not_in_stock",
    "last_day_of_month", "rental_due", "get_customer_balance", "rewards_report",
]


def register_sql(spark: SparkSession, tables: dict[str, DataFrame], current: DataFrame | None = None) -> list[str]:
    """Register tables, views and functions as temporary catalog objects; returns view names.

    ``current`` is a stored snapshot of the current rentals. With it, views show
    the rentals of that moment; without it, each view reduces the rental log anew.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    t = tables
    cur = current_rentals(t["rental"]) if current is None else current
    frames = {
        "rental_current": cur,
        "open_rental": open_rentals(cur),
        "payment_unique": unique_payments(t["payment"]),
        "actor_info": views.actor_info(t["actor"], t["film_actor"], t["film_category"], t["film"]),
        "customer_list": views.customer_list(t["renter"], t["address"]),
        "film_list": views.film_list(t["film"], t["film_category"], t["film_actor"], t["actor"]),
        "nicer_but_slower_film_list": views.film_list_formatted(
            t["film"], t["film_category"], t["film_actor"], t["actor"]
        ),
        "sales_by_film_category": views.sales_by_film_category(
            t["payment"], cur, t["inventory"], t["film_category"]
        ),
        "sales_by_store": views.sales_by_store(
            t["payment"], cur, t["inventory"], t["store"], t["address"], t["staff"]
        ),
        "staff_list": views.staff_list(t["staff"], t["address"]),
        "top_customers": reports.top_customers(t["payment"], t["renter"]),
        "top_films_per_store": reports.top_films_per_store(cur, t["inventory"], t["film"]),
        "available_inventory": reports.available_inventory(t["inventory"], cur),
        "late_rentals_by_category": reports.late_rentals_by_category(
            cur, t["inventory"], t["film"], t["film_category"]
        ),
        "duplicate_payments": reports.duplicate_payments(t["payment"]),
        "at_risk_customers": reports.at_risk_customers(cur, t["inventory"], t["film"], t["renter"]),
        "double_booked_inventory": reports.double_booked_inventory(cur),
        "customer_balance": billing.customer_balance(
            t["renter"], cur, t["inventory"], t["film"], t["payment"]
        ),
        "film_stock_counts": stock.film_stock_counts(t["inventory"], cur),
        "rental_fee": with_due(cur, t["inventory"], t["film"]).select(
            "rental_id", "customer_id", "rental_date", "rental_rate", "days_late"
        ),
        "monthly_purchases": unique_payments(t["payment"])
        .groupBy("customer_id", F.to_date(F.date_trunc("month", "payment_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount")),
        "overdue_open_rentals": reports.overdue_open_rentals(cur, t["inventory"], t["film"], AS_OF),
        "copy_utilization": reports.copy_utilization(t["inventory"], cur),
        "inactive_renters_holding_copies": reports.inactive_renters_holding_copies(t["renter"], cur),
        "monthly_revenue_by_store": reports.monthly_revenue_by_store(t["payment"], cur, t["inventory"]),
        "unpaid_returned_rentals": reports.unpaid_returned_rentals(cur, t["payment"]),
        "customer_rental_summary": reports.customer_rental_summary(
            t["renter"], cur, t["inventory"], t["film"], t["payment"]
        ),
        "film_revenue_rank_per_category": reports.film_revenue_rank_per_category(
            t["payment"], cur, t["inventory"], t["film"], t["film_category"], k=5
        ),
        "late_return_rate_by_store": reports.late_return_rate_by_store(cur, t["inventory"], t["film"]),
        "daily_store_activity": reports.daily_store_activity(cur, t["inventory"]),
        "category_title_list": views.category_title_list(t["film_category"], t["film"]),
    }
    frames["rental_by_category"] = frames["sales_by_film_category"]
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    for stmt in FUNCTIONS_SQL:
        spark.sql(stmt)
    return list(frames)


CATALOG_CHECK_SQL = """
SELECT 'view' AS kind, name, rows FROM (
  {views}
)
UNION ALL
SELECT 'function', 'inventory_in_stock', COUNT(*) FROM inventory WHERE inventory_in_stock(inventory_id)
UNION ALL
SELECT 'function', 'inventory_held_by_customer', COUNT(*) FROM inventory
  WHERE inventory_held_by_customer(inventory_id) IS NOT NULL
UNION ALL
SELECT 'function', 'last_day_of_month', COUNT(DISTINCT last_day_of_month(payment_date)) FROM payment
UNION ALL
SELECT 'function', 'rental_due', COUNT(*) FROM rental_current r JOIN inventory i USING (inventory_id)
  JOIN film f USING (film_id) WHERE r.return_date > rental_due(r.rental_date, f.rental_duration)
UNION ALL
SELECT 'function', 'film_in_stock', COUNT(*)
  FROM (SELECT DISTINCT film_id, store_id FROM inventory) d, LATERAL film_in_stock(d.film_id, d.store_id)
UNION ALL
SELECT 'function', 'film_not_in_stock', COUNT(*)
  FROM (SELECT DISTINCT film_id, store_id FROM inventory) d, LATERAL film_not_in_stock(d.film_id, d.store_id)
UNION ALL
SELECT 'function', 'get_customer_balance', COUNT(*) FROM renter
  WHERE get_customer_balance(customer_id, TIMESTAMP '2022-08-01 00:00:00') > 0
UNION ALL
SELECT 'function', 'rewards_report', COUNT(*) FROM rewards_report(2, 15.00, DATE '2022-07-15')
"""


def catalog_check(spark: SparkSession, names: list[str]) -> DataFrame:
    """Call every registered view and function by name from SQL; rows each returns."""
    parts = "\n  UNION ALL\n  ".join(
        f"SELECT '{n}' AS name, COUNT(*) AS rows FROM {n}" for n in names
    )
    return spark.sql(CATALOG_CHECK_SQL.format(views=parts))
