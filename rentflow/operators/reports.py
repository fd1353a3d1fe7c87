"""Business reports over rentals and payments.

Each report aggregates the large facts (rentals, payments) first and joins the
small labelled dimensions afterwards, so the wide joins run on aggregated
rows. Every per-group ranking is a ``row_number``/``rank`` filter with a
literal bound, which Spark plans as a WindowGroupLimit on both sides of the
shuffle. The ``*_SQL`` constants state the same results in plain SQL over the
raw tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.expressions import (
    US_PER_HOUR,
    micros,
    month_label,
    whole_days,
)
from rentflow.operators.rentals import (
    film_categories,
    late_returns,
    open_rentals,
    paid_rentals,
    unique_payments,
    with_due,
)

MONEY = "decimal(18,2)"

# Shared SQL fragments: the current rental images and the distinct payments.
CURRENT_RENTALS_CTE = """
cur AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
  FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS _rn
        FROM rental) WHERE _rn = 1
)"""
UNIQUE_PAYMENTS_CTE = """
pay AS (SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date FROM payment)"""
DUE_CTE = """
due AS (
  SELECT c.*, i.store_id, i.film_id, f.rental_rate, f.rental_duration,
         epoch_us(c.rental_date) + CAST(f.rental_duration AS BIGINT) * 86400000000 AS due_us
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id
             JOIN film f ON f.film_id = i.film_id
)"""


def _ts(value: str | dt.datetime) -> F.Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


# --------------------------------------------------------------------------
# Customer rankings


def top_customers(payment: DataFrame, renter: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers who paid the most, ranked with shared ranks for ties.

    The limit runs before the ranking, so the rank window only sees ``n`` rows
    instead of forcing the whole payment table into one partition. Ranks of the
    kept rows are the same either way.
    """
    totals = (
        unique_payments(payment)
        .groupBy("customer_id")
        .agg(F.sum("amount").cast(MONEY).alias("total_paid"))
    )
    kept = (
        totals.join(renter.select("customer_id", "first_name", "last_name"), "customer_id")
        .orderBy(F.col("total_paid").desc(), F.col("customer_id").asc())
        .limit(n)
    )
    rank = F.rank().over(Window.orderBy(F.col("total_paid").desc()))
    return kept.select(
        rank.alias("rank"), "customer_id", "first_name", "last_name", "total_paid"
    ).orderBy("rank", "customer_id")


TOP_CUSTOMERS_SQL = f"""
WITH {UNIQUE_PAYMENTS_CTE.strip()},
tot AS (SELECT customer_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_paid FROM pay GROUP BY customer_id),
kept AS (
  SELECT t.customer_id, r.first_name, r.last_name, t.total_paid
  FROM tot t JOIN renter r ON r.customer_id = t.customer_id
  ORDER BY t.total_paid DESC, t.customer_id LIMIT 10
)
SELECT CAST(RANK() OVER (ORDER BY total_paid DESC) AS INTEGER) AS rank,
       customer_id, first_name, last_name, total_paid
FROM kept
"""


def at_risk_customers(
    rental_current: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    renter: DataFrame,
    min_late: int = 3,
) -> DataFrame:
    """Customers with at least ``min_late`` late returns and their latest one."""
    per_customer = (
        late_returns(rental_current, inventory, film)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("late_returns_count"),
            F.max("return_date").alias("last_late_return_date"),
        )
        .filter(F.col("late_returns_count") >= min_late)
    )
    return per_customer.join(
        renter.select("customer_id", "first_name", "last_name"), "customer_id"
    ).select(
        "customer_id", "first_name", "last_name", "late_returns_count", "last_late_return_date"
    )


AT_RISK_CUSTOMERS_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {DUE_CTE.strip()},
late AS (SELECT customer_id, COUNT(*) AS late_returns_count, MAX(return_date) AS last_late_return_date
         FROM due WHERE return_date IS NOT NULL AND epoch_us(return_date) > due_us
         GROUP BY customer_id HAVING COUNT(*) >= 3)
SELECT l.customer_id, r.first_name, r.last_name, l.late_returns_count, l.last_late_return_date
FROM late l JOIN renter r ON r.customer_id = l.customer_id
"""


# --------------------------------------------------------------------------
# Films and stock


def top_films_per_store(
    rental_current: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` most rented films of each store (by the copy's store)."""
    counts = (
        rental_current.select("inventory_id")
        .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .groupBy("store_id", "film_id")
        .agg(F.count(F.lit(1)).alias("rentals_count"))
        .join(film.select("film_id", "title"), "film_id")
    )
    w = Window.partitionBy("store_id").orderBy(F.col("rentals_count").desc(), F.col("film_id"))
    return (
        counts.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= k)
        .select("store_id", "film_id", "title", "rentals_count", "rn")
    )


TOP_FILMS_PER_STORE_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()},
cnt AS (
  SELECT i.store_id, i.film_id, COUNT(*) AS rentals_count
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id
  GROUP BY i.store_id, i.film_id
),
ranked AS (
  SELECT c.store_id, c.film_id, f.title, c.rentals_count,
         CAST(ROW_NUMBER() OVER (PARTITION BY c.store_id ORDER BY c.rentals_count DESC, c.film_id) AS INTEGER) AS rn
  FROM cnt c JOIN film f ON f.film_id = c.film_id
)
SELECT * FROM ranked WHERE rn <= 3
"""


def available_inventory(inventory: DataFrame, rental_current: DataFrame) -> DataFrame:
    """Copies without an open rental, counted per store; stores with none are absent."""
    busy = open_rentals(rental_current).select("inventory_id")
    return (
        inventory.select("inventory_id", "store_id")
        .join(busy, "inventory_id", "left_anti")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("available_inventory_count"))
    )


AVAILABLE_INVENTORY_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}
SELECT i.store_id, COUNT(*) AS available_inventory_count
FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.inventory_id = i.inventory_id AND c.return_date IS NULL)
GROUP BY i.store_id
"""


def double_booked_inventory(rental_current: DataFrame) -> DataFrame:
    """Copies holding two or more open rentals, with their rental ids ascending.

    Counts are taken first with a partial aggregate; ids are gathered only for
    the copies that break the rule.
    """
    opened = open_rentals(rental_current).select("inventory_id", "rental_id")
    flagged = (
        opened.groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("active_rentals_count"))
        .filter(F.col("active_rentals_count") > 1)
    )
    ids = (
        opened.join(flagged.select("inventory_id"), "inventory_id", "left_semi")
        .groupBy("inventory_id")
        .agg(F.sort_array(F.collect_list("rental_id")).alias("rental_ids"))
    )
    return flagged.join(ids, "inventory_id").select(
        "inventory_id", "active_rentals_count", "rental_ids"
    )


DOUBLE_BOOKED_INVENTORY_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}
SELECT inventory_id, COUNT(*) AS active_rentals_count, list_sort(list(rental_id)) AS rental_ids
FROM cur WHERE return_date IS NULL
GROUP BY inventory_id HAVING COUNT(*) > 1
"""


# --------------------------------------------------------------------------
# Lateness


def late_rentals_by_category(
    rental_current: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame
) -> DataFrame:
    """Late returned rentals per film category: count and mean whole days late.

    Late rentals are first reduced to one row per film (count and day total),
    so the many-to-many category bridge joins against films, not rentals.
    """
    per_film = (
        late_returns(rental_current, inventory, film)
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("days_late").alias("days"))
    )
    return (
        per_film.join(film_categories(film_category), "film_id")
        .groupBy("category_id")
        .agg(
            F.min("name").alias("category_name"),
            F.sum("n").alias("late_rentals"),
            F.sum("days").alias("days"),
        )
        .select(
            "category_id",
            "category_name",
            "late_rentals",
            (F.col("days") / F.col("late_rentals")).cast("double").alias("avg_days_late"),
        )
    )


LATE_RENTALS_BY_CATEGORY_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {DUE_CTE.strip()},
late AS (SELECT film_id, (epoch_us(return_date) - due_us) // 86400000000 AS days_late
         FROM due WHERE return_date IS NOT NULL AND epoch_us(return_date) > due_us),
fc AS (SELECT DISTINCT film_id, category_id, name FROM film_category)
SELECT fc.category_id, MIN(fc.name) AS category_name, COUNT(*) AS late_rentals,
       CAST(AVG(l.days_late) AS DOUBLE) AS avg_days_late
FROM late l JOIN fc ON fc.film_id = l.film_id
GROUP BY fc.category_id
"""


def late_return_rate_by_store(
    rental_current: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Share of returned rentals that came back late, per store of the copy."""
    return (
        with_due(rental_current, inventory, film)
        .filter(F.col("return_date").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("returned"),
            F.sum(F.col("late").cast("long")).alias("late"),
        )
        .withColumn("late_rate", (F.col("late") / F.col("returned")).cast("double"))
    )


LATE_RETURN_RATE_BY_STORE_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {DUE_CTE.strip()}
SELECT store_id, COUNT(*) AS returned,
       SUM(CASE WHEN epoch_us(return_date) > due_us THEN 1 ELSE 0 END) AS late,
       CAST(SUM(CASE WHEN epoch_us(return_date) > due_us THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS late_rate
FROM due WHERE return_date IS NOT NULL GROUP BY store_id
"""


def overdue_open_rentals(
    rental_current: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    as_of: str | dt.datetime = "2022-08-01 00:00:00",
) -> DataFrame:
    """Open rentals past due at ``as_of``, with whole days overdue."""
    as_of_us = micros(_ts(as_of))
    return (
        with_due(open_rentals(rental_current), inventory, film)
        .filter(F.col("rental_date") <= _ts(as_of))
        .filter(as_of_us > F.col("due_us"))
        .select(
            "rental_id",
            "customer_id",
            "inventory_id",
            "film_id",
            F.timestamp_micros("due_us").alias("due_date"),
            whole_days(as_of_us, F.col("due_us")).alias("days_overdue"),
        )
    )


OVERDUE_OPEN_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {DUE_CTE.strip()}
SELECT rental_id, customer_id, inventory_id, film_id,
       make_timestamp(due_us) AS due_date,
       (epoch_us(TIMESTAMPTZ '2022-08-01 00:00:00+00') - due_us) // 86400000000 AS days_overdue
FROM due
WHERE return_date IS NULL
  AND epoch_us(rental_date) <= epoch_us(TIMESTAMPTZ '2022-08-01 00:00:00+00')
  AND epoch_us(TIMESTAMPTZ '2022-08-01 00:00:00+00') > due_us
"""


# --------------------------------------------------------------------------
# Payments


def duplicate_payments(payment: DataFrame) -> DataFrame:
    """Every payment sharing customer, amount and UTC day with another one.

    The groups are found with a partial aggregate and the payments fetched back
    with a semi join, which AQE can split when one customer dominates; a window
    over the same key would put the whole hot group in one task.
    """
    pay = unique_payments(payment).withColumn("_day", F.to_date("payment_date"))
    keys = ["customer_id", "amount", "_day"]
    groups = pay.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return (
        pay.join(groups.select(*keys), keys, "left_semi")
        .select(
            "payment_id",
            "customer_id",
            "amount",
            "payment_date",
            F.lit("DUPLICATED_SAME_DAY").alias("flag_reason"),
        )
    )


DUPLICATE_PAYMENTS_SQL = f"""
WITH {UNIQUE_PAYMENTS_CTE.strip()},
p AS (SELECT *, epoch_us(payment_date) // 86400000000 AS d FROM pay)
SELECT payment_id, customer_id, amount, payment_date, 'DUPLICATED_SAME_DAY' AS flag_reason
FROM p WHERE (customer_id, amount, d) IN (
  SELECT (customer_id, amount, d) FROM p GROUP BY customer_id, amount, d HAVING COUNT(*) > 1)
"""


def monthly_revenue_by_store(
    payment: DataFrame, rental_current: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Revenue per store of the rented copy and UTC calendar month."""
    return (
        paid_rentals(payment, rental_current, inventory)
        .withColumn("payment_month", month_label("payment_date"))
        .groupBy("store_id", "payment_month")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("total"))
    )


MONTHLY_REVENUE_BY_STORE_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {UNIQUE_PAYMENTS_CTE.strip()}
SELECT i.store_id, strftime(make_timestamp(epoch_us(p.payment_date)), '%Y-%m') AS payment_month,
       COUNT(*) AS payments, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total
FROM pay p JOIN cur c ON c.rental_id = p.rental_id
           JOIN inventory i ON i.inventory_id = c.inventory_id
GROUP BY 1, 2
"""


def unpaid_returned_rentals(rental_current: DataFrame, payment: DataFrame) -> DataFrame:
    """Returned rentals that no payment row names."""
    paid = payment.select("rental_id").filter(F.col("rental_id").isNotNull())
    return (
        rental_current.filter(F.col("return_date").isNotNull())
        .join(paid, "rental_id", "left_anti")
        .select("rental_id", "customer_id", "rental_date", "return_date")
    )


UNPAID_RETURNED_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}
SELECT rental_id, customer_id, rental_date, return_date FROM cur c
WHERE return_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = c.rental_id)
"""


def film_revenue_rank_per_category(
    payment: DataFrame,
    rental_current: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    k: int = 5,
) -> DataFrame:
    """The ``k`` films with the most revenue in each category."""
    revenue = (
        paid_rentals(payment, rental_current, inventory)
        .groupBy("film_id")
        .agg(F.sum("amount").cast(MONEY).alias("revenue"))
        .join(film.select("film_id", "title"), "film_id")
    )
    cats = film_categories(film_category).select("film_id", "category_id")
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc(), F.col("film_id"))
    return (
        revenue.join(cats, "film_id")
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= k)
        .select("category_id", "rn", "film_id", "title", "revenue")
    )


FILM_REVENUE_RANK_PER_CATEGORY_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {UNIQUE_PAYMENTS_CTE.strip()},
rev AS (
  SELECT i.film_id, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS revenue
  FROM pay p JOIN cur c ON c.rental_id = p.rental_id
             JOIN inventory i ON i.inventory_id = c.inventory_id
  GROUP BY i.film_id
),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
ranked AS (
  SELECT fc.category_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY fc.category_id ORDER BY r.revenue DESC, r.film_id) AS INTEGER) AS rn,
         r.film_id, f.title, r.revenue
  FROM rev r JOIN film f ON f.film_id = r.film_id JOIN fc ON fc.film_id = r.film_id
)
SELECT * FROM ranked WHERE rn <= 5
"""


# --------------------------------------------------------------------------
# Customers, copies and days


def customer_rental_summary(
    renter: DataFrame,
    rental_current: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    payment: DataFrame,
) -> DataFrame:
    """Per renter: rentals, open rentals, late returns, money paid, last rental."""
    inv = inventory.select("inventory_id", "film_id")
    flm = film.select("film_id", "rental_duration")
    rentals = (
        rental_current.join(inv, "inventory_id", "left")
        .join(flm, "film_id", "left")
        .withColumn(
            "_late",
            F.coalesce(
                micros("return_date")
                > micros("rental_date") + F.col("rental_duration").cast("long") * 86_400_000_000,
                F.lit(False),
            ),
        )
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.sum(F.col("return_date").isNull().cast("long")).alias("open_rentals"),
            F.sum(F.col("_late").cast("long")).alias("late_returns"),
            F.max("rental_date").alias("last_rental_date"),
        )
    )
    paid = (
        unique_payments(payment)
        .groupBy("customer_id")
        .agg(F.sum("amount").cast(MONEY).alias("total_paid"))
    )
    zero = F.lit(0).cast("long")
    return (
        renter.select("customer_id")
        .join(rentals, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", zero).alias("rentals"),
            F.coalesce("open_rentals", zero).alias("open_rentals"),
            F.coalesce("late_returns", zero).alias("late_returns"),
            F.coalesce("total_paid", F.lit(0).cast(MONEY)).alias("total_paid"),
            "last_rental_date",
        )
    )


CUSTOMER_RENTAL_SUMMARY_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {UNIQUE_PAYMENTS_CTE.strip()},
r AS (
  SELECT c.customer_id, COUNT(*) AS rentals,
         SUM(CASE WHEN c.return_date IS NULL THEN 1 ELSE 0 END) AS open_rentals,
         SUM(CASE WHEN f.film_id IS NOT NULL AND c.return_date IS NOT NULL AND
                       epoch_us(c.return_date) > epoch_us(c.rental_date) + CAST(f.rental_duration AS BIGINT) * 86400000000
                  THEN 1 ELSE 0 END) AS late_returns,
         MAX(c.rental_date) AS last_rental_date
  FROM cur c LEFT JOIN inventory i ON i.inventory_id = c.inventory_id
             LEFT JOIN film f ON f.film_id = i.film_id
  GROUP BY c.customer_id
),
p AS (SELECT customer_id, SUM(amount) AS total_paid FROM pay GROUP BY customer_id)
SELECT rn.customer_id, COALESCE(r.rentals, 0) AS rentals, COALESCE(r.open_rentals, 0) AS open_rentals,
       COALESCE(r.late_returns, 0) AS late_returns,
       CAST(COALESCE(p.total_paid, 0) AS DECIMAL(18,2)) AS total_paid, r.last_rental_date
FROM renter rn LEFT JOIN r ON r.customer_id = rn.customer_id LEFT JOIN p ON p.customer_id = rn.customer_id
"""


def copy_utilization(
    inventory: DataFrame,
    rental_current: DataFrame,
    start: str = "2022-01-01 00:00:00",
    end: str = "2022-08-01 00:00:00",
) -> DataFrame:
    """Per copy: rentals started in [start, end) and hours on loan inside it.

    An open rental is on loan until ``end``; empty or reversed intervals add 0.
    """
    s_us, e_us = micros(_ts(start)), micros(_ts(end))
    lo = F.greatest(micros("rental_date"), s_us)
    hi = F.least(F.coalesce(micros("return_date"), e_us), e_us)
    per_copy = rental_current.groupBy("inventory_id").agg(
        F.sum(
            ((F.col("rental_date") >= _ts(start)) & (F.col("rental_date") < _ts(end))).cast("long")
        ).alias("rentals"),
        F.sum(F.greatest(hi - lo, F.lit(0))).alias("_us"),
    )
    return (
        inventory.select("inventory_id")
        .join(per_copy, "inventory_id", "left")
        .select(
            "inventory_id",
            F.coalesce("rentals", F.lit(0).cast("long")).alias("rentals"),
            (F.coalesce("_us", F.lit(0)).cast("double") / US_PER_HOUR).alias("hours_on_loan"),
        )
    )


COPY_UTILIZATION_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()},
per AS (
  SELECT inventory_id,
         SUM(CASE WHEN rental_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
                   AND rental_date < TIMESTAMPTZ '2022-08-01 00:00:00+00' THEN 1 ELSE 0 END) AS rentals,
         SUM(GREATEST(
               LEAST(COALESCE(epoch_us(return_date), epoch_us(TIMESTAMPTZ '2022-08-01 00:00:00+00')),
                     epoch_us(TIMESTAMPTZ '2022-08-01 00:00:00+00'))
             - GREATEST(epoch_us(rental_date), epoch_us(TIMESTAMPTZ '2022-01-01 00:00:00+00')), 0)) AS us
  FROM cur GROUP BY inventory_id
)
SELECT i.inventory_id, COALESCE(p.rentals, 0) AS rentals,
       CAST(COALESCE(p.us, 0) AS DOUBLE) / 3600000000 AS hours_on_loan
FROM inventory i LEFT JOIN per p ON p.inventory_id = i.inventory_id
"""


def inactive_renters_holding_copies(renter: DataFrame, rental_current: DataFrame) -> DataFrame:
    """Renters flagged inactive (activebool false) that still hold copies."""
    holding = (
        open_rentals(rental_current)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("open_rentals"),
            F.min("rental_date").alias("oldest_rental_date"),
        )
    )
    inactive = renter.filter(~F.col("activebool")).select("customer_id")
    return holding.join(inactive, "customer_id", "left_semi")


INACTIVE_RENTERS_HOLDING_COPIES_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}
SELECT c.customer_id, COUNT(*) AS open_rentals, MIN(c.rental_date) AS oldest_rental_date
FROM cur c JOIN renter r ON r.customer_id = c.customer_id
WHERE c.return_date IS NULL AND NOT r.activebool
GROUP BY c.customer_id
"""


def daily_store_activity(rental_current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals started and copies returned per store of the copy and UTC day.

    Starts and returns become one event stream, so a single aggregation (one
    shuffle) produces both counts.
    """
    rented = rental_current.join(inventory.select("inventory_id", "store_id"), "inventory_id")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    events = rented.select(
        "store_id", F.to_date("rental_date").alias("activity_date"),
        one.alias("s"), zero.alias("r"),
    ).unionByName(
        rented.filter(F.col("return_date").isNotNull()).select(
            "store_id", F.to_date("return_date").alias("activity_date"),
            zero.alias("s"), one.alias("r"),
        )
    )
    return events.groupBy("store_id", "activity_date").agg(
        F.sum("s").alias("rentals_started"), F.sum("r").alias("returns")
    )


DAILY_STORE_ACTIVITY_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()},
ev AS (
  SELECT i.store_id, DATE '1970-01-01' + CAST(epoch_us(c.rental_date) // 86400000000 AS INTEGER) AS d, 1 AS s, 0 AS r
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id
  UNION ALL
  SELECT i.store_id, DATE '1970-01-01' + CAST(epoch_us(c.return_date) // 86400000000 AS INTEGER), 0, 1
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id WHERE c.return_date IS NOT NULL
)
SELECT store_id, d AS activity_date, SUM(s) AS rentals_started, SUM(r) AS returns
FROM ev GROUP BY store_id, d
"""


CURRENT_RENTAL_SNAPSHOT_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}
SELECT * FROM cur
"""


def staff_activity_by_month(staff: DataFrame, rental_current: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals handled and payments taken per staff member and month, with the store they work in."""
    handled = rental_current.groupBy("staff_id", month_label("rental_date").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("rentals")
    )
    taken = unique_payments(payment).groupBy("staff_id", month_label("payment_date").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_taken")
    )
    both = handled.join(taken, ["staff_id", "activity_month"], "full_outer")
    return both.join(staff.select("staff_id", "store_id"), "staff_id").select(
        "staff_id", "activity_month", "store_id",
        F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("amount_taken", F.lit(0)).cast(MONEY).alias("amount_taken"),
    )


STAFF_ACTIVITY_BY_MONTH_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {UNIQUE_PAYMENTS_CTE.strip()},
e AS (SELECT staff_id, strftime(make_timestamp(epoch_us(rental_date)), '%Y-%m') AS m, 1 AS r, 0 AS p, 0.00 AS a FROM cur
      UNION ALL SELECT staff_id, strftime(make_timestamp(epoch_us(payment_date)), '%Y-%m'), 0, 1, amount FROM pay)
SELECT e.staff_id, e.m, s.store_id, SUM(r), SUM(p), CAST(SUM(a) AS DECIMAL(18,2))
FROM e JOIN staff s ON s.staff_id = e.staff_id GROUP BY ALL
"""


def copy_turnover_by_store(inventory: DataFrame, rental_current: DataFrame) -> DataFrame:
    """Rentals per copy for each store and month, idle copies, and the most rentals of one copy."""
    per_copy = rental_current.groupBy("inventory_id", month_label("rental_date").alias("rental_month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rented = per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id").groupBy("store_id", "rental_month").agg(
        F.sum("n").alias("rentals"), F.count(F.lit(1)).alias("used"), F.max("n").alias("most_rentals")
    )
    # every month of the history, for every store: the months are one row
    months = rented.agg(F.collect_set("rental_month").alias("months"))
    stores = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    grid = stores.join(F.broadcast(months), F.lit(True)).select("store_id", "copies", F.explode("months").alias("rental_month"))
    full = grid.join(rented, ["store_id", "rental_month"], "left").fillna(0, ["rentals", "used", "most_rentals"])
    return full.select(
        "store_id", "rental_month", "copies", "rentals", (F.col("rentals") / F.col("copies")).alias("rentals_per_copy"),
        (F.col("copies") - F.col("used")).alias("copies_not_rented"), "most_rentals",
    )


COPY_TURNOVER_BY_STORE_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()},
n AS (SELECT i.store_id, i.inventory_id, strftime(make_timestamp(epoch_us(c.rental_date)), '%Y-%m') AS m, COUNT(*) AS n
      FROM cur c JOIN inventory i USING (inventory_id) GROUP BY ALL),
s AS (SELECT store_id, COUNT(*) AS copies FROM inventory GROUP BY 1)
SELECT s.store_id, m.m, s.copies, COALESCE(SUM(n.n), 0), COALESCE(SUM(n.n), 0) / s.copies,
       s.copies - COUNT(n.n), COALESCE(MAX(n.n), 0)
FROM s CROSS JOIN (SELECT DISTINCT m FROM n) m LEFT JOIN n ON n.store_id = s.store_id AND n.m = m.m
GROUP BY s.store_id, m.m, s.copies
"""
