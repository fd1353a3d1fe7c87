"""Balances, rewards and payment calendar functions.

Rentals and payments are aggregated per customer separately and only then
joined onto the renter table, so neither fact is multiplied by the other.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators.rentals import unique_payments, with_due
from rentflow.operators.reports import (
    CURRENT_RENTALS_CTE,
    DUE_CTE,
    MONEY,
    OVERDUE_OPEN_RENTALS_SQL,
    UNIQUE_PAYMENTS_CTE,
    _ts,
    overdue_open_rentals,
)


def customer_balance(
    renter: DataFrame,
    rental_current: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    payment: DataFrame,
    as_of: str | dt.datetime = "2022-08-01 00:00:00",
) -> DataFrame:
    """Rental fees plus 1.00 per whole overdue day, minus payments, as of a moment.

    Rentals begun by ``as_of`` count; a returned late rental adds its full late
    fee even if returned after ``as_of``; open rentals add no late fee.
    """
    t = _ts(as_of)
    fees = (
        with_due(rental_current.filter(F.col("rental_date") <= t), inventory, film)
        .groupBy("customer_id")
        .agg(
            F.sum("rental_rate").cast(MONEY).alias("rental_fees"),
            F.sum("days_late").cast(MONEY).alias("late_fees"),
        )
    )
    # Repeated payment rows are identical, so the time filter may run before
    # the de-duplication, where it reaches the Parquet scan.
    paid = (
        unique_payments(payment.filter(F.col("payment_date") <= t))
        .groupBy("customer_id")
        .agg(F.sum("amount").cast(MONEY).alias("payments"))
    )
    zero = F.lit(0).cast(MONEY)
    out = (
        renter.select("customer_id")
        .join(fees, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rental_fees", zero).alias("rental_fees"),
            F.coalesce("late_fees", zero).alias("late_fees"),
            F.coalesce("payments", zero).alias("payments"),
        )
    )
    return out.withColumn(
        "balance",
        (F.col("rental_fees") + F.col("late_fees") - F.col("payments")).cast(MONEY),
    )


CUSTOMER_BALANCE_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {DUE_CTE.strip()}, {UNIQUE_PAYMENTS_CTE.strip()},
f AS (
  SELECT customer_id, SUM(rental_rate) AS rental_fees,
         SUM(CASE WHEN return_date IS NOT NULL AND epoch_us(return_date) > due_us
                  THEN (epoch_us(return_date) - due_us) // 86400000000 ELSE 0 END) AS late_fees
  FROM due WHERE rental_date <= TIMESTAMPTZ '2022-08-01 00:00:00+00' GROUP BY customer_id
),
p AS (SELECT customer_id, SUM(amount) AS payments FROM pay
      WHERE payment_date <= TIMESTAMPTZ '2022-08-01 00:00:00+00' GROUP BY customer_id)
SELECT r.customer_id,
       CAST(COALESCE(f.rental_fees, 0) AS DECIMAL(18,2)) AS rental_fees,
       CAST(COALESCE(f.late_fees, 0) AS DECIMAL(18,2)) AS late_fees,
       CAST(COALESCE(p.payments, 0) AS DECIMAL(18,2)) AS payments,
       CAST(COALESCE(f.rental_fees, 0) + COALESCE(f.late_fees, 0) - COALESCE(p.payments, 0) AS DECIMAL(18,2)) AS balance
FROM renter r LEFT JOIN f ON f.customer_id = r.customer_id LEFT JOIN p ON p.customer_id = r.customer_id
"""


def rewards_month(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month three months before ``as_of``'s month."""
    m = as_of.year * 12 + (as_of.month - 1) - 3
    year, month = divmod(m, 12)
    first = dt.date(year, month + 1, 1)
    last = dt.date(year, month + 1, calendar.monthrange(year, month + 1)[1])
    return first, last


def rewards_report(
    renter: DataFrame,
    payment: DataFrame,
    min_purchases: int = 2,
    min_amount: str | float = "15.00",
    as_of: dt.date = dt.date(2022, 7, 15),
) -> DataFrame:
    """Renters strictly above both thresholds in the month three months back.

    A zero threshold is refused; a negative one is allowed. The month's bounds
    are fixed before the scan, so the payment_date range reaches the Parquet
    reader as a pushed filter.
    """
    if int(min_purchases) == 0:
        raise ValueError("min_purchases must not be 0")
    if float(min_amount) == 0:
        raise ValueError("min_amount must not be 0")
    first, last = rewards_month(as_of)
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    month = unique_payments(
        payment.filter((F.col("payment_date") >= _ts(lo)) & (F.col("payment_date") < _ts(hi)))
    )
    qualified = (
        month.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
        .filter(
            (F.col("n") > F.lit(int(min_purchases)))
            & (F.col("s") > F.lit(str(min_amount)).cast("decimal(18,2)"))
        )
    )
    return renter.join(qualified.select("customer_id"), "customer_id", "left_semi")


REWARDS_REPORT_SQL = f"""
WITH {UNIQUE_PAYMENTS_CTE.strip()},
q AS (SELECT customer_id FROM pay
      WHERE payment_date >= TIMESTAMPTZ '2022-04-01 00:00:00+00' AND payment_date < TIMESTAMPTZ '2022-05-01 00:00:00+00'
      GROUP BY customer_id HAVING COUNT(*) > 2 AND SUM(amount) > 15.00)
SELECT r.* FROM renter r WHERE r.customer_id IN (SELECT customer_id FROM q)
"""


def payment_month_last_day(payment: DataFrame) -> DataFrame:
    """Each payment with the last day of its UTC calendar month."""
    return unique_payments(payment).select(
        "payment_id", "payment_date", F.last_day(F.to_date("payment_date")).alias("last_day")
    )


PAYMENT_MONTH_LAST_DAY_SQL = f"""
WITH {UNIQUE_PAYMENTS_CTE.strip()}
SELECT payment_id, payment_date,
       last_day(DATE '1970-01-01' + CAST(epoch_us(payment_date) // 86400000000 AS INTEGER)) AS last_day
FROM pay
"""


def reconcile_rental_payments(
    rental_current: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame
) -> DataFrame:
    """Rentals paid short, paid over, or paid for by a customer other than theirs."""
    charged = with_due(rental_current, inventory, film).select(
        "rental_id", "customer_id", (F.col("rental_rate") + F.col("days_late")).cast(MONEY).alias("charged")
    )
    paid = unique_payments(payment).select("rental_id", F.col("customer_id").alias("_payer"), "amount")
    # both sides lie by rental_id, so the sums need no further shuffle
    return (
        charged.join(paid.filter("rental_id IS NOT NULL"), "rental_id", "left")
        .groupBy("rental_id", "customer_id", "charged")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("paid"),
            F.count_if(F.col("_payer") != F.col("customer_id")).alias("other_payer"),
        )
        .withColumn("difference", (F.col("paid") - F.col("charged")).cast(MONEY))
        .filter("difference <> 0 OR other_payer > 0")
        .select("rental_id", "customer_id", "charged", "paid", "difference", "other_payer")
    )


RECONCILE_RENTAL_PAYMENTS_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {DUE_CTE.strip()}, {UNIQUE_PAYMENTS_CTE.strip()},
c AS (SELECT rental_id, customer_id, CAST(rental_rate + CASE WHEN epoch_us(return_date) > due_us
        THEN (epoch_us(return_date) - due_us) // 86400000000 ELSE 0 END AS DECIMAL(18,2)) AS charged FROM due),
j AS (SELECT c.rental_id, c.customer_id, c.charged, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(18,2)) AS paid,
             COUNT(*) FILTER (p.customer_id <> c.customer_id) AS other_payer
      FROM c LEFT JOIN pay p ON p.rental_id = c.rental_id GROUP BY ALL)
SELECT rental_id, customer_id, charged, paid, paid - charged, other_payer FROM j WHERE paid <> charged OR other_payer > 0
"""


def customer_late_fee_exposure(
    rental_current: DataFrame, inventory: DataFrame, film: DataFrame, as_of: str | dt.datetime = "2022-08-01 00:00:00"
) -> DataFrame:
    """Per customer, 1.00 for each whole day that open rentals are overdue; the balance leaves these out."""
    return overdue_open_rentals(rental_current, inventory, film, as_of).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("overdue_rentals"), F.sum("days_overdue").cast(MONEY).alias("late_fees")
    )


CUSTOMER_LATE_FEE_EXPOSURE_SQL = f"""
SELECT customer_id, COUNT(*) AS overdue_rentals, CAST(SUM(days_overdue) AS DECIMAL(18,2)) AS late_fees
FROM ({OVERDUE_OPEN_RENTALS_SQL}) GROUP BY customer_id
"""
