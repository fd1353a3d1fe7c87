"""Frames every report builds on.

* ``current_rentals``: the rental export log reduced to one row per rental_id,
  its latest image. A hash aggregate with map-side combine, so the log's
  repeats collapse before the shuffle and hot keys never pile up in one task;
  columns a job does not use are pruned from the scan.
* ``open_rentals``: current rentals without a return date.
* ``unique_payments``: one row per payment_id (repeated rows are identical).
* ``with_due``: current rentals joined to their copy and film, with the due
  time and lateness in whole days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.expressions import due_micros, micros, whole_days
from rentflow.schema import PAYMENT_COLUMNS, RENTAL_COLUMNS


def current_rentals(rental: DataFrame) -> DataFrame:
    """The latest image of every rental.

    Rows equal in (rental_id, last_update) are identical, so taking each column
    from the latest row separately gives that row. Separate aggregates let
    Catalyst drop the columns a job never reads, and their fixed-width
    buffers run in a hash aggregate.
    """
    latest = [
        F.max_by(F.col(c), F.col("last_update")).alias(c)
        for c in RENTAL_COLUMNS
        if c not in ("rental_id", "last_update")
    ]
    return (
        rental.groupBy("rental_id")
        .agg(*latest, F.max("last_update").alias("last_update"))
        .select(*RENTAL_COLUMNS)
    )


def open_rentals(current: DataFrame) -> DataFrame:
    return current.filter(F.col("return_date").isNull())


def open_copies(current: DataFrame) -> DataFrame:
    """Distinct inventory ids that hold at least one open rental."""
    return open_rentals(current).select("inventory_id").distinct()


def unique_payments(payment: DataFrame) -> DataFrame:
    return payment.select(*PAYMENT_COLUMNS).dropDuplicates(["payment_id"])


def with_due(current: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Current rentals whose copy and film exist, with due time and lateness.

    Adds store_id, film_id, rental_rate, due_us, late (returned strictly after
    the due time) and days_late (whole days past due, 0 unless late).
    """
    inv = inventory.select("inventory_id", "film_id", "store_id")
    flm = film.select("film_id", "rental_duration", "rental_rate")
    due = due_micros("rental_date", "rental_duration")
    late = F.coalesce(micros("return_date") > F.col("due_us"), F.lit(False))
    return (
        current.join(inv, "inventory_id")
        .join(flm, "film_id")
        .withColumn("due_us", due)
        .withColumn("late", late)
        .withColumn(
            "days_late",
            F.when(F.col("late"), whole_days(micros("return_date"), F.col("due_us"))).otherwise(
                F.lit(0).cast("long")
            ),
        )
    )


def late_returns(current: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    return with_due(current, inventory, film).filter(F.col("late"))


def film_categories(film_category: DataFrame) -> DataFrame:
    """Each (film, category) pair once, with the category name."""
    return film_category.select("film_id", "category_id", "name").dropDuplicates(
        ["film_id", "category_id"]
    )


def paid_rentals(payment: DataFrame, current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments with a rental, joined to that rental's copy (store and film)."""
    pay = unique_payments(payment).filter(F.col("rental_id").isNotNull())
    return (
        pay.select("payment_id", "rental_id", "amount", "payment_date")
        .join(current.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
    )
