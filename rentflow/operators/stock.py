"""Stock functions, answered for every copy at once.

A lookup for one copy, film or store is the same frame filtered; Spark pushes
that filter down to the inventory scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators.rentals import open_copies, open_rentals
from rentflow.operators.reports import CURRENT_RENTALS_CTE

_OPEN_CTE = f"""{CURRENT_RENTALS_CTE.strip()},
busy AS (SELECT DISTINCT inventory_id FROM cur WHERE return_date IS NULL)"""


def inventory_in_stock(inventory: DataFrame, rental_current: DataFrame) -> DataFrame:
    """Every copy with in_stock = no open rental holds it."""
    busy = open_copies(rental_current).withColumn("_busy", F.lit(True))
    return (
        inventory.select("inventory_id")
        .join(busy, "inventory_id", "left")
        .select("inventory_id", F.col("_busy").isNull().alias("in_stock"))
    )


def in_stock(ids: DataFrame, rental_current: DataFrame) -> DataFrame:
    """The scalar form for arbitrary ids: an id unknown to inventory is in stock."""
    busy = open_copies(rental_current).withColumn("_busy", F.lit(True))
    return ids.select("inventory_id").join(busy, "inventory_id", "left").select(
        "inventory_id", F.col("_busy").isNull().alias("in_stock")
    )


INVENTORY_IN_STOCK_SQL = f"""
WITH {_OPEN_CTE}
SELECT i.inventory_id, b.inventory_id IS NULL AS in_stock
FROM inventory i LEFT JOIN busy b ON b.inventory_id = i.inventory_id
"""


def inventory_held_by_customer(inventory: DataFrame, rental_current: DataFrame) -> DataFrame:
    """Every copy with the customer of its lowest-id open rental, else NULL."""
    holder = (
        open_rentals(rental_current)
        .groupBy("inventory_id")
        .agg(F.min_by("customer_id", "rental_id").alias("customer_id"))
    )
    return inventory.select("inventory_id").join(holder, "inventory_id", "left")


INVENTORY_HELD_BY_CUSTOMER_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()},
h AS (SELECT inventory_id, arg_min(customer_id, rental_id) AS customer_id
      FROM cur WHERE return_date IS NULL GROUP BY inventory_id)
SELECT i.inventory_id, h.customer_id FROM inventory i LEFT JOIN h ON h.inventory_id = i.inventory_id
"""


def film_in_stock(inventory: DataFrame, rental_current: DataFrame) -> DataFrame:
    """Copies available to rent, with their film and store."""
    return inventory.select("film_id", "store_id", "inventory_id").join(
        open_copies(rental_current), "inventory_id", "left_anti"
    ).select("film_id", "store_id", "inventory_id")


FILM_IN_STOCK_SQL = f"""
WITH {_OPEN_CTE}
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.inventory_id = i.inventory_id)
"""


def film_not_in_stock(inventory: DataFrame, rental_current: DataFrame) -> DataFrame:
    """Copies on loan, each once, with their film and store."""
    return inventory.select("film_id", "store_id", "inventory_id").join(
        open_rentals(rental_current).select("inventory_id"), "inventory_id", "left_semi"
    ).select("film_id", "store_id", "inventory_id")


FILM_NOT_IN_STOCK_SQL = f"""
WITH {_OPEN_CTE}
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE EXISTS (SELECT 1 FROM busy b WHERE b.inventory_id = i.inventory_id)
"""


def film_stock_counts(inventory: DataFrame, rental_current: DataFrame) -> DataFrame:
    """Per film and store: copies, and copies with no open rental."""
    busy = open_copies(rental_current).withColumn("_busy", F.lit(1))
    return (
        inventory.select("inventory_id", "film_id", "store_id")
        .join(busy, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum(F.col("_busy").isNull().cast("long")).alias("available"),
        )
    )


FILM_STOCK_COUNTS_SQL = f"""
WITH {_OPEN_CTE}
SELECT i.film_id, i.store_id, COUNT(*) AS copies,
       SUM(CASE WHEN b.inventory_id IS NULL THEN 1 ELSE 0 END) AS available
FROM inventory i LEFT JOIN busy b ON b.inventory_id = i.inventory_id
GROUP BY i.film_id, i.store_id
"""
