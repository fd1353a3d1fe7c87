"""Reports that follow a copy, a customer or a film through time.

One copy or one customer may own a large part of the history (the walk-in
counter's account does). So nothing orders a whole history in one task: it is
cut at calendar days, each day is ordered by itself, and one row per day carries
what the next day needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.expressions import US_PER_DAY, US_PER_HOUR, micros, month_label, utc_moment
from rentflow.operators.ordering import events_before
from rentflow.operators.rentals import unique_payments, with_due
from rentflow.operators.reports import CURRENT_RENTALS_CTE, DUE_CTE, MONEY, UNIQUE_PAYMENTS_CTE


def copies_rented_while_out(rental_current: DataFrame) -> DataFrame:
    """Rentals that began while the same copy was still out on earlier ones, and on how many.

    Every rental that ends after it began puts its copy out at one moment and
    brings it back at a later one. What is still out at a moment is the sum of
    these events before it; a return at that very moment comes first. Rentals
    of one copy that begin at the same moment follow each other by rental_id.
    """
    begin, end = micros("rental_date"), micros("return_date")
    rows = rental_current.select(
        "rental_id", "inventory_id", "customer_id", "rental_date", (2 * begin + 1).alias("seq"),
        (2 * end).alias("_end"), F.when(F.col("return_date").isNull() | (end > begin), 1).otherwise(0).alias("w"),
    )
    out = rows.filter("w = 1")
    events = out.select("inventory_id", "seq", "w").unionByName(
        out.filter(F.col("_end").isNotNull()).select("inventory_id", F.col("_end").alias("seq"), F.lit(-1).alias("w"))
    )
    before = events_before(rows, events, "inventory_id", "rental_id", "_before", chunk=2 * US_PER_DAY)
    together = Window.partitionBy("inventory_id", "seq").orderBy("rental_id").rowsBetween(Window.unboundedPreceding, -1)
    at_once = F.coalesce(F.sum("w").over(together), F.lit(0))
    return (
        rows.withColumn("_same", at_once).join(before, "rental_id")
        .withColumn("still_out", (F.col("_before") + F.col("_same")).cast("long")).filter("still_out > 0")
        .select("rental_id", "inventory_id", "customer_id", "rental_date", "still_out")
    )


COPIES_RENTED_WHILE_OUT_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}
SELECT l.rental_id, l.inventory_id, l.customer_id, l.rental_date, COUNT(*) AS still_out
FROM cur l JOIN cur e ON e.inventory_id = l.inventory_id
 AND (e.rental_date < l.rental_date OR (e.rental_date = l.rental_date AND e.rental_id < l.rental_id))
 AND (e.return_date IS NULL OR e.return_date > l.rental_date)
GROUP BY ALL
"""


def next_film_rented(rental_current: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 5) -> DataFrame:
    """For each film the ``k`` films that customers most often rented right after it.

    Within a day, each rental is followed by the next one. A day's last rental
    is followed by the first one of the customer's next day with rentals.
    """
    copies = inventory.join(film.select("film_id"), "film_id", "left_semi").select("inventory_id", "film_id")
    rented = rental_current.select("rental_id", "rental_date", "inventory_id", "customer_id").join(copies, "inventory_id").select(
        "customer_id", "rental_date", "rental_id", "film_id", F.to_date("rental_date").alias("day"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("rental_date", "rental_id")
    inside = rented.select("film_id", F.lead("film_id").over(in_day).alias("next_film_id"))
    row = F.struct("rental_date", "rental_id", "film_id")
    days = rented.groupBy("customer_id", "day").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    across = days.select(
        F.col("last.film_id").alias("film_id"),
        F.lead("first.film_id").over(Window.partitionBy("customer_id").orderBy("day")).alias("next_film_id"))
    times = inside.unionByName(across).filter("next_film_id <> film_id").groupBy("film_id", "next_film_id").agg(
        F.count(F.lit(1)).alias("times"))
    rank = F.row_number().over(Window.partitionBy("film_id").orderBy(F.desc("times"), "next_film_id"))
    return times.withColumn("rn", rank).filter(F.col("rn") <= k).select("film_id", "rn", "next_film_id", "times")


NEXT_FILM_RENTED_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()},
p AS (SELECT i.film_id, LEAD(i.film_id) OVER (PARTITION BY c.customer_id ORDER BY c.rental_date, c.rental_id) AS next_film_id
      FROM cur c JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id),
n AS (SELECT film_id, next_film_id, COUNT(*) AS times FROM p WHERE next_film_id <> film_id GROUP BY ALL)
SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY times DESC, next_film_id) AS INT) AS rn, next_film_id, times
FROM n QUALIFY rn <= 5
"""


def customer_retention(rental_current: DataFrame) -> DataFrame:
    """Of the customers whose first rental fell in a month, how many rented in that and each later month."""
    active = rental_current.select("customer_id", month_label("rental_date").alias("rental_month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("rental_month").alias("cohort_month"))
    counts = active.join(first, "customer_id").groupBy("cohort_month", "rental_month").agg(F.count(F.lit(1)).alias("active"))
    # the months of the whole history: one row
    months = active.agg(F.collect_set("rental_month").alias("months"))
    sizes = counts.filter("cohort_month = rental_month").select("cohort_month", F.col("active").alias("customers"))
    later = F.filter("months", lambda month: month >= F.col("cohort_month"))
    grid = sizes.join(F.broadcast(months), F.lit(True)).select("cohort_month", "customers", F.explode(later).alias("rental_month"))
    return grid.join(counts, ["cohort_month", "rental_month"], "left").select(
        "cohort_month", "rental_month", "customers", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("active_share"))


CUSTOMER_RETENTION_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()},
a AS (SELECT DISTINCT customer_id, strftime(make_timestamp(epoch_us(rental_date)), '%Y-%m') AS m FROM cur),
f AS (SELECT customer_id, MIN(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, COUNT(*) AS customers FROM f GROUP BY 1),
n AS (SELECT f.c, a.m, COUNT(*) AS active FROM a JOIN f USING (customer_id) GROUP BY ALL)
SELECT s.c, g.m, s.customers, COALESCE(n.active, 0), COALESCE(n.active, 0) / s.customers
FROM s JOIN (SELECT DISTINCT m FROM a) g ON g.m >= s.c LEFT JOIN n ON n.c = s.c AND n.m = g.m
"""


def customer_statement(rental_current: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame) -> DataFrame:
    """Every charge and payment of each customer in time order, with the balance after it."""
    charges = with_due(rental_current, inventory, film).select(
        "customer_id", F.col("rental_date").alias("entry_ts"), F.lit("RENTAL").alias("kind"), F.col("rental_id").alias("entry_id"),
        (F.col("rental_rate") + F.col("days_late")).cast(MONEY).alias("amount"))
    paid = unique_payments(payment).select(
        "customer_id", F.col("payment_date").alias("entry_ts"), F.lit("PAYMENT").alias("kind"), F.col("payment_id").alias("entry_id"),
        (-F.col("amount")).cast(MONEY).alias("amount"))
    entries = charges.unionByName(paid).withColumn("day", F.to_date("entry_ts"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = entries.groupBy("customer_id", "day").agg(F.sum("amount").alias("_sum")).select(
        "customer_id", "day", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("entry_ts", F.desc("kind"), "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    return entries.withColumn("_inside", F.sum("amount").over(in_day)).join(days, ["customer_id", "day"]).select(
        "customer_id", "entry_ts", "kind", "entry_id", "amount", (F.col("_before") + F.col("_inside")).cast(MONEY).alias("balance"))


CUSTOMER_STATEMENT_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {DUE_CTE.strip()}, {UNIQUE_PAYMENTS_CTE.strip()},
e AS (
  SELECT customer_id, rental_date AS ts, 'RENTAL' AS kind, rental_id AS id, rental_rate
         + CASE WHEN epoch_us(return_date) > due_us THEN (epoch_us(return_date) - due_us) // 86400000000 ELSE 0 END AS amount FROM due
  UNION ALL SELECT customer_id, payment_date, 'PAYMENT', payment_id, -amount FROM pay)
SELECT customer_id, ts, kind, id, CAST(amount AS DECIMAL(18,2)),
       CAST(SUM(amount) OVER (PARTITION BY customer_id ORDER BY ts, kind DESC, id) AS DECIMAL(18,2)) FROM e
"""


def film_stockouts(
    inventory: DataFrame, rental_current: DataFrame, start: dt.datetime = dt.datetime(2022, 1, 1), end: dt.datetime = dt.datetime(2022, 8, 1)
) -> DataFrame:
    """For each film and store: copies, the most out at once and since when, and the hours in which all were out.

    A copy's overlapping rentals are joined first: a rental opens a new absence
    if it begins after all earlier ones have ended. Absences then add up per film and store.
    """
    low, high = F.unix_micros(utc_moment(start)), F.unix_micros(utc_moment(end))
    out = rental_current.select(
        "inventory_id", F.greatest(micros("rental_date"), low).alias("s"), F.least(micros("return_date"), high).alias("e")
    ).filter("s < e").withColumn("day", F.expr(f"s div {US_PER_DAY}"))
    earlier_days = Window.partitionBy("inventory_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = out.groupBy("inventory_id", "day").agg(F.max("e").alias("_e")).select("inventory_id", "day", F.max("_e").over(earlier_days).alias("_days"))
    in_day = Window.partitionBy("inventory_id", "day").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    opened = (
        out.withColumn("_before", F.max("e").over(in_day)).join(days, ["inventory_id", "day"])
        .select("inventory_id", "s", F.greatest("_before", "_days").alias("ended")).filter("ended IS NULL OR s > ended")
    )
    events = opened.select("inventory_id", F.explode(F.array(
        F.struct(F.col("s").alias("t"), F.lit(1).alias("d")), F.struct(F.col("ended").alias("t"), F.lit(-1).alias("d")))).alias("_x"))
    last = out.groupBy("inventory_id").agg(F.max("e").alias("t")).select("inventory_id", "t", F.lit(-1).alias("d"))
    moments = (
        events.select("inventory_id", "_x.*").filter("t IS NOT NULL").unionByName(last)
        .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .groupBy("film_id", "store_id", "t").agg(F.sum("d").alias("d"))
    )
    copies = inventory.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    by_time = Window.partitionBy("film_id", "store_id").orderBy("t")
    states = moments.select("film_id", "store_id", "t", F.sum("d").over(by_time).alias("n"), F.lead("t").over(by_time).alias("until"))
    hours = F.when(F.col("n") == F.col("copies"), F.col("until") - F.col("t"))
    found = states.filter("n > 0").join(copies, ["film_id", "store_id"]).groupBy("film_id", "store_id").agg(
        F.max(F.struct("n", (-F.col("t")).alias("t"))).alias("most"), F.sum(hours).alias("all_out"))
    return copies.join(found, ["film_id", "store_id"], "left").select(
        "film_id", "store_id", "copies", F.coalesce("most.n", F.lit(0)).cast("long").alias("most_out"),
        F.timestamp_micros(-F.col("most.t")).alias("most_out_from"),
        (F.coalesce("all_out", F.lit(0)) / F.lit(US_PER_HOUR)).alias("hours_all_out"))


FILM_STOCKOUTS_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()},
iv AS (SELECT i.film_id, i.store_id, c.inventory_id, GREATEST(epoch_us(rental_date), epoch_us(TIMESTAMPTZ '2022-01-01 00:00:00+00')) AS s,
              LEAST(epoch_us(return_date), epoch_us(TIMESTAMPTZ '2022-08-01 00:00:00+00')) AS e
       FROM cur c JOIN inventory i USING (inventory_id)),
ok AS (SELECT * FROM iv WHERE s < e),
b AS (SELECT film_id, store_id, s AS t FROM ok UNION SELECT film_id, store_id, e FROM ok),
g AS (SELECT *, LEAD(t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS nt FROM b),
n AS (SELECT g.film_id, g.store_id, t, nt, COUNT(DISTINCT inventory_id) AS n
      FROM g JOIN ok ON ok.film_id = g.film_id AND ok.store_id = g.store_id AND s <= t AND e > t GROUP BY ALL),
k AS (SELECT film_id, store_id, COUNT(*) AS copies FROM inventory GROUP BY ALL),
m AS (SELECT film_id, store_id, MAX(n) AS most FROM n GROUP BY ALL)
SELECT k.film_id, k.store_id, k.copies, COALESCE(MAX(m.most), 0), make_timestamp(MIN(t) FILTER (n.n = m.most)),
       COALESCE(SUM(nt - t) FILTER (n.n = k.copies), 0) / 3600000000
FROM k LEFT JOIN n USING (film_id, store_id) LEFT JOIN m USING (film_id, store_id) GROUP BY k.film_id, k.store_id, k.copies
"""
