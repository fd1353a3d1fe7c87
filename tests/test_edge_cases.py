"""Hand-worked cases on small made-up tables (every row here is invented for the test)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentflow.functions.expressions import group_concat
from rentflow.operators import billing, changes, integrity, reports, requests, stock, views
from rentflow.operators.rentals import current_rentals
from rentflow.schema import SCHEMAS

T0 = dt.datetime(2022, 3, 1)


def frame(spark, table, rows):
    """Rows as dicts; missing columns are NULL."""
    names = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def rental(rid, inv, cust, start, ret=None, lu=None):
    return {"rental_id": rid, "rental_date": start, "inventory_id": inv, "customer_id": cust,
            "return_date": ret, "staff_id": 1, "last_update": lu or ret or start}


def film(fid, duration=3, rate="2.99", title=None):
    return {"film_id": fid, "title": title or f"F{fid}", "language_id": 1,
            "rental_duration": duration, "rental_rate": Decimal(rate),
            "replacement_cost": Decimal("9.99"), "last_update": T0}


def payment(pid, cust, amount, when, rental_id=None):
    return {"payment_id": pid, "customer_id": cust, "staff_id": 1, "rental_id": rental_id,
            "amount": Decimal(amount), "payment_date": when}


def renter(cid, first="A", last="B"):
    return {"customer_id": cid, "store_id": 1, "first_name": first, "last_name": last,
            "address_id": 1, "activebool": True, "create_date": T0.date(), "last_update": T0}


def inv(iid, fid=1, store=1):
    return {"inventory_id": iid, "film_id": fid, "store_id": store, "last_update": T0}


def test_top_customers_ties_share_rank_and_limit_cuts(spark):
    pays = [payment(1, 1, "30.00", T0), payment(2, 2, "20.00", T0), payment(3, 3, "20.00", T0),
            payment(4, 4, "10.00", T0)]
    p = frame(spark, "payment", pays)
    r = frame(spark, "renter", [renter(i) for i in range(1, 5)])
    got = [(x.rank, x.customer_id) for x in reports.top_customers(p, r, n=4).collect()]
    assert got == [(1, 1), (2, 2), (2, 3), (4, 4)]
    got = [(x.rank, x.customer_id) for x in reports.top_customers(p, r, n=2).collect()]
    assert got == [(1, 1), (2, 2)]


def test_top_films_ties_keep_lowest_film_ids(spark):
    invs = [inv(i, fid=i) for i in range(1, 5)]
    rents = [rental(i, i, 1, T0) for i in range(1, 5)]
    out = reports.top_films_per_store(
        current_rentals(frame(spark, "rental", rents)), frame(spark, "inventory", invs),
        frame(spark, "film", [film(i) for i in range(1, 5)]), k=3,
    )
    assert sorted((x.film_id, x.rn) for x in out.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_store_with_every_copy_out_has_no_row(spark):
    invs = [inv(1, store=1), inv(2, store=2)]
    rents = [rental(1, 1, 1, T0)]
    out = reports.available_inventory(frame(spark, "inventory", invs),
                                      current_rentals(frame(spark, "rental", rents)))
    assert [(x.store_id, x.available_inventory_count) for x in out.collect()] == [(2, 1)]


def test_lateness_counts_whole_days(spark):
    h = dt.timedelta(hours=1)
    rents = [rental(1, 1, 1, T0, T0 + 72 * h), rental(2, 1, 1, T0, T0 + 73 * h),
             rental(3, 1, 1, T0, T0 + 121 * h), rental(4, 1, 1, T0)]
    fc = spark.createDataFrame([(1, 5, "Drama", T0)], SCHEMAS["film_category"])
    out = reports.late_rentals_by_category(
        current_rentals(frame(spark, "rental", rents)), frame(spark, "inventory", [inv(1)]),
        frame(spark, "film", [film(1, duration=3)]), fc,
    ).collect()
    assert [(x.category_id, x.late_rentals, x.avg_days_late) for x in out] == [(5, 2, 1.0)]


def test_duplicate_payments_use_the_calendar_day(spark):
    day = dt.datetime(2022, 3, 5)
    pays = [payment(1, 1, "4.99", day), payment(2, 1, "4.99", day + dt.timedelta(hours=23, minutes=59)),
            payment(3, 1, "4.99", day + dt.timedelta(days=1)), payment(3, 1, "4.99", day + dt.timedelta(days=1))]
    out = reports.duplicate_payments(frame(spark, "payment", pays)).collect()
    assert sorted(x.payment_id for x in out) == [1, 2]


def test_open_overdue_rentals_are_not_late_returns(spark):
    rents = [rental(1, 1, 1, T0, T0 + dt.timedelta(days=5)), rental(2, 1, 1, T0, T0 + dt.timedelta(days=6)),
             rental(3, 1, 1, T0)]
    out = reports.at_risk_customers(
        current_rentals(frame(spark, "rental", rents)), frame(spark, "inventory", [inv(1)]),
        frame(spark, "film", [film(1)]), frame(spark, "renter", [renter(1)]), min_late=3,
    )
    assert out.count() == 0


def test_double_booking_and_holder(spark):
    rents = [rental(9, 1, 7, T0), rental(4, 1, 8, T0)]
    cur = current_rentals(frame(spark, "rental", rents))
    row = reports.double_booked_inventory(cur).collect()[0]
    assert (row.inventory_id, row.active_rentals_count, row.rental_ids) == (1, 2, [4, 9])
    holder = stock.inventory_held_by_customer(frame(spark, "inventory", [inv(1)]), cur).collect()[0]
    assert holder.customer_id == 8


def test_latest_image_wins(spark):
    rents = [rental(1, 1, 1, T0, None, lu=T0), rental(1, 1, 1, T0, T0 + dt.timedelta(days=1))]
    cur = current_rentals(frame(spark, "rental", rents)).collect()
    assert len(cur) == 1 and cur[0].return_date == T0 + dt.timedelta(days=1)


def test_actor_info_groups_by_category(spark):
    actors = spark.createDataFrame([(1, "A", "X", T0), (2, "B", "Y", T0)], SCHEMAS["actor"])
    fa = spark.createDataFrame([(1, 1, T0), (1, 2, T0), (1, 3, T0)], SCHEMAS["film_actor"])
    fc = spark.createDataFrame([(1, 2, "Drama", T0), (2, 2, "Drama", T0), (3, 1, "Action", T0)],
                               SCHEMAS["film_category"])
    films = frame(spark, "film", [film(1, title="B"), film(2, title="A"), film(3, title="C")])
    got = {x.actor_id: x.film_info for x in views.actor_info(actors, fa, fc, films).collect()}
    assert got == {1: "Action: C, Drama: A, B", 2: None}


def test_recased_names_run_together(spark):
    actors = spark.createDataFrame([(1, "MARY ANN", "LEE", T0)], SCHEMAS["actor"])
    fa = spark.createDataFrame([(1, 1, T0)], SCHEMAS["film_actor"])
    fc = spark.createDataFrame([(1, 1, "Drama", T0)], SCHEMAS["film_category"])
    out = views.film_list_formatted(frame(spark, "film", [film(1)]), fc, fa, actors).collect()
    assert out[0].actors == "Mary annLee"


def test_sales_count_in_each_category(spark):
    pays = frame(spark, "payment", [payment(1, 1, "5.00", T0, rental_id=1)])
    cur = current_rentals(frame(spark, "rental", [rental(1, 1, 1, T0)]))
    fc = spark.createDataFrame([(1, 1, "Drama", T0), (1, 2, "Comedy", T0)], SCHEMAS["film_category"])
    out = views.sales_by_film_category(pays, cur, frame(spark, "inventory", [inv(1)]), fc).collect()
    assert sorted((x.category, x.total_sales) for x in out) == [
        ("Comedy", Decimal("5.00")), ("Drama", Decimal("5.00"))]


def test_unknown_copy_is_in_stock(spark):
    ids = spark.createDataFrame([(999,)], "inventory_id long")
    cur = current_rentals(frame(spark, "rental", [rental(1, 1, 1, T0)]))
    assert stock.in_stock(ids, cur).collect()[0].in_stock is True


def test_balance_example(spark):
    rents = [rental(1, 1, 1, T0, T0 + dt.timedelta(hours=121))]
    out = billing.customer_balance(
        frame(spark, "renter", [renter(1)]), current_rentals(frame(spark, "rental", rents)),
        frame(spark, "inventory", [inv(1)]), frame(spark, "film", [film(1, 3, "2.99")]),
        frame(spark, "payment", [payment(1, 1, "1.00", T0)]), as_of="2022-08-01 00:00:00",
    ).collect()[0]
    assert (out.rental_fees, out.late_fees, out.payments, out.balance) == (
        Decimal("2.99"), Decimal("2.00"), Decimal("1.00"), Decimal("3.99"))


def test_rewards_thresholds_are_strict(spark):
    april = dt.datetime(2022, 4, 10)
    r = frame(spark, "renter", [renter(1)])
    three = [payment(i, 1, "5.00", april) for i in (1, 2, 3)]
    assert billing.rewards_report(r, frame(spark, "payment", three), 2, "15.00",
                                  dt.date(2022, 7, 15)).count() == 0
    three[2]["amount"] = Decimal("5.01")
    assert billing.rewards_report(r, frame(spark, "payment", three), 2, "15.00",
                                  dt.date(2022, 7, 15)).count() == 1
    with pytest.raises(ValueError):
        billing.rewards_report(r, frame(spark, "payment", three), 0, "15.00")


def test_group_concat_rules(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (2, None), (3, "")], "g int, x string")
    got = {r.g: r.c for r in df.groupBy("g").agg(group_concat("x").alias("c")).collect()}
    assert got == {1: "a, b", 2: None, 3: ""}


def test_payment_amount_rounding(spark):
    reqs = spark.createDataFrame(
        [(1, T0, "pay", 1, None, 1, None, -1.0), (2, T0, "pay", 1, None, 1, None, 2.675),
         (3, T0, "pay", 1, None, 1, None, 999.995)], SCHEMAS["rental_request"],
    ).withColumn("seq", F.col("request_id"))
    lookup = spark.createDataFrame([], "rental_id long, customer_id long, created_seq long")
    out = requests.apply_payments(reqs, lookup, frame(spark, "renter", [renter(1)]),
                                  spark.createDataFrame([(1, "S", "T", 1, None, 1, True, "s", None, None, T0)],
                                                        SCHEMAS["staff"]), 0)
    got = {r.request_id: (r.status, r.amount) for r in out.collect()}
    assert got == {1: ("CREATED", Decimal("-1.00")), 2: ("CREATED", Decimal("2.68")),
                   3: ("AMOUNT_OUT_OF_RANGE", None)}


def test_insert_image_keeps_null_return_date(spark):
    target = frame(spark, "rental", [])
    new = frame(spark, "rental", [rental(5, 1, 1, T0)])
    _, cs = changes.apply_changes(target, new, "rental_id")
    row = changes.audit_changes(cs, "rental_id", "rental", user_name="clerk").collect()[0]
    assert row.operation == "INSERT" and row.old_data is None
    image = json.loads(row.new_data)
    assert image["return_date"] is None and image["rental_date"] == "2022-03-01T00:00:00.000000Z"


def test_year_domain_limits(spark):
    films = frame(spark, "film", [{**film(i), "release_year": y}
                                  for i, y in enumerate([1900, 1901, 2155, 2156, None], 1)])
    out = integrity.check_domains(films, frame(spark, "payment", []))
    assert sorted(x.value for x in out.filter(F.col("column_name") == "release_year").collect()) == [
        "1900", "2156"]


def test_repeated_return_succeeds_without_change(spark):
    cur = current_rentals(frame(spark, "rental", [rental(1, 1, 1, T0)]))
    reqs = spark.createDataFrame(
        [(1, T0 + dt.timedelta(days=1), "return", None, None, None, 1, None),
         (2, T0 + dt.timedelta(days=2), "return", None, None, None, 1, None)],
        SCHEMAS["rental_request"],
    ).withColumn("seq", F.col("request_id"))
    outcomes, returned = requests.apply_returns(reqs, cur)
    got = {r.request_id: (r.status, r.return_date) for r in outcomes.collect()}
    first = T0 + dt.timedelta(days=1)
    assert got == {1: ("RETURNED", first), 2: ("ALREADY_RETURNED", first)}
    assert returned.count() == 1


def test_payment_for_another_customers_rental(spark):
    lookup = spark.createDataFrame([(1, 1, None)], "rental_id long, customer_id long, created_seq long")
    reqs = spark.createDataFrame([(1, T0, "pay", 2, None, 1, 1, 5.0)], SCHEMAS["rental_request"]) \
        .withColumn("seq", F.col("request_id"))
    staff = spark.createDataFrame([(1, "S", "T", 1, None, 1, True, "s", None, None, T0)], SCHEMAS["staff"])
    out = requests.apply_payments(reqs, lookup, frame(spark, "renter", [renter(1), renter(2)]), staff, 0)
    assert out.collect()[0].status == "WRONG_CUSTOMER"


def test_references_are_counted_in_tasks_of_bounded_size(spark):
    """Ids in a row take few bytes in a shuffle; a task still gets few of them, and one id that many rows name is counted whole."""
    ids = spark.range(1, 40_001)
    tables = {
        "inventory": ids.select(F.col("id").alias("inventory_id"), F.lit(7).cast("long").alias("film_id"), F.lit(None).cast("long").alias("store_id")),
        "film": spark.createDataFrame([(7,), (8,)], "film_id long"),
        "rental": ids.select("id", (F.col("id") + 10).alias("inventory_id"), F.lit(None).cast("long").alias("customer_id"),
                             F.lit(None).cast("long").alias("staff_id")).withColumnRenamed("id", "rental_id"),
    }
    found, _ = integrity.references(tables, rows_per_task=5_000)
    sizes = found.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in sizes) <= 10_000
    missing = {tuple(r) for r in integrity.check_foreign_keys(tables).collect()}
    assert missing == {("rental.inventory_id", 40_000 + k, 1) for k in range(1, 11)}
    kept = {tuple(r) for r in integrity.restrict_delete(tables).filter("table_name = 'film' or allowed and table_name = 'inventory'").collect()}
    assert kept == {("film", 7, False, 40_000), ("film", 8, True, 0)} | {("inventory", k, True, 0) for k in range(1, 11)}
