"""Laws that tie the jobs together, checked on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentflow.operators import reports, stock
from rentflow.operators.rentals import current_rentals
from rentflow.operators.requests import (
    apply_returns,
    new_rental_rows,
    requests_of_kind,
    returned_images,
    with_batch_seq,
)
from rentflow.plans import requests as request_jobs
from rentflow.plans.catalog import Tables
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_in_and_out_of_stock_split_inventory(spark, scale):
    t = Tables(spark, data_dir(scale))
    inside = {r.inventory_id for r in stock.film_in_stock(t.inventory, t.current).collect()}
    out = {r.inventory_id for r in stock.film_not_in_stock(t.inventory, t.current).collect()}
    every = {r.inventory_id for r in t.inventory.collect()}
    assert not inside & out and inside | out == every


@pytest.mark.parametrize("scale", SCALES)
def test_available_counts_equal_in_stock_copies(spark, scale):
    t = Tables(spark, data_dir(scale))
    counted = {r.store_id: r.available_inventory_count
               for r in reports.available_inventory(t.inventory, t.current).collect()}
    by_store = (
        stock.film_in_stock(t.inventory, t.current).groupBy("store_id").count().collect()
    )
    assert counted == {r.store_id: r["count"] for r in by_store}


@pytest.mark.parametrize("scale", SCALES)
def test_returns_twice_equal_once(spark, scale):
    t = Tables(spark, data_dir(scale))
    returns = with_batch_seq(requests_of_kind(t.rental_request, "return"))
    first, returned = apply_returns(returns, t.current)
    after = current_rentals(t.rental.unionByName(returned_images(returned)))
    again, returned_again = apply_returns(returns, after)
    assert returned_again.count() == 0
    before = {r.request_id: (r.status, r.return_date) for r in first.collect()}
    second = {r.request_id: (r.status, r.return_date) for r in again.collect()}
    for rid, (status, ret) in before.items():
        if status in ("RETURNED", "ALREADY_RETURNED"):
            assert second[rid] == ("ALREADY_RETURNED", ret)
        else:
            assert second[rid] == (status, ret)


@pytest.mark.parametrize("scale", SCALES)
def test_admitted_rentals_add_no_double_booking(spark, scale):
    t, decided = request_jobs.decide_rentals(spark, data_dir(scale))
    before = {r.inventory_id for r in reports.double_booked_inventory(t.current).collect()}
    grown = current_rentals(t.rental.unionByName(new_rental_rows(decided)))
    after = {r.inventory_id for r in reports.double_booked_inventory(grown).collect()}
    assert after == before
    open_counts = (
        grown.filter(F.col("return_date").isNull()).groupBy("customer_id").count()
        .join(decided.filter(F.col("status") == "CREATED").select("customer_id").distinct(),
              "customer_id", "left_semi")
    )
    assert open_counts.filter(F.col("count") > 3).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_validation_accounts_for_every_raw_request(spark, scale):
    from rentflow.operators.requests import validate_requests

    raw = Tables(spark, data_dir(scale)).rental_request
    valid, set_aside, reasons = validate_requests(raw)
    total = reasons.agg(F.sum("n")).first()[0] or 0
    assert set_aside.count() == total
    assert valid.count() + set_aside.count() == raw.count()
    assert valid.select("request_id").distinct().count() == valid.count()
