"""Plan properties: no Python on rows, no cartesian products, pushed filters, pruned months."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from rentflow.operators import text
from rentflow.plans import catalog, tables
from rentflow.sources import sinks
from rentflow.sources.tables import scan_table
from tests.conftest import data_dir

JOBS = [
    catalog.top_customers, catalog.top_films_per_store, catalog.available_inventory,
    catalog.late_rentals_by_category, catalog.duplicate_payments, catalog.at_risk_customers,
    catalog.double_booked_inventory, catalog.customer_balance, catalog.rewards_report,
    catalog.actor_info, catalog.film_list_formatted, catalog.sales_by_store,
    catalog.build_film_term_index, catalog.search_films, catalog.monthly_revenue_by_store,
    catalog.copy_utilization, catalog.daily_store_activity, tables.check_foreign_keys,
    tables.restrict_delete, tables.check_unique_keys,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_rewards_month_reaches_the_scan(spark):
    plan = plan_text(catalog.rewards_report(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date" in plan


def test_payment_range_reads_only_overlapping_months(spark, scratch):
    path = f"{scratch}/payments-{uuid.uuid4().hex}"
    pay = spark.read.parquet(f"{data_dir('sf0.001')}/payment.parquet")
    sinks.write_payments_by_month(pay, path)
    df = sinks.scan_payments(spark, path, dt.datetime(2022, 3, 1), dt.datetime(2022, 5, 1))
    plan = plan_text(df)
    assert "PartitionFilters: [payment_month" in plan
    assert "IN (2022-03,2022-04)]" in plan
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date" in plan


def test_month_boundaries(spark, scratch):
    # Made-up payments for the test, one second either side of a month boundary.
    rows = [
        (1, 1, 1, None, "1.00", dt.datetime(2022, 3, 31, 23, 59, 59)),
        (2, 1, 1, None, "2.00", dt.datetime(2022, 4, 1, 0, 0, 0)),
        (3, 1, 1, None, "3.00", dt.datetime(2021, 12, 31, 23, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "payment_id long, customer_id long, staff_id long, "
                                     "rental_id long, amount string, payment_date timestamp")
    df = df.withColumn("amount", df.amount.cast("decimal(5,2)"))
    path = f"{scratch}/months-{uuid.uuid4().hex}"
    sinks.write_payments_by_month(df, path)
    got = {r.payment_id: r.payment_month for r in sinks.read_payments_by_month(spark, path).collect()}
    assert got == {1: "2022-03", 2: "2022-04", 3: "2021-12"}


def test_snapshot_refresh_replaces_whole_and_fails_before_first(spark, scratch):
    path = f"{scratch}/snapshot-{uuid.uuid4().hex}"
    with pytest.raises(FileNotFoundError):
        sinks.read_snapshot(spark, path)
    sinks.refresh_snapshot(spark.createDataFrame([("a", 1), ("b", 2)], "category string, n int"), path)
    sinks.refresh_snapshot(spark.createDataFrame([("c", 3)], "category string, n int"), path)
    assert [tuple(r) for r in sinks.read_snapshot(spark, path).collect()] == [("c", 3)]


def test_admission_plan_stays_in_the_jvm(spark):
    from rentflow.plans import requests as request_jobs

    _, decided = request_jobs.decide_rentals(spark, data_dir("sf0.001"))
    plan = plan_text(decided)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_jobs_use_utc_days_whatever_the_session_zone(spark):
    folder = data_dir("sf0.001")
    want = sorted(catalog.daily_store_activity(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(catalog.daily_store_activity(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_term_index_follows_changed_films(spark, tmp_path):
    film = scan_table(spark, data_dir("odd"), "film")
    path = str(tmp_path / "index")
    later = F.col("last_update") + F.expr("INTERVAL 1 DAY")
    changed = film.filter("film_id % 10 = 3").withColumn("title", F.lit("a made-up lantern")).withColumn("last_update", later)
    for name, rows in (("before", film.filter("film_id % 10 <> 5")),
                       ("after", film.filter("film_id % 10 NOT IN (3, 7)").unionByName(changed))):
        rows.write.parquet(f"{tmp_path}/{name}/film.parquet")
        now = spark.read.parquet(f"{tmp_path}/{name}/film.parquet")
        found = tables.refresh_term_index(spark, f"{tmp_path}/{name}", path)
        assert sorted(found.collect()) == sorted(text.build_term_index(now).collect())
