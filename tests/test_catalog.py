"""Names registered for SQL give the same answers as the DataFrame jobs."""

from __future__ import annotations

import pytest

from rentflow.functions.catalog import FUNCTION_NAMES, VIEW_NAMES, catalog_check, register_sql
from rentflow.plans import catalog, tables
from rentflow.schema import RENTAL_TABLES
from rentflow.sources.tables import load_tables
from tests.conftest import data_dir


def test_sql_names_match_jobs(spark):
    folder = data_dir("sf0.01")
    names = register_sql(spark, load_tables(spark, folder, RENTAL_TABLES))
    assert set(VIEW_NAMES) <= set(names)
    listed = {f.name for f in spark.catalog.listFunctions()}
    assert set(FUNCTION_NAMES) <= listed

    by_sql = spark.sql(
        "SELECT inventory_id, inventory_in_stock(inventory_id) AS in_stock FROM inventory"
    ).collect()
    assert sorted(by_sql) == sorted(catalog.inventory_in_stock(spark, folder).collect())

    held = spark.sql(
        "SELECT inventory_id, inventory_held_by_customer(inventory_id) AS customer_id FROM inventory"
    ).collect()
    assert sorted(held, key=str) == sorted(catalog.inventory_held_by_customer(spark, folder).collect(), key=str)

    pick = spark.sql("SELECT film_id, store_id FROM inventory ORDER BY inventory_id LIMIT 1").first()
    ids = {r.inventory_id for r in spark.sql(
        f"SELECT * FROM film_in_stock({pick.film_id}, {pick.store_id})").collect()}
    job = {r.inventory_id for r in catalog.film_in_stock(spark, folder).collect()
           if r.film_id == pick.film_id and r.store_id == pick.store_id}
    assert ids == job

    assert spark.sql("SELECT COUNT(*) FROM top_customers").first()[0] == 10
    assert sorted(spark.sql("SELECT * FROM sales_by_store").collect()) == sorted(
        catalog.sales_by_store(spark, folder).collect())

    owed = spark.sql("SELECT customer_id, get_customer_balance(customer_id, TIMESTAMP '2022-08-01 00:00:00') AS balance FROM renter")
    assert sorted(owed.collect()) == sorted(catalog.customer_balance(spark, folder).select("customer_id", "balance").collect())
    rewarded = spark.sql("SELECT * FROM rewards_report(2, 15.00, DATE '2022-07-15')")
    by_job = catalog.rewards_report(spark, folder)
    assert rewarded.columns == by_job.columns
    assert sorted(rewarded.collect()) == sorted(by_job.collect())
    for purchases, amount in ((0, 15), (2, 0)):
        with pytest.raises(Exception, match="must not be 0"):
            spark.sql(f"SELECT * FROM rewards_report({purchases}, {amount}, DATE '1999-07-15')").collect()

    called = {(r.kind, r.name) for r in catalog_check(spark, names).collect()}
    # every registered view and function is called by name
    assert called == {("view", n) for n in names} | {("function", n) for n in FUNCTION_NAMES}


def test_registered_views_share_one_reduced_rental_log(spark):
    folder = data_dir("sf0.001")
    register_sql(spark, load_tables(spark, folder, RENTAL_TABLES))
    expected = {(r.kind, r.name, r.rows) for r in catalog_check(spark, VIEW_NAMES).collect()}
    found = tables.register_sql_catalog(spark, folder)
    assert {(r.kind, r.name, r.rows) for r in found.collect()} == expected
    for name in VIEW_NAMES:
        assert not any(file.endswith("/sf0.001/rental.parquet") for file in spark.table(name).inputFiles()), name
