"""Deletes in the change set and audit replay; key changes carried into children.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from rentflow.operators import changes, integrity
from rentflow.schema import SCHEMAS

T0 = dt.datetime(2022, 5, 1)


def rentals(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["rental"])


def test_delete_is_audited_and_replayed(spark):
    start = rentals(spark, [(1, T0, 1, 1, None, 1, T0), (2, T0, 2, 1, None, 1, T0)])
    kept, deleted = changes.delete_changes(start, spark.createDataFrame([(2,)], "rental_id long"),
                                           "rental_id")
    assert [r.rental_id for r in kept.collect()] == [1]
    audit = changes.audit_changes(deleted, "rental_id", "rental", user_name="clerk").collect()
    assert len(audit) == 1 and audit[0].operation == "DELETE"
    assert audit[0].new_data is None and json.loads(audit[0].old_data)["rental_id"] == 2
    replayed = changes.replay_audit(start, spark.createDataFrame(audit, changes.AUDIT_SCHEMA),
                                    "rental_id", "rental")
    assert sorted(r.rental_id for r in replayed.collect()) == [1]


def test_upsert_keeps_latest_change_per_key(spark):
    target = rentals(spark, [(1, T0, 1, 1, None, 1, T0)])
    later = T0 + dt.timedelta(days=1)
    ch = rentals(spark, [(1, T0, 1, 1, later, 1, later), (1, T0, 1, 1, None, 1, T0 + dt.timedelta(hours=1)),
                         (5, later, 3, 2, None, 1, later)])
    merged, cs = changes.apply_changes(target, ch, "rental_id")
    got = {r.rental_id: (r.return_date, r.last_update) for r in merged.collect()}
    assert got == {1: (later, later), 5: (None, later)}
    ops = {r.rental_id: r.operation for r in cs.collect()}
    assert ops == {1: "UPDATE", 5: "INSERT"}


def test_cascade_carries_and_refuses(spark):
    stamp = dt.datetime(2022, 8, 1)
    store = spark.createDataFrame([(1, 10, 100, T0), (2, 11, 101, T0)], SCHEMAS["store"])
    staff = spark.createDataFrame([(10, "A", "B", 100, None, 2, True, "a", None, None, T0)],
                                  SCHEMAS["staff"])
    renter = spark.createDataFrame(
        [(7, 1, "C", "D", None, 100, True, T0.date(), 1, T0), (8, 2, "E", "F", None, 100, True,
                                                              T0.date(), 1, T0)], SCHEMAS["renter"])
    inventory = spark.createDataFrame([(50, 1, 1, T0), (51, 1, 2, T0)], SCHEMAS["inventory"])
    tables = {"store": store, "staff": staff, "renter": renter, "inventory": inventory}
    id_map = spark.createDataFrame([(1, 91), (2, 92)], "old_id long, new_id long")
    new, report = integrity.cascade_key_update(tables, "store", id_map, F.lit(stamp))
    # Store 2 is named by staff.store_id, which refuses key changes; store 1 moves.
    assert sorted(r.store_id for r in new["store"].collect()) == [2, 91]
    assert {r.customer_id: r.store_id for r in new["renter"].collect()} == {7: 91, 8: 2}
    assert {r.inventory_id: r.store_id for r in new["inventory"].collect()} == {50: 91, 51: 2}
    stamps = {r.inventory_id: r.last_update for r in new["inventory"].collect()}
    assert stamps == {50: stamp, 51: T0}
    rows = {(r.table_name, r.column_name, r.action): r.rows for r in report.collect()}
    assert rows[("store", "store_id", "UPDATE")] == 1
    assert rows[("store", "store_id", "REFUSE")] == 1
    assert rows[("staff", "store_id", "REFUSE")] == 1
    assert rows[("renter", "store_id", "CASCADE")] == 1


def test_cascade_refuses_new_ids_in_use(spark):
    store = spark.createDataFrame([(k, 10, 100, T0) for k in (1, 2, 3, 4)], SCHEMAS["store"])
    # 1 asks for the id of store 2; 3 and 4 ask for the same id; 2 keeps its own.
    id_map = spark.createDataFrame([(1, 2), (2, 2), (3, 90), (4, 90)], "old_id long, new_id long")
    new, _ = integrity.cascade_key_update({"store": store}, "store", id_map)
    assert sorted(r.store_id for r in new["store"].collect()) == [1, 2, 3, 4]
