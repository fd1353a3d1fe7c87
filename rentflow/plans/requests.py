"""Request jobs: admit rents, apply returns and payments, and the single-rule checks.

Each job reads the request feed and the tables of a folder, decides the batch
and writes its effects to a fresh run folder under the shared checkpoint
folder: the updated rental table, where reports can read it, new payments, audit
rows, and the outcomes it returns. Source tables are never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions.expressions import JSON_OPTIONS
from rentflow.operators.changes import AUDIT_SCHEMA
from rentflow.operators.ordering import ordinal
from rentflow.operators.requests import (
    admit_rentals,
    apply_payments,
    apply_returns,
    check_open_rental_cap as cap_rule,
    insert_if_absent,
    new_payment_rows,
    new_rental_rows,
    requests_of_kind,
    stamp_last_update as stamp_rule,
    validate_requests,
    with_batch_seq,
)
from rentflow.plans.catalog import Tables
from rentflow.schema import CREATED, RENTAL_COLUMNS, SCHEMAS
from rentflow.session import ensure_checkpoint_dir, run_dir
from rentflow.sources.sinks import publish_tables, write_payments_by_month


def _max_id(df: DataFrame, col: str) -> F.Column:
    value = df.agg(F.max(col)).first()[0]
    return F.lit(int(value or 0)).cast("long")


def _audit(rows: DataFrame, start: int = 0) -> DataFrame:
    """Number audit rows (with seq, ts, operation, old, new) in request order."""
    out = rows.select(
        "seq",
        F.col("ts").cast("timestamp_ntz").alias("event_ts"),
        F.lit("rental").alias("table_name"),
        "operation",
        F.when(F.col("old").isNotNull(), F.to_json("old", JSON_OPTIONS)).alias("old_data"),
        F.to_json("new", JSON_OPTIONS).alias("new_data"),
        F.session_user().alias("user_name"),
    )
    return ordinal(out, ["seq"], "log_id", start).select(*[f.name for f in AUDIT_SCHEMA.fields])


def decide_rentals(spark: SparkSession, folder: str) -> tuple[Tables, DataFrame]:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    rents = with_batch_seq(requests_of_kind(t.rental_request, "rent"))
    decided = admit_rentals(
        rents, t.current, t.inventory, t.renter, t.staff, _max_id(t.rental, "rental_id")
    ).checkpoint()
    return t, decided


def apply_rental_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Admit the rent requests; publish the rental table with the created rentals, and write their INSERT audit rows."""
    t, decided = decide_rentals(spark, folder)
    out = run_dir(spark, "apply_rental_requests")
    publish_tables({"rental": t.current.unionByName(new_rental_rows(decided))}, f"{out}/tables")
    inserts = decided.filter(F.col("status") == CREATED).select(
        "seq", "ts", F.lit("INSERT").alias("operation"),
        F.lit(None).cast(SCHEMAS["rental"]).alias("old"),
        F.struct(
            "rental_id", F.col("ts").alias("rental_date"), "inventory_id", "customer_id",
            F.lit(None).cast("timestamp").alias("return_date"), "staff_id",
            F.col("ts").alias("last_update"),
        ).alias("new"),
    )
    _audit(inserts).write.parquet(f"{out}/audit_log")
    decided.select("request_id", "status", "rental_id").write.parquet(f"{out}/outcome")
    return spark.read.parquet(f"{out}/outcome")


def assign_rental_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New rental ids of the created rentals: above every existing id, increasing in order."""
    _, decided = decide_rentals(spark, folder)
    return decided.filter(F.col("status") == CREATED).select("request_id", "rental_id")


def decide_returns(spark: SparkSession, folder: str) -> tuple[Tables, DataFrame, DataFrame]:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    returns = with_batch_seq(requests_of_kind(t.rental_request, "return"))
    outcomes, returned = apply_returns(returns, t.current)
    return t, outcomes.checkpoint(), returned.checkpoint()


def apply_return_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the return requests; publish the updated rental table, and write its UPDATE audit rows."""
    t, outcomes, returned = decide_returns(spark, folder)
    out = run_dir(spark, "apply_return_requests")
    publish_tables({"rental": stamp_rule(t.current, returned)}, f"{out}/tables")
    updates = returned.select(
        "seq", "ts", F.lit("UPDATE").alias("operation"), "old",
        F.struct(
            "old.rental_id", "old.rental_date", "old.inventory_id", "old.customer_id",
            F.col("ts").alias("return_date"), "old.staff_id", F.col("ts").alias("last_update"),
        ).alias("new"),
    )
    _audit(updates).write.parquet(f"{out}/audit_log")
    outcomes.select("request_id", "status", "rental_id", "return_date").write.parquet(
        f"{out}/outcome"
    )
    return spark.read.parquet(f"{out}/outcome")


def stamp_last_update(spark: SparkSession, folder: str) -> DataFrame:
    """The rental table after the return batch: returned rows stamped with the request ts."""
    t, _, returned = decide_returns(spark, folder)
    return stamp_rule(t.current, returned).select("rental_id", "return_date", "last_update")


def apply_payment_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Record the payment requests; append created payments to their month folders."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    pays = with_batch_seq(requests_of_kind(t.rental_request, "pay"))
    lookup = t.current.select(
        "rental_id", "customer_id", F.lit(None).cast("long").alias("created_seq")
    )
    decided = apply_payments(
        pays, lookup, t.renter, t.staff, _max_id(t.payment, "payment_id")
    ).checkpoint()
    out = run_dir(spark, "apply_payment_requests")
    write_payments_by_month(new_payment_rows(decided), f"{out}/payment_appended")
    decided.select("request_id", "status", "payment_id", "amount").write.parquet(f"{out}/outcome")
    return spark.read.parquet(f"{out}/outcome")


def check_open_rental_cap(spark: SparkSession, folder: str) -> DataFrame:
    """The cap of three open rentals applied alone to the batch of new rent rows."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    rows = requests_of_kind(t.rental_request, "rent").filter(F.col("customer_id").isNotNull())
    return cap_rule(rows, t.current)


def insert_rental_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Conditional insert of rentals; inserted rows get new ids and are appended."""
    t = Tables(spark, folder)
    inserted = insert_if_absent(requests_of_kind(t.rental_request, "rent"), t.current, t.inventory)
    ensure_checkpoint_dir(spark)
    inserted = inserted.checkpoint()
    out = run_dir(spark, "insert_rental_if_absent")
    keyed = ordinal(inserted, ["rental_date", "request_id"], "rental_id", _max_id(t.rental, "rental_id"))
    keyed.select(
        "rental_id", "rental_date", "inventory_id", "customer_id",
        F.lit(None).cast("timestamp").alias("return_date"), "staff_id",
        F.col("rental_date").alias("last_update"),
    ).select(*RENTAL_COLUMNS).write.parquet(f"{out}/rental_appended")
    inserted.write.parquet(f"{out}/inserted")
    return spark.read.parquet(f"{out}/inserted")


def validate_rental_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine repeated, unknown-kind and incomplete requests; pass the rest on."""
    t = Tables(spark, folder)
    valid, set_aside, reasons = validate_requests(t.rental_request)
    out = run_dir(spark, "validate_rental_requests")
    valid.write.parquet(f"{out}/valid")
    set_aside.write.parquet(f"{out}/quarantine")
    reasons.write.parquet(f"{out}/reasons")
    return spark.read.parquet(f"{out}/reasons")
