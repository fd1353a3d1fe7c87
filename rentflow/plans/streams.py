"""Streaming jobs run to completion over the files present (``availableNow``).

Each job streams one table of the folder, keeps its state and checkpoint in a
fresh run folder, and returns its result read back from that state. The same
writers run unchanged with a processing-time trigger on a live feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators.changes import AUDIT_SCHEMA
from rentflow.operators.requests import answers
from rentflow.plans.catalog import Tables
from rentflow.schema import SCHEMAS
from rentflow.session import ensure_checkpoint_dir, run_dir, use_utc
from rentflow.sources import sinks
from rentflow.sources.tables import scan_table
from rentflow.streaming import payments as pay_stream
from rentflow.streaming import rentals as image_stream
from rentflow.streaming.requests import OUTCOME_SCHEMA, RequestState, start_request_stream, tables_after
from rentflow.streaming.state import deliver_in_order, ordered_files, read_batches, read_before, stream_table


def request_state(spark: SparkSession, folder: str) -> RequestState:
    """State of a new request stream over the tables of ``folder``."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    base = {n: getattr(t, n) for n in ("rental", "payment", "inventory", "renter", "staff")}
    return RequestState(spark, run_dir(spark, "request_stream"), base)


def run_request_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> RequestState:
    """Apply the request feed of ``folder``; returns the stream's state."""
    state = request_state(spark, folder)
    feed = stream_table(spark, folder, "rental_request", SCHEMAS["rental_request"], max_files)
    start_request_stream(feed, state, f"{state.root}/_checkpoint").awaitTermination()
    return state


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_before(spark, root, "outcome", OUTCOME_SCHEMA).select("request_id", "kind", "status", "rental_id", "payment_id")


def stream_rental_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every request of the feed; publishes the rental and payment tables as they stand afterwards."""
    state = run_request_stream(spark, folder)
    sinks.publish_tables(tables_after(state), f"{state.root}/tables")
    return request_outcomes(spark, state.root)


def rentals_after_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The rental table once every request of the feed is applied, read back from where it is published.

    Reports over the new state take the published folder before the one that
    holds all other tables: ``catalog.available_inventory(spark, [published, folder])``.
    """
    state = run_request_stream(spark, folder)
    published = sinks.publish_tables(tables_after(state), f"{state.root}/tables")
    return scan_table(spark, published, "rental")


def rental_request_batches(spark: SparkSession, folder: str, files: int = 10) -> DataFrame:
    """The feed delivered as several files in arrival order, one per batch: each request's file, kind and status."""
    state = request_state(spark, folder)
    feed = f"{state.root}/feed"
    deliver_in_order(scan_table(spark, folder, "rental_request"), ["request_id"], files, feed)
    requests = ordered_files(spark, feed, SCHEMAS["rental_request"])
    start_request_stream(requests, state, f"{state.root}/_checkpoint").awaitTermination()
    batches = read_batches(spark, state.root, "outcome", OUTCOME_SCHEMA)
    return batches.select("request_id", (F.col("batch") + 1).cast("int").alias("batch_no"), "kind", "status")


def answer_rental_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The HTTP status and message that each request of the feed is answered with."""
    state = run_request_stream(spark, folder)
    return answers(read_before(spark, state.root, "outcome", OUTCOME_SCHEMA), scan_table(spark, folder, "rental_request"))


def stream_rental_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of every rental change the request feed made."""
    root = run_request_stream(spark, folder).root
    return read_before(spark, root, "audit", AUDIT_SCHEMA)


def request_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How the request feed ended: requests per kind (as sent) and outcome."""
    outcomes = request_outcomes(spark, run_request_stream(spark, folder).root)
    return outcomes.groupBy("kind", "status").agg(F.count(F.lit(1)).alias("requests"))


def run_image_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> str:
    ensure_checkpoint_dir(spark)
    use_utc(spark)
    root = run_dir(spark, "rental_image_stream")
    feed = stream_table(spark, folder, "rental", SCHEMAS["rental"], max_files)
    image_stream.start_image_stream(feed, root, f"{root}/_checkpoint").awaitTermination()
    return root


def stream_open_rental_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Open rentals per customer, kept current from the streamed rental log."""
    return image_stream.open_counts(spark, run_image_stream(spark, folder), "by_customer")


def stream_available_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Available copies per store, kept current from the streamed rental log."""
    t = Tables(spark, folder)
    root = run_image_stream(spark, folder)
    return image_stream.available_by_store(spark, root, t.inventory)


def stream_payments_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Payments appended into month folders as they stream in; per month: count and total."""
    ensure_checkpoint_dir(spark)
    use_utc(spark)
    root = run_dir(spark, "payment_stream")
    feed = stream_table(spark, folder, "payment", SCHEMAS["payment"])
    pay_stream.start_payment_stream(feed, f"{root}/payment", f"{root}/_checkpoint").awaitTermination()
    return sinks.month_totals(sinks.read_payments_by_month(spark, f"{root}/payment"))
