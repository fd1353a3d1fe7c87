"""Payments appended into UTC month folders as they arrive.

Each micro-batch keeps one row per payment_id, drops ids already stored in the
months it touches (only those month folders are read, and only ids of the
batch are kept from them before the anti join), and appends the rest to their
month folders. A replayed batch finds its own rows already stored
and appends nothing, so restarts never double a payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.schema import PAYMENT_COLUMNS
from rentflow.sources.sinks import (
    PARTITION,
    read_payments_by_month,
    with_payment_month,
    write_payments_by_month,
)
from rentflow.sources.tables import exists


def append_payment_batch(spark: SparkSession, target: str, batch: DataFrame) -> None:
    rows = with_payment_month(batch.select(*PAYMENT_COLUMNS).dropDuplicates(["payment_id"]))
    rows = rows.checkpoint()
    if exists(spark, target):
        months = [r[0] for r in rows.select(PARTITION).distinct().collect()]
        stored = (
            read_payments_by_month(spark, target)
            .filter(F.col(PARTITION).isin(months))
            .select("payment_id")
            .join(rows.select("payment_id"), "payment_id", "left_semi")
        )
        rows = rows.join(stored, "payment_id", "left_anti")
    write_payments_by_month(rows.drop(PARTITION), target, mode="append")


def start_payment_stream(
    payments: DataFrame, target: str, checkpoint: str, available_now: bool = True
):
    spark = payments.sparkSession
    writer = payments.writeStream.foreachBatch(
        lambda df, bid: append_payment_batch(spark, target, df)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()
