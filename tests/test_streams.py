"""Streams over several micro-batches: arrival order, restarts and repeated deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentflow.schema import SCHEMAS
from rentflow.sources import sinks
from rentflow.streaming import payments as pay_stream
from rentflow.streaming import rentals as image_stream
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def _stream(spark, schema, path):
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
        .option("recursiveFileLookup", "true").parquet(path)
    )


@pytest.mark.parametrize("compact_every", [20, 1, 2])
def test_rental_images_in_any_order_with_restart(spark, tmp_path, compact_every):
    folder = data_dir("odd")
    rental = spark.read.schema(SCHEMAS["rental"]).parquet(f"{folder}/rental.parquet")
    feed, root = str(tmp_path / "feed"), str(tmp_path / "state")
    # Newest images first, then the older ones, then every row once more.
    newest_first = rental.filter(F.col("last_update") >= F.lit("2022-06-01").cast("timestamp"))
    older = rental.filter(F.col("last_update") < F.lit("2022-06-01").cast("timestamp"))
    newest_first.coalesce(1).write.parquet(f"{feed}/a")
    older.coalesce(2).write.parquet(f"{feed}/b")
    image_stream.start_image_stream(_stream(spark, SCHEMAS["rental"], feed), root,
                                    f"{root}/_checkpoint", compact_every=compact_every).awaitTermination()
    rental.coalesce(1).write.parquet(f"{feed}/c")
    image_stream.start_image_stream(_stream(spark, SCHEMAS["rental"], feed), root,
                                    f"{root}/_checkpoint", compact_every=compact_every).awaitTermination()
    con = duck(folder)
    assert_same(image_stream.open_counts(spark, root, "by_customer"), con,
                image_stream.STREAM_OPEN_RENTAL_COUNTS_SQL)
    inventory = spark.read.schema(SCHEMAS["inventory"]).parquet(f"{folder}/inventory.parquet")
    assert_same(image_stream.available_by_store(spark, root, inventory), con,
                image_stream.STREAM_AVAILABLE_INVENTORY_SQL)


def test_payments_stream_never_doubles(spark, tmp_path):
    folder = data_dir("odd")
    pay = spark.read.schema(SCHEMAS["payment"]).parquet(f"{folder}/payment.parquet")
    feed, root = str(tmp_path / "feed"), str(tmp_path / "state")
    pay.filter(F.col("payment_id") % 2 == 0).coalesce(1).write.parquet(f"{feed}/a")
    pay.filter(F.col("payment_id") % 2 == 1).coalesce(1).write.parquet(f"{feed}/b")
    target = f"{root}/payment"
    pay_stream.start_payment_stream(_stream(spark, SCHEMAS["payment"], feed), target,
                                    f"{root}/_checkpoint").awaitTermination()
    # After a restart, the whole table is delivered again.
    pay.coalesce(1).write.parquet(f"{feed}/c")
    pay_stream.start_payment_stream(_stream(spark, SCHEMAS["payment"], feed), target,
                                    f"{root}/_checkpoint").awaitTermination()
    stored = sinks.read_payments_by_month(spark, target)
    assert stored.count() == stored.select("payment_id").distinct().count()
    assert_same(sinks.month_totals(stored), duck(folder), sinks.WRITE_PAYMENTS_BY_MONTH_SQL)
    wrong = stored.filter(F.date_format("payment_date", "yyyy-MM") != F.col("payment_month"))
    assert wrong.count() == 0
