"""Open-rental counts kept current while the rental export log streams in.

A later image of a rental (greater last_update) replaces an earlier one
whichever arrives first; exact repeats count once. Each micro-batch compares
its images with the latest earlier image of the same rentals and writes only
the resulting count changes (+1 / -1 per customer and per copy) to its own
``batch=<id>`` folder. A count is the sum of its changes. The images lie in
buckets of rental ids, so a batch reads the buckets it names, once. Every
``compact_every`` batches the writer also stores the latest images and the
totals so far, and readers start from these instead of going through every change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.operators.changes import latest_per_key
from rentflow.schema import RENTAL_COLUMNS, SCHEMAS
from rentflow.session import ensure_checkpoint_dir
from rentflow.streaming.keyed import FULL_EVERY, KeyedImages
from rentflow.streaming.state import latest_batch, read_before, write_batch

COMPACT_EVERY = 20

DELTA_SCHEMA = {
    "by_customer": T.StructType(
        [T.StructField("customer_id", T.LongType()), T.StructField("delta", T.LongType())]
    ),
    "by_copy": T.StructType(
        [T.StructField("inventory_id", T.LongType()), T.StructField("delta", T.LongType())]
    ),
}


def _opened(side: str) -> F.Column:
    return F.col(f"{side}.return_date").isNull().cast("long")


def apply_image_batch(
    spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Fold one micro-batch of rental images into the count changes."""
    incoming = latest_per_key(batch.select(*RENTAL_COLUMNS).dropDuplicates(), "rental_id",
                              "last_update")
    images = KeyedImages(spark, root, "rental_id", full_every=compact_every or FULL_EVERY)
    images.begin(spark.createDataFrame([], SCHEMAS["rental"]), batch_id)
    j = incoming.alias("n").join(images.find(incoming, batch_id).alias("p"), "rental_id", "left")
    newer = j.filter(
        F.col("p.last_update").isNull() | (F.col("n.last_update") > F.col("p.last_update"))
    ).select(F.struct("n.*").alias("n"), F.struct("p.*").alias("p")).checkpoint()
    for key, name in (("customer_id", "by_customer"), ("inventory_id", "by_copy")):
        gained = newer.select(F.col(f"n.{key}").alias(key), _opened("n").alias("delta"))
        # every customer and copy of the batch, also of images that a later one replaces
        seen = batch.select(F.col(key), F.lit(0).cast("long").alias("delta"))
        lost = newer.filter(F.col("p.rental_id").isNotNull()).select(
            F.col(f"p.{key}").alias(key), (-_opened("p")).alias("delta")
        )
        delta = gained.unionByName(lost).unionByName(seen).groupBy(key).agg(F.sum("delta").alias("delta"))
        write_batch(delta, root, name, batch_id)
        if compact_every and batch_id % compact_every == 0:
            totals = _counts(spark, root, name, batch_id + 1).withColumnRenamed("active_count", "delta")
            write_batch(totals, root, f"{name}_total", batch_id)
    images.add(newer.select("n.*"), batch_id)


def _counts(spark: SparkSession, root: str, name: str, batch_id: int | None) -> DataFrame:
    key = DELTA_SCHEMA[name].fields[0].name
    schema = DELTA_SCHEMA[name]
    base = latest_batch(spark, root, f"{name}_total", batch_id)
    rows = read_before(spark, root, name, schema, batch_id, after=base)
    if base is not None:
        totals = read_before(spark, root, f"{name}_total", schema, base + 1, after=base - 1)
        rows = totals.unionByName(rows)
    return rows.groupBy(key).agg(F.sum("delta").cast("long").alias("active_count"))


def open_counts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Current counts: the newest stored totals plus later changes (0 stays as a row)."""
    return _counts(spark, root, name, None)


def available_by_store(spark: SparkSession, root: str, inventory: DataFrame) -> DataFrame:
    """Per store in inventory: copies with no open rental (0 allowed)."""
    busy = open_counts(spark, root, "by_copy").filter(F.col("active_count") > 0).select(
        "inventory_id", F.lit(1).alias("_busy")
    )
    return (
        inventory.select("inventory_id", "store_id")
        .join(busy, "inventory_id", "left")
        .groupBy("store_id")
        .agg(F.sum(F.col("_busy").isNull().cast("long")).alias("available"))
    )


def start_image_stream(
    images: DataFrame, root: str, checkpoint: str, available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    spark = images.sparkSession
    ensure_checkpoint_dir(spark)
    writer = images.writeStream.foreachBatch(
        lambda df, bid: apply_image_batch(spark, root, df, int(bid), compact_every)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()


_CURRENT = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC)
                  AS _rn FROM rental) WHERE _rn = 1)"""

STREAM_OPEN_RENTAL_COUNTS_SQL = f"""
SELECT s.customer_id, COALESCE(o.n, 0) AS active_count
FROM (SELECT DISTINCT customer_id FROM rental) s
LEFT JOIN (SELECT customer_id, COUNT(*) AS n FROM {_CURRENT} WHERE return_date IS NULL
           GROUP BY customer_id) o ON o.customer_id = s.customer_id
"""

STREAM_AVAILABLE_INVENTORY_SQL = f"""
SELECT i.store_id, SUM(CASE WHEN b.inventory_id IS NULL THEN 1 ELSE 0 END) AS available
FROM inventory i
LEFT JOIN (SELECT DISTINCT inventory_id FROM {_CURRENT} WHERE return_date IS NULL) b
  ON b.inventory_id = i.inventory_id
GROUP BY i.store_id
"""
