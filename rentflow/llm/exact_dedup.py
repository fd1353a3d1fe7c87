"""Exact deduplication with keyed streaming state.

Texts are equal when they are identical after lower-casing A-Z. Arrivals (the
digest of each text, the row's id and where its content lies) run as a stream
through a keyed state on disk (RocksDB) that never expires: per digest it
holds the identifier and the content locator of the row that stays, and how
many rows arrived. A digest that was hit more than once is then checked on the
full bytes, so two texts that merely share a digest are never merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import small_batches, stored
from rentflow.session import run_dir
from rentflow.sources.tables import scan_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: State on disk, closed after each task: its files then lie in the shared folder only.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(data: bytes) -> bytes:
    return hashlib.sha256(data).digest()


def fingerprints(docs: DataFrame, digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """doc_id, digest of the normalised text, and the file that holds the row ('' if no file does)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            # bytes.lower() changes A-Z only
            found = [digest((t.as_py() or b"").lower()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.binary()), batch.column(2)], ["doc_id", "digest", "locator"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.input_file_name().alias("locator"))
    return rows.mapInArrow(run, "doc_id long, digest binary, locator string")


def keyed_state(arrivals: DataFrame, path: str, checkpoint: str, batch_bytes: int = 32 << 30) -> DataFrame:
    """Run the arrivals stored at ``path`` through the keyed state; return the state.

    One row per digest: digest, keep_id (largest doc_id), locator of that row,
    group_size. Calling again with the same ``checkpoint`` after new arrivals
    continues from the state that is there.
    """
    spark = arrivals.sparkSession
    stream = spark.readStream.schema(arrivals.schema).option("maxBytesPerTrigger", batch_bytes).parquet(path)
    state = stream.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    before = {key: spark.conf.get(key) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        # The state is the result: it is read below, so the batches' own output is not stored twice.
        query = (state.writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    rows = spark.read.format("statestore").load(checkpoint)
    keep, size = (F.col("value").getField(f.name) for f in rows.schema["value"].dataType.fields)
    return rows.select(F.col("key.digest").alias("digest"), keep.getField("doc_id").alias("keep_id"),
                       keep.getField("locator").alias("locator"), size.alias("group_size"))


def deduplicate(docs: DataFrame, digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest.

    Of equal texts the row with the largest doc_id stays. A null text counts as
    empty; a row without an id stays only if no equal row has one; rows that
    repeat an id and its text share one decision, and texts that share an id
    have one each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = run_dir(spark, "exact-dedup")
    found = fingerprints(docs, digest)
    found.write.parquet(f"{folder}/arrivals")
    arrivals = spark.read.schema(found.schema).parquet(f"{folder}/arrivals")
    if arrivals.isEmpty():
        return arrivals.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
                               F.lit(True).alias("kept"), "digest")
    state = stored(keyed_state(arrivals, f"{folder}/arrivals", f"{folder}/state"), "exact-dedup/state")

    hits = arrivals.join(state.filter("group_size > 1").select("digest"), "digest")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), UPPER, LOWER).alias("norm"))

    def digests(norm: pa.Array) -> pa.Array:
        return pa.array([digest(text.as_py()) for text in norm.cast(pa.binary())], pa.binary())

    own_digest = F.arrow_udf(digests, "binary").asNondeterministic()  # stays behind the join, where few texts are left
    # Grouping by the text itself compares full bytes; copies collapse in each task before the shuffle.
    # An id may stand on several texts, so a text is looked up by its digest, too.
    exact = (texts.join(hits.select(F.col("doc_id").alias("hit_id"), "digest").distinct().hint("shuffle_hash"),
                        F.col("doc_id").eqNullSafe(F.col("hit_id")))
             .filter(own_digest("norm") == F.col("digest"))
             .groupBy("digest", "norm").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    shared = stored(exact.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest"),
                    "exact-dedup/shared")
    decided = arrivals.join(state.select("digest", "keep_id", "group_size"), "digest")
    if not shared.isEmpty():
        apart = (hits.join(shared, "digest").select(F.col("doc_id").alias("hit_id"), "digest").distinct())
        apart = (texts.join(apart, F.col("doc_id").eqNullSafe(F.col("hit_id")))
                 .join(exact, ["digest", "norm"]).select("digest", "doc_id", "keep_id", "group_size"))
        decided = decided.join(shared, "digest", "left_anti").select("digest", "doc_id", "keep_id", "group_size").unionByName(apart)
    return decided.select("doc_id", "keep_id", "group_size",
                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    decided = deduplicate(scan_table(spark, folder, "documents"))
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
