"""Rental images in buckets of a key, kept current by a stream.

A batch asks for the images of the keys it names. It reads only the buckets
that hold them: each table is stored in one folder per bucket, and the filter on
the bucket prunes all others before any file is opened. So a batch costs what it
names, however long the history is.

A batch adds its changed images as a new folder. Every ``full_every`` batches,
the state is written anew as a whole, so reads never go through many folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.operators.rentals import open_rentals
from rentflow.schema import RENTAL_COLUMNS, SCHEMAS
from rentflow.streaming.state import complete_attempts, latest_batch, no_rows, write_batch

BUCKETS = 32
FULL_EVERY = 20
#: Tasks that fill one bucket from a rental log at most.
SHARES = 16
#: Size of the bitmap of hashed keys: 8 MB.
KEY_BITS = 1 << 26


def possible(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with the column ``possible``: false only where the key is not in ``keys``.

    A bitmap of hashed keys reaches every executor, so rows are told apart where they lie. It is dealt in words of 64
    bits, those without a key left out: a row looks up one number, and there are ``KEY_BITS`` / 64 words at most.
    """
    def spot(table: DataFrame) -> Column:
        return F.pmod(F.xxhash64(table[key]), F.lit(KEY_BITS))

    word, place = F.shiftright("_spot", 6).alias("_word"), F.col("_spot").bitwiseAND(F.lit(63)).cast("int")
    marks = keys.select(spot(keys).alias("_spot")).groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("_bits"))
    placed = rows.withColumn("_spot", spot(rows)).withColumn("_word", word)
    return placed.join(F.broadcast(marks), "_word", "left").select(
        *rows.columns, F.coalesce(F.getbit("_bits", place) == 1, F.lit(False)).alias("possible"))


class KeyedImages:
    """The latest image of each rental, found by ``key``; with ``only_open``, of open rentals only."""

    def __init__(
        self, spark: SparkSession, root: str, key: str, only_open: bool = False,
        buckets: int = BUCKETS, full_every: int = FULL_EVERY,
    ):
        self.spark, self.root, self.key, self.only_open = spark, root, key, only_open
        self.buckets, self.full_every = buckets, full_every
        self.name = f"rental_by_{key}"

    def bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def _write(self, images: DataFrame, name: str, batch_id: int) -> None:
        # the rebalance splits a bucket that a frequent key makes large over several tasks and files
        rows = images.select(*RENTAL_COLUMNS).withColumn("bucket", self.bucket())
        write_batch(rows.hint("rebalance", "bucket"), self.root, name, batch_id, by=["bucket"])

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = T.StructType([*SCHEMAS["rental"].fields, T.StructField("batch", T.LongType()),
                               T.StructField("bucket", T.IntegerType())])
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths).select(*schema.names)

    def stored(self, batch_id: int) -> DataFrame:
        """Every stored image since the state was last written whole, with its batch and bucket."""
        full = f"{self.name}_full"
        newest = latest_batch(self.spark, self.root, full, batch_id + 1)
        whole = complete_attempts(self.spark, self.root, full, newest + 1, after=newest - 1)
        added = complete_attempts(self.spark, self.root, self.name, batch_id, after=newest - 1)
        rows = self._read(full, whole).withColumn("batch", F.lit(-1).cast("long"))
        return rows.unionByName(self._read(self.name, added)) if added else rows

    def current(self, rows: DataFrame) -> DataFrame:
        """The image that the last batch gave each rental, whatever its times say."""
        last = rows.groupBy("rental_id").agg(F.max_by(F.struct(*RENTAL_COLUMNS), "batch").alias("_r")).select("_r.*")
        return open_rentals(last) if self.only_open else last

    def latest(self, batch_id: int) -> DataFrame:
        """The image of every rental before ``batch_id``; rentals that no batch changed are not shuffled."""
        rows = self.stored(batch_id)
        changed = rows.filter("batch >= 0")
        before = possible(rows.filter("batch < 0"), "rental_id", changed)
        again = before.filter("possible").drop("possible").unionByName(changed)
        return before.filter("not possible").select(*RENTAL_COLUMNS).unionByName(self.current(again))

    def started(self, batch_id: int) -> bool:
        """Whether the rentals from before the first batch are stored."""
        return latest_batch(self.spark, self.root, f"{self.name}_full", batch_id + 1) is not None

    def load(self, log: DataFrame, batch_id: int) -> None:
        """Store the latest images of a rental log. Needs rental_id as key: one shuffle both reduces the log and fills the buckets."""
        rows = log.select(*RENTAL_COLUMNS).withColumn("bucket", self.bucket()).withColumn("share", F.pmod(F.xxhash64(self.key), F.lit(SHARES)))
        # one struct of all columns is sorted and not hashed, which takes a task a fraction of the memory
        latest = rows.repartition("bucket", "share").groupBy("bucket", "share", "rental_id").agg(
            F.max_by(F.struct(*RENTAL_COLUMNS), "last_update").alias("_r"))
        current = latest.select(*["rental_id" if c == "rental_id" else f"_r.{c}" for c in RENTAL_COLUMNS], "bucket")
        write_batch(current, self.root, f"{self.name}_full", batch_id, by=["bucket"])

    def begin(self, current: DataFrame, batch_id: int) -> None:
        """Store the rentals from before the first batch, or the whole state anew when it is due."""
        if not self.started(batch_id):
            self._write(open_rentals(current) if self.only_open else current, f"{self.name}_full", batch_id)
        elif batch_id % self.full_every == 0:
            self._write(self.current(self.stored(batch_id)), f"{self.name}_full", batch_id)

    def add(self, changed: DataFrame, batch_id: int) -> None:
        """Store the images that a batch changed, one per rental."""
        self._write(changed, self.name, batch_id)

    def find(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Images before ``batch_id`` of the rentals whose key is in ``keys``; other buckets are not read."""
        keys = keys.select(self.key).filter(F.col(self.key).isNotNull()).distinct()
        named = [row[0] for row in keys.select(self.bucket()).distinct().collect()]  # at most one per bucket
        rows = self.stored(batch_id).filter(F.col("bucket").isin(named))
        if self.only_open:
            return self.current(rows.join(keys, self.key, "left_semi"))
        # The whole history: most of it is left out before the join shuffles it. A semi join would be moved below the filter.
        return self.current(possible(rows, self.key, keys).filter("possible").join(keys, self.key))
