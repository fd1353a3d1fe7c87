"""Order-dependent building blocks that stay distributed.

* ``ordinal``: a dense 1..N position in a total order, from a range-partitioned
  sort. Never a window over the whole table, which would move every row into
  one task.
* ``events_before``: per key, the sum of event weights strictly earlier than
  each row, computed in bounded chunks of the order so one hot key is spread
  over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.session import ensure_checkpoint_dir

SEQ_CHUNK = 1 << 16


ROWS_PER_RANGE = 4_000_000
#: So many rows are numbered in one task.
ONE_RANGE = 200_000


def _partitions(df: DataFrame, rows: int) -> int:
    """Enough ranges that each holds about ROWS_PER_RANGE rows at most."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(n, -(-rows // ROWS_PER_RANGE), 1)


def ordinal(
    df: DataFrame, order: Sequence[str | Column], name: str, start: Column | int = 0, one_range: int = ONE_RANGE
) -> DataFrame:
    """Add ``name`` = start + 1-based position of the row in ``order``.

    ``order`` must be a total order (unique keys). Rows are range-partitioned on
    the order; each range is numbered locally and shifted by the sizes of the
    ranges before it. Those sizes form a table with one row per range, so their
    broadcast is bounded by the partition count. The result does not depend on
    how the ranges fall, only on the order.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    start_col = start if isinstance(start, Column) else F.lit(start)
    # The rows are counted, perhaps sampled, and numbered; stored once, they are not computed for each.
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    rows = df.count()
    if rows <= one_range:
        return df.withColumn(name, (start_col + F.row_number().over(Window.orderBy(*cols))).cast("long"))
    # Range bounds come from a sample whose outcome depends on row order, so
    # the range of each row is fixed once (checkpointed) and both the range
    # sizes and the local numbering read that same assignment.
    ranged = (
        df.repartitionByRange(_partitions(df, rows), *cols)
        .withColumn("_rp", F.spark_partition_id())
        .checkpoint()
    )
    sizes = ranged.groupBy("_rp").agg(F.count(F.lit(1)).alias("_rc"))
    before = Window.orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_rp", F.coalesce(F.sum("_rc").over(before), F.lit(0)).alias("_ro"))
    local = F.row_number().over(Window.partitionBy("_rp").orderBy(*cols))
    return (
        ranged.withColumn("_ri", local)
        .join(F.broadcast(offsets), "_rp")
        .withColumn(name, (start_col + F.col("_ro") + F.col("_ri")).cast("long"))
        .drop("_rp", "_ro", "_ri")
    )


def events_before(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_id: str,
    out: str,
    seq: str = "seq",
    weight: str = "w",
    chunk: int = SEQ_CHUNK,
) -> DataFrame:
    """For each row: the sum of ``weight`` over events with the same key and a smaller seq.

    ``rows`` has (row_id, key, seq); ``events`` has (key, seq, weight). An event
    with the same seq as a row does not count for it. Returns (row_id, out).

    The order is cut into chunks of ``chunk`` consecutive seq values. Chunk
    totals are a partial aggregate; their running offsets are a window over at
    most (seq range / chunk) rows per key; the running sum inside a chunk is a
    window over one (key, chunk) group, whose size the chunk bounds.
    """
    r = rows.select(
        F.col(row_id).cast("long").alias("_id"), F.col(key).alias("_k"),
        F.col(seq).cast("long").alias("_s"), F.lit(0).cast("long").alias("_w"),
        F.lit(0).alias("_e"),
    )
    e = events.select(
        F.lit(None).cast("long").alias("_id"), F.col(key).alias("_k"),
        F.col(seq).cast("long").alias("_s"), F.col(weight).cast("long").alias("_w"),
        F.lit(1).alias("_e"),
    )
    u = r.unionByName(e).withColumn("_c", F.expr(f"_s div {int(chunk)}"))
    totals = u.groupBy("_k", "_c").agg(F.sum("_w").alias("_t"))
    prior = Window.partitionBy("_k").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_k", "_c", F.coalesce(F.sum("_t").over(prior), F.lit(0)).alias("_o"))
    inside = (
        Window.partitionBy("_k", "_c")
        .orderBy("_s", "_e")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = u.withColumn("_in", F.coalesce(F.sum("_w").over(inside), F.lit(0))).filter(
        F.col("_e") == 0
    )
    w, o = within.alias("w"), offsets.alias("o")
    same = F.col("w._k").eqNullSafe(F.col("o._k")) & (F.col("w._c") == F.col("o._c"))
    return w.join(o, same).select(
        F.col("w._id").alias(row_id), (F.col("o._o") + F.col("w._in")).cast("long").alias(out)
    )
