"""Batch-addressed state folders shared by the streaming jobs.

Each micro-batch writes a new ``<root>/<name>/batch=<id>/attempt=<uuid>``
folder and reads only batches with smaller ids. A replayed batch (after a
crash between its writes and the stream's commit) sees the same inputs and
writes the same rows into a new attempt folder; readers take exactly one
complete attempt (one holding ``_SUCCESS``) per batch. So restarts neither
lose nor double anything, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.operators.ordering import ordinal
from rentflow.sources.tables import file_system, table_path


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, by: list[str] | None = None) -> str:
    """Write one attempt of a batch's rows, with ``by`` in folders of these columns; returns its folder."""
    path = f"{batch_path(root, name, batch_id)}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=by)
    return path


def complete_attempts(
    spark: SparkSession, root: str, name: str, batch_id: int | None = None,
    after: int | None = None,
) -> list[str]:
    """One complete attempt folder per batch before ``batch_id`` (all batches when None).

    With ``after``, only batches with a greater id are listed.
    """
    fs, base = file_system(spark, f"{root}/{name}")
    if not fs.exists(base):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(base):
        label = status.getPath().getName()
        if not label.startswith("batch="):
            continue
        number = int(label.split("=", 1)[1])
        if batch_id is not None and number >= batch_id:
            continue
        if after is not None and number <= after:
            continue
        done = sorted(
            a.getPath().toString()
            for a in fs.listStatus(status.getPath())
            if a.getPath().getName().startswith("attempt=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if done:
            out.append(done[0])
    return out


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table; unlike one made of Python rows, it starts no Python worker."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def latest_batch(spark: SparkSession, root: str, name: str, batch_id: int | None = None) -> int | None:
    """Id of the newest batch before ``batch_id`` with a complete attempt, or None."""
    fs, base = file_system(spark, f"{root}/{name}")
    if not fs.exists(base):
        return None
    labels = [status.getPath().getName() for status in fs.listStatus(base)]
    ids = sorted((int(n.removeprefix("batch=")) for n in labels if n.startswith("batch=")), reverse=True)
    older = (i for i in ids if batch_id is None or i < batch_id)
    return next((i for i in older if complete_attempts(spark, root, name, i + 1, after=i - 1)), None)


def read_before(
    spark: SparkSession, root: str, name: str, schema: T.StructType, batch_id: int | None = None,
    after: int | None = None,
) -> DataFrame:
    """Rows written by batches before ``batch_id`` (all batches when None); empty if none.

    With ``after``, only batches with a greater id are read.
    """
    paths = complete_attempts(spark, root, name, batch_id, after)
    if not paths:
        return no_rows(spark, schema)
    return spark.read.schema(schema).parquet(*paths)


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows of all batches, with the id of the batch that wrote them as ``batch``."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    paths = complete_attempts(spark, root, name)
    if not paths:
        return no_rows(spark, with_batch)
    return spark.read.schema(with_batch).option("basePath", f"{root}/{name}").parquet(*paths).select(*with_batch.names)


def read_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A table of ``folder`` read as a file stream (a folder of files, or one file)."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)


def deliver_in_order(rows: DataFrame, order: list[str], files: int, feed: str) -> None:
    """Write ``rows`` to the folder ``feed`` as ``files`` consecutive files, longer ones first.

    Their sizes differ by one row at most. The files are written one after another, as a
    file stream takes files by the time of their writing. The rows are first dealt into a folder
    for each file, beside ``feed``, so that the task that writes a file reads no other file's rows.
    """
    spark, dealt = rows.sparkSession, f"{feed}_dealt"
    short, longer = divmod(rows.count(), files)
    at, ends = F.col("_at") - 1, longer * (short + 1)
    number = F.when(at < ends, F.floor(at / (short + 1))).otherwise(longer + F.floor((at - ends) / max(short, 1)))
    ordinal(rows, order, "_at").withColumn("_file", number.cast("int")).drop("_at").write.parquet(dealt, partitionBy="_file")
    stored = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("_file", T.IntegerType())])).parquet(dealt)
    for number in range(files):
        stored.filter(F.col("_file") == number).drop("_file").coalesce(1).write.parquet(f"{feed}/part={number:06d}")


def ordered_files(spark: SparkSession, feed: str, schema: T.StructType) -> DataFrame:
    """The files of ``deliver_in_order`` as a stream, one per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(feed)
