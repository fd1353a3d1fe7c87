"""Helpers shared by the text operators: stored tables, text batches, folds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rentflow.session import run_dir

#: Size of the bitmap of hashed ids: 8 MB.
ID_BITS = 1 << 26


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Cuts the lineage with files that every executor can reach.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parts(path: str, parts: Iterable[DataFrame]) -> DataFrame:
    """Write the tables one after the other to the new folder ``path`` and read them back as one.

    The shuffle files of each are removed as soon as it is written, so they never take the disk of more than one.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    for part in parts:
        spark, schema = part.sparkSession, part.schema
        before = spark.conf.get(setting)
        spark.conf.set(setting, True)
        try:
            part.write.mode("append").parquet(path)
        finally:
            spark.conf.set(setting, before)
    return spark.read.schema(schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job got from ``run_dir``, filled, and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time, so that a worker's memory stays small whatever the texts' length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def once(kind: str | DataType) -> Callable[[Callable], Callable]:
    """A pandas UDF that is evaluated once per row, also where a filter and later columns use its result."""
    return lambda function: F.pandas_udf(function, kind).asNondeterministic()


def fold(key: str, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds`` (a null id: 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def code_points(texts: list[str], pad: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, each preceded by ``pad`` zeros, and each text's start.

    The array ends with one more run of zeros, so windows may run past a text's end.
    """
    gap = "\0" * pad
    joined = gap + gap.join(texts) + gap
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    starts = pad + np.concatenate(([0], np.cumsum(lengths[:-1] + pad))) if len(texts) else np.zeros(0, np.int64)
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4"), starts.astype(np.int64)


def text_runs(texts: Iterable[str | None], chars: int) -> Iterator[list[str]]:
    """Consecutive texts (null as empty) in lists of at most ``chars`` characters; a longer text is a list of its own."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def texts_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """text of the rows of ``docs`` whose doc_id is in ``ids``.

    A bitmap of hashed ids (ID_BITS bits, whatever their number) reaches every
    executor and holds back most other texts before the join shuffles them.
    With very many ids it holds back fewer; the join decides.
    """

    def spot(table: DataFrame) -> Column:
        return F.pmod(F.xxhash64(table["doc_id"].cast("string")), F.lit(ID_BITS))

    marks = ids.select(spot(ids).alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
    place = F.bitmap_bit_position("spot")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (docs.select("doc_id", "text", spot(docs).alias("spot"), F.bitmap_bucket_number(spot(docs)).alias("bucket"))
              .join(F.broadcast(marks), "bucket").filter(F.getbit(byte, (place % 8).cast("int")) == 1).select("doc_id", "text"))
    # an inner join, as a semi join would be moved below the bitmap's
    return likely.join(ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id").select("text")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int) -> DataFrame:
    """text and label of at most ``each`` documents per value 0 and 1 of ``label``, picked by a hash of the id.

    ``labels`` holds doc_id and the label. The picked ids are few enough to be
    sent to every executor, so the texts are filtered where they lie.
    """
    one = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    picked = [one.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for value in (0, 1)]
    ids = stored(picked[0].unionByName(picked[1]), "sample-ids")
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
