"""Typed scans of the rental tables.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of files).
Where a job takes a folder, a list of folders does too, newest first: each table
is read from the first one that holds it. So reports read the tables that a
request job has published, and the rest from where they always were.
Reads always apply the declared schema, so a drifted file fails fast instead
of silently changing column types.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rentflow.schema import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it names it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    fs, found = file_system(spark, path)
    return bool(fs.exists(found))


def scan_table(spark: SparkSession, folder: str | Sequence[str], name: str) -> DataFrame:
    """Read one table with its declared schema, from the first folder that holds it."""
    if not isinstance(folder, str):
        folder = next((f for f in folder if exists(spark, table_path(f, name))), folder[-1])
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: scan_table(spark, folder, n) for n in names}


def scan_jdbc(
    spark: SparkSession, url: str, name: str, properties: dict[str, str], partition_column: str | None = None,
    lower: int | None = None, upper: int | None = None, partitions: int | None = None,
) -> DataFrame:
    """Typed read of a table from a live database over JDBC.

    With a numeric partition column and its bounds, the read is split into
    parallel range queries; the declared types are then applied.
    """
    if partition_column is not None:
        df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower,
                             upperBound=upper, numPartitions=partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, name, properties=properties)
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
