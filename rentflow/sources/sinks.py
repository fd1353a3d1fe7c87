"""Writers: month-partitioned payments, snapshots and appended rows.

Payments are stored in one folder per UTC calendar month
(``payment_month=YYYY-MM``). Any month can appear; a folder is created when
its first payment is written. Range reads add the month predicate themselves,
so only overlapping month folders are listed and read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.functions.expressions import month_label, utc_moment
from rentflow.operators.rentals import unique_payments
from rentflow.schema import PAYMENT_COLUMNS, SCHEMAS
from rentflow.sources.tables import exists, file_system, table_path

PARTITION = "payment_month"


def with_payment_month(payments: DataFrame) -> DataFrame:
    return payments.withColumn(PARTITION, month_label("payment_date"))


def write_payments_by_month(payments: DataFrame, path: str, mode: str = "append") -> None:
    """Write payments into their UTC month folders, sorted by time within each file.

    Rows are range-partitioned on payment_date: each task holds a contiguous
    stretch of time, so it writes into one or two month folders, and a busy
    month is spread over many tasks instead of landing in one. Sorting within
    partitions keeps each file's payment_date min/max tight, so row-group
    statistics skip most of a month on narrow reads.
    """
    (
        with_payment_month(payments.select(*PAYMENT_COLUMNS))
        .repartitionByRange(F.col("payment_date"))
        .sortWithinPartitions("payment_date")
        .write.mode(mode)
        .partitionBy(PARTITION)
        .parquet(path)
    )


def months_between(start: dt.datetime, end: dt.datetime) -> list[str]:
    """Labels of the months overlapping the half-open range [start, end)."""
    out = []
    y, m = start.year, start.month
    while dt.datetime(y, m, 1) < end:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_payments_by_month(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(SCHEMAS["payment"].fields + [T.StructField(PARTITION, T.StringType())])
    return spark.read.schema(schema).parquet(path)


def scan_payments(
    spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Payments with start <= payment_date < end, reading only overlapping months."""
    months = months_between(start, end)
    return (
        read_payments_by_month(spark, path)
        .filter(F.col(PARTITION).isin(months))
        .filter((F.col("payment_date") >= utc_moment(start)) & (F.col("payment_date") < utc_moment(end)))
        .select(*PAYMENT_COLUMNS)
    )


def month_totals(payments: DataFrame) -> DataFrame:
    """payment_month, payments (distinct ids) and exact total, per month."""
    return (
        with_payment_month(unique_payments(payments))
        .groupBy(PARTITION)
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast("decimal(18,2)").alias("total"),
        )
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Persist a snapshot (a new folder) or append rows to an existing table."""
    df.write.mode(mode).parquet(path)


def _new_version(path: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path}/version={stamp}-{uuid.uuid4().hex[:8]}"


def _newest_version(spark: SparkSession, path: str, mark: str) -> str:
    """The newest version below ``path`` that holds the file ``mark``, which is written last."""
    fs, base = file_system(spark, path)
    names = sorted((s.getPath().getName() for s in fs.listStatus(base)), reverse=True) if fs.exists(base) else []
    for name in names:
        if name.startswith("version=") and exists(spark, f"{path}/{name}/{mark}"):
            return f"{path}/{name}"
    raise FileNotFoundError(f"nothing has been stored in {path} yet")


def refresh_snapshot(df: DataFrame, path: str) -> str:
    """Store the current rows of ``df`` as the newest version of a snapshot.

    Each refresh writes a new ``version=`` folder below ``path``; readers see
    only the newest complete one, so a refresh replaces the snapshot whole
    without deleting earlier versions.
    """
    version = _new_version(path)
    df.write.parquet(version)
    return version


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest stored version of a snapshot; fails when it was never refreshed."""
    return spark.read.parquet(_newest_version(spark, path, "_SUCCESS"))


def publish_tables(tables: dict[str, DataFrame], path: str) -> str:
    """Store new states of tables together, as the newest version below ``path``; returns its folder.

    The folder holds ``<name>.parquet`` for each table. It counts once all are
    written, so readers never see one table from before a change and one from after it.
    """
    version = _new_version(path)
    for name, df in tables.items():
        df.write.parquet(table_path(version, name))
    spark = next(iter(tables.values())).sparkSession
    fs, mark = file_system(spark, f"{version}/_PUBLISHED")
    fs.create(mark).close()
    return version


def published_tables(spark: SparkSession, path: str) -> str:
    """The folder of the newest tables below ``path``, to be read before the tables they replace."""
    return _newest_version(spark, path, "_PUBLISHED")


WRITE_PAYMENTS_BY_MONTH_SQL = """
SELECT strftime(make_timestamp(epoch_us(payment_date)), '%Y-%m') AS payment_month,
       COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT * FROM payment) GROUP BY 1
"""

SCAN_PAYMENTS_RANGE_SQL = """
SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date FROM payment
WHERE payment_date >= TIMESTAMPTZ '2022-03-01 00:00:00+00'
  AND payment_date < TIMESTAMPTZ '2022-05-01 00:00:00+00'
"""
