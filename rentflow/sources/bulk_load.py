"""Initial load: typed reads, validation, quarantine and clean tables.

Every table is read with its declared schema (CSV, JSON or Parquet). A row is
rejected when a required column is NULL, a film's year or rating lies outside
its domain, or a non-NULL key names no row of its parent (judged against the
parent's raw rows, so rejections do not cascade). Rejected rows go to a
quarantine table with their key and broken rule; the rest are reduced
(exact repeats once, the latest image per rental, one row per bridge pair)
and written with the declared types and nullability.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.operators.changes import latest_per_key
from rentflow.operators.rentals import current_rentals
from rentflow.schema import (
    FOREIGN_KEYS,
    RATINGS,
    RENTAL_TABLES,
    SCHEMAS,
    YEAR_MAX,
    YEAR_MIN,
    first_column,
    required_columns,
)
from rentflow.sources.csv_files import read_csv

QUARANTINE_SCHEMA = "table_name string, key_value bigint, rule string, row string"


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_csv(spark, path, SCHEMAS[name])
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)


def _filler(dt: T.DataType) -> F.Column:
    """A non-NULL constant of the type; coalescing with it marks a column NOT NULL."""
    if isinstance(dt, T.StringType):
        return F.lit("")
    if isinstance(dt, T.BooleanType):
        return F.lit(False)
    if isinstance(dt, (T.TimestampType, T.DateType)):
        return F.lit("1970-01-01 00:00:00").cast(dt)
    return F.lit(0).cast(dt)


def declared(df: DataFrame, name: str) -> DataFrame:
    """Cast to the declared types and mark required columns NOT NULL.

    Only applied after NULL rows are rejected, so the filler never appears.
    """
    required = set(required_columns(name))
    cols = []
    for f in SCHEMAS[name].fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in required:
            c = F.coalesce(c, _filler(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def judge(name: str, df: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """Add ``_rule``: the first rule the row breaks, or NULL."""
    checks: list[F.Column] = [
        F.when(F.col(c).isNull(), F.lit(f"not null: {c}")) for c in required_columns(name)
    ]
    if name == "film":
        checks.append(
            F.when(~F.col("release_year").between(YEAR_MIN, YEAR_MAX), F.lit("domain: release_year"))
        )
        checks.append(
            F.when(
                F.col("rating").isNotNull() & ~F.col("rating").isin(*RATINGS), F.lit("domain: rating")
            )
        )
    judged = df
    for i, (child, col, parent) in enumerate(FOREIGN_KEYS):
        if child != name or parent not in raw:
            continue
        marker = f"_fk{i}"
        ids = raw[parent].select(F.col(first_column(parent)).alias(col)).distinct().withColumn(
            marker, F.lit(True)
        )
        judged = judged.join(ids, col, "left")
        checks.append(
            F.when(F.col(col).isNotNull() & F.col(marker).isNull(), F.lit(f"foreign key: {parent}"))
        )
    rule = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    return judged.withColumn("_rule", rule).select(*df.columns, "_rule")


def reduce_rows(name: str, df: DataFrame) -> DataFrame:
    if name == "rental":
        return current_rentals(df)
    if name == "film_actor":
        return latest_per_key(
            df.withColumn("_pair", F.struct("actor_id", "film_id")), "_pair", "last_update"
        ).drop("_pair")
    if name == "film_category":
        return latest_per_key(
            df.withColumn("_pair", F.struct("film_id", "category_id")), "_pair", "last_update"
        ).drop("_pair")
    return df.distinct()


def bulk_load(
    spark: SparkSession,
    folder: str,
    out: str,
    fmt: str = "parquet",
    tables: list[str] | None = None,
) -> DataFrame:
    """Load, validate and write the rental tables; returns per-table counts.

    Writes ``<out>/<table>.parquet`` for each clean table and
    ``<out>/quarantine`` (partitioned by table_name) for rejected rows.
    """
    names = tables or RENTAL_TABLES
    raw = {n: read_raw(spark, folder, n, fmt) for n in names}
    for name in names:
        # Both the quarantine and the clean table come from one evaluation of
        # the rules (their foreign-key joins are the expensive part).
        judged = judge(name, raw[name], raw).persist(StorageLevel.MEMORY_AND_DISK)
        rejected = judged.filter(F.col("_rule").isNotNull()).select(
            F.lit(name).alias("table_name"),
            F.col(first_column(name)).cast("long").alias("key_value"),
            F.col("_rule").alias("rule"),
            F.to_json(F.struct(*[F.col(c) for c in raw[name].columns])).alias("row"),
        )
        rejected.write.mode("append").partitionBy("table_name").parquet(f"{out}/quarantine")
        clean = reduce_rows(name, judged.filter(F.col("_rule").isNull()).drop("_rule"))
        declared(clean, name).write.parquet(f"{out}/{name}.parquet")
        judged.unpersist()
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out}/quarantine")
    rejected_counts = quarantine.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_rejected")
    )
    def per_table(frames: dict[str, DataFrame], alias: str) -> DataFrame:
        parts = [
            # without grouping, an empty table still has its row
            df.agg(F.count(F.lit(1)).alias(alias)).select(F.lit(n).alias("table_name"), alias)
            for n, df in frames.items()
        ]
        return reduce(lambda a, b: a.unionByName(b), parts)

    written = {n: spark.read.parquet(f"{out}/{n}.parquet") for n in names}
    summary = per_table(raw, "rows_read").join(per_table(written, "rows_kept"), "table_name")
    return summary.join(rejected_counts, "table_name", "left").select(
        "table_name", "rows_read", "rows_kept",
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
    )


def _bulk_load_sql() -> str:
    parts = []
    for name in RENTAL_TABLES:
        bad = [f"{c} IS NULL" for c in required_columns(name)]
        if name == "film":
            bad.append(f"release_year NOT BETWEEN {YEAR_MIN} AND {YEAR_MAX}")
            ratings = ", ".join(f"'{r}'" for r in RATINGS)
            bad.append(f"(rating IS NOT NULL AND rating NOT IN ({ratings}))")
        for child, col, parent in FOREIGN_KEYS:
            if child == name:
                bad.append(
                    f"({col} IS NOT NULL AND {col} NOT IN "
                    f"(SELECT {first_column(parent)} FROM {parent} WHERE {first_column(parent)} IS NOT NULL))"
                )
        rejected = " OR ".join(f"COALESCE({b}, FALSE)" for b in bad)
        if name == "rental":
            kept = "(SELECT COUNT(DISTINCT rental_id) FROM ok)"
        elif name == "film_actor":
            kept = "(SELECT COUNT(DISTINCT (actor_id, film_id)) FROM ok)"
        elif name == "film_category":
            kept = "(SELECT COUNT(DISTINCT (film_id, category_id)) FROM ok)"
        else:
            kept = "(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ok))"
        parts.append(
            f"SELECT * FROM (WITH ok AS (SELECT * FROM {name} WHERE NOT ({rejected})) "
            f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS rows_read, "
            f"{kept} AS rows_kept, "
            f"(SELECT COUNT(*) FROM {name} WHERE {rejected}) AS rows_rejected)"
        )
    return "\nUNION ALL\n".join(parts)


BULK_LOAD_RENTAL_TABLES_SQL = _bulk_load_sql()
