"""Table jobs: load and validate, snapshots, month-partitioned payments, integrity, SQL catalog."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.functions.catalog import catalog_check, register_sql
from rentflow.operators import integrity, text, views
from rentflow.operators.changes import import_films
from rentflow.operators.rentals import current_rentals, unique_payments
from rentflow.plans.catalog import Tables
from rentflow.schema import RENTAL_TABLES, SCHEMAS
from rentflow.session import ensure_checkpoint_dir, run_dir, use_utc
from rentflow.sources import sinks
from rentflow.sources.bulk_load import bulk_load
from rentflow.sources.csv_files import read_csv
from rentflow.sources.tables import load_tables, table_path


def bulk_load_rental_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables, quarantine bad rows and write clean tables; per-table counts."""
    use_utc(spark)
    out = run_dir(spark, "bulk_load")
    summary = bulk_load(spark, folder, out)
    summary.write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def current_rental_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the rental export log to its latest image per rental and store it."""
    t = Tables(spark, folder)
    out = run_dir(spark, "rental_snapshot")
    current_rentals(t.rental).write.parquet(f"{out}/rental.parquet")
    return spark.read.schema(t.rental.schema).parquet(f"{out}/rental.parquet")


def import_films_from_csv(spark: SparkSession, folder: str, files: str, now: dt.datetime) -> DataFrame:
    """Add the films of CSV files to the film table; the imported films with the ids that the files gave them.

    Publishes the film table with the new films, and sets refused ones aside.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    out = run_dir(spark, "import_films")
    given = T.StructType([T.StructField("source_id", T.LongType()), *SCHEMAS["film"].fields[1:]])
    imported, refused = import_films(read_csv(spark, files, given), t.film, now)
    imported.write.parquet(f"{out}/imported")
    refused.write.parquet(f"{out}/refused")
    imported = spark.read.schema(imported.schema).parquet(f"{out}/imported")
    sinks.publish_tables({"film": t.film.unionByName(imported.drop("source_id"))}, f"{out}/tables")
    return imported


def refresh_term_index(spark: SparkSession, folder: str | Sequence[str], path: str) -> DataFrame:
    """Bring the stored term index of the films up to date; builds it when there is none.

    The index keeps the last_update of each film it has read. Films stamped
    later are read again, as are new ones; of all others only the id is.
    """
    film = Tables(spark, folder).film
    stamps = film.select("film_id", "last_update")
    try:
        index, seen = sinks.read_snapshot(spark, f"{path}/terms"), sinks.read_snapshot(spark, f"{path}/films")
    except FileNotFoundError:
        index = text.build_term_index(film)
    else:
        changed = stamps.join(seen, ["film_id", "last_update"], "left_anti").select("film_id")
        removed = seen.join(stamps, "film_id", "left_anti")
        index = text.update_term_index(index, film.join(changed, "film_id", "left_semi"), removed)
    sinks.refresh_snapshot(index, f"{path}/terms")
    sinks.refresh_snapshot(stamps, f"{path}/films")
    return sinks.read_snapshot(spark, f"{path}/terms")


def write_payments(spark: SparkSession, folder: str) -> str:
    t = Tables(spark, folder)
    out = run_dir(spark, "payments_by_month") + "/payment"
    sinks.write_payments_by_month(unique_payments(t.payment), out, mode="errorifexists")
    return out


def write_payments_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write payments into UTC month folders; per month written: count and total."""
    return sinks.month_totals(sinks.read_payments_by_month(spark, write_payments(spark, folder)))


def scan_payments_range(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of [2022-03-01, 2022-05-01) read from the month folders that overlap it."""
    path = write_payments(spark, folder)
    return sinks.scan_payments(spark, path, dt.datetime(2022, 3, 1), dt.datetime(2022, 5, 1))


def build_lookup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Move the names of categories, cities and countries into tables of their own, and publish all tables concerned."""
    t = Tables(spark, folder)
    out = run_dir(spark, "lookup_tables")
    views.lookup_tables(t.address, t.film_category).write.parquet(f"{out}/found")
    found = spark.read.parquet(f"{out}/found")

    def table(name: str, *columns: str) -> DataFrame:
        return found.filter(F.col("table_name") == name).selectExpr(*columns)

    sinks.publish_tables({
        "category": table("category", "id AS category_id", "name"),
        "city": table("city", "id AS city_id", "name AS city", "country_id"),
        "country": table("country", "id AS country_id", "name AS country"),
        "address": t.address.drop("city", "country", "country_id"), "film_category": t.film_category.drop("name"),
    }, f"{out}/tables")
    return found


def refresh_rental_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored sales-per-category snapshot and read it back."""
    t = Tables(spark, folder)
    path = run_dir(spark, "rental_by_category") + "/snapshot"
    rows = views.sales_by_film_category(t.payment, t.current, t.inventory, t.film_category)
    sinks.refresh_snapshot(rows, path)
    return sinks.read_snapshot(spark, path)


def register_sql_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Register tables, views and functions by name; call each from SQL. The rental log is reduced once for all of them."""
    use_utc(spark)
    tables = load_tables(spark, folder, RENTAL_TABLES)
    names = register_sql(spark, tables, current_rental_snapshot(spark, folder))
    return catalog_check(spark, names)


def _raw(spark: SparkSession, folder: str, names: list[str] = RENTAL_TABLES) -> dict[str, DataFrame]:
    use_utc(spark)
    return load_tables(spark, folder, names)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_not_null(_raw(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Domain rules on the files as stored (no declared schema forced onto them)."""
    use_utc(spark)
    film = spark.read.parquet(table_path(folder, "film"))
    payment = spark.read.parquet(table_path(folder, "payment"))
    return integrity.check_domains(film, payment)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_unique_keys(_raw(spark, folder))


def check_one_open_rental_per_copy(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_one_open_rental_per_copy(Tables(spark, folder).current)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(_raw(spark, folder))


def restrict_delete(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.restrict_delete(_raw(spark, folder))

