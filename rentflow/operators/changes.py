"""Keyed changes on snapshot tables: upsert with a change set, audit log, replay.

Parquet tables are never updated in place. ``apply_changes`` returns the new
table and the change set; writers put the new table in a new folder. The
audit log holds JSON before and after images, and replaying it onto an
earlier snapshot rebuilds the table exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.functions.expressions import JSON_OPTIONS, utc_moment
from rentflow.operators.ordering import ordinal
from rentflow.schema import DEFAULTS, SCHEMAS, YEAR_MAX, YEAR_MIN

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("event_ts", T.TimestampNTZType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("operation", T.StringType(), True),
        T.StructField("old_data", T.StringType(), True),
        T.StructField("new_data", T.StringType(), True),
        T.StructField("user_name", T.StringType(), True),
    ]
)


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the one with the greatest ``version`` (partial aggregate)."""
    cols = df.columns
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("_r"))
        .select("_r.*")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key: str, version: str = "last_update"
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest change per key into ``target``.

    Returns (merged, change_set). change_set has key, operation (INSERT when the
    key is new, else UPDATE even if nothing differs), old and new row structs.
    One full outer join on the key produces both.
    """
    cols = target.columns
    latest = latest_per_key(changes.select(*cols), key, version)
    t = target.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("old"))
    c = latest.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("new"))
    j = t.join(c, "_k", "full_outer")
    merged = j.select(
        *[F.when(F.col("new").isNotNull(), F.col(f"new.{n}")).otherwise(F.col(f"old.{n}")).alias(n)
          for n in cols]
    )
    change_set = j.filter(F.col("new").isNotNull()).select(
        F.col("_k").alias(key),
        F.when(F.col("old").isNull(), F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("operation"),
        "old",
        "new",
    )
    return merged, change_set


def delete_changes(target: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Delete rows by key; the change set carries their old images."""
    cols = target.columns
    gone = target.join(keys.select(key), key, "left_semi")
    kept = target.join(keys.select(key), key, "left_anti")
    change_set = gone.select(
        F.col(key), F.lit("DELETE").alias("operation"),
        F.struct(*[F.col(c) for c in cols]).alias("old"),
        F.lit(None).cast(T.StructType([target.schema[c] for c in cols])).alias("new"),
    )
    return kept, change_set


def audit_changes(
    change_set: DataFrame,
    key: str,
    table_name: str,
    user_name: str | Column | None = None,
    start_id: Column | int = 0,
    version: str = "last_update",
) -> DataFrame:
    """Audit log rows for a change set: JSON images, event time, user and increasing log_id.

    INSERT has only new_data, DELETE only old_data, UPDATE both. event_ts is the
    image's ``version`` time as a zone-less timestamp (UTC wall clock); log_id
    increases with event_ts, then key.
    """
    user = F.session_user() if user_name is None else (
        user_name if isinstance(user_name, Column) else F.lit(user_name)
    )
    image_ts = F.coalesce(F.col(f"new.{version}"), F.col(f"old.{version}"))
    rows = change_set.select(
        F.col(key).alias("_key"),
        image_ts.cast("timestamp_ntz").alias("event_ts"),
        F.lit(table_name).alias("table_name"),
        "operation",
        F.when(F.col("old").isNotNull(), F.to_json("old", JSON_OPTIONS)).alias("old_data"),
        F.when(F.col("new").isNotNull(), F.to_json("new", JSON_OPTIONS)).alias("new_data"),
        user.alias("user_name"),
    )
    numbered = ordinal(rows, ["event_ts", "_key", "operation"], "log_id", start_id)
    return numbered.select(*[f.name for f in AUDIT_SCHEMA.fields])


def parse_image(json_col: Column, table: str) -> Column:
    return F.from_json(json_col, SCHEMAS[table], JSON_OPTIONS)


def replay_audit(start: DataFrame, audit: DataFrame, key: str, table: str) -> DataFrame:
    """Apply audit rows in log_id order onto ``start``; the last change per key wins.

    INSERT and UPDATE leave new_data, DELETE removes the row. The last row per
    key is a partial max-by aggregate, so a key changed many times is reduced
    map-side.
    """
    cols = start.columns
    parsed = audit.select(
        "log_id", "operation", parse_image(F.col("new_data"), table).alias("new"),
        parse_image(F.col("old_data"), table).alias("old"),
    ).select(
        F.coalesce(F.col(f"new.{key}"), F.col(f"old.{key}")).alias(key), "log_id", "operation", "new"
    )
    last = parsed.groupBy(key).agg(
        F.max_by(F.struct("operation", "new"), "log_id").alias("_l")
    )
    kept = start.join(last.select(key), key, "left_anti")
    applied = last.filter(F.col("_l.operation") != "DELETE").select(
        *[F.col(f"_l.new.{c}").alias(c) for c in cols]
    )
    return kept.unionByName(applied)


def apply_defaults(
    rows: DataFrame, table: str, now: dt.datetime | Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Fill the columns an insert omitted with the table's defaults.

    Only absent columns are filled; a column given as NULL stays NULL. Columns
    without a default come back NULL. "now" is the insert time (an argument,
    by default the query's current time). ``keep`` names columns of ``rows`` that
    the table lacks and the result still holds.
    """
    if now is None:
        now_col = F.current_timestamp()
    elif isinstance(now, Column):
        now_col = now
    else:
        now_col = utc_moment(now)
    present = set(rows.columns)
    out = []
    for field in SCHEMAS[table].fields:
        if field.name in present:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        if default == "now":
            value = now_col
        elif default == "today":
            value = F.to_date(now_col)
        elif default is None:
            value = F.lit(None)
        else:
            value = F.lit(default)
        out.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*keep, *out)


def import_films(
    rows: DataFrame, film: DataFrame, now: dt.datetime | Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """New films from a delivered list (source_id and any of the film table's other columns).

    Returns (imported, refused). Columns that the list leaves out get the
    table's defaults. Ids lie above those of ``film`` and follow source_id.
    Films with a release year outside the allowed range are refused.
    """
    fits = F.col("release_year").isNull() | F.col("release_year").between(YEAR_MIN, YEAR_MAX)
    top = film.agg(F.max("film_id")).first()[0] or 0
    numbered = ordinal(rows.filter(fits), ["source_id"], "film_id", int(top))
    filled = apply_defaults(numbered, "film", now, keep=["source_id"])
    return filled, rows.filter(~fits)
