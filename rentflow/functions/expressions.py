"""Column expressions: time arithmetic, text aggregation, recasing, JSON images.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_DAY = 86_400_000_000
US_PER_HOUR = 3_600_000_000


def utc_moment(value: dt.datetime) -> Column:
    """A naive datetime as a UTC moment, whatever the zone of the machine that plans the job.

    ``F.lit`` would read it in that machine's zone. The session zone must be UTC.
    """
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(col_(ts))


def due_micros(rental_date: str | Column, rental_duration: str | Column) -> Column:
    """Due time of a rental: its start plus whole 24-hour days."""
    return micros(rental_date) + col_(rental_duration).cast("long") * F.lit(US_PER_DAY)


def whole_days(later_us: Column, earlier_us: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, truncated (one hour gives 0)."""
    return ((later_us - earlier_us) / F.lit(US_PER_DAY)).cast("long")


def is_late(return_date: str | Column, due_us: Column) -> Column:
    """Returned strictly after the due time. NULL return dates are not late."""
    return micros(return_date) > due_us


def group_concat(name: str, distinct: bool = False) -> Column:
    """Join a string column's values with ', ' in ascending binary order.

    NULLs are skipped, empty strings kept, and an all-NULL group gives NULL.
    """
    d = "DISTINCT " if distinct else ""
    return F.expr(f"listagg({d}`{name}`, ', ') WITHIN GROUP (ORDER BY `{name}`)")


def recase_word(c: str | Column) -> Column:
    """Upper-case first character, lower-case rest (Unicode). Spaces stay."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def month_label(ts: str | Column) -> Column:
    """UTC calendar month as 'YYYY-MM'."""
    return F.date_format(col_(ts), "yyyy-MM")


JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def row_json(*cols: str) -> Column:
    """A row image as a JSON object: nulls kept, timestamps ISO-8601 UTC with microseconds."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)
