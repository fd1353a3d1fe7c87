"""CSV files that give back every value as it was.

The form is the one databases load and unload: a header, values in double
quotes where needed, doubled quotes inside them, line breaks and outer spaces
kept. An empty field is null, an empty pair of quotes is an empty text. Lists are
written as ``{"one","two",NULL}`` and binary values as ``\\x`` and hex digits.

A quoted line break makes a file readable only from its start, so each file is
one task. A large table should come as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What the reader puts for an empty field. It is no character, so no text holds it.
MISSING = "￿"
OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def list_text(values: Column) -> Column:
    """A list of texts in writing; null stays null."""
    escaped = F.transform(values, lambda v: F.coalesce(F.concat(F.lit('"'), F.regexp_replace(v, r'(["\\])', r"\\$1"), F.lit('"')), F.lit("NULL")))
    return F.concat(F.lit("{"), F.array_join(escaped, ","), F.lit("}"))


def read_list(text: Column) -> Column:
    """The list that ``list_text`` wrote, or one whose plain values stand without quotes."""
    parts = F.regexp_extract_all(text, F.lit(r'(?s)("(?:[^"\\]|\\.)*"|[^{},"]+)'), F.lit(1))

    def value(part: Column) -> Column:
        quoted = F.regexp_replace(F.substring(part, F.lit(2), F.length(part) - 2), r"(?s)\\(.)", "$1")
        return F.when(part.startswith('"'), quoted).when(F.upper(F.trim(part)) != "NULL", F.trim(part))

    return F.transform(parts, value)


def write_csv(df: DataFrame, path: str) -> None:
    def text(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            value = list_text(value)
        elif isinstance(field.dataType, T.BinaryType):
            value = F.concat(F.lit("\\x"), F.hex(value))
        return value.cast("string").alias(field.name)

    df.select(*map(text, df.schema.fields)).write.options(**OPTIONS).csv(path, nullValue="", emptyValue='""')


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` that the files have, with its types. A value that its type can't hold is null."""

    def typed(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            value = read_list(value)
        elif isinstance(field.dataType, T.BinaryType):
            return F.unhex(F.substring(value, 3, 1 << 30)).alias(field.name)
        elif isinstance(field.dataType, T.StringType):
            return value
        return value.try_cast(field.dataType).alias(field.name)

    raw = spark.read.options(**OPTIONS).csv(path, multiLine=True, nullValue=MISSING, emptyValue="")
    return raw.select(*[typed(field) for field in schema.fields if field.name in raw.columns])
