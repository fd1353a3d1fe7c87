"""The bulk load against its SQL counts; clean tables keep declared types and NOT NULL."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentflow.schema import RENTAL_TABLES, SCHEMAS, required_columns
from rentflow.sources.bulk_load import BULK_LOAD_RENTAL_TABLES_SQL, bulk_load
from rentflow.sources.csv_files import read_csv, read_list, write_csv
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_match_sql(spark, tmp_path, scale):
    out = str(tmp_path / "load")
    summary = bulk_load(spark, data_dir(scale), out)
    assert_same(summary, duck(data_dir(scale)), BULK_LOAD_RENTAL_TABLES_SQL)
    for name in RENTAL_TABLES:
        files = glob.glob(f"{out}/{name}.parquet/*.parquet")
        assert files
        schema = pq.read_schema(files[0])
        for field in SCHEMAS[name].fields:
            assert field.name in schema.names
        for col in required_columns(name):
            assert not schema.field(col).nullable, (name, col)
        written = spark.read.parquet(f"{out}/{name}.parquet")
        assert [f.dataType for f in written.schema.fields] == [f.dataType for f in SCHEMAS[name].fields]
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.filter("rule IS NULL OR key_value IS NULL").count() == 0


def test_csv_gives_back_every_value(spark, tmp_path):
    # made-up texts with everything that CSV has a meaning for
    texts = [None, "", " a ", "a,b", 'q"q', '"', "line\nbreak", "cr\r\nlf", "\r", "\\", "\\N", 'a\\"b', "é中", "NULL", '""', "\t", "#c", "{a,b}", " "]
    rows = [(k, text, [text, None, "x"], None if k % 3 else b"\x00\xff" * k) for k, text in enumerate(texts)]
    rows += [(100, "x", None, None), (101, "x", [], None), (102, "x", texts, b"")]
    df = spark.createDataFrame(rows, "i long, a string, b array<string>, c binary")
    path = str(tmp_path / "made_up")
    write_csv(df, path)
    assert sorted(map(str, read_csv(spark, path, df.schema).collect())) == sorted(map(str, df.collect()))
    plain = spark.createDataFrame([("{Trailers,Deleted Scenes, NULL,\"a,b\"}",)], "b string").select(read_list(F.col("b")).alias("b"))
    assert plain.first().b == ["Trailers", "Deleted Scenes", None, "a,b"]


def test_csv_input_loads_like_parquet(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in RENTAL_TABLES:
        write_csv(spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet"), str(tmp_path / f"{name}.csv"))
    from_parquet = sorted(bulk_load(spark, folder, str(tmp_path / "a")).collect())
    assert sorted(bulk_load(spark, str(tmp_path), str(tmp_path / "b"), fmt="csv").collect()) == from_parquet


def test_json_input_loads_like_parquet(spark, tmp_path):
    folder = data_dir("sf0.001")
    as_json = str(tmp_path / "json")
    for name in RENTAL_TABLES:
        spark.read.parquet(f"{folder}/{name}.parquet").write.json(f"{as_json}/{name}.json")
    from_parquet = sorted(bulk_load(spark, folder, str(tmp_path / "a")).collect())
    from_json = sorted(bulk_load(spark, as_json, str(tmp_path / "b"), fmt="json").collect())
    assert from_json == from_parquet
