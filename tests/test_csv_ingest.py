"""Staged CSV files: every source table written as CSV text and read back
with the declared columns gives exactly the Parquet rows."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.staged import name_translation_columns, read_staged_csv, safe_cast_columns
from marketlens.sources.tables import SourceTables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("spec", RAW_TABLES, ids=[s.name for s in RAW_TABLES])
def test_csv_round_trip(spark, data_dir, scratch, spec):
    t = SourceTables(spark, f"{data_dir}/sf0.01")
    source = t[spec.source]
    if spec.name == "product_category_name_translation":
        source = name_translation_columns(source)
    typed = source.select(*spec.column_names)
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch) + "/" + spec.name
    as_text = typed.select(*[F.col(c).cast("string").alias(c) for c in spec.column_names])
    (
        as_text.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    text = read_staged_csv(spark, folder, tuple(spec.column_names), multiline=spec.name == "reviews")
    assert text.count() == typed.count()
    # text that is empty or only blanks reads as NULL; everything else is kept exactly
    expected = typed.select(
        *[
            F.when(F.trim(F.col(c)) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in spec.columns
        ]
    )
    assert rows(safe_cast_columns(text, spec.schema)) == rows(expected)


def test_fractional_seconds_round_to_whole_seconds(spark):
    text = spark.createDataFrame([("2018-01-01 10:00:00.6",), ("2018-01-01 10:00:00.4",), ("n/a",)], "t string")
    from pyspark.sql.types import StructField, StructType, TimestampNTZType

    got = [r.t for r in safe_cast_columns(text, StructType([StructField("t", TimestampNTZType())])).collect()]
    assert [str(g) if g else None for g in got] == ["2018-01-01 10:00:01", "2018-01-01 10:00:00", None]


def test_csv_files_run_the_warehouse_end_to_end(spark, data_dir, scratch):
    from marketlens.plans import warehouse
    from marketlens.sources.schemas import SOURCE_TABLES

    folder = f"{data_dir}/sf0.01"
    t = SourceTables(spark, folder)
    staged = tempfile.mkdtemp(prefix="staged-", dir=scratch)
    for name in SOURCE_TABLES:
        df = t[name]
        (
            df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{staged}/{name}")
        )
    from_csv = tempfile.mkdtemp(prefix="store-csv-", dir=scratch)
    from_parquet = tempfile.mkdtemp(prefix="store-pq-", dir=scratch)
    csv_counts = rows(warehouse.load_raw_from_csv(spark, staged, from_csv))
    assert csv_counts == rows(warehouse.load_raw_layer(spark, folder, from_parquet))
    assert rows(warehouse.load_raw_from_csv(spark, staged, from_csv)) == csv_counts
    clean_counts = rows(warehouse.rebuild_clean(spark, from_csv))
    assert clean_counts == rows(warehouse.rebuild_clean(spark, from_parquet))


def test_positional_names_and_header_rows(spark):
    from marketlens.sources.staged import drop_header_rows, rename_positional_columns

    df = spark.createDataFrame([(" Name ", "ENGLISH"), ("a", "b"), (None, "english")], "column1 string, column2 string")
    named = rename_positional_columns(df, ["name", "english"])
    assert named.columns == ["name", "english"]
    assert rename_positional_columns(named, ["x", "y"]).columns == ["name", "english"]
    assert [tuple(r) for r in drop_header_rows(named, ["name", "english"]).collect()] == [("a", "b"), (None, "english")]


def test_columns_are_found_by_header_name(spark, tmp_path):
    # Made-up rows: two columns swapped and a decimal comma.
    (tmp_path / "a.csv").write_text('price, Seller_id ,product_id\n"12,50",s1,p1\n')
    text = read_staged_csv(spark, str(tmp_path), ("product_id", "seller_id", "price"))
    schema = StructType([StructField("product_id", StringType()), StructField("seller_id", StringType()), StructField("price", DecimalType(12, 2))])
    assert rows(safe_cast_columns(text, schema)) == [("p1", "s1", Decimal("12.50"))]
    with pytest.raises(ValueError, match="freight_value"):
        read_staged_csv(spark, str(tmp_path), ("product_id", "freight_value"))
    (tmp_path / "b.csv").write_text("price,product_id, Seller_id \n1,p2,s2\n")
    with pytest.raises(Exception, match="header"):
        read_staged_csv(spark, str(tmp_path), ("product_id", "seller_id", "price")).collect()
