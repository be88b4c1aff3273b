"""Staged inputs as they arrive: text files, positional column names, header
rows repeated as data, decimal commas and padded text.

These readers turn a staged batch into typed rows without losing any row:
unreadable values become NULL and rows that break a required column or a
width are flagged with a reason, so the load can set them aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from marketlens.functions.numeric import parse_decimal_comma, parse_int
from marketlens.functions.text import trimmed_width
from marketlens.sources.schemas import RAW, TRANSLATION_POSITIONAL

PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
# Widths of the staged payment text columns in the raw store.
PAYMENT_WIDTHS = {"order_id": 50, "payment_type": 30}


def read_staged_csv(spark: SparkSession, path: str, columns: tuple[str, ...], multiline: bool = False) -> DataFrame:
    """Read staged CSV files as text, each column found by its header name
    (ignoring case and surrounding blanks), in the declared order.

    A missing column fails by name, and so does a file whose header differs
    from the others'.  Values are never inferred, so all stay text.  Only
    files with line breaks inside quoted values need ``multiline``, which
    stops Spark from splitting a file across tasks.
    """
    header = spark.read.csv(path, header=True, escape='"', multiLine=multiline).columns
    given = {name.strip().lower(): i for i, name in enumerate(header)}
    missing = [c for c in columns if c.lower() not in given]
    if missing:
        raise ValueError(f"{path}: no column {', '.join(missing)} in the header {header}")
    schema = StructType([StructField(name, StringType(), True) for name in header])
    text = spark.read.schema(schema).csv(path, header=True, escape='"', multiLine=multiline, enforceSchema=False)
    return text.select(*[F.col(f"`{header[given[c.lower()]]}`").alias(c) for c in columns])


def whole_seconds(ts):
    """A zoneless timestamp rounded to the nearest whole second (half up).

    Only zoneless arithmetic is used, so the result does not depend on the
    session time zone (a round trip through a zoned timestamp would move
    times that fall in a daylight-saving gap)."""
    fraction = F.date_part(F.lit("SECOND"), ts) - F.second(ts)
    shift = F.when(fraction >= F.lit(0.5), F.lit(1) - fraction).otherwise(-fraction)
    return ts + F.make_dt_interval(secs=shift)


def safe_cast(col, data_type):
    """Convert one text column to ``data_type``; a value that does not
    convert becomes NULL, empty or blank text is NULL, decimals may have a comma, and
    timestamps are rounded to whole seconds, as the raw tables hold them."""
    c = F.when(F.trim(col) != "", col)
    type_name = data_type.simpleString()
    if type_name == "string":
        return c
    if type_name == "timestamp_ntz":
        return whole_seconds(F.trim(c).try_cast("timestamp_ntz"))
    if isinstance(data_type, DecimalType):
        return parse_decimal_comma(F.trim(c), data_type.precision, data_type.scale)
    return F.trim(c).try_cast(data_type)


def safe_cast_columns(text: DataFrame, schema: StructType) -> DataFrame:
    """Convert text columns to the types of ``schema`` (see ``safe_cast``)."""
    return text.select(*[safe_cast(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def with_arrival_order(scan: DataFrame) -> DataFrame:
    """Add ``_arrival``, the position of each row in its input (file, then
    row within the file).  ``scan`` must be a file scan."""
    return scan.select("*", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_arrival"))


def read_staged_payments(staged: DataFrame) -> DataFrame:
    """Staged payments as trimmed text, empty text as NULL, the repeated
    header row dropped; every other row kept, repeats included."""
    extra = [c for c in staged.columns if c not in PAYMENT_COLUMNS]
    trimmed = staged.select(
        *[F.when(F.trim(F.col(c)) != "", F.trim(F.col(c))).alias(c) for c in PAYMENT_COLUMNS], *extra
    )
    return drop_header_rows(trimmed, PAYMENT_COLUMNS)


def parse_staged_payments(text: DataFrame) -> DataFrame:
    """Typed staged payments: whole numbers for sequence and installments,
    a decimal comma read as a point for the value, NULL for anything
    unreadable.  Nothing fails on bad text."""
    extra = [c for c in text.columns if c not in PAYMENT_COLUMNS]
    return text.select(
        "order_id",
        parse_int("payment_sequential").alias("payment_sequential"),
        "payment_type",
        parse_int("payment_installments").alias("payment_installments"),
        parse_decimal_comma("payment_value").alias("payment_value"),
        *extra,
    )


def reject_reason(columns: tuple[str, ...], required: tuple[str, ...], widths: dict):
    """The first broken rule in column order, as ``null:<column>`` or
    ``width:<column>``; NULL when the row meets every rule."""
    reason = None
    for c in reversed(columns):
        checks = []
        if c in required:
            checks.append((F.col(c).isNull(), f"null:{c}"))
        if c in widths:
            checks.append((F.coalesce(trimmed_width(c) > widths[c], F.lit(False)), f"width:{c}"))
        for cond, label in reversed(checks):
            reason = F.when(cond, F.lit(label)).otherwise(reason if reason is not None else F.lit(None).cast("string"))
    return reason if reason is not None else F.lit(None).cast("string")


def conform_staged_payments(parsed: DataFrame) -> DataFrame:
    """Parsed staged payments with ``reject_reason`` for rows the raw
    payments table cannot hold (all five columns required; widths apply)."""
    return parsed.withColumn("reject_reason", reject_reason(PAYMENT_COLUMNS, PAYMENT_COLUMNS, PAYMENT_WIDTHS))


def rename_positional_columns(df: DataFrame, names, positional=None) -> DataFrame:
    """Give real names to a table that arrived with positional column names
    (``column1``, ``column2``, ...); a table already carrying other names is
    returned unchanged."""
    positional = tuple(positional or (f"column{i + 1}" for i in range(len(names))))
    if tuple(df.columns[: len(positional)]) != positional:
        return df
    return df.withColumnsRenamed(dict(zip(positional, names)))


def drop_header_rows(df: DataFrame, names) -> DataFrame:
    """Drop rows whose values repeat the column names (ignoring case and
    surrounding blanks): a header that arrived as data."""
    header = F.lit(True)
    for c in names:
        header = header & F.coalesce(F.lower(F.trim(F.col(c))) == F.lit(c.lower()), F.lit(False))
    return df.filter(~header)


def name_translation_columns(translation: DataFrame) -> DataFrame:
    """The translation table with its real column names, without the row
    that repeats the header as data."""
    real = RAW["product_category_name_translation"].column_names
    named = rename_positional_columns(translation, real, TRANSLATION_POSITIONAL)
    return drop_header_rows(named, real).select(*real)
