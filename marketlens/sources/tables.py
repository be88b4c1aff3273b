"""Reading a folder of source tables.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers stay lazy: nothing is scanned until a job runs, and Spark prunes the
columns and pushes the filters each job needs into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SOURCE_SCHEMAS


class SourceTables:
    """Lazy access to the tables of one folder by name.

    Each table is resolved once (file listing) and the same DataFrame is
    handed to every branch of a job, which also lets Spark recognise repeated
    scans and shuffles of one table and reuse them.  Known tables are read
    with their declared schema, so no file footer is read to infer one and a
    column of an unexpected type fails the read.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{self.suffix}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = SOURCE_SCHEMAS.get(name)
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def orders(self) -> DataFrame:
        return self["shop_orders"]

    def items(self) -> DataFrame:
        return self["order_items"]

    def payments(self) -> DataFrame:
        return self["order_payments"]

    def reviews(self) -> DataFrame:
        return self["order_reviews"]

    def customers(self) -> DataFrame:
        return self["shop_customers"]

    def sellers(self) -> DataFrame:
        return self["shop_sellers"]

    def products(self) -> DataFrame:
        return self["products"]

    def translation(self) -> DataFrame:
        return self["category_translation"]

    def geolocation(self) -> DataFrame:
        return self["geolocation"]

    def staged_payments(self) -> DataFrame:
        return self["payments_staged"]
