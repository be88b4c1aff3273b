"""Declarations of the raw and clean tables: columns and types, keys,
required columns, text widths, value rules and relationships.

The jobs read these declarations instead of hard-coding table details, so the
load, cleaning and check operators work for any table declared the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Spark types of the declared type names.
_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(12,2)": DecimalType(12, 2),
}


def spark_type(name: str) -> DataType:
    return _TYPES[name]


@dataclass(frozen=True)
class TableSpec:
    """One stored table.

    ``source`` is the name of the staged input it loads from, ``key`` its
    unique key (empty when keyless), ``required`` the columns that may not be
    NULL and ``widths`` the maximum text length per column, counted after
    removing trailing blanks.  ``repeats_are_copies`` marks inputs whose rows
    sharing a key are exact copies of each other.
    """

    name: str
    source: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: dict = field(default_factory=dict)
    repeats_are_copies: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c, spark_type(t), c not in self.required) for c, t in self.columns]
        )


MONEY = "decimal(12,2)"
TS = "timestamp_ntz"

# The nine raw tables, as the staged inputs are loaded into them.
RAW_TABLES = (
    TableSpec(
        "orders",
        "shop_orders",
        (
            ("order_id", "string"),
            ("customer_id", "string"),
            ("order_status", "string"),
            ("order_purchase_timestamp", TS),
            ("order_approved_at", TS),
            ("order_delivered_carrier_date", TS),
            ("order_delivered_customer_date", TS),
            ("order_estimated_delivery_date", "date"),
        ),
        key=("order_id",),
        required=("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"),
        widths={"order_id": 50, "customer_id": 50, "order_status": 20},
        repeats_are_copies=True,
    ),
    TableSpec(
        "order_items",
        "order_items",
        (
            ("order_id", "string"),
            ("order_item_id", "int"),
            ("product_id", "string"),
            ("seller_id", "string"),
            ("shipping_limit_date", TS),
            ("price", MONEY),
            ("freight_value", MONEY),
        ),
        key=("order_id", "order_item_id"),
        required=("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
        widths={"order_id": 50, "product_id": 50, "seller_id": 50},
        repeats_are_copies=True,
    ),
    TableSpec(
        "payments",
        "order_payments",
        (
            ("order_id", "string"),
            ("payment_sequential", "int"),
            ("payment_type", "string"),
            ("payment_installments", "int"),
            ("payment_value", MONEY),
        ),
        key=("order_id", "payment_sequential"),
        required=("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        widths={"order_id": 50, "payment_type": 30},
        repeats_are_copies=True,
    ),
    TableSpec(
        "reviews",
        "order_reviews",
        (
            ("review_id", "string"),
            ("order_id", "string"),
            ("review_score", "int"),
            ("review_comment_title", "string"),
            ("review_comment_message", "string"),
            ("review_creation_date", TS),
            ("review_answer_timestamp", TS),
        ),
        key=("review_id",),
        required=("review_id", "order_id", "review_score"),
        widths={"review_id": 50, "order_id": 50, "review_comment_title": 200},
    ),
    TableSpec(
        "customers",
        "shop_customers",
        (
            ("customer_id", "string"),
            ("customer_unique_id", "string"),
            ("customer_zip_code_prefix", "int"),
            ("customer_city", "string"),
            ("customer_state", "string"),
        ),
        key=("customer_id",),
        required=("customer_id",),
        widths={"customer_id": 50, "customer_unique_id": 50, "customer_city": 100, "customer_state": 10},
    ),
    TableSpec(
        "sellers",
        "shop_sellers",
        (
            ("seller_id", "string"),
            ("seller_zip_code_prefix", "int"),
            ("seller_city", "string"),
            ("seller_state", "string"),
        ),
        key=("seller_id",),
        required=("seller_id",),
        widths={"seller_id": 50, "seller_city": 100, "seller_state": 10},
    ),
    TableSpec(
        "products",
        "products",
        (
            ("product_id", "string"),
            ("product_category_name", "string"),
            ("product_name_lenght", "int"),
            ("product_description_lenght", "int"),
            ("product_photos_qty", "int"),
            ("product_weight_g", "int"),
            ("product_length_cm", "int"),
            ("product_height_cm", "int"),
            ("product_width_cm", "int"),
        ),
        key=("product_id",),
        required=("product_id",),
        widths={"product_id": 50, "product_category_name": 100},
    ),
    TableSpec(
        "product_category_name_translation",
        "category_translation",
        (("product_category_name", "string"), ("product_category_name_english", "string")),
        key=("product_category_name",),
        required=("product_category_name", "product_category_name_english"),
        widths={"product_category_name": 100, "product_category_name_english": 100},
    ),
    TableSpec(
        "geolocation",
        "geolocation",
        (
            ("geolocation_zip_code_prefix", "int"),
            ("geolocation_lat", "double"),
            ("geolocation_lng", "double"),
            ("geolocation_city", "string"),
            ("geolocation_state", "string"),
        ),
        key=(),
        required=("geolocation_zip_code_prefix",),
        widths={"geolocation_city": 100, "geolocation_state": 10},
    ),
)

RAW = {spec.name: spec for spec in RAW_TABLES}

# Staged input names, and the positional names the translation arrives with.
SOURCE_OF = {spec.name: spec.source for spec in RAW_TABLES}
TRANSLATION_POSITIONAL = ("column1", "column2")

# The eight clean tables and their keys.
CLEAN_KEYS = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"),
}

# Order statuses the clean layer accepts.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")

# Relationships between order tables: (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "shop_sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
)

# Keys checked for repeats in the staged tables (translation: header row ignored).
SOURCE_KEYS = (
    ("shop_orders", ("order_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("order_payments", ("order_id", "payment_sequential")),
    ("order_reviews", ("review_id",)),
    ("shop_customers", ("customer_id",)),
    ("shop_sellers", ("seller_id",)),
    ("products", ("product_id",)),
    ("category_translation", ("column1",)),
)

# Key and required columns of the staged tables, checked for NULLs.
SOURCE_REQUIRED = (
    ("shop_orders", ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date")),
    ("order_items", ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")),
    ("order_payments", ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")),
    ("order_reviews", ("review_id", "order_id", "review_score")),
    ("shop_customers", ("customer_id",)),
    ("shop_sellers", ("seller_id",)),
    ("products", ("product_id",)),
    ("category_translation", ("column1", "column2")),
    ("geolocation", ("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state")),
)

# Text columns of the staged tables with the width the clean store accepts.
SOURCE_WIDTHS = (
    ("shop_orders", "order_id", 50),
    ("shop_orders", "customer_id", 50),
    ("shop_orders", "order_status", 20),
    ("order_payments", "payment_type", 30),
    ("order_reviews", "review_id", 50),
    ("order_reviews", "review_comment_title", 200),
    ("shop_customers", "customer_city", 100),
    ("shop_customers", "customer_state", 2),
    ("shop_sellers", "seller_city", 100),
    ("shop_sellers", "seller_state", 2),
    ("products", "product_category_name", 100),
    ("geolocation", "geolocation_city", 100),
    ("geolocation", "geolocation_state", 2),
)

# Every staged table, for row counts.
SOURCE_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "shop_customers",
    "shop_sellers",
    "products",
    "category_translation",
    "geolocation",
    "payments_staged",
)


# A later batch of text for four raw tables, by the table it adds to.
STAGED_BATCH = {
    "customers": "customers_staged",
    "orders": "orders_staged",
    "order_items": "items_staged",
    "payments": "payments_staged",
}


def _string_schema(names) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Declared schemas of the staged source tables, so readers never infer them.
SOURCE_SCHEMAS = {
    **{spec.source: StructType([StructField(c, spark_type(t), True) for c, t in spec.columns]) for spec in RAW_TABLES
       if spec.source != "category_translation"},
    "category_translation": _string_schema(TRANSLATION_POSITIONAL),
    **{batch: _string_schema(RAW[name].column_names) for name, batch in STAGED_BATCH.items()},
}
