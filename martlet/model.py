"""Declared model of the sales mart: table schemas, keys and references.

Everything a job needs to know about the shape of the data lives here as
plain data, so that readers, audits and writers agree on one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)
RATE = DecimalType(4, 3)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COUNTRIES = _schema(("country_id", LongType()), ("country_name", StringType()))
REGIONS = _schema(
    ("region_id", LongType()), ("region_name", StringType()), ("country_id", LongType())
)
CITIES = _schema(("city_id", LongType()), ("city_name", StringType()), ("region_id", LongType()))
CATEGORIES = _schema(("category_id", LongType()), ("category_name", StringType()))
SUBCATEGORIES = _schema(
    ("subcategory_id", LongType()),
    ("subcategory_name", StringType()),
    ("category_id", LongType()),
)
PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_code", StringType()),
    ("subcategory_id", LongType()),
    ("unit_price", MONEY),
)
CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("city_id", LongType()),
    ("registration_date", DateType()),
)
SALES_PEOPLE = _schema(
    ("salesperson_id", LongType()),
    ("salesperson_name", StringType()),
    ("hire_date", DateType()),
    ("region_id", LongType()),
)
TIME_DIMENSION = _schema(
    ("time_id", LongType()),
    ("date", DateType()),
    ("year", IntegerType()),
    ("quarter", StringType()),
    ("month", IntegerType()),
    ("month_name", StringType()),
    ("day", IntegerType()),
    ("weekday", IntegerType()),
    ("weekday_name", StringType()),
)
# The warehouse fact table as declared: one row per sale of one product.
SALES_FACTS = _schema(
    ("sale_id", LongType()),
    ("time_id", LongType()),
    ("product_id", LongType()),
    ("customer_id", LongType()),
    ("salesperson_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("discount", RATE),
    ("total_amount", AMOUNT),
)
# The sales feed as delivered: the fact columns plus the arrival time.
SALES_FEED = StructType(SALES_FACTS.fields + [StructField("ingested_at", TimestampNTZType(), True)])
QUERY_TIMINGS = _schema(
    ("measurement_id", LongType()),
    ("run_id", LongType()),
    ("query_name", StringType()),
    ("variant", StringType()),
    ("elapsed_ms", DoubleType()),
    ("rows_returned", LongType()),
    ("measured_at", TimestampNTZType()),
)

# The ten source tables of the model, in load order, with the schema each is
# read with. sales_facts is read as the feed so that arrival time is kept.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "countries": COUNTRIES,
    "regions": REGIONS,
    "cities": CITIES,
    "categories": CATEGORIES,
    "subcategories": SUBCATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sales_people": SALES_PEOPLE,
    "time_dimension": TIME_DIMENSION,
    "sales_facts": SALES_FEED,
}
SOURCE_TABLES = list(SOURCE_SCHEMAS)

# Declared schema of every table a job may read by name.
TABLE_SCHEMAS: dict[str, StructType] = {**SOURCE_SCHEMAS, "query_timings": QUERY_TIMINGS}

# Source table -> warehouse table name in the normalized (snowflake) layout.
SNOWFLAKE_NAMES: dict[str, str] = {
    "countries": "dim_country",
    "regions": "dim_region",
    "cities": "dim_city",
    "categories": "dim_category",
    "subcategories": "dim_subcategory",
    "products": "dim_product",
    "customers": "dim_customer",
    "sales_people": "dim_salesperson",
    "time_dimension": "dim_time",
    "sales_facts": "sales_facts",
}

# Primary key of each source table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SOURCE_SCHEMAS.items()}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("regions", "country_id", "countries", "country_id"),
    ("cities", "region_id", "regions", "region_id"),
    ("subcategories", "category_id", "categories", "category_id"),
    ("products", "subcategory_id", "subcategories", "subcategory_id"),
    ("customers", "city_id", "cities", "city_id"),
    ("sales_people", "region_id", "regions", "region_id"),
    ("sales_facts", "time_id", "time_dimension", "time_id"),
    ("sales_facts", "product_id", "products", "product_id"),
    ("sales_facts", "customer_id", "customers", "customer_id"),
    ("sales_facts", "salesperson_id", "sales_people", "salesperson_id"),
]

# Columns the model allows to be null; every other declared column is mandatory.
NULLABLE: dict[str, set[str]] = {
    "customers": {"email", "phone", "registration_date"},
    "sales_people": {"hire_date"},
}

# Columns declared unique besides the primary keys.
UNIQUE_COLUMNS: list[tuple[str, str]] = [("countries", "country_name"), ("categories", "category_name")]


def declared_columns(table: str) -> list[str]:
    """Declared column names of a table, in declared order."""
    return [f.name for f in TABLE_SCHEMAS[table].fields]


def mandatory_columns(table: str) -> list[str]:
    optional = NULLABLE.get(table, set())
    return [c for c in declared_columns(table) if c not in optional]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared names, declared order, declared types.

    Columns are matched by name, so a source whose columns come in another
    order conforms the same way; columns not in the schema are dropped.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
