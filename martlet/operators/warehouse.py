"""Warehouse construction: flattened star dimensions and both layouts.

All joins are inner equi-joins on one id. A child with no parent drops out and a
parent key present twice repeats the child, exactly as a relational inner join
does. The geography and taxonomy tables are small and fixed in size, so Spark's
size-checked planner broadcasts them; the growing tables are never hinted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.model import SALES_FACTS, SNOWFLAKE_NAMES, SOURCE_TABLES, conform

STAR_TABLES = ["dim_product", "dim_customer", "dim_salesperson", "dim_time", "sales_facts"]
SNOWFLAKE_TABLES = [SNOWFLAKE_NAMES[name] for name in SOURCE_TABLES]


def flatten_product(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their subcategory and category names; parent ids dropped."""
    taxonomy = subcategories.select("subcategory_id", "subcategory_name", "category_id").join(
        categories.select("category_id", "category_name"), "category_id"
    )
    return products.join(taxonomy, "subcategory_id").select(
        "product_id", "product_name", "product_code", "unit_price", "subcategory_name", "category_name"
    )


def region_country(regions: DataFrame, countries: DataFrame) -> DataFrame:
    """Regions that have a country, with the country's name."""
    return regions.select("region_id", "region_name", "country_id").join(
        countries.select("country_id", "country_name"), "country_id"
    )


def flatten_customer(
    customers: DataFrame, cities: DataFrame, regions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Customers with city, region and country names; a customer missing any level is absent."""
    geography = cities.select("city_id", "city_name", "region_id").join(
        region_country(regions, countries), "region_id"
    )
    return customers.join(geography, "city_id").select(
        "customer_id",
        "customer_name",
        "email",
        "phone",
        "registration_date",
        "city_name",
        "region_name",
        "country_name",
    )


def flatten_salesperson(sales_people: DataFrame, regions: DataFrame, countries: DataFrame) -> DataFrame:
    """Salespeople with their region and country names."""
    return sales_people.join(region_country(regions, countries), "region_id").select(
        "salesperson_id", "salesperson_name", "hire_date", "region_name", "country_name"
    )


def star_tables(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five star tables, built from the ten source tables."""
    return {
        "dim_product": flatten_product(
            sources["products"], sources["subcategories"], sources["categories"]
        ),
        "dim_customer": flatten_customer(
            sources["customers"], sources["cities"], sources["regions"], sources["countries"]
        ),
        "dim_salesperson": flatten_salesperson(
            sources["sales_people"], sources["regions"], sources["countries"]
        ),
        "dim_time": sources["time_dimension"],
        "sales_facts": conform(sources["sales_facts"], SALES_FACTS),
    }


def snowflake_tables(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten snowflake tables: the sources under their warehouse names."""
    tables = {SNOWFLAKE_NAMES[name]: df for name, df in sources.items() if name in SNOWFLAKE_NAMES}
    tables["sales_facts"] = conform(sources["sales_facts"], SALES_FACTS)
    return tables


def row_counts(tables: dict[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """One row (table_name, row_count) per table, repeated rows included."""
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in (names or list(tables))
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def store_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table to ``root/<name>``, replacing earlier contents.

    Returns (table_name, row_count) counted from the written files, so the
    counts describe what was stored. A failed write raises.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return row_counts({name: spark.read.parquet(f"{root}/{name}") for name in tables})


def stored_sizes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, files, bytes) of the Parquet data files under each table's folder.

    Spark's binary file source lists the files; only their path and length
    are selected, so no file content is read. Subfolders (such as partition
    folders) are included, and bookkeeping files (``_SUCCESS``, checksums)
    are not counted.
    """
    listings = [
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select(F.lit(name).alias("table_name"), "length")
        for name, path in paths.items()
    ]
    files = listings[0]
    for listing in listings[1:]:
        files = files.unionByName(listing)
    return files.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


def facts_with_year(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """The feed with sale_year, the calendar year of its time_id (null outside the calendar)."""
    years = calendar.select("time_id", F.col("year").alias("sale_year"))
    return feed.join(years, "time_id", "left").select(*feed.columns, "sale_year")


def clustered_by_year(facts: DataFrame) -> DataFrame:
    """Facts dealt and sorted to be stored by sale_year, rows ordered by day within each year.

    Range partitioning on (sale_year, time_id, sale_id) gives each task a
    contiguous run of days, so every year folder holds few files whose row
    groups cover narrow time_id ranges; sale_id in the range key lets one busy
    day span several tasks instead of landing whole in one.
    """
    return facts.repartitionByRange("sale_year", "time_id", "sale_id").sortWithinPartitions("sale_year", "time_id")


def write_facts_by_year(facts: DataFrame, path: str) -> None:
    """Store facts partitioned by sale_year at ``path``."""
    clustered_by_year(facts).write.mode("overwrite").partitionBy("sale_year").parquet(path)


def bucket_sizes(facts: DataFrame, buckets: int) -> DataFrame:
    """Rows and distinct sales of each bucket of a table that is bucketed by sale_id.

    Each sale is counted by its latest delivery, which is found within the bucket:
    only the sums of buckets are shuffled.
    """
    latest_first = Window.partitionBy("sale_id").orderBy(F.desc("ingested_at"))
    bucket = F.pmod(F.hash("sale_id"), F.lit(buckets)).alias("bucket")
    return (
        facts.withColumn("version", F.row_number().over(latest_first))
        .groupBy(bucket)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("version") == 1).alias("sale_count"))
    )


# Reference SQL over the source tables.

STAR_DIM_PRODUCT_SQL = """
SELECT p.product_id, p.product_name, p.product_code, p.unit_price, s.subcategory_name, c.category_name
FROM products p
JOIN subcategories s ON p.subcategory_id = s.subcategory_id
JOIN categories c ON s.category_id = c.category_id
"""

STAR_DIM_CUSTOMER_SQL = """
SELECT cu.customer_id, cu.customer_name, cu.email, cu.phone, cu.registration_date,
       ci.city_name, r.region_name, co.country_name
FROM customers cu
JOIN cities ci ON cu.city_id = ci.city_id
JOIN regions r ON ci.region_id = r.region_id
JOIN countries co ON r.country_id = co.country_id
"""

STAR_DIM_SALESPERSON_SQL = """
SELECT sp.salesperson_id, sp.salesperson_name, sp.hire_date, r.region_name, co.country_name
FROM sales_people sp
JOIN regions r ON sp.region_id = r.region_id
JOIN countries co ON r.country_id = co.country_id
"""

_STAR_COUNTS = [
    ("dim_product", f"SELECT COUNT(*) FROM ({STAR_DIM_PRODUCT_SQL})"),
    ("dim_customer", f"SELECT COUNT(*) FROM ({STAR_DIM_CUSTOMER_SQL})"),
    ("dim_salesperson", f"SELECT COUNT(*) FROM ({STAR_DIM_SALESPERSON_SQL})"),
    ("dim_time", "SELECT COUNT(*) FROM time_dimension"),
    ("sales_facts", "SELECT COUNT(*) FROM sales_facts"),
]
_SNOWFLAKE_COUNTS = [(SNOWFLAKE_NAMES[t], f"SELECT COUNT(*) FROM {t}") for t in SOURCE_TABLES]

BUILD_STAR_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, ({count}) AS row_count" for name, count in _STAR_COUNTS
)
BUILD_SNOWFLAKE_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, ({count}) AS row_count" for name, count in _SNOWFLAKE_COUNTS
)
WAREHOUSE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'star' AS layout, '{n}' AS table_name, ({c}) AS row_count" for n, c in _STAR_COUNTS]
    + [f"SELECT 'snowflake' AS layout, '{n}' AS table_name, ({c}) AS row_count" for n, c in _SNOWFLAKE_COUNTS]
)

FACT_PARTITIONED_WRITE_SQL = """
SELECT t.year AS sale_year, COUNT(*) AS row_count
FROM sales_facts f LEFT JOIN time_dimension t ON f.time_id = t.time_id
GROUP BY t.year
"""

CONFORM_SALES_FACTS_SQL = """
SELECT sale_id, time_id, product_id, customer_id, salesperson_id, quantity, unit_price, discount, total_amount
FROM sales_facts
"""
