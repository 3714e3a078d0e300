"""Distributed generators for the ten source tables of the sales model.

Every table is computed from ``spark.range`` and seeded hash draws, so sizes are
parameters, nothing is built on the driver, and the same seed gives the same
rows at any partitioning. Ids are dense and start at 1, which is what lets a
fact draw a dimension row by drawing its id. Dates that depend on "today" take
an ``as_of`` date instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import calendar_attributes
from martlet.functions.draw import pick, uniform_date, uniform_int
from martlet.functions.money import net_amount
from martlet.model import (
    CATEGORIES,
    CITIES,
    COUNTRIES,
    CUSTOMERS,
    MONEY,
    PRODUCTS,
    RATE,
    REGIONS,
    SALES_FACTS,
    SALES_PEOPLE,
    SUBCATEGORIES,
    TIME_DIMENSION,
    conform,
)

# Invented vocabularies for names; any words would do.
WORDS = [
    "amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "harbor", "iris", "juniper",
    "kestrel", "linden", "maple", "nectar", "orchid", "pebble", "quartz", "raven", "sable", "thistle",
    "umber", "violet", "willow", "yarrow", "zephyr", "aspen", "basalt", "cobalt", "dune", "flint",
]
FIRST_NAMES = [
    "Olena", "Taras", "Iryna", "Bohdan", "Marta", "Ostap", "Solomiia", "Yurii", "Halyna", "Danylo",
    "Lesia", "Roman", "Zoriana", "Maksym", "Khrystyna", "Vasyl", "Oksana", "Petro", "Ulyana", "Stepan",
]
LAST_NAMES = [
    "Koval", "Bondar", "Tkachenko", "Melnyk", "Shevchuk", "Kravets", "Moroz", "Lysenko", "Hnatiuk",
    "Savchuk", "Rudenko", "Marchuk", "Levchenko", "Ponomar", "Zhuk", "Hrytsenko", "Yatsenko", "Fedoruk",
]
EMAIL_DOMAINS = ["mail.example", "post.example", "inbox.example"]


@dataclass(frozen=True)
class Sizes:
    """How many rows of each table to generate; the defaults are the model's."""

    countries: int = 3
    regions: int = 5
    cities: int = 20
    categories: int = 8
    subcategories_per_category: int = 3
    products: int = 500
    customers: int = 2000
    salespeople: int = 50
    facts: int = 50_000
    calendar_start: dt.date = dt.date(2022, 1, 1)
    calendar_end: dt.date = dt.date(2024, 12, 31)

    @property
    def subcategories(self) -> int:
        return self.categories * self.subcategories_per_category

    @property
    def days(self) -> int:
        return (self.calendar_end - self.calendar_start).days + 1


# Generated rows per task: enough to amortize task start-up, small enough that
# a lost task is cheap to redo.
ROWS_PER_TASK = 4_000_000


def numbered(spark: SparkSession, n: int) -> DataFrame:
    """Ids 1..n, split into tasks of at most ``ROWS_PER_TASK`` rows."""
    tasks = max(1, -(-n // ROWS_PER_TASK))
    return spark.range(1, n + 1, 1, tasks)


def geography(spark: SparkSession, seed: int, sizes: Sizes = Sizes()) -> dict[str, DataFrame]:
    """countries, regions (all in country 1) and cities (each in a drawn region)."""
    countries = numbered(spark, sizes.countries).select(
        F.col("id").alias("country_id"),
        F.format_string("Country %d", F.col("id")).alias("country_name"),
    )
    regions = numbered(spark, sizes.regions).select(
        F.col("id").alias("region_id"),
        F.format_string("%s Region %d", F.initcap(pick(seed, "region_name", WORDS)), F.col("id")).alias(
            "region_name"
        ),
        F.lit(1).cast("bigint").alias("country_id"),
    )
    cities = numbered(spark, sizes.cities).select(
        F.col("id").alias("city_id"),
        F.format_string("%s City %d", F.initcap(pick(seed, "city_name", WORDS)), F.col("id")).alias(
            "city_name"
        ),
        uniform_int(seed, "city_region", 1, sizes.regions).alias("region_id"),
    )
    return {
        "countries": conform(countries, COUNTRIES),
        "regions": conform(regions, REGIONS),
        "cities": conform(cities, CITIES),
    }


def geography_levels(tables: dict[str, DataFrame]) -> DataFrame:
    """The geography as one (level, id, name, parent_id) table."""
    return (
        tables["countries"]
        .select(
            F.lit("country").alias("level"),
            F.col("country_id").alias("id"),
            F.col("country_name").alias("name"),
            F.lit(None).cast("bigint").alias("parent_id"),
        )
        .unionByName(
            tables["regions"].select(
                F.lit("region").alias("level"),
                F.col("region_id").alias("id"),
                F.col("region_name").alias("name"),
                F.col("country_id").alias("parent_id"),
            )
        )
        .unionByName(
            tables["cities"].select(
                F.lit("city").alias("level"),
                F.col("city_id").alias("id"),
                F.col("city_name").alias("name"),
                F.col("region_id").alias("parent_id"),
            )
        )
    )


def taxonomy(spark: SparkSession, seed: int, sizes: Sizes = Sizes()) -> dict[str, DataFrame]:
    """categories and subcategories, numbered consecutively in category order."""
    categories = numbered(spark, sizes.categories).select(
        F.col("id").alias("category_id"),
        F.format_string("Category %d", F.col("id")).alias("category_name"),
    )
    per = sizes.subcategories_per_category
    subcategories = numbered(spark, sizes.subcategories).select(
        F.col("id").alias("subcategory_id"),
        F.format_string("%s Line %d", F.initcap(pick(seed, "subcategory_name", WORDS)), F.col("id")).alias(
            "subcategory_name"
        ),
        (F.floor((F.col("id") - 1) / per) + 1).cast("bigint").alias("category_id"),
    )
    return {
        "categories": conform(categories, CATEGORIES),
        "subcategories": conform(subcategories, SUBCATEGORIES),
    }


def taxonomy_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per subcategory with its category's name."""
    return tables["subcategories"].join(tables["categories"], "category_id").select(
        "subcategory_id", "subcategory_name", "category_id", "category_name"
    )


def products(spark: SparkSession, seed: int, sizes: Sizes = Sizes()) -> DataFrame:
    """Products: two capitalized words, code PRD + id padded to 5 digits, drawn subcategory and price."""
    df = numbered(spark, sizes.products).select(
        F.col("id").alias("product_id"),
        F.concat_ws(
            " ",
            F.initcap(pick(seed, "product_word_1", WORDS)),
            F.initcap(pick(seed, "product_word_2", WORDS)),
        ).alias("product_name"),
        F.format_string("PRD%05d", F.col("id")).alias("product_code"),
        uniform_int(seed, "product_subcategory", 1, sizes.subcategories).alias("subcategory_id"),
        (uniform_int(seed, "product_price", 1000, 500000).cast("decimal(12,0)") / 100)
        .cast(MONEY)
        .alias("unit_price"),
    )
    return conform(df, PRODUCTS)


def _person_name(seed: int, tag: str):
    return F.concat_ws(" ", pick(seed, f"{tag}_first", FIRST_NAMES), pick(seed, f"{tag}_last", LAST_NAMES))


def customers(spark: SparkSession, seed: int, as_of: dt.date, sizes: Sizes = Sizes()) -> DataFrame:
    """Customers with name, email, phone, drawn city and a registration in the 3 years up to ``as_of``."""
    today = F.lit(as_of)
    df = numbered(spark, sizes.customers).select(
        F.col("id").alias("customer_id"),
        _person_name(seed, "customer").alias("customer_name"),
        F.format_string(
            "%s.%s.%d@%s",
            F.lower(pick(seed, "customer_first", FIRST_NAMES)),
            F.lower(pick(seed, "customer_last", LAST_NAMES)),
            F.col("id"),
            pick(seed, "email_domain", EMAIL_DOMAINS),
        ).alias("email"),
        F.format_string(
            "0%02d %03d %04d",
            uniform_int(seed, "phone_area", 0, 99),
            uniform_int(seed, "phone_exchange", 0, 999),
            uniform_int(seed, "phone_line", 0, 9999),
        ).alias("phone"),
        uniform_int(seed, "customer_city", 1, sizes.cities).alias("city_id"),
        uniform_date(seed, "registration", F.add_months(today, -36), today).alias("registration_date"),
    )
    return conform(df, CUSTOMERS)


def salespeople(spark: SparkSession, seed: int, as_of: dt.date, sizes: Sizes = Sizes()) -> DataFrame:
    """Salespeople with a name, a hire date 5 to 1 years before ``as_of`` and a drawn region."""
    today = F.lit(as_of)
    df = numbered(spark, sizes.salespeople).select(
        F.col("id").alias("salesperson_id"),
        _person_name(seed, "salesperson").alias("salesperson_name"),
        uniform_date(seed, "hire", F.add_months(today, -60), F.add_months(today, -12)).alias("hire_date"),
        uniform_int(seed, "salesperson_region", 1, sizes.regions).alias("region_id"),
    )
    return conform(df, SALES_PEOPLE)


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; time_id counts days from 1."""
    days = (end - start).days + 1
    dated = spark.range(days).select(
        (F.col("id") + 1).alias("time_id"), F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )
    return conform(dated.select("time_id", "date", *calendar_attributes(F.col("date"))), TIME_DIMENSION)


def sales_facts(
    spark: SparkSession, seed: int, product_table: DataFrame, sizes: Sizes = Sizes()
) -> DataFrame:
    """Sales drawing day, product, customer and salesperson uniformly with replacement.

    The unit price is the drawn product's, looked up with an equi-join on the
    dense product id; quantity is 1..10 and discount 0.000..0.200. All other
    columns follow from the sale's id and are drawn after the lookup, so that a
    shuffle for it moves two ids per sale.
    """
    chosen = numbered(spark, sizes.facts).select(
        "id", uniform_int(seed, "fact_product", 1, sizes.products).alias("product_id")
    )
    priced = chosen.join(product_table.select("product_id", "unit_price"), "product_id").select(
        F.col("id").alias("sale_id"),
        uniform_int(seed, "fact_day", 1, sizes.days).alias("time_id"),
        "product_id",
        uniform_int(seed, "fact_customer", 1, sizes.customers).alias("customer_id"),
        uniform_int(seed, "fact_salesperson", 1, sizes.salespeople).alias("salesperson_id"),
        uniform_int(seed, "fact_quantity", 1, 10).cast("int").alias("quantity"),
        "unit_price",
        (uniform_int(seed, "fact_discount", 0, 200).cast("decimal(4,0)") / 1000).cast(RATE).alias("discount"),
    )
    return conform(priced.withColumn("total_amount", net_amount()), SALES_FACTS)


def source_tables(
    spark: SparkSession, seed: int, as_of: dt.date, sizes: Sizes = Sizes()
) -> dict[str, DataFrame]:
    """All ten source tables, under their source names."""
    tables: dict[str, DataFrame] = {}
    tables.update(geography(spark, seed, sizes))
    tables.update(taxonomy(spark, seed, sizes))
    tables["products"] = products(spark, seed, sizes)
    tables["customers"] = customers(spark, seed, as_of, sizes)
    tables["sales_people"] = salespeople(spark, seed, as_of, sizes)
    tables["time_dimension"] = calendar(spark, sizes.calendar_start, sizes.calendar_end)
    tables["sales_facts"] = sales_facts(spark, seed, tables["products"], sizes)
    return tables


# Reference SQL for the calendar of 2022-01-01 to 2024-12-31.
GEN_CALENDAR_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY d) AS BIGINT) AS time_id,
       CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year,
       'Q' || quarter(d) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name,
       CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS weekday,
       strftime(d, '%A') AS weekday_name
FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d)
"""
