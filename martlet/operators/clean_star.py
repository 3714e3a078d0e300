"""A star in which each sale counts once and no sale is lost for want of a dimension row.

A product or customer whose parent is missing stays, with 'Unknown' for the names
that its ids don't lead to. A key of a sale that has no dimension row gets one, with
'Unknown' names. It keeps the key, so a later load, in which the missing row has
arrived, puts things right. A sale without a salesperson belongs to member NOBODY.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.money import net_amount
from martlet.model import SALES_FACTS, conform
from martlet.operators.feed import dedupe_products, latest_deliveries

UNKNOWN = "Unknown"
NOBODY = -1

#: The key of each dimension in the facts.
KEYS = {"dim_product": "product_id", "dim_customer": "customer_id", "dim_salesperson": "salesperson_id", "dim_time": "time_id"}
#: Names that an unknown member has as UNKNOWN; its other columns are null.
NAMES = {
    "dim_product": ["subcategory_name", "category_name"],
    "dim_customer": ["city_name", "region_name", "country_name"],
    "dim_salesperson": ["region_name", "country_name"],
    "dim_time": [],
}


def clean_facts(feed: DataFrame) -> DataFrame:
    """The latest delivery of each sale, with the amount worked out where none is stated."""
    facts = latest_deliveries(feed).withColumns(
        {
            "total_amount": F.coalesce("total_amount", net_amount()),
            "salesperson_id": F.coalesce("salesperson_id", F.lit(NOBODY)),
        }
    )
    return conform(facts, SALES_FACTS)


def _known(*names: str) -> list[Column]:
    return [F.coalesce(n, F.lit(UNKNOWN)).alias(n) for n in names]


def known_members(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """One row per dimension member, whether or not its parents exist."""
    regions = sources["regions"].select("region_id", "region_name", "country_id")
    countries = sources["countries"].select("country_id", "country_name")
    products = (
        dedupe_products(sources["products"])
        .join(sources["subcategories"].select("subcategory_id", "subcategory_name", "category_id"), "subcategory_id", "left")
        .join(sources["categories"].select("category_id", "category_name"), "category_id", "left")
    )
    customers = (
        sources["customers"]
        .dropDuplicates(["customer_id"])
        .join(sources["cities"].select("city_id", "city_name", "region_id"), "city_id", "left")
        .join(regions, "region_id", "left")
        .join(countries, "country_id", "left")
    )
    people = sources["sales_people"].dropDuplicates(["salesperson_id"]).join(regions, "region_id", "left").join(countries, "country_id", "left")
    return {
        "dim_product": products.select("product_id", "product_name", "product_code", "unit_price", *_known(*NAMES["dim_product"])),
        "dim_customer": customers.select("customer_id", "customer_name", "email", "phone", "registration_date", *_known(*NAMES["dim_customer"])),
        "dim_salesperson": people.select("salesperson_id", "salesperson_name", "hire_date", *_known(*NAMES["dim_salesperson"])),
        "dim_time": sources["time_dimension"].dropDuplicates(["time_id"]),
    }


def fact_keys(facts: DataFrame) -> DataFrame:
    """The distinct keys of the facts as (dimension, key), from one scan."""
    keys = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(k).alias("key")) for d, k in KEYS.items()])
    return facts.select(F.inline(keys)).distinct()


def with_unknown_members(members: DataFrame, dimension: str, keys: DataFrame) -> DataFrame:
    """``members`` and a row for each key of the facts that has none."""
    key = KEYS[dimension]
    missing = keys.where(F.col("dimension") == dimension).select(F.col("key").alias(key)).join(members.select(key), key, "left_anti")
    unknown = missing.withColumns({n: F.lit(UNKNOWN) for n in NAMES[dimension]})
    return members.unionByName(unknown, allowMissingColumns=True)


def sales_by_year_category_region(star: dict[str, DataFrame]) -> DataFrame:
    """Sales and their total per year, category name and customer's region name."""
    amounts = (
        star["sales_facts"]
        .select("time_id", "product_id", "customer_id", "total_amount")
        .join(star["dim_time"].select("time_id", "year"), "time_id")
        .join(star["dim_product"].select("product_id", "category_name"), "product_id")
        .groupBy("year", "category_name", "customer_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("total_sales"))
    )
    return (
        amounts.join(star["dim_customer"].select("customer_id", "region_name"), "customer_id")
        .groupBy("year", "category_name", "region_name")
        .agg(F.sum("sales").alias("sales"), F.sum("total_sales").cast("double").alias("total_sales"))
    )


CLEAN_STAR_SALES_SQL = """
WITH latest AS (
  SELECT * FROM sales_facts QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)
SELECT t.year, COALESCE(c.category_name, 'Unknown') AS category_name, COALESCE(r.region_name, 'Unknown') AS region_name,
       COUNT(*) AS sales,
       CAST(SUM(COALESCE(f.total_amount, CAST(ROUND(CAST(f.quantity * f.unit_price AS DECIMAL(20,2)) * (1 - f.discount), 2) AS DECIMAL(18,2)))) AS DOUBLE) AS total_sales
FROM latest f
LEFT JOIN time_dimension t ON f.time_id = t.time_id
LEFT JOIN (SELECT DISTINCT product_id, subcategory_id FROM products) p ON f.product_id = p.product_id
LEFT JOIN subcategories s ON p.subcategory_id = s.subcategory_id
LEFT JOIN categories c ON s.category_id = c.category_id
LEFT JOIN customers cu ON f.customer_id = cu.customer_id
LEFT JOIN cities ci ON cu.city_id = ci.city_id
LEFT JOIN regions r ON ci.region_id = r.region_id
GROUP BY ALL
"""
