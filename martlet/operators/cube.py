"""Sales at every combination of product, geography and calendar levels.

Each of the three hierarchies is taken as a whole or down to one of its levels,
which gives 3 x 4 x 4 groupings. The facts are read once. They are first summed per
subcategory, month and customer, and all rows of a customer are then brought together.
For each grouping by product and calendar, one row of the customer in each group is
marked, so that counting customers is adding up marks and no customer has to be
shuffled once for each grouping. A customer lives in one city, so the counts of cities
add up to those of regions and countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.feed import dedupe_products, latest_deliveries

PRODUCT = ["category_name", "subcategory_name"]
GEOGRAPHY = ["country_name", "region_name", "city_name"]
CALENDAR = ["year", "quarter", "month"]
MEASURES = ["total_sales", "total_quantity", "transaction_count", "unique_customers"]


def _levels(columns: list[str]) -> list[list[str]]:
    return [columns[:n] for n in range(len(columns) + 1)]


def customer_month_sales(sources: dict[str, DataFrame]) -> DataFrame:
    """Sales per product category and subcategory, month and customer, with the customer's city_id."""
    facts = latest_deliveries(sources["sales_facts"]).select("time_id", "product_id", "customer_id", "quantity", "total_amount")
    return (
        facts.join(sources["time_dimension"].select("time_id", *CALENDAR), "time_id")
        .join(dedupe_products(sources["products"]).select("product_id", "subcategory_id"), "product_id")
        .join(sources["subcategories"].select("subcategory_id", "subcategory_name", "category_id"), "subcategory_id")
        .join(sources["categories"].select("category_id", "category_name"), "category_id")
        .groupBy(*PRODUCT, *CALENDAR, "customer_id")
        .agg(
            F.sum("total_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
        .repartition("customer_id")
        .join(sources["customers"].select("customer_id", "city_id"), "customer_id")
    )


def _customer_marks() -> dict[str, Column]:
    """For each grouping by product and calendar, 1 on one row of each of a customer's groups and 0 on the others."""
    marks = {}
    for p in _levels(PRODUCT):
        by_month = Window.partitionBy("customer_id", "city_id", *p).orderBy(*CALENDAR)
        for t in _levels(CALENDAR):
            # A row's group is a struct, so that only a missing row before it is null, not a missing name.
            group = F.struct(F.lit(1), *t)
            marks[f"first_{len(p)}_{len(t)}"] = (~F.lag(group).over(by_month).eqNullSafe(group)).cast("int")
    return marks


def sales_cube(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per grouping and combination of names with at least one sale.

    Columns below a grouping's level are null. ``level`` is Spark's grouping id
    over the eight columns: it has a bit for each column that is summed up, which
    tells such a null from a missing name.
    """
    sums = [F.sum(c).alias(c) for c in MEASURES[:3]]
    marks = _customer_marks()
    by_city = (
        customer_month_sales(sources)
        .withColumns(marks)
        .groupingSets([[*p, *t, "city_id"] for p in _levels(PRODUCT) for t in _levels(CALENDAR)], *PRODUCT, *CALENDAR, "city_id")
        .agg(*sums, *[F.sum(m).alias(m) for m in marks], *[F.grouping(c).alias(f"all_{c}") for c in PRODUCT + CALENDAR])
    )
    above = [f"all_{c}" for c in PRODUCT + CALENDAR]
    depth = [F.lit(len(h)) - sum((F.col(f"all_{c}") for c in h), F.lit(0)) for h in (PRODUCT, CALENDAR)]
    # Marks are in the order of their groupings: all calendar levels of one product level, then the next.
    customers = F.get(F.array(*marks), depth[0] * (len(CALENDAR) + 1) + depth[1])
    by_city = by_city.select(*PRODUCT, *CALENDAR, *above, "city_id", *MEASURES[:3], customers.alias("unique_customers"))
    places = (
        by_city.join(sources["cities"].select("city_id", "city_name", "region_id"), "city_id")
        .join(sources["regions"].select("region_id", "region_name", "country_id"), "region_id")
        .join(sources["countries"].select("country_id", "country_name"), "country_id")
    )
    fixed = [*PRODUCT, *CALENDAR, *above]
    cube = places.groupingSets([[*fixed, *g] for g in _levels(GEOGRAPHY)], *fixed, *GEOGRAPHY).agg(
        *[F.sum(c).alias(c) for c in MEASURES], *[F.grouping(c).alias(f"all_{c}") for c in GEOGRAPHY]
    )
    columns = PRODUCT + GEOGRAPHY + CALENDAR
    level = sum((F.col(f"all_{c}").cast("int") * (1 << i) for i, c in enumerate(reversed(columns))), F.lit(0))
    return cube.select(*columns, F.col("total_sales").cast("double").alias("total_sales"), *MEASURES[1:], level.alias("level"))


SALES_CUBE_SQL = """
WITH latest AS (
  SELECT * FROM sales_facts QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), sold AS (
  SELECT c.category_name, s.subcategory_name, co.country_name, r.region_name, ci.city_name,
         t.year, t.quarter, t.month, f.total_amount, f.quantity, f.customer_id
  FROM latest f
  JOIN time_dimension t USING (time_id)
  JOIN (SELECT DISTINCT product_id, subcategory_id FROM products) p USING (product_id)
  JOIN subcategories s USING (subcategory_id)
  JOIN categories c ON s.category_id = c.category_id
  JOIN customers cu ON f.customer_id = cu.customer_id
  JOIN cities ci ON cu.city_id = ci.city_id
  JOIN regions r ON ci.region_id = r.region_id
  JOIN countries co ON r.country_id = co.country_id
)
SELECT category_name, subcategory_name, country_name, region_name, city_name, year, quarter, month,
       CAST(SUM(total_amount) AS DOUBLE) AS total_sales, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       COUNT(*) AS transaction_count, COUNT(DISTINCT customer_id) AS unique_customers
FROM sold
GROUP BY ROLLUP (category_name, subcategory_name), ROLLUP (country_name, region_name, city_name), ROLLUP (year, quarter, month)
"""
