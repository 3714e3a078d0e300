"""The five analytical reports, written once for either layout.

Each report sums the stored total_amount exactly in decimals and converts the
total to a double last; means are that total divided by the number of non-null
amounts. Every fact row counts, repeated deliveries included.

Where the grouping key of a report is the key of the dimension it joins
(customer, product, salesperson), facts are aggregated per key before the join.
The partial aggregate runs map-side, so a customer or product holding a large
share of all rows never lands whole in one join task, and the join then meets
one row per key instead of one per sale. Sums and counts are additive, so the
result equals joining first: a dimension row present twice doubles its facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.money import as_double, mean_as_double
from martlet.plans.layout import Layout


def _amount_parts() -> list:
    return [
        F.sum("total_amount").alias("amount"),
        F.count(F.lit(1)).alias("rows"),
        F.count("total_amount").alias("amounts"),
    ]


def _merge_amount_parts() -> list:
    return [
        F.sum("amount").alias("amount"),
        F.sum("rows").alias("rows"),
        F.sum("amounts").alias("amounts"),
    ]


def sales_by_region(layout: Layout) -> DataFrame:
    """Total, count and mean sale amount per customer region name."""
    per_customer = layout.facts().groupBy("customer_id").agg(*_amount_parts())
    per_region = (
        layout.with_customer_region(per_customer)
        .groupBy("region_name")
        .agg(*_merge_amount_parts())
    )
    return per_region.select(
        "region_name",
        as_double("amount").alias("total_sales"),
        F.col("rows").cast("bigint").alias("transaction_count"),
        mean_as_double("amount", "amounts").alias("avg_transaction"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), "region_name")


def top_products(layout: Layout, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest sales total, with their category.

    Groups are per product id, so products sharing a name stay apart; ties go
    to the lower id and null totals rank last.
    """
    per_product = layout.facts().groupBy("product_id").agg(
        F.sum("total_amount").alias("amount"), F.sum("quantity").alias("quantity")
    )
    grouped = (
        layout.with_product_category(per_product)
        .groupBy("product_id", "product_name", "category_name")
        .agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"))
    )
    return (
        grouped.orderBy(F.col("amount").desc_nulls_last(), "product_id")
        .limit(n)
        .select(
            "product_name",
            "category_name",
            as_double("amount").alias("total_sales"),
            F.col("quantity").cast("bigint").alias("total_quantity"),
        )
    )


def monthly_trend(layout: Layout, year: int = 2023) -> DataFrame:
    """Sales total and count per month of one calendar year, months without sales omitted."""
    calendar = layout.calendar().where(F.col("year") == year).select("time_id", "month", "month_name")
    facts = layout.facts().select("time_id", "total_amount")
    return monthly_totals(facts.join(calendar, "time_id"))


def monthly_totals(facts_with_month: DataFrame) -> DataFrame:
    """Per (month, month_name) of already year-filtered facts, ascending month."""
    return (
        facts_with_month.groupBy("month", "month_name")
        .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("rows"))
        .select(
            "month",
            "month_name",
            as_double("amount").alias("total_sales"),
            F.col("rows").cast("bigint").alias("transaction_count"),
        )
        .orderBy("month")
    )


def top_salespeople(layout: Layout, n: int = 20) -> DataFrame:
    """The ``n`` salespeople with the largest totals overall, with their own region."""
    per_person = (
        layout.facts()
        .where(F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id")
        .agg(*_amount_parts())
    )
    grouped = (
        layout.with_salesperson_region(per_person)
        .groupBy("salesperson_id", "salesperson_name", "region_name")
        .agg(*_merge_amount_parts())
    )
    return (
        grouped.orderBy(F.col("amount").desc_nulls_last(), "salesperson_id")
        .limit(n)
        .select(
            "salesperson_name",
            "region_name",
            as_double("amount").alias("total_sales"),
            F.col("rows").cast("bigint").alias("deals_count"),
            mean_as_double("amount", "amounts").alias("avg_deal_size"),
        )
    )


def category_region_quarter(
    layout: Layout,
    years: tuple[int, ...] = (2023, 2024),
    min_sales: int = 10000,
    approximate_customers: bool = False,
) -> DataFrame:
    """Sales per product category, customer region, quarter and year.

    Groups whose exact total is not strictly above ``min_sales`` are dropped.
    Facts are first reduced to one row per (category, customer, quarter, year),
    which bounds what any single customer contributes to the customer join and
    makes the distinct-customer count a count of those rows. Only customers whose
    rows the join may have multiplied are told apart by their ids, so that no task
    has to remember all its customers a second time.
    With ``approximate_customers`` the distinct count is a HyperLogLog++
    estimate with a 1% relative standard deviation.
    """
    calendar = layout.calendar().where(F.col("year").isin(list(years))).select(
        "time_id", "quarter", "year"
    )
    facts = layout.facts().select(
        "time_id", "product_id", "customer_id", "total_amount", "quantity", "discount"
    )
    per_customer = (
        layout.with_product_category(facts.join(calendar, "time_id"))
        .groupBy("category_name", "customer_id", "quarter", "year")
        .agg(
            F.sum("total_amount").alias("amount"),
            F.sum("quantity").alias("quantity"),
            F.sum("discount").alias("discount"),
            F.count("discount").alias("discounts"),
        )
    )
    if approximate_customers:
        placed = layout.with_customer_region(per_customer)
        customers = F.approx_count_distinct("customer_id", 0.01)
    else:
        placed = layout.with_customer_region(per_customer, repeats="repeated")
        customers = F.count_if(~F.col("repeated")) + F.count_distinct(F.when(F.col("repeated"), F.col("customer_id")))
    grouped = (
        placed.groupBy("category_name", "region_name", "quarter", "year")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("quantity").alias("quantity"),
            F.sum("discount").alias("discount"),
            F.sum("discounts").alias("discounts"),
            customers.alias("unique_customers"),
        )
        .where(F.col("amount") > F.lit(min_sales))
    )
    return grouped.select(
        "category_name",
        "region_name",
        "quarter",
        "year",
        as_double("amount").alias("total_sales"),
        F.col("quantity").cast("bigint").alias("total_quantity"),
        mean_as_double("discount", "discounts").alias("avg_discount"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
    ).orderBy(
        F.col("total_sales").desc_nulls_last(), "category_name", "region_name", "quarter", "year"
    )


REPORTS = {
    "sales_by_region": sales_by_region,
    "top_products": top_products,
    "monthly_trend": monthly_trend,
    "top_salespeople": top_salespeople,
    "category_region_quarter": category_region_quarter,
}


# Reference SQL over the source tables, as independent statements of what each
# report returns. Both sides sum decimals exactly and convert to double last.

SALES_BY_REGION_STAR_SQL = """
SELECT r.region_name,
       CAST(SUM(f.total_amount) AS DOUBLE) AS total_sales,
       COUNT(*) AS transaction_count,
       CAST(SUM(f.total_amount) AS DOUBLE) / NULLIF(COUNT(f.total_amount), 0) AS avg_transaction
FROM sales_facts f
JOIN customers c ON f.customer_id = c.customer_id
JOIN cities ci ON c.city_id = ci.city_id
JOIN regions r ON ci.region_id = r.region_id
JOIN countries co ON r.country_id = co.country_id
GROUP BY r.region_name
ORDER BY total_sales DESC NULLS LAST, r.region_name
"""

SALES_BY_REGION_SNOWFLAKE_SQL = """
SELECT r.region_name,
       CAST(SUM(f.total_amount) AS DOUBLE) AS total_sales,
       COUNT(*) AS transaction_count,
       CAST(SUM(f.total_amount) AS DOUBLE) / NULLIF(COUNT(f.total_amount), 0) AS avg_transaction
FROM sales_facts f
JOIN customers c ON f.customer_id = c.customer_id
JOIN cities ci ON c.city_id = ci.city_id
JOIN regions r ON ci.region_id = r.region_id
GROUP BY r.region_name
ORDER BY total_sales DESC NULLS LAST, r.region_name
"""

TOP_PRODUCTS_SQL = """
SELECT p.product_name,
       cat.category_name,
       CAST(SUM(f.total_amount) AS DOUBLE) AS total_sales,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity
FROM sales_facts f
JOIN products p ON f.product_id = p.product_id
JOIN subcategories s ON p.subcategory_id = s.subcategory_id
JOIN categories cat ON s.category_id = cat.category_id
GROUP BY p.product_id, p.product_name, cat.category_name
ORDER BY SUM(f.total_amount) DESC NULLS LAST, p.product_id
LIMIT 10
"""

MONTHLY_TREND_2023_SQL = """
SELECT t.month,
       t.month_name,
       CAST(SUM(f.total_amount) AS DOUBLE) AS total_sales,
       COUNT(*) AS transaction_count
FROM sales_facts f
JOIN time_dimension t ON f.time_id = t.time_id
WHERE t.year = 2023
GROUP BY t.month, t.month_name
ORDER BY t.month
"""

TOP_SALESPEOPLE_STAR_SQL = """
SELECT sp.salesperson_name,
       r.region_name,
       CAST(SUM(f.total_amount) AS DOUBLE) AS total_sales,
       COUNT(*) AS deals_count,
       CAST(SUM(f.total_amount) AS DOUBLE) / NULLIF(COUNT(f.total_amount), 0) AS avg_deal_size
FROM sales_facts f
JOIN sales_people sp ON f.salesperson_id = sp.salesperson_id
JOIN regions r ON sp.region_id = r.region_id
JOIN countries co ON r.country_id = co.country_id
GROUP BY sp.salesperson_id, sp.salesperson_name, r.region_name
ORDER BY SUM(f.total_amount) DESC NULLS LAST, sp.salesperson_id
LIMIT 20
"""

TOP_SALESPEOPLE_SNOWFLAKE_SQL = """
SELECT sp.salesperson_name,
       r.region_name,
       CAST(SUM(f.total_amount) AS DOUBLE) AS total_sales,
       COUNT(*) AS deals_count,
       CAST(SUM(f.total_amount) AS DOUBLE) / NULLIF(COUNT(f.total_amount), 0) AS avg_deal_size
FROM sales_facts f
JOIN sales_people sp ON f.salesperson_id = sp.salesperson_id
JOIN regions r ON sp.region_id = r.region_id
GROUP BY sp.salesperson_id, sp.salesperson_name, r.region_name
ORDER BY SUM(f.total_amount) DESC NULLS LAST, sp.salesperson_id
LIMIT 20
"""

_CATEGORY_REGION_QUARTER_SQL = """
SELECT cat.category_name,
       r.region_name,
       t.quarter,
       t.year,
       CAST(SUM(f.total_amount) AS DOUBLE) AS total_sales,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(f.discount) AS DOUBLE) / NULLIF(COUNT(f.discount), 0) AS avg_discount,
       COUNT(DISTINCT f.customer_id) AS unique_customers
FROM sales_facts f
JOIN time_dimension t ON f.time_id = t.time_id
JOIN products p ON f.product_id = p.product_id
JOIN subcategories s ON p.subcategory_id = s.subcategory_id
JOIN categories cat ON s.category_id = cat.category_id
JOIN customers c ON f.customer_id = c.customer_id
JOIN cities ci ON c.city_id = ci.city_id
JOIN regions r ON ci.region_id = r.region_id
{country_join}
WHERE t.year IN (2023, 2024)
GROUP BY cat.category_name, r.region_name, t.quarter, t.year
HAVING SUM(f.total_amount) > 10000
ORDER BY total_sales DESC NULLS LAST, cat.category_name, r.region_name, t.quarter, t.year
"""

CATEGORY_REGION_QUARTER_STAR_SQL = _CATEGORY_REGION_QUARTER_SQL.format(
    country_join="JOIN countries co ON r.country_id = co.country_id"
)
CATEGORY_REGION_QUARTER_SNOWFLAKE_SQL = _CATEGORY_REGION_QUARTER_SQL.format(country_join="")
