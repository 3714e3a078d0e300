"""Small hand-built tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from martlet.model import SOURCE_SCHEMAS, conform

D = Decimal


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[table])


def base_sources(spark: SparkSession, facts: list[tuple]) -> dict[str, DataFrame]:
    """A tiny clean model: 2 countries, 3 regions (two named 'North'), 3 cities,
    2 categories, 2 subcategories, 3 products, 3 customers, 2 salespeople and a
    calendar of 2023-12-30 .. 2024-01-02 with ids 1..4."""
    days = [dt.date(2023, 12, 30) + dt.timedelta(days=i) for i in range(4)]
    calendar = [
        (
            i + 1,
            d,
            d.year,
            f"Q{(d.month - 1) // 3 + 1}",
            d.month,
            d.strftime("%B"),
            d.day,
            d.isoweekday(),
            d.strftime("%A"),
        )
        for i, d in enumerate(days)
    ]
    tables = {
        "countries": frame(spark, "countries", [(1, "Aland"), (2, "Borea")]),
        "regions": frame(spark, "regions", [(1, "North", 1), (2, "South", 1), (3, "North", 2)]),
        "cities": frame(spark, "cities", [(1, "Ash", 1), (2, "Birch", 2), (3, "Cedar", 3)]),
        "categories": frame(spark, "categories", [(1, "Tools"), (2, "Toys")]),
        "subcategories": frame(spark, "subcategories", [(1, "Saws", 1), (2, "Dolls", 2)]),
        "products": frame(
            spark,
            "products",
            [(1, "Widget", "PRD00001", 1, D("10.00")), (2, "Widget", "PRD00002", 2, D("20.00")),
             (3, "Gadget", "PRD00003", 1, D("30.00"))],
        ),
        "customers": frame(
            spark,
            "customers",
            [(1, "Ann", None, None, 1, None), (2, "Bob", "b@x.test", "0123", 2, None),
             (3, "Cy", None, None, 3, dt.date(2020, 1, 1))],
        ),
        "sales_people": frame(spark, "sales_people", [(1, "Sam", None, 2), (2, "Sue", None, 3)]),
        "time_dimension": frame(spark, "time_dimension", calendar),
        "sales_facts": frame(spark, "sales_facts", facts),
    }
    return {name: conform(df, SOURCE_SCHEMAS[name]) for name, df in tables.items()}


def fact(sale_id, time_id, product_id, customer_id, salesperson_id, quantity, price, discount, total,
         ingested=dt.datetime(2024, 1, 1, 12)):
    return (
        sale_id, time_id, product_id, customer_id, salesperson_id, quantity,
        None if price is None else D(price), None if discount is None else D(discount),
        None if total is None else D(total), ingested,
    )
