"""Operators over the sales feed as delivered.

The feed repeats some rows exactly, sends corrections under an existing sale_id
with a later ingested_at, and carries a few keys that match no dimension row.
Rows equal in (sale_id, ingested_at) are identical, which is what makes a
delivery identifiable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import net_amount
from martlet.model import PRODUCTS, SALES_FEED
from martlet.session import fresh_dir

FEED_COLUMNS = [f.name for f in SALES_FEED.fields]
DELIVERY = ["sale_id", "ingested_at"]


def dedupe_products(products: DataFrame) -> DataFrame:
    """One row per product_id; rows sharing an id are identical, so any one is kept."""
    return products.dropDuplicates(["product_id"]).select(*[f.name for f in PRODUCTS.fields])


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per sale_id: its delivery with the greatest ingested_at, all columns unchanged.

    ``row_number() == 1`` lets Spark insert a per-partition group limit before
    the shuffle, so repeats and superseded versions are dropped map-side.
    """
    latest_first = Window.partitionBy("sale_id").orderBy(F.col("ingested_at").desc())
    return (
        feed.withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .select(*FEED_COLUMNS)
    )


def repeated_deliveries(feed: DataFrame) -> DataFrame:
    """Sales delivered more than once: deliveries, distinct versions, first and last arrival.

    The feed is first reduced to one row per distinct version with its number
    of copies; that aggregate combines copies map-side, so a sale whose copies
    make up a large share of the feed is collapsed before any shuffle. The
    second aggregate, per sale_id, then reads versions only.
    """
    versions = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("sale_id")
        .agg(
            F.sum("copies").cast("bigint").alias("deliveries"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("deliveries") > 1)
    )


def price_drift(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Deliveries whose unit price differs from their product's catalogue price.

    Copies of a delivery are dropped before the join (map-side first), so a
    heavily repeated delivery reaches the product join once. Copies of a
    catalogue row are dropped after it: without an aggregate just below the
    join, adaptive execution can split a product that sells far more than others.
    """
    catalogue = products.select(
        "product_id", F.col("unit_price").alias("catalogue_price")
    )
    return (
        feed.select("sale_id", "ingested_at", "product_id", F.col("unit_price").alias("fact_price"))
        .dropDuplicates(DELIVERY)
        .join(catalogue, "product_id")
        .where(F.col("fact_price") != F.col("catalogue_price"))
        .select("sale_id", "ingested_at", "product_id", "fact_price", "catalogue_price")
        .dropDuplicates(DELIVERY)
    )


def late_arrivals_by_month(feed: DataFrame, calendar: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Per (year, month) of sale: distinct deliveries, how many came late, and the share.

    A delivery is late when it arrives at or after midnight starting the sale
    day plus ``lateness_days``. Deliveries whose day is not in the calendar are ignored.
    """
    days = calendar.select(
        "time_id",
        "year",
        "month",
        F.date_add("date", lateness_days).cast("timestamp_ntz").alias("late_from"),
    )
    deliveries = (
        feed.select("sale_id", "ingested_at", "time_id")
        .join(days, "time_id")
        .select(
            "sale_id",
            "ingested_at",
            "year",
            "month",
            (F.col("ingested_at") >= F.col("late_from")).alias("late"),
        )
        .dropDuplicates(DELIVERY)
    )
    return (
        deliveries.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if("late").cast("bigint").alias("late_deliveries"),
        )
        .select(
            "year",
            "month",
            "deliveries",
            "late_deliveries",
            (F.col("late_deliveries") / F.col("deliveries")).alias("late_share"),
        )
        .orderBy("year", "month")
    )


def net_amounts(feed: DataFrame) -> DataFrame:
    """(sale_id, ingested_at, net_amount) per distinct delivery, ignoring the stated total."""
    return (
        feed.select(*DELIVERY, net_amount().alias("net_amount"))
        .dropDuplicates(DELIVERY)
    )


# Names of the rules a delivered row can fail, in alphabetical order.
RULES = [
    "amount_mismatch",
    "day_outside_calendar",
    "missing_customer",
    "missing_product",
    "missing_salesperson",
    "null_amount",
    "null_salesperson",
]


def _flag_orphans(feed: DataFrame, column: str, parent: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's non-null ``column`` matches no parent key.

    The orphan keys come from the feed's distinct keys, reduced map-side, so a
    key carried by a large share of the feed costs one row. They are stored
    as a table, whose size tells Spark whether to broadcast them; if it does,
    the flag costs no shuffle of the feed.
    """
    path = fresh_dir(feed.sparkSession, f"orphans_{column}")
    (
        feed.where(F.col(column).isNotNull())
        .select(column)
        .distinct()
        .join(parent.select(column), column, "left_anti")
        .withColumn(flag, F.lit(True))
        .write.parquet(path)
    )
    return feed.join(feed.sparkSession.read.parquet(path), column, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def check_deliveries(
    feed: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sales_people: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Every feed row with ``reasons``: the rules it fails, alphabetical, empty when clean."""
    flagged = _flag_orphans(feed, "customer_id", customers, "missing_customer")
    flagged = _flag_orphans(flagged, "product_id", products, "missing_product")
    flagged = _flag_orphans(flagged, "salesperson_id", sales_people, "missing_salesperson")
    flagged = _flag_orphans(flagged, "time_id", calendar, "day_outside_calendar")
    conditions = {
        "amount_mismatch": F.col("total_amount").isNotNull()
        & (F.col("total_amount") != net_amount()),
        "day_outside_calendar": F.col("day_outside_calendar"),
        "missing_customer": F.col("missing_customer"),
        "missing_product": F.col("missing_product"),
        "missing_salesperson": F.col("missing_salesperson"),
        "null_amount": F.col("total_amount").isNull(),
        "null_salesperson": F.col("salesperson_id").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(conditions[r], F.lit(r)) for r in RULES]))
    return flagged.select(*FEED_COLUMNS, reasons.alias("reasons"))


def quarantined(checked: DataFrame) -> DataFrame:
    """(sale_id, ingested_at, reasons) per distinct delivery that fails a rule."""
    return (
        checked.where(F.size("reasons") > 0)
        .select(*DELIVERY, "reasons")
        .dropDuplicates(DELIVERY)
    )


def passing(checked: DataFrame) -> DataFrame:
    """Feed rows that pass every rule, with the feed's columns."""
    return checked.where(F.size("reasons") == 0).select(*FEED_COLUMNS)


# Reference SQL over the source tables.

DEDUPE_PRODUCTS_SQL = "SELECT DISTINCT * FROM products"

LATEST_DELIVERIES_SQL = """
SELECT DISTINCT f.*
FROM sales_facts f
JOIN (SELECT sale_id, MAX(ingested_at) AS latest FROM sales_facts GROUP BY sale_id) l
  ON f.sale_id = l.sale_id AND f.ingested_at = l.latest
"""

REPEATED_DELIVERIES_SQL = """
WITH versions AS (SELECT *, COUNT(*) AS copies FROM sales_facts GROUP BY ALL)
SELECT sale_id,
       CAST(SUM(copies) AS BIGINT) AS deliveries,
       COUNT(*) AS versions,
       MIN(ingested_at) AS first_ingested_at,
       MAX(ingested_at) AS last_ingested_at
FROM versions GROUP BY sale_id HAVING SUM(copies) > 1
"""

FACT_PRICE_DRIFT_SQL = """
SELECT DISTINCT f.sale_id, f.ingested_at, f.product_id,
       f.unit_price AS fact_price, p.unit_price AS catalogue_price
FROM sales_facts f
JOIN (SELECT DISTINCT product_id, unit_price FROM products) p ON f.product_id = p.product_id
WHERE f.unit_price <> p.unit_price
"""

LATE_ARRIVALS_BY_MONTH_SQL = """
WITH d AS (
  SELECT DISTINCT f.sale_id, f.ingested_at, t.year, t.month,
         f.ingested_at >= CAST(t.date + INTERVAL 2 DAY AS TIMESTAMP) AS late
  FROM sales_facts f JOIN time_dimension t ON f.time_id = t.time_id
)
SELECT year, month, COUNT(*) AS deliveries, COUNT(*) FILTER (WHERE late) AS late_deliveries,
       CAST(COUNT(*) FILTER (WHERE late) AS DOUBLE) / COUNT(*) AS late_share
FROM d GROUP BY year, month ORDER BY year, month
"""

NET_AMOUNT_SQL = """
SELECT DISTINCT sale_id, ingested_at,
       CAST(ROUND(quantity * unit_price * (1 - discount), 2) AS DECIMAL(18,2)) AS net_amount
FROM sales_facts
"""

VALIDATE_SALES_FACTS_SQL = """
WITH r AS (
  SELECT DISTINCT f.sale_id, f.ingested_at, list_filter([
    CASE WHEN f.total_amount IS NOT NULL
          AND f.total_amount <> CAST(ROUND(f.quantity * f.unit_price * (1 - f.discount), 2) AS DECIMAL(18,2))
         THEN 'amount_mismatch' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM time_dimension t WHERE t.time_id = f.time_id)
         THEN 'day_outside_calendar' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = f.customer_id)
         THEN 'missing_customer' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id)
         THEN 'missing_product' END,
    CASE WHEN f.salesperson_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM sales_people s WHERE s.salesperson_id = f.salesperson_id)
         THEN 'missing_salesperson' END,
    CASE WHEN f.total_amount IS NULL THEN 'null_amount' END,
    CASE WHEN f.salesperson_id IS NULL THEN 'null_salesperson' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM sales_facts f
)
SELECT sale_id, ingested_at, reasons FROM r WHERE len(reasons) > 0
"""
