"""Reports on who buys: active customers over rolling periods, and scores by value.

Active customers come from stored daily summaries. Each is a sketch of the
customers of one category and day, at most 16 KB however many there are, and
sketches of several days can be united. Scores rank every customer exactly; no
task holds more than a range of the ranked values.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.feed import latest_deliveries
from martlet.session import fresh_dir

#: Counts from sketches of this size have a standard error of 0.8%; small counts are nearly exact.
SKETCH_LOG2 = 14


def daily_customers(s: dict[str, DataFrame]) -> DataFrame:
    """(category_name, date, customers): a sketch of who bought in a category on a day."""
    categories = s["products"].select("product_id", "subcategory_id").join(s["subcategories"].select("subcategory_id", "category_id"), "subcategory_id")
    categories = categories.join(s["categories"].select("category_id", "category_name"), "category_id").select("product_id", "category_name").distinct()
    sales = s["sales_facts"].select("time_id", "product_id", "customer_id").join(s["time_dimension"].select("time_id", "date"), "time_id")
    # The feed arrives by day, so each task has few days and makes few sketches.
    return sales.join(categories, "product_id").groupBy("category_name", "date").agg(F.hll_sketch_agg("customer_id", SKETCH_LOG2).alias("customers"))


def active_customers(daily: DataFrame, calendar: DataFrame, days: int = 30) -> DataFrame:
    """(category_name, date, active_customers) for each calendar date with a sale in the ``days`` days that end with it.

    Reads the daily summaries, not the sales.
    """
    reached = F.explode(F.sequence("date", F.date_add("date", days - 1)))
    dates = daily.select("category_name", reached.alias("date")).distinct().join(calendar.select("date"), "date", "left_semi")
    rows = dates.join(daily, ["category_name", "date"], "left")
    period = Window.partitionBy("category_name").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return rows.select("category_name", "date", F.hll_sketch_estimate(F.hll_union_agg("customers").over(period)).alias("active_customers"))


def values_at(rows: DataFrame, column: str, places: list[int]) -> list[object]:
    """The values at these places, counted from 1, of a column without nulls in ascending order."""
    path = fresh_dir(rows.sparkSession, "ordered")
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")).orderBy("value")
    counts.withColumn("task", F.spark_partition_id()).write.parquet(path)
    ordered = rows.sparkSession.read.parquet(path)
    # One number for each range that Spark sorted by, not for each value.
    sizes = ordered.groupBy("task").agg(F.sum("n")).orderBy("task").collect()
    ends = list(accumulate(n for _, n in sizes))
    running = ordered.withColumn("upto", F.sum("n").over(Window.partitionBy("task").orderBy("value")))
    found = []
    for place in places:
        at = next(i for i, end in enumerate(ends) if end >= place)
        task, size = sizes[at]
        inside = (F.col("task") == task) & (F.col("upto") >= place - (ends[at] - size))
        found.append(running.where(inside).agg(F.min("value")).first()[0])
    return found


def _score(rows: DataFrame, column: str, n: int) -> Column:
    """1 plus the whole part of 5 b / n, where b of n customers have a lower value."""
    # b is at least k n / 5 just if the value at that place, rounded up, is lower.
    bounds = values_at(rows, column, [-(-k * n // 5) for k in range(1, 5)]) if n else []
    kind = rows.schema[column].dataType
    return reduce(add, [(F.col(column) > F.lit(b).cast(kind)).cast("int") for b in bounds], F.lit(1))


def value_scores(feed: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per customer the last sale, number and sum of sales, each with a score from 1 to 5."""
    dated = latest_deliveries(feed).select("customer_id", "time_id", "total_amount").join(calendar.select("time_id", "date"), "time_id")
    # Summed first, so that a customer with many sales reaches the join as one row.
    bought = dated.groupBy("customer_id").agg(
        F.max("date").alias("last_sale_date"),
        F.count("*").alias("sales"),
        F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(28,2)").alias("total_sales"),
    )
    path = fresh_dir(feed.sparkSession, "customer_values")
    bought.join(customers.select("customer_id"), "customer_id", "left_semi").write.parquet(path)
    rows = feed.sparkSession.read.parquet(path)
    n = rows.count()
    scores = {"recency_score": "last_sale_date", "frequency_score": "sales", "value_score": "total_sales"}
    return rows.select("*", *[_score(rows, column, n).alias(name) for name, column in scores.items()])


ACTIVE_CUSTOMERS_SQL = """
WITH sold AS (
  SELECT DISTINCT category_name, date, customer_id
  FROM sales_facts JOIN time_dimension USING (time_id) JOIN products USING (product_id)
  JOIN subcategories USING (subcategory_id) JOIN categories USING (category_id)
)
SELECT category_name, d.date, COUNT(DISTINCT customer_id) AS active_customers
FROM (SELECT DISTINCT date FROM time_dimension) d JOIN sold s ON s.date BETWEEN d.date - 29 AND d.date
GROUP BY category_name, d.date
"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH latest AS (
  SELECT * FROM sales_facts QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), bought AS (
  SELECT customer_id, MAX(date) AS last_sale_date, COUNT(*) AS sales, CAST(SUM(COALESCE(total_amount, 0)) AS DECIMAL(28,2)) AS total_sales
  FROM latest JOIN time_dimension USING (time_id) WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_sale_date) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY sales) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total_sales) - 1) // COUNT(*) OVER () AS INTEGER) AS value_score
FROM bought
"""
