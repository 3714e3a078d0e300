"""Reports on how months and customers develop: restated totals and retention.

Both collapse repeated rows map-side before any shuffle, so a sale that was sent
very often or a customer with a large share of all sales stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.feed import DELIVERY

MONTH_TOTAL = "decimal(28,2)"


def monthly_restatement(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """How each month's total changed after its books closed, through late sales and through corrections.

    A month closes as the second day of the next month begins. A delivery stands
    from its arrival until the sale's next one, and counts in the month of its own
    day, so a correction may also move a sale to another month.
    """
    deliveries = feed.select(*DELIVERY, "time_id", "total_amount").dropDuplicates(DELIVERY)
    sale = Window.partitionBy("sale_id")
    followed = deliveries.withColumns(
        {"next_at": F.lead("ingested_at").over(sale.orderBy("ingested_at")), "first_at": F.min("ingested_at").over(sale)}
    )
    first_day = F.make_date("year", "month", F.lit(1))
    months = calendar.select("time_id", "year", "month", F.date_add(F.add_months(first_day, 1), 1).cast("timestamp_ntz").alias("close")).distinct()

    current = F.col("next_at").isNull()
    at_close = F.coalesce(F.col("ingested_at") < F.col("close"), F.lit(False)) & (current | (F.col("next_at") >= F.col("close")))
    late = current & F.coalesce(F.col("first_at") >= F.col("close"), F.lit(True))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.coalesce("total_amount", F.lit(0))).otherwise(0)).cast(MONTH_TOTAL)

    totals = followed.join(months, "time_id").where(current | at_close).groupBy("year", "month").agg(
        total(at_close).alias("closed_total"),
        F.count_if(late).alias("late_sales"),
        total(late).alias("late_total"),
        total(current).alias("current_total"),
    )
    corrected = (F.col("current_total") - F.col("closed_total") - F.col("late_total")).cast(MONTH_TOTAL)
    return totals.select("year", "month", "closed_total", "late_sales", "late_total", corrected.alias("corrected_total"), "current_total")


def customer_retention(feed: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, the share that buys in each later month."""
    months = calendar.select("time_id", F.make_date("year", "month", F.lit(1)).alias("active_month")).distinct()
    active = feed.select("customer_id", "time_id").join(months, "time_id").select("customer_id", "active_month").distinct()
    active = active.join(customers.select("customer_id"), "customer_id", "left_semi")
    cohorts = active.withColumn("cohort_month", F.min("active_month").over(Window.partitionBy("customer_id")))
    since = F.months_between("active_month", "cohort_month").cast("int")
    counts = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_customers"))
    # Everyone is active in the first month of their cohort.
    sizes = counts.withColumn("cohort_customers", F.max("active_customers").over(Window.partitionBy("cohort_month")))
    return sizes.select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention")
    )


MONTHLY_RESTATEMENT_SQL = """
WITH months AS (
  SELECT DISTINCT year, month, make_date(year, month, 1) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS close FROM time_dimension
), days AS (
  SELECT DISTINCT time_id, year, month FROM time_dimension
), closed AS (
  SELECT m.year, m.month, f.sale_id, max_by(f.time_id, f.ingested_at) AS time_id,
         max_by(coalesce(f.total_amount, 0), f.ingested_at) AS amount
  FROM months m JOIN sales_facts f ON f.ingested_at < m.close GROUP BY ALL
), latest AS (
  SELECT sale_id, max_by(time_id, ingested_at) AS time_id, max_by(coalesce(total_amount, 0), ingested_at) AS amount,
         min(ingested_at) AS first_at
  FROM sales_facts GROUP BY sale_id
), parts AS (
  SELECT c.year, c.month, c.amount AS closed, 0 AS late_sale, 0 AS late, 0 AS current
  FROM closed c JOIN days d ON d.time_id = c.time_id AND d.year = c.year AND d.month = c.month
  UNION ALL
  SELECT d.year, d.month, 0, CAST(first_at >= close AS INT), CASE WHEN first_at >= close THEN amount ELSE 0 END, amount
  FROM latest JOIN days d USING (time_id) JOIN months m ON m.year = d.year AND m.month = d.month
)
SELECT year, month, CAST(sum(closed) AS DECIMAL(28,2)) AS closed_total, CAST(sum(late_sale) AS BIGINT) AS late_sales,
       CAST(sum(late) AS DECIMAL(28,2)) AS late_total,
       CAST(sum(current) - sum(closed) - sum(late) AS DECIMAL(28,2)) AS corrected_total,
       CAST(sum(current) AS DECIMAL(28,2)) AS current_total
FROM parts GROUP BY year, month
"""

CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, make_date(year, month, 1) AS active_month
  FROM sales_facts JOIN time_dimension USING (time_id)
  WHERE customer_id IN (SELECT customer_id FROM customers)
), firsts AS (
  SELECT customer_id, min(active_month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, CAST(datediff('month', cohort_month, active_month) AS INT) AS months_since, cohort_customers,
       count(*) AS active_customers, count(*) / cohort_customers AS retention
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, active_month, cohort_customers
"""
