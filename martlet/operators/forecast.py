"""Forecasts of the units that each product will sell.

A product's own sales of one month are few and vary by chance. So the season comes
from all products together, and a product only adds its share of last year's sales.
The share counts sales, not units, because single wholesale orders would sway it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.feed import latest_deliveries

MONTHS = 6


def _by_month(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """(product_id, month, quantity) of each sale's latest delivery. A month is its first day."""
    days = calendar.select("time_id", F.trunc("date", "month").alias("month"))
    return latest_deliveries(feed).join(days, "time_id").select("product_id", "month", "quantity")


def demand_forecast(feed: DataFrame, products: DataFrame, calendar: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Units forecast and sold, for each product in the cutoff's month and the five after it.

    Forecasts read only deliveries from before the cutoff. A product that sold nothing
    in the year before, or a month without sales a year earlier, is forecast at 0.
    """
    start = F.trunc(F.lit(cutoff.date()), "month")
    known = _by_month(feed.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")), calendar)
    year = known.where((F.col("month") >= F.add_months(start, -12)) & (F.col("month") < start))
    shares = year.groupBy("product_id").agg(F.count("*").alias("own_sales"))
    # Twelve rows, each with the year's sales, so that no product needs the sum of all.
    sums = year.groupBy("month").agg(F.sum("quantity").alias("units"), F.count("*").alias("sales"))
    seasons = sums.agg(F.sum("sales").alias("all_sales"), F.collect_list(F.struct("month", "units")).alias("months"))
    seasons = seasons.select("all_sales", F.inline("months")).select(F.add_months("month", 12).alias("month"), "units", "all_sales")

    sold = _by_month(feed, calendar).groupBy("product_id", "month").agg(F.sum("quantity").alias("actual_quantity"))
    months = F.explode(F.transform(F.sequence(F.lit(0), F.lit(MONTHS - 1)), lambda i: F.add_months(start, i)))
    rows = products.select("product_id").distinct().join(shares, "product_id", "left").withColumn("month", months)
    rows = rows.join(seasons, "month", "left").join(sold, ["product_id", "month"], "left")
    forecast = F.col("units") * F.col("own_sales") / F.col("all_sales")
    return rows.select(
        "product_id",
        "month",
        F.coalesce(forecast, F.lit(0.0)).alias("forecast_quantity"),
        F.coalesce("actual_quantity", F.lit(0)).alias("actual_quantity"),
    )
