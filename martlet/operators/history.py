"""Where customers lived when: a dimension with a row for each customer and stay.

A version holds from ``valid_from`` up to, not including, ``valid_to``. Null bounds
are open. Full snapshots of the customers extend the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.feed import latest_deliveries

COLUMNS = ["customer_id", "version", "city_id", "valid_from", "valid_to"]


def first_versions(customers: DataFrame) -> DataFrame:
    """The history before any move: each customer's city since ever."""
    never = F.lit(None).cast("date")
    return customers.select("customer_id", F.lit(1).alias("version"), "city_id", never.alias("valid_from"), never.alias("valid_to"))


def apply_snapshot(history: DataFrame, customers: DataFrame, day: dt.date) -> DataFrame:
    """``history`` with a new version from ``day`` on for each customer whose city differs in the snapshot.

    Customers that the history lacks begin on ``day``; those that the snapshot
    lacks stay as they are. Only a version that began before ``day`` and has no
    end can end, so a snapshot that was applied before changes nothing, even after
    later ones.
    """
    now = customers.select("customer_id", F.col("city_id").alias("new_city"), F.lit(True).alias("in_snapshot")).dropDuplicates(["customer_id"])
    rows = history.join(now, "customer_id", "full")
    open_now = F.col("valid_to").isNull() & (F.col("valid_from").isNull() | (F.col("valid_from") < F.lit(day)))
    moved = F.col("version").isNotNull() & F.col("in_snapshot").isNotNull() & open_now & ~F.col("city_id").eqNullSafe(F.col("new_city"))
    old = F.struct("version", "city_id", "valid_from", F.when(moved, F.lit(day)).otherwise(F.col("valid_to")).alias("valid_to"))
    new = F.struct(
        (F.coalesce("version", F.lit(0)) + 1).alias("version"),
        F.col("new_city").alias("city_id"),
        F.lit(day).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    versions = F.when(F.col("version").isNull(), F.array(new)).when(moved, F.array(old, new)).otherwise(F.array(old))
    return rows.select("customer_id", F.inline(versions)).select(*COLUMNS)


def sales_by_version(history: DataFrame, feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each version with the number and total of the sales of its time.

    Sales are summed per customer and day first, so a busy customer reaches the
    join with a row per day. The join is by customer; the dates only choose among
    that customer's versions.
    """
    days = (
        latest_deliveries(feed)
        .select("customer_id", "time_id", "total_amount")
        .groupBy("customer_id", "time_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
        .join(calendar.select("time_id", "date"), "time_id")
        .select(F.col("customer_id").alias("buyer"), "date", "n", "amount")
    )
    within = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("date"))) & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to")))
    return (
        history.join(days, (F.col("customer_id") == F.col("buyer")) & within, "left")
        .groupBy(*COLUMNS)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("sales"), F.sum("amount").cast("double").alias("total_sales"))
    )
