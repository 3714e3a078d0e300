"""Calendar attributes of a date, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_attributes(day: Column) -> list[Column]:
    """year, quarter ('Q1'..'Q4'), month, full English month name, day,
    ISO weekday (Monday = 1) and full English weekday name."""
    return [
        F.year(day).alias("year"),
        F.concat(F.lit("Q"), F.quarter(day).cast("string")).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day"),
        (F.weekday(day) + 1).alias("weekday"),
        F.date_format(day, "EEEE").alias("weekday_name"),
    ]
