"""Facts stored so that a day, a product or a customer is found in few files.

Sorting by one column scatters the others. Here days and products are cut into
intervals of about equally many rows, and a curve runs through the cells: up through
the customers of one cell, down through those of the next, and likewise back and
forth through the products of each interval of days. Rows near each other on the
curve are near in all three columns, so the files, which are ranges of the curve,
each cover a small part of every column. Parquet records the least and greatest
value of a file's columns, and readers skip files by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLUSTERED_BY = ["time_id", "product_id", "customer_id"]


def interval(column: str, bounds: list[float]) -> Column:
    """The number of sorted ``bounds`` up to the value, found by halving."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(column) < bounds[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(bounds))


def curve(columns: list[str], bounds: list[list[float]]) -> list[Column]:
    """Columns to sort by for the curve's order. All ``columns`` but the last are cut at their bounds."""
    cell = F.lit(0).cast("long")
    for column, own in zip(columns, bounds, strict=False):
        i = interval(column, own)
        cell = cell * (len(own) + 1) + F.when(cell % 2 == 0, i).otherwise(len(own) - i)
    return [cell, F.when(cell % 2 == 0, F.col(columns[-1])).otherwise(-F.col(columns[-1]))]


def clustered(facts: DataFrame, blocks: int, columns: list[str] = CLUSTERED_BY) -> DataFrame:
    """``facts`` dealt to as many partitions as there shall be files, by ranges of the curve.

    sale_id comes last in the order, so the rows of a busy customer can be split.
    """
    parts = max(1, round(blocks ** (1 / len(columns))))
    cut = columns[:-1]
    bounds = facts.approxQuantile(cut, [i / parts for i in range(1, parts)], 0.05 / parts) if parts > 1 else [[] for _ in cut]
    return facts.repartitionByRange(blocks, *curve(columns, bounds), "sale_id").sortWithinPartitions(*columns)


def block_ranges(stored: DataFrame, columns: list[str] = CLUSTERED_BY) -> DataFrame:
    """Rows and the least and greatest value of each column, by file, numbered from 0."""
    ranges = [f(c).alias(f"{n}_{c}") for c in columns for n, f in (("min", F.min), ("max", F.max))]
    files = stored.select(*columns, F.col("_metadata.file_path").alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("row_count"), *ranges)
    numbered = files.withColumn("block", F.row_number().over(Window.orderBy("file")) - 1)
    return numbered.select("block", *files.columns[1:])
