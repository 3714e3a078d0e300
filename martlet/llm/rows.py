"""Carrying the caller's columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.session import fresh_dir

ROW = "row"


def packed(rows: DataFrame, **work: Column) -> DataFrame:
    """The input columns as one struct, beside working columns that can't clash with them."""
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias(ROW), *[c.alias(k) for k, c in work.items()])


def unpacked(rows: DataFrame, **results: Column) -> DataFrame:
    """The input columns again, followed by the results; a result replaces an input column of its name."""
    taken = {k.lower() for k in results}
    kept = [f.name for f in rows.schema[ROW].dataType.fields if f.name.lower() not in taken]
    return rows.select(*[F.col(ROW).getField(c).alias(c) for c in kept], *[c.alias(k) for k, c in results.items()])


def digest(text: Column) -> Column:
    return F.unhex(F.md5(F.encode(text, "utf-8")))


def first_of(place: str, *same: str) -> Column:
    """Whether a row has the lowest place among those that are equal in the other columns."""
    return F.col(place) == F.min(place).over(Window.partitionBy(*same))


def set_aside(rows: DataFrame, *results: str) -> dict[str, str]:
    """New names for the columns that an operator's results would replace, for withColumnsRenamed."""
    taken = {c.lower() for c in rows.columns}
    names = {}
    for column in rows.columns:
        if column.lower() in results:
            name = f"{column}_given"
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
            names[column] = name
    return names


def numbered(rows: DataFrame, order: list[Column], counted: Column) -> tuple[DataFrame, int]:
    """Adds place, a row's number from 1 in this order over the whole table, and returns how many rows are counted.

    Spark sorts by ranges. Once the sorted rows are stored, the number of rows in
    the ranges before gives each row's place, so no task sees the whole table.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "ordered")
    sorted_rows = rows.withColumn("is_counted", counted).orderBy(*order)
    sorted_rows.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    # monotonically_increasing_id has the task in its upper bits and the row in the lower 33.
    task = F.shiftright("place", 33)
    sizes = stored.groupBy(task.alias("task")).agg(F.count("*").alias("n"), F.count_if("is_counted").alias("counted")).collect()
    before, total = {}, 0
    for size in sorted(sizes):
        before[size["task"]] = total
        total += size["n"]
    starts = spark.createDataFrame(list(before.items()) or [(0, 0)], "task long, before long")
    placed = stored.withColumn("task", task).join(F.broadcast(starts), "task")
    place = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("place", place).drop("task", "before", "is_counted"), sum(s["counted"] for s in sizes)
