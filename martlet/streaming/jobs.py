"""Streaming jobs over the sales feed and the timing log.

Sources are folders of Parquet files read as a file stream. All files that wait
when a job is called are taken together, because Spark orders files by
modification time only, and a file taken too early moves the watermark past rows
of the others. Set ``files_per_batch`` only where each file holds later arrivals
than every file before it. Every job keeps its progress in a checkpoint folder, so stopping
it at any point and starting it again with the same folders resumes without
losing or doubling input. Each ``run_*`` function processes whatever input is
available and returns; calling it again later picks up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.functions.money import as_double, mean_as_double
from martlet.model import QUERY_TIMINGS, SALES_FEED
from martlet.operators.feed import latest_deliveries
from martlet.operators.timings import TIME_SUM, winner_and_speedup
from martlet.plans.layout import SNOWFLAKE, STAR
from martlet.streaming.sink import latest_rows, versioned_sink


def read_stream(
    spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_stream(query_df: DataFrame, mode: str, sink, checkpoint: str) -> None:
    query = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Daily totals --------------------------------------------------------------

DAILY_STATE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "sale_date", "type": "date", "nullable": True, "metadata": {}},
            {"name": "amount", "type": "decimal(38,2)", "nullable": True, "metadata": {}},
            {"name": "row_count", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def run_daily_sales(
    spark: SparkSession,
    source_dir: str,
    calendar: DataFrame,
    sink_path: str,
    checkpoint: str,
    lateness_days: int = 7,
    files_per_batch: int | None = None,
) -> None:
    """Daily sales totals, accepting a row until ``lateness_days`` after its sale day ends.

    A row is accepted when it arrives before midnight starting the sale day plus
    ``lateness_days + 1`` days. The watermark trails the newest sale day by the
    same bound, so a day's state is dropped once no accepted row can still
    arrive for it.
    """
    feed = read_stream(spark, source_dir, SALES_FEED, files_per_batch)
    days = calendar.select(
        "time_id",
        F.col("date").alias("sale_date"),
        F.date_add("date", lateness_days + 1).cast("timestamp_ntz").alias("deadline"),
    )
    accepted = (
        feed.join(days, "time_id")
        .where(F.col("ingested_at") < F.col("deadline"))
        .withColumn("sale_start", F.col("sale_date").cast("timestamp"))
        .withWatermark("sale_start", f"{lateness_days + 1} days")
    )
    totals = accepted.groupBy("sale_start", "sale_date").agg(
        F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("row_count")
    )
    run_stream(totals.select("sale_date", "amount", "row_count"), "update", versioned_sink(sink_path), checkpoint)


def daily_sales(spark: SparkSession, sink_path: str) -> DataFrame:
    """(sale_date, total_sales, row_count) as of the last processed batch."""
    rows = latest_rows(spark, sink_path, DAILY_STATE, ["sale_date"])
    return rows.select(
        "sale_date", as_double("amount").alias("total_sales"), F.col("row_count").cast("bigint")
    )


# Sales by region ------------------------------------------------------------

REGION_STATE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "region_name", "type": "string", "nullable": True, "metadata": {}},
            {"name": "amount", "type": "decimal(38,2)", "nullable": True, "metadata": {}},
            {"name": "rows", "type": "long", "nullable": True, "metadata": {}},
            {"name": "amounts", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def run_sales_by_region(
    spark: SparkSession,
    source_dir: str,
    customer_regions: DataFrame,
    sink_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep per-region totals of the feed current, joined to (customer_id, region_name)."""
    feed = read_stream(spark, source_dir, SALES_FEED, files_per_batch)
    totals = (
        feed.select("customer_id", "total_amount")
        .join(customer_regions, "customer_id")
        .groupBy("region_name")
        .agg(
            F.sum("total_amount").alias("amount"),
            F.count(F.lit(1)).alias("rows"),
            F.count("total_amount").alias("amounts"),
        )
    )
    run_stream(totals, "update", versioned_sink(sink_path), checkpoint)


def sales_by_region(spark: SparkSession, sink_path: str) -> DataFrame:
    rows = latest_rows(spark, sink_path, REGION_STATE, ["region_name"])
    return rows.select(
        "region_name",
        as_double("amount").alias("total_sales"),
        F.col("rows").cast("bigint").alias("transaction_count"),
        mean_as_double("amount", "amounts").alias("avg_transaction"),
    )


# Fact table load ------------------------------------------------------------


def run_fact_load(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Load the feed into the fact table as it arrives; a later delivery of a sale wins.

    Each micro-batch keeps its latest delivery per sale and is written once
    into its own ``batch_id=<n>`` folder, so the cost of a batch is the size of
    the batch, not of the table; a replayed batch replaces its own folder.
    Readers resolve the latest delivery per sale across batches with
    :func:`loaded_facts`.
    """
    feed = read_stream(spark, source_dir, SALES_FEED, files_per_batch)
    sink = versioned_sink(table_path)

    def load(batch: DataFrame, batch_id: int) -> None:
        sink(latest_deliveries(batch), batch_id)

    run_stream(feed, "append", load, checkpoint)


def loaded_facts(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded fact table: one row per sale_id, its latest delivery."""
    return latest_deliveries(spark.read.schema(SALES_FEED).parquet(table_path))


# Layout comparison over the timing log -------------------------------------

COMPARISON_STATE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "query_name", "type": "string", "nullable": True, "metadata": {}},
            {"name": "star_sum", "type": "decimal(38,9)", "nullable": True, "metadata": {}},
            {"name": "star_n", "type": "long", "nullable": True, "metadata": {}},
            {"name": "snowflake_sum", "type": "decimal(38,9)", "nullable": True, "metadata": {}},
            {"name": "snowflake_n", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def run_variant_comparison(
    spark: SparkSession,
    source_dir: str,
    sink_path: str,
    checkpoint: str,
    duplicate_window: str = "1 hour",
    files_per_batch: int | None = None,
) -> None:
    """Keep per-report time sums and counts per layout current as measurements arrive.

    A repeated log line is identical to the first, including measured_at, so
    deduplicating on (measurement_id, measured_at) under a watermark catches it
    while keeping only a window's worth of ids in state.
    """
    log = read_stream(spark, source_dir, QUERY_TIMINGS, files_per_batch)
    timed = (
        log.withColumn("measured_ts", F.col("measured_at").cast("timestamp"))
        .withWatermark("measured_ts", duplicate_window)
        .dropDuplicates(["measurement_id", "measured_ts"])
    )

    def part(variant: str):
        picked = F.when(F.col("variant") == variant, F.col("elapsed_ms").cast(TIME_SUM))
        return F.sum(picked), F.count(picked)

    star_sum, star_n = part(STAR)
    snow_sum, snow_n = part(SNOWFLAKE)
    totals = timed.groupBy("query_name").agg(
        star_sum.alias("star_sum"),
        star_n.alias("star_n"),
        snow_sum.alias("snowflake_sum"),
        snow_n.alias("snowflake_n"),
    )
    run_stream(totals, "update", versioned_sink(sink_path), checkpoint)


def variant_comparison(spark: SparkSession, sink_path: str) -> DataFrame:
    rows = latest_rows(spark, sink_path, COMPARISON_STATE, ["query_name"])
    means = rows.select(
        "query_name",
        mean_as_double("star_sum", "star_n").alias("star_ms"),
        mean_as_double("snowflake_sum", "snowflake_n").alias("snowflake_ms"),
    ).withColumn("ratio", F.try_divide(F.col("snowflake_ms"), F.col("star_ms")))
    winner, speedup = winner_and_speedup(F.col("ratio"))
    return means.select(
        "query_name", "star_ms", "snowflake_ms", "ratio", winner.alias("winner"), speedup.alias("speedup")
    )
