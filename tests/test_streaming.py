"""Streaming jobs: results equal the batch answers and survive a restart."""

from __future__ import annotations

from compare import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from martlet.model import QUERY_TIMINGS, SALES_FEED
from martlet.operators import feed, reports, timings
from martlet.plans.layout import SNOWFLAKE, Layout
from martlet.session import fresh_dir
from martlet.streaming import jobs as streams

DAILY_SQL = """
SELECT t.date AS sale_date, CAST(SUM(f.total_amount) AS DOUBLE) AS total_sales, COUNT(*) AS row_count
FROM sales_facts f JOIN time_dimension t ON f.time_id = t.time_id
WHERE f.ingested_at < CAST(t.date + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY t.date
"""


def stage(df, column, parts):
    """Split ``df`` into ``parts`` frames of consecutive ``column`` ranges, oldest first."""
    bounds = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0001)
    edges = [None, *bounds, None]
    chunks = []
    for low, high in zip(edges[:-1], edges[1:]):
        chunk = df
        if low is not None:
            chunk = chunk.where(F.col(column) >= low)
        if high is not None:
            chunk = chunk.where(F.col(column) < high)
        chunks.append(chunk.drop(column))
    return chunks


def test_daily_stream_survives_restart_and_matches_batch(spark, folder, duck):
    facts = spark.read.schema(SALES_FEED).parquet(f"{folder}/sales_facts.parquet")
    calendar = spark.read.parquet(f"{folder}/time_dimension.parquet")
    keyed = facts.withColumn("_t", F.unix_micros(F.col("ingested_at").cast("timestamp")).cast("double"))
    chunks = stage(keyed, "_t", 4)
    root = fresh_dir(spark, "daily-stream-test")
    for chunk in chunks[:2]:
        chunk.write.mode("append").parquet(f"{root}/feed")
    streams.run_daily_sales(spark, f"{root}/feed", calendar, f"{root}/out", f"{root}/ck")
    for chunk in chunks[2:]:
        chunk.write.mode("append").parquet(f"{root}/feed")
    streams.run_daily_sales(spark, f"{root}/feed", calendar, f"{root}/out", f"{root}/ck")
    streams.run_daily_sales(spark, f"{root}/feed", calendar, f"{root}/out", f"{root}/ck")
    assert_matches_sql(streams.daily_sales(spark, f"{root}/out"), duck, DAILY_SQL)


def test_region_stream_and_fact_load_equal_batch_answers(spark, folder, duck):
    facts = spark.read.schema(SALES_FEED).parquet(f"{folder}/sales_facts.parquet")
    keyed = facts.withColumn("_t", F.unix_micros(F.col("ingested_at").cast("timestamp")).cast("double"))
    root = fresh_dir(spark, "region-stream-test")
    chunks = stage(keyed, "_t", 3)
    tables = {
        "dim_customer": spark.read.parquet(f"{folder}/customers.parquet"),
        "dim_city": spark.read.parquet(f"{folder}/cities.parquet"),
        "dim_region": spark.read.parquet(f"{folder}/regions.parquet"),
    }
    regions = Layout(SNOWFLAKE, tables).customer_regions()
    for chunk in chunks:
        chunk.write.mode("append").parquet(f"{root}/feed")
        streams.run_sales_by_region(spark, f"{root}/feed", regions, f"{root}/regions", f"{root}/ck1")
        streams.run_fact_load(spark, f"{root}/feed", f"{root}/facts", f"{root}/ck2")
    assert_matches_sql(
        streams.sales_by_region(spark, f"{root}/regions"), duck, reports.SALES_BY_REGION_SNOWFLAKE_SQL)
    assert_matches_sql(streams.loaded_facts(spark, f"{root}/facts"), duck, feed.LATEST_DELIVERIES_SQL)


def test_comparison_stream_ignores_repeated_lines(spark, folder, duck):
    log = spark.read.schema(QUERY_TIMINGS).parquet(f"{folder}/query_timings.parquet")
    keyed = log.withColumn("_t", F.unix_micros(F.col("measured_at").cast("timestamp")).cast("double"))
    root = fresh_dir(spark, "comparison-stream-test")
    for chunk in stage(keyed, "_t", 3):
        chunk.write.mode("append").parquet(f"{root}/log")
    streams.run_variant_comparison(spark, f"{root}/log", f"{root}/out", f"{root}/ck")
    assert_matches_sql(streams.variant_comparison(spark, f"{root}/out"), duck, timings.VARIANT_COMPARISON_SQL)
    assert rows_of(streams.variant_comparison(spark, f"{root}/out"))
