"""The leaderboard stream takes back what corrections replace."""

from __future__ import annotations

import datetime as dt
import time

from compare import assert_matches_sql, rows_of
from helpers import base_sources, fact
from pyspark.sql import functions as F

from martlet.session import fresh_dir
from martlet.sources.tables import read_sources
from martlet.streaming import leaderboard


def test_stream_equals_the_batch_answer_over_latest_deliveries(spark, folder, duck):
    s = read_sources(spark, folder, ["sales_facts", "sales_people", "regions"])
    root = fresh_dir(spark, "leaderboard-test")
    # Newer deliveries come first, so that the older ones must be ignored.
    half = F.col("ingested_at") >= F.lit(dt.datetime(2023, 7, 1)).cast("timestamp_ntz")
    for part in (half, ~half):
        s["sales_facts"].where(part).write.mode("append").parquet(f"{root}/feed")
        leaderboard.run_leaderboard(spark, f"{root}/feed", f"{root}/changes", f"{root}/checkpoint")
    assert_matches_sql(leaderboard.leaderboard(spark, f"{root}/changes", s["sales_people"], s["regions"]), duck, leaderboard.LEADERBOARD_SQL)


def test_a_correction_moves_a_sale_to_another_salesperson(spark):
    day = [dt.datetime(2024, 1, i) for i in range(1, 5)]
    batches = [
        [fact(1, 1, 1, 1, 1, 1, "10", "0", "10.00", day[1]), fact(2, 1, 1, 1, 1, 1, "10", "0", "7.00", day[1]), fact(3, 1, 1, 1, None, 1, "10", "0", "5.00", day[1])],
        [fact(1, 1, 1, 1, 2, 1, "10", "0", "9.00", day[2]), fact(1, 1, 1, 1, 2, 1, "10", "0", "9.00", day[2]), fact(4, 1, 1, 1, 99, 1, "10", "0", "1.00", day[2])],
        [fact(1, 1, 1, 1, 1, 1, "10", "0", "50.00", day[0]), fact(2, 1, 1, 1, 1, 1, "10", "0", None, day[3])],
    ]
    want = [
        [(1, 1, "Sam", "South", 17.0, 2, 8.5)],
        [(1, 2, "Sue", "North", 9.0, 1, 9.0), (2, 1, "Sam", "South", 7.0, 1, 7.0)],
        [(1, 2, "Sue", "North", 9.0, 1, 9.0), (2, 1, "Sam", "South", None, 1, None)],
    ]
    root = fresh_dir(spark, "leaderboard-test")
    for rows, expected in zip(batches, want, strict=True):
        s = base_sources(spark, rows)
        s["sales_facts"].write.mode("append").parquet(f"{root}/feed")
        leaderboard.run_leaderboard(spark, f"{root}/feed", f"{root}/changes", f"{root}/checkpoint")
        assert rows_of(leaderboard.leaderboard(spark, f"{root}/changes", s["sales_people"], s["regions"])) == expected


def test_many_sales_are_taken_in_without_a_call_for_each(spark):
    rows = spark.range(400_000).selectExpr(
        "id % 300000 sale_id", "1L time_id", "1L product_id", "1L customer_id", "id div 300000 + 1 salesperson_id", "1 quantity",
        "cast(1 as decimal(12,2)) unit_price", "cast(0 as decimal(4,3)) discount", "cast(1 as decimal(18,2)) total_amount",
        "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, id div 300000) ingested_at",
    )
    root = fresh_dir(spark, "leaderboard-test")
    s = base_sources(spark, [])
    started = time.monotonic()
    for part in ("sale_id % 2 = 0", "sale_id % 2 = 1"):
        rows.where(part).write.mode("append").parquet(f"{root}/feed")
        leaderboard.run_leaderboard(spark, f"{root}/feed", f"{root}/changes", f"{root}/checkpoint")
    found = rows_of(leaderboard.leaderboard(spark, f"{root}/changes", s["sales_people"], s["regions"]))
    assert found == [(1, 1, "Sam", "South", 200000.0, 200000, 1.0), (2, 2, "Sue", "North", 100000.0, 100000, 1.0)]
    assert time.monotonic() - started < 60
