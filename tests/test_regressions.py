"""Small hand-built inputs for rules that are easy to break."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_matches_sql, rows_of
from helpers import base_sources, fact
from pyspark.sql import functions as F

from martlet import jobs
from martlet.model import QUERY_TIMINGS, SALES_FEED
from martlet.operators import audit, reports, timings
from martlet.plans import lab
from martlet.session import fresh_dir
from martlet.sources.csv import read_csv, write_csv
from martlet.sources.tables import read_sources
from martlet.streaming import jobs as streams
from test_streaming import DAILY_SQL


def test_report_with_only_failed_measurements_keeps_its_row(spark):
    at = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([(1, 1, "broken", "star", None, None, at), (2, 1, "fine", "star", 5.0, 1, at)], QUERY_TIMINGS)
    found = {r.query_name: r.star_ms for r in timings.compare_variants(log).collect()}
    assert found == {"broken": None, "fine": 5.0}


def test_csv_keeps_text_that_looks_like_a_null(spark):
    rows = spark.createDataFrame([(1, "\\N"), (2, None), (3, ""), (4, "\\\\N"), (5, "a\\N"), (6, "\\")], "id int, text string")
    path = fresh_dir(spark, "csv-test")
    write_csv(rows, path)
    assert sorted(rows_of(read_csv(spark, path, rows.schema))) == sorted(rows_of(rows))


def test_required_columns_include_the_arrival_time(spark, folder):
    columns = {(r[0], r[1]) for r in rows_of(jobs.audit_not_null(spark, folder))}
    assert ("sales_facts", "ingested_at") in columns


def test_mismatched_rows_compares_as_multisets(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    right = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "a int, b string")
    assert rows_of(audit.mismatched_rows(left, right)) == [(3, 3, 2)]
    assert rows_of(audit.mismatched_rows(left.limit(0), right.limit(0))) == [(0, 0, 0)]


@pytest.mark.parametrize("files", [1, 8])
def test_daily_stream_takes_all_waiting_files_together(spark, folder, duck, files):
    """Rows of any time may stand in any file of a delivery."""
    facts = spark.read.schema(SALES_FEED).parquet(f"{folder}/sales_facts.parquet")
    calendar = spark.read.parquet(f"{folder}/time_dimension.parquet")
    root = fresh_dir(spark, "mixed-files-test")
    middle = F.lit(dt.datetime(2023, 6, 1))
    for part in (facts.where(F.col("ingested_at") < middle), facts.where(F.col("ingested_at") >= middle)):
        part.repartition(files).write.mode("append").parquet(f"{root}/feed")
        streams.run_daily_sales(spark, f"{root}/feed", calendar, f"{root}/out", f"{root}/ck")
    assert_matches_sql(streams.daily_sales(spark, f"{root}/out"), duck, DAILY_SQL)


def test_planning_a_report_runs_no_job(spark, folder):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan", "planning")
    read_sources(spark, folder)
    before = len(tracker.getJobIdsForGroup("plan"))
    jobs.monthly_trend_star(spark, folder)
    jobs.sales_by_region_star(spark, folder)
    read = 2 * before  # reading a Parquet schema is a job of its own
    assert len(tracker.getJobIdsForGroup("plan")) - before <= read


def test_layout_comparison_times_every_report_and_stores_its_reconciliation(spark, folder):
    root = fresh_dir(spark, "comparison-test")
    measured, check = lab.compare_layouts(spark, read_sources(spark, folder), root, warmups=0, runs=1)
    assert measured.count() == 10 and measured.where("elapsed_ms <= 0").isEmpty()
    assert spark.read.parquet(f"{root}/query_log").count() == 10
    # The test tables name a region without a country, which only the star drops.
    assert sorted(rows_of(check)) == sorted(rows_of(jobs.layout_reconciliation(spark, folder)))


def test_layout_comparison_reconciles_the_stored_results_without_running_the_reports_again(spark, monkeypatch):
    report, calls = reports.top_products, []
    monkeypatch.setattr(reports, "REPORTS", {"top_products": lambda layout: calls.append(layout.kind) or report(layout)})
    sources = base_sources(spark, [fact(1, 1, 1, 1, 1, 2, "10.00", "0.000", "20.00")])
    _, check = lab.compare_layouts(spark, sources, fresh_dir(spark, "comparison-test"), warmups=0, runs=1)
    assert sorted(calls) == ["snowflake", "star"]
    assert rows_of(check) == [("top_products", 1, 1, 0)]
