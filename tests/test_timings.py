"""Paired timing comparison and summary."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_matches_sql, rows_of

from martlet import jobs
from martlet.model import QUERY_TIMINGS
from martlet.operators import timings

PUBLISHED = [
    ("sales_by_region", 31.90, 40.00),
    ("top_products", 37.47, 45.55),
    ("monthly_trend", 29.10, 29.60),
    ("top_salespeople", 34.13, 41.62),
    ("category_region_quarter", 79.07, 95.81),
]


def log(spark, pairs):
    at = dt.datetime(2024, 1, 1)
    rows = []
    for i, (name, star, snow) in enumerate(pairs):
        rows.append((2 * i, 1, name, "star", star, 1, at))
        rows.append((2 * i + 1, 1, name, "snowflake", snow, 1, at))
    return spark.createDataFrame(rows, QUERY_TIMINGS)


def test_comparison_and_summary_match_reference_sql(spark, folder, duck):
    assert_matches_sql(jobs.variant_comparison(spark, folder), duck, timings.VARIANT_COMPARISON_SQL)
    assert_matches_sql(jobs.variant_summary(spark, folder), duck, timings.VARIANT_SUMMARY_SQL)
    assert_matches_sql(jobs.load_query_timings(spark, folder), duck, timings.LOAD_QUERY_TIMINGS_SQL)


def test_published_timings_give_the_published_summary(spark):
    summary = rows_of(timings.summarize_variants(timings.compare_variants(log(spark, PUBLISHED))))[0]
    queries, star_mean, snow_mean, star_median, snow_median, star_wins, snow_wins, mean_ratio, pct = summary
    assert queries == 5 and star_wins == 5 and snow_wins == 0
    assert star_mean == pytest.approx(42.334) and snow_mean == pytest.approx(50.516)
    assert star_median == pytest.approx(34.13) and snow_median == pytest.approx(41.62)
    assert mean_ratio == pytest.approx(1.1836, abs=1e-4)
    assert pct == pytest.approx((mean_ratio - 1) * 100)


def test_ties_go_to_snowflake_and_zero_star_time_has_no_winner(spark):
    out = {r[0]: r[1:] for r in rows_of(timings.compare_variants(
        log(spark, [("equal", 10.0, 10.0), ("zero", 0.0, 5.0)])))}
    assert out["equal"] == (10.0, 10.0, 1.0, "snowflake", 1.0)
    assert out["zero"] == (0.0, 5.0, None, None, None)


def test_empty_log_gives_zero_counts_and_null_means(spark):
    empty = spark.createDataFrame([], QUERY_TIMINGS)
    assert rows_of(timings.summarize_variants(timings.compare_variants(empty))) == [
        (0, None, None, None, None, 0, 0, None, None)]


def test_percentiles_are_within_the_rank_window(spark, folder, duck):
    got = {r[:2]: r[2:] for r in rows_of(jobs.timing_percentiles_approx(spark, folder))}
    values = duck.execute(
        "SELECT query_name, variant, list(elapsed_ms ORDER BY elapsed_ms) FROM "
        "(SELECT DISTINCT measurement_id, query_name, variant, elapsed_ms FROM query_timings "
        "WHERE elapsed_ms IS NOT NULL) GROUP BY ALL").fetchall()
    for name, variant, xs in values:
        n, p50, p95 = got[(name, variant)]
        assert n == len(xs)
        for q, v in ((0.5, p50), (0.95, p95)):
            exact = -(-int(q * 100) * n // 100)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(r - exact) <= 0.01 * n for r in ranks)


def test_latency_trend_matches_sql_and_medians_are_in_the_rank_window(spark, folder, duck):
    got = rows_of(jobs.report_latency_trend(spark, folder))
    exact = spark.createDataFrame([r[:5] + r[6:] for r in got])
    assert_matches_sql(exact, duck, timings.LATENCY_TREND_EXACT_SQL)
    values = duck.execute(
        "SELECT query_name, variant, CAST(date_trunc('week', measured_at) AS DATE), "
        "list(elapsed_ms ORDER BY elapsed_ms) FROM "
        "(SELECT DISTINCT measurement_id, query_name, variant, elapsed_ms, measured_at FROM query_timings "
        "WHERE elapsed_ms >= 0) GROUP BY ALL").fetchall()
    medians = {r[:3]: r[5] for r in got}
    assert len(medians) == len(values)
    for name, variant, week, xs in values:
        n, v = len(xs), medians[(name, variant, week)]
        ranks = [i + 1 for i, x in enumerate(xs) if x == v]
        assert any(abs(r - -(-n // 2)) <= max(1, 0.0001 * n) for r in ranks)


def test_latency_trend_weeks_start_on_monday_and_skip_failures(spark):
    def at(day, hour=12):
        return dt.datetime(2024, 1, day, hour)

    rows = [
        (1, 1, "q", "star", 10.0, 1, at(7, 23)),   # Sunday: week of Monday 1 January
        (2, 1, "q", "star", 30.0, 1, at(1, 0)),
        (2, 1, "q", "star", 30.0, 1, at(1, 0)),    # repeated log line
        (3, 1, "q", "star", None, 1, at(2)),       # failed measurement
        (4, 1, "q", "star", -1.0, 1, at(3)),       # failed measurement
        (5, 2, "q", "star", 0.0, 1, at(8, 0)),     # Monday: next week
        (6, 3, "q", "star", 4.0, 1, at(22)),       # two weeks later
        (7, 1, "q", "snowflake", 8.0, 1, at(9)),
    ]
    out = sorted(rows_of(timings.latency_trend(spark.createDataFrame(rows, QUERY_TIMINGS))))
    assert [r[:5] + (r[6],) for r in out] == [
        ("q", "snowflake", dt.date(2024, 1, 8), 1, 8.0, None),
        ("q", "star", dt.date(2024, 1, 1), 2, 20.0, None),
        ("q", "star", dt.date(2024, 1, 8), 1, 0.0, 0.0),
        ("q", "star", dt.date(2024, 1, 22), 1, 4.0, None),
    ]
    assert [r[5] for r in out] == [8.0, 10.0, 0.0, 4.0]
