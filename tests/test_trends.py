"""Restated months, customer retention and the confidence of the layout comparison."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_matches_sql, rows_of
from helpers import base_sources, fact

from martlet import jobs
from martlet.model import QUERY_TIMINGS
from martlet.operators import timings, trends


def test_trends_match_reference_sql(spark, folder, duck):
    assert_matches_sql(jobs.monthly_restatement(spark, folder), duck, trends.MONTHLY_RESTATEMENT_SQL)
    assert_matches_sql(jobs.customer_retention(spark, folder), duck, trends.CUSTOMER_RETENTION_SQL)


def test_speed_confidence_matches_reference_sql(spark, folder, duck):
    got = {r[0]: r[1:] for r in rows_of(jobs.layout_speed_confidence(spark, folder))}
    want = {r[0]: r[1:] for r in duck.execute(timings.SPEED_CONFIDENCE_SQL).fetchall()}
    assert got.keys() == want.keys()
    for name, values in want.items():
        assert got[name][0] == values[0] and got[name][-1] == values[-1]
        assert got[name][1:-1] == pytest.approx(values[1:-1], rel=1e-6)


def test_a_closed_month_is_restated_by_late_sales_and_corrections(spark):
    """Days 1 and 2 of the calendar are in December 2023, which closes on 2 January."""
    before, after = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2)
    rows = [
        fact(1, 1, 1, 1, 1, 1, "10", "0", "10.00", before),
        fact(1, 1, 1, 1, 1, 1, "10", "0", "10.00", before),
        fact(1, 1, 1, 1, 1, 1, "10", "0", "7.00", after),
        fact(2, 2, 1, 1, 1, 1, "10", "0", "5.00", after),
        fact(3, 2, 1, 1, 1, 1, "10", "0", "4.00", before),
        fact(3, 3, 1, 1, 1, 1, "10", "0", "4.00", after),  # moved to January
        fact(4, 99, 1, 1, 1, 1, "10", "0", "9.00", before),  # no such day
        fact(5, 2, 1, 1, 1, 1, "10", "0", None, before),
    ]
    s = base_sources(spark, rows)
    got = {r[:2]: r[2:] for r in rows_of(trends.monthly_restatement(s["sales_facts"], s["time_dimension"]))}
    december, january = [Decimal(14), 1, Decimal(5), Decimal(-7), Decimal(12)], [Decimal(4), 0, Decimal(0), Decimal(0), Decimal(4)]
    assert got == {(2023, 12): tuple(december), (2024, 1): tuple(january)}


def test_a_single_pair_decides_nothing(spark):
    rows = [(1, 1, "q", "star", 1.0, 1, None), (2, 1, "q", "snowflake", 9.0, 1, None), (3, 2, "q", "star", 5.0, 1, None), (4, 2, "q", "snowflake", None, 1, None)]
    got = rows_of(timings.speed_confidence(spark.createDataFrame(rows, QUERY_TIMINGS)))
    assert got == [("q", 1, 8.0, None, None, "undecided")]
