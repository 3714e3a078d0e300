"""Operators over the delivered sales feed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from compare import assert_matches_sql, rows_of
from helpers import base_sources, fact

from martlet import jobs
from martlet.operators import feed


def test_feed_operators_match_reference_sql(spark, folder, duck):
    assert_matches_sql(jobs.dedupe_products(spark, folder), duck, feed.DEDUPE_PRODUCTS_SQL)
    assert_matches_sql(jobs.dedupe_sales_facts(spark, folder), duck, feed.LATEST_DELIVERIES_SQL)
    assert_matches_sql(jobs.repeated_deliveries(spark, folder), duck, feed.REPEATED_DELIVERIES_SQL)
    assert_matches_sql(jobs.fact_price_drift(spark, folder), duck, feed.FACT_PRICE_DRIFT_SQL)
    assert_matches_sql(jobs.late_arrivals_by_month(spark, folder), duck, feed.LATE_ARRIVALS_BY_MONTH_SQL)
    assert_matches_sql(jobs.net_amount(spark, folder), duck, feed.NET_AMOUNT_SQL)


def test_validation_matches_reference_sql(spark, folder, duck):
    got = sorted((r[0], r[1], tuple(r[2])) for r in rows_of(jobs.validate_sales_facts(spark, folder)))
    want = sorted((r[0], r[1], tuple(r[2])) for r in duck.execute(feed.VALIDATE_SALES_FACTS_SQL).fetchall())
    assert got == want


T0 = dt.datetime(2024, 1, 1, 12)
T1 = dt.datetime(2024, 1, 5, 12)


def test_net_amount_rounds_half_up_in_decimals(spark):
    rows = [fact(1, 1, 1, 1, 1, 3, "1234.57", "0.125", None), fact(2, 1, 1, 1, 1, 1, "10.10", "0.150", None),
            fact(2, 1, 1, 1, 1, 1, "10.10", "0.150", None)]
    sources = base_sources(spark, rows)
    assert sorted(rows_of(feed.net_amounts(sources["sales_facts"]))) == [
        (1, T0, Decimal("3240.75")), (2, T0, Decimal("8.59"))]


def test_latest_delivery_wins_and_repeats_are_told_from_corrections(spark):
    rows = [
        fact(1, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00", T0),
        fact(1, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00", T0),
        fact(2, 1, 1, 1, None, 1, "10.00", "0.000", None, T0),
        fact(2, 1, 1, 1, None, 1, "10.00", "0.000", None, T0),
        fact(2, 1, 1, 1, None, 2, "10.00", "0.000", "20.00", T1),
        fact(3, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00", T0),
    ]
    facts = base_sources(spark, rows)["sales_facts"]
    latest = {r[0]: r for r in rows_of(feed.latest_deliveries(facts))}
    assert sorted(latest) == [1, 2, 3] and latest[2][5] == 2
    repeated = sorted(rows_of(feed.repeated_deliveries(facts)))
    assert repeated == [(1, 2, 1, T0, T0), (2, 3, 2, T0, T1)]


def test_late_arrivals_count_from_midnight_of_the_sale_day(spark):
    day = dt.datetime(2023, 12, 30)
    rows = [
        fact(1, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00", day + dt.timedelta(days=2) - dt.timedelta(microseconds=1)),
        fact(2, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00", day + dt.timedelta(days=2)),
        fact(2, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00", day + dt.timedelta(days=2)),
        fact(3, 99, 1, 1, 1, 1, "10.00", "0.000", "10.00", day),
    ]
    s = base_sources(spark, rows)
    assert rows_of(feed.late_arrivals_by_month(s["sales_facts"], s["time_dimension"])) == [
        (2023, 12, 2, 1, 0.5)]


def test_validation_lists_every_failed_rule_alphabetically(spark):
    rows = [
        fact(1, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00"),
        fact(2, 99, 9, 8, None, 1, "10.00", "0.000", None),
        fact(3, 1, 1, 1, 7, 2, "10.00", "0.100", "17.99"),
    ]
    s = base_sources(spark, rows)
    checked = feed.check_deliveries(
        s["sales_facts"], s["products"], s["customers"], s["sales_people"], s["time_dimension"])
    out = {r[0]: list(r[2]) for r in rows_of(feed.quarantined(checked))}
    assert out == {
        2: ["day_outside_calendar", "missing_customer", "missing_product", "null_amount", "null_salesperson"],
        3: ["amount_mismatch", "missing_salesperson"],
    }
    assert [r[0] for r in rows_of(feed.passing(checked))] == [1]


def test_price_drift_ignores_unknown_products(spark):
    rows = [fact(1, 1, 1, 1, 1, 1, "9.00", "0.000", "9.00"), fact(2, 1, 9, 1, 1, 1, "9.00", "0.000", "9.00"),
            fact(3, 1, 2, 1, 1, 1, "20.00", "0.000", "20.00")]
    s = base_sources(spark, rows)
    products = s["products"].unionByName(s["products"])
    assert rows_of(feed.price_drift(s["sales_facts"], products)) == [
        (1, T0, 1, Decimal("9.00"), Decimal("10.00"))]
