"""Active customers, customer scores, demand forecasts and erased customers."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from compare import assert_matches_sql, plan_text, rows_of
from helpers import base_sources, fact
from pyspark.sql import functions as F

from martlet import jobs
from martlet.operators import customers


def test_active_customers_are_within_five_percent(spark, folder, duck):
    got = jobs.active_customers_rolling(spark, folder)
    assert "sales_facts" not in plan_text(got)
    got = {r[:2]: r[2] for r in rows_of(got)}
    want = {r[:2]: r[2] for r in duck.execute(customers.ACTIVE_CUSTOMERS_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= math.ceil(0.05 * n) for k, n in want.items())


def test_a_period_reaches_back_over_days_without_sales(spark):
    rows = [fact(1, 1, 1, 1, 1, 1, "10", "0", "10"), fact(2, 1, 3, 2, 1, 1, "10", "0", "10"), fact(3, 3, 1, 1, 1, 1, "10", "0", "10")]
    s = base_sources(spark, [*rows, rows[0]])
    got = rows_of(customers.active_customers(customers.daily_customers(s), s["time_dimension"], days=2).orderBy("date"))
    start = dt.date(2023, 12, 30)
    assert got == [("Tools", start + dt.timedelta(days=d), n) for d, n in enumerate([2, 2, 1, 1])]


def test_value_scores_match_reference_sql(spark, folder, duck):
    assert_matches_sql(jobs.customer_value_scores(spark, folder), duck, customers.CUSTOMER_VALUE_SCORES_SQL)


def test_value_scores_of_few_customers_and_of_none(spark):
    rows = [fact(i, 1, 1, c, 1, 1, "10", "0", total) for i, (c, total) in enumerate([(1, "5"), (2, "5"), (3, None), (9, "7")])]
    s = base_sources(spark, rows)
    got = {r["customer_id"]: r["value_score"] for r in customers.value_scores(s["sales_facts"], s["customers"], s["time_dimension"]).collect()}
    assert got == {1: 2, 2: 2, 3: 1}
    none = base_sources(spark, [])
    assert customers.value_scores(none["sales_facts"], none["customers"], none["time_dimension"]).isEmpty()


def test_values_at_places_across_tasks(spark):
    values = [v * v % 101 for v in range(1000)]
    rows = spark.createDataFrame([(v,) for v in values], "x int").repartition(7)
    places = [1, 200, 501, 1000]
    assert customers.values_at(rows, "x", places) == [sorted(values)[p - 1] for p in places]


def test_forecast_beats_last_years_month(spark, folder, duck):
    """The error of repeating last year's month, as known at the cutoff, is the measure."""
    got = {r[:2]: r[2:] for r in rows_of(jobs.demand_forecast(spark, folder))}
    quantity = """
    WITH latest AS (SELECT * FROM sales_facts WHERE {} QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1)
    SELECT product_id, CAST(date_trunc('month', date) AS DATE), SUM(quantity) FROM latest JOIN time_dimension USING (time_id) GROUP BY ALL
    """
    actual = {r[:2]: r[2] for r in duck.execute(quantity.format("true")).fetchall()}
    before = {r[:2]: r[2] for r in duck.execute(quantity.format("ingested_at < TIMESTAMP '2024-07-01'")).fetchall()}
    products = {r[0] for r in duck.execute("SELECT DISTINCT product_id FROM products").fetchall()}
    assert got.keys() == {(p, dt.date(2024, m, 1)) for p in products for m in range(7, 13)}
    assert all(sold == actual.get(k, 0) for k, (_, sold) in got.items())
    error = sum((forecast - sold) ** 2 for forecast, sold in got.values())
    plain = sum((before.get((p, dt.date(2023, m.month, 1)), 0) - sold) ** 2 for (p, m), (_, sold) in got.items())
    print("forecast error over that of last year's month:", error / plain)
    assert error <= 0.8 * plain
