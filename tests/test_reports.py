"""The five reports on both layouts: reference SQL, ordering and edge cases."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, rows_of
from helpers import base_sources, fact

from martlet import jobs
from martlet.operators import reports
from martlet.plans.lab import store_layouts
from martlet.plans.layout import SNOWFLAKE, STAR, Layout

CASES = [
    (jobs.sales_by_region_star, reports.SALES_BY_REGION_STAR_SQL),
    (jobs.sales_by_region_snowflake, reports.SALES_BY_REGION_SNOWFLAKE_SQL),
    (jobs.top_products_star, reports.TOP_PRODUCTS_SQL),
    (jobs.top_products_snowflake, reports.TOP_PRODUCTS_SQL),
    (jobs.monthly_trend_star, reports.MONTHLY_TREND_2023_SQL),
    (jobs.monthly_trend_snowflake, reports.MONTHLY_TREND_2023_SQL),
    (jobs.top_salespeople_star, reports.TOP_SALESPEOPLE_STAR_SQL),
    (jobs.top_salespeople_snowflake, reports.TOP_SALESPEOPLE_SNOWFLAKE_SQL),
    (jobs.category_region_quarter_star, reports.CATEGORY_REGION_QUARTER_STAR_SQL),
    (jobs.category_region_quarter_snowflake, reports.CATEGORY_REGION_QUARTER_SNOWFLAKE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql_in_order(spark, folder, duck, job, sql):
    assert_matches_sql(job(spark, folder), duck, sql, ordered=True)


def test_approximate_customers_within_five_percent(spark, folder):
    exact = {r[:4]: r for r in rows_of(jobs.category_region_quarter_snowflake(spark, folder))}
    approx = {r[:4]: r for r in rows_of(jobs.category_region_quarter_approx(spark, folder))}
    assert exact.keys() == approx.keys()
    for key, row in approx.items():
        want = exact[key]
        assert row[4:7] == want[4:7]
        assert abs(row[7] - want[7]) <= -(-want[7] * 5 // 100)


def layouts(spark, facts):
    sources = base_sources(spark, facts)
    return Layout.from_sources(STAR, sources), Layout.from_sources(SNOWFLAKE, sources)


def test_regions_sharing_a_name_merge_and_roles_differ(spark):
    # Customer 1 lives in North/Aland, customer 3 in North/Borea; salesperson 1 is in South.
    facts = [
        fact(1, 2, 1, 1, 1, 1, "10.00", "0.000", "10.00"),
        fact(2, 2, 1, 3, 1, 2, "10.00", "0.000", "20.00"),
        fact(3, 2, 2, 2, 2, 1, "20.00", "0.000", "20.00"),
    ]
    star, snow = layouts(spark, facts)
    by_region = rows_of(reports.sales_by_region(star))
    assert by_region == [("North", 30.0, 2, 15.0), ("South", 20.0, 1, 20.0)]
    people = rows_of(reports.top_salespeople(snow))
    assert people == [("Sam", "South", 30.0, 2, 15.0), ("Sue", "North", 20.0, 1, 20.0)]


def test_region_without_country_drops_from_star_only(spark):
    facts = [fact(1, 2, 1, 1, 1, 1, "10.00", "0.000", "10.00")]
    sources = base_sources(spark, facts)
    sources["countries"] = sources["countries"].where("country_id = 2")
    star = Layout.from_sources(STAR, sources)
    snow = Layout.from_sources(SNOWFLAKE, sources)
    assert rows_of(reports.sales_by_region(star)) == []
    assert rows_of(reports.sales_by_region(snow)) == [("North", 10.0, 1, 10.0)]


def test_namesakes_stay_apart_and_ties_go_to_lower_id(spark):
    facts = [
        fact(1, 2, 2, 1, 1, 1, "20.00", "0.000", "20.00"),
        fact(2, 2, 1, 1, 1, 2, "10.00", "0.000", "20.00"),
        fact(3, 2, 3, 1, 1, 1, "30.00", "0.000", None),
    ]
    star, _ = layouts(spark, facts)
    assert rows_of(reports.top_products(star, n=2)) == [
        ("Widget", "Tools", 20.0, 2),
        ("Widget", "Toys", 20.0, 1),
    ]
    assert rows_of(reports.top_products(star))[-1] == ("Gadget", "Tools", None, 1)


def test_monthly_trend_keeps_only_the_year_and_skips_empty_months(spark):
    facts = [
        fact(1, 2, 1, 1, 1, 1, "10.00", "0.000", "10.00"),  # 2023-12-31
        fact(2, 3, 1, 1, 1, 1, "10.00", "0.000", "10.00"),  # 2024-01-01
        fact(3, 9, 1, 1, 1, 1, "10.00", "0.000", "10.00"),  # not in the calendar
    ]
    star, _ = layouts(spark, facts)
    assert rows_of(reports.monthly_trend(star, 2024)) == [(1, "January", 10.0, 1)]
    assert rows_of(reports.monthly_trend(star, 2023)) == [(12, "December", 10.0, 1)]


def test_threshold_is_strict_and_customers_are_distinct(spark):
    facts = [
        fact(1, 3, 1, 1, 1, 1, "10.00", "0.000", "10000.00"),
        fact(2, 3, 2, 2, 1, 1, "20.00", "0.000", "10000.01"),
        fact(3, 3, 1, 2, 1, 3, "10.00", "0.200", "0.00"),
        fact(4, 3, 2, 2, 1, 1, "20.00", "0.200", "0.00"),
    ]
    star, _ = layouts(spark, facts)
    out = rows_of(reports.category_region_quarter(star, years=(2024,)))
    assert out == [("Toys", "South", "Q1", 2024, 10000.01, 2, 0.1, 1)]


@pytest.mark.parametrize("table", ["customers", "cities", "regions", "countries"])
def test_customers_count_once_where_a_level_has_repeated_rows(spark, tmp_path, table):
    facts = [fact(i, 3 + i % 2, 1 + i % 2, 1 + i % 3, 1, 1, "10.00", "0.000", "9000.00") for i in range(1, 25)]
    sources = base_sources(spark, facts)
    plain = rows_of(reports.category_region_quarter(Layout.from_sources(STAR, sources), years=(2024,)))
    sources[table] = sources[table].union(sources[table])
    store_layouts(spark, sources, str(tmp_path))
    star, snow = Layout.from_sources(STAR, sources), Layout.from_sources(SNOWFLAKE, sources)
    doubled = [(*row[:4], 2 * row[4], 2 * row[5], *row[6:]) for row in plain]
    assert plain
    for layout in (star, Layout.stored(spark, f"{tmp_path}/star", STAR)):
        assert rows_of(reports.category_region_quarter(layout, years=(2024,))) == doubled
    expected = plain if table == "countries" else doubled
    assert rows_of(reports.category_region_quarter(snow, years=(2024,))) == expected


def test_no_facts_gives_no_rows_with_full_schema(spark):
    star, snow = layouts(spark, [])
    for layout in (star, snow):
        for name, report in reports.REPORTS.items():
            df = report(layout)
            assert df.count() == 0, name
    assert [f.name for f in reports.category_region_quarter(star).schema.fields] == [
        "category_name", "region_name", "quarter", "year", "total_sales", "total_quantity",
        "avg_discount", "unique_customers",
    ]
    assert dict(reports.sales_by_region(star).dtypes) == {
        "region_name": "string", "total_sales": "double", "transaction_count": "bigint",
        "avg_transaction": "double",
    }


def test_layouts_agree_on_clean_data(spark):
    facts = [fact(i, 1 + i % 4, 1 + i % 3, 1 + i % 2, 1 + i % 2, 1 + i % 5, "10.00", "0.010", "9.90")
             for i in range(1, 40)]
    star, snow = layouts(spark, facts)
    for name, report in reports.REPORTS.items():
        if name == "category_region_quarter":
            continue
        assert sorted(rows_of(report(star))) == sorted(rows_of(report(snow))), name
