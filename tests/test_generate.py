"""Generators: laws, ranges, known dates and partition independence."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from compare import assert_matches_sql, plan_text, rows_of

from martlet import jobs
from martlet.operators import audit, generate
from martlet.operators.generate import Sizes
from martlet.sources.tables import read_sources

SMALL = Sizes(products=60, customers=80, salespeople=12, facts=3000)
AS_OF = dt.date(2024, 12, 31)


def test_calendar_known_days(spark, folder, duck):
    cal = generate.calendar(spark, dt.date(2022, 1, 1), dt.date(2024, 12, 31))
    rows = {r[0]: r for r in rows_of(cal)}
    assert len(rows) == 1096
    assert rows[1][1:] == (dt.date(2022, 1, 1), 2022, "Q1", 1, "January", 1, 6, "Saturday")
    assert rows[790][1] == dt.date(2024, 2, 29)
    assert_matches_sql(jobs.gen_calendar(spark, folder), duck, generate.GEN_CALENDAR_SQL)


def test_product_codes_never_truncate(spark):
    codes = dict(rows_of(generate.products(spark, 1, Sizes(products=123456)).where(
        "product_id IN (7, 123456)").select("product_id", "product_code")))
    assert codes == {7: "PRD00007", 123456: "PRD123456"}


def test_price_lookup_shuffles_only_the_ids_of_a_sale(spark):
    products = generate.products(spark, 7, SMALL)
    several_tasks = Sizes(products=60, facts=2 * generate.ROWS_PER_TASK)
    plan = plan_text(generate.sales_facts(spark, 7, products.hint("merge"), several_tasks))
    shuffled = re.findall(r"\) Exchange\s+Input \[(\d+)\]", plan)
    assert shuffled and set(shuffled) == {"2"}


def test_generated_values_stay_in_range(spark):
    products = generate.products(spark, 7, SMALL)
    row = products.selectExpr(
        "min(unit_price)", "max(unit_price)", "min(subcategory_id)", "max(subcategory_id)",
        "count_if(product_name NOT RLIKE '^[A-Z][a-z]* [A-Z][a-z]*$')").first()
    assert row[0] >= Decimal("10.00") and row[1] <= Decimal("5000.00")
    assert row[2] >= 1 and row[3] <= SMALL.subcategories and row[4] == 0
    customers = generate.customers(spark, 7, AS_OF, SMALL)
    c = customers.selectExpr(
        "min(registration_date)", "max(registration_date)", "max(city_id)",
        "count_if(size(split(email, '@')) != 2)", "count_if(customer_name IS NULL OR phone IS NULL)").first()
    assert c[0] >= dt.date(2021, 12, 31) and c[1] <= AS_OF and c[2] <= SMALL.cities
    assert c[3] == 0 and c[4] == 0
    people = generate.salespeople(spark, 7, AS_OF, SMALL)
    p = people.selectExpr("min(hire_date)", "max(hire_date)", "max(region_id)").first()
    assert p[0] >= dt.date(2019, 12, 31) and p[1] <= dt.date(2023, 12, 31) and p[2] <= SMALL.regions
    facts = generate.sales_facts(spark, 7, products, SMALL)
    f = facts.selectExpr(
        "count(*)", "min(quantity)", "max(quantity)", "min(discount)", "max(discount)",
        "count_if(total_amount != round(quantity * unit_price * (1 - discount), 2))").first()
    assert f[0] == SMALL.facts and f[1] >= 1 and f[2] <= 10
    assert f[3] >= Decimal("0.000") and f[4] <= Decimal("0.200") and f[5] == 0


def test_generated_tables_pass_every_audit(spark):
    sources = generate.source_tables(spark, 3, AS_OF, SMALL)
    sources["sales_facts"] = sources["sales_facts"]
    for check in (audit.primary_keys, audit.foreign_keys, audit.not_null):
        assert {r[-1] for r in rows_of(check(sources))} == {0}, check.__name__
    geography = rows_of(generate.geography_levels(sources))
    assert sum(1 for r in geography if r[0] == "region" and r[3] == 1) == SMALL.regions
    taxonomy = rows_of(generate.taxonomy_rows(sources))
    assert all(r[2] == (r[0] - 1) // 3 + 1 for r in taxonomy) and len(taxonomy) == 24


def test_same_seed_same_rows_at_any_partitioning(spark):
    one = spark.createDataFrame(rows_of(generate.sales_facts(spark, 5, generate.products(spark, 5, SMALL), SMALL)))
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.default.parallelism", "7")
    try:
        seven = generate.sales_facts(spark, 5, generate.products(spark, 5, SMALL).repartition(7), SMALL)
        assert sorted(rows_of(one)) == sorted(rows_of(seven))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_generation_jobs_have_fixed_default_sizes(spark, folder):
    counts = dict(rows_of(jobs.generate_source_tables(spark, folder)))
    assert counts == {
        "countries": 3, "regions": 5, "cities": 20, "categories": 8, "subcategories": 24, "products": 500,
        "customers": 2000, "sales_people": 50, "time_dimension": 1096, "sales_facts": 50_000,
    }


def test_the_exercise_is_as_large_as_the_given_tables(spark, folder, monkeypatch):
    monkeypatch.setattr(jobs.lab, "lab_run", lambda spark, root, seed, as_of, sizes: sizes)
    sizes, given = jobs.lab_run(spark, folder), read_sources(spark, folder)
    assert sizes.facts == given["sales_facts"].count() != Sizes().facts
    assert sizes.customers == given["customers"].count() and sizes.days == given["time_dimension"].count()
    assert sizes.products == given["products"].select("product_id").distinct().count()


def test_generation_jobs_draw_keys_from_the_generated_parents(spark, folder):
    levels = rows_of(jobs.gen_geography(spark, folder))
    assert {r[3] for r in levels if r[0] == "region"} == {1}
    assert {r[3] for r in levels if r[0] == "city"} <= set(range(1, 6))
    assert [r[0] for r in sorted(rows_of(jobs.gen_taxonomy(spark, folder)))] == list(range(1, 25))
    for job, column, n in ((jobs.gen_products, "subcategory_id", 24), (jobs.gen_customers, "city_id", 20), (jobs.gen_salespeople, "region_id", 5)):
        assert {r[0] for r in job(spark, folder).select(column).distinct().collect()} == set(range(1, n + 1))
    assert jobs.gen_sales_facts(spark, folder).count() == 50_000
