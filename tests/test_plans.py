"""Physical plan shapes: no cartesian products or Python evaluation, pruned scans."""

from __future__ import annotations

import re

import pytest
from compare import plan_text

from martlet import jobs
from martlet.operators import reports
from martlet.plans.lab import store_layouts
from martlet.plans.layout import Layout
from martlet.session import fresh_dir
from martlet.sources.tables import read_sources

LAZY_JOBS = [
    jobs.sales_by_region_star, jobs.sales_by_region_snowflake, jobs.top_products_star,
    jobs.top_products_snowflake, jobs.monthly_trend_star, jobs.top_salespeople_star,
    jobs.top_salespeople_snowflake, jobs.category_region_quarter_star,
    jobs.category_region_quarter_snowflake, jobs.category_region_quarter_approx,
    jobs.star_dim_customer, jobs.warehouse_row_counts, jobs.audit_primary_keys, jobs.audit_not_null,
    jobs.audit_unique, jobs.audit_foreign_keys, jobs.audit_star_keys, jobs.layout_reconciliation,
    jobs.orphan_fact_keys, jobs.dedupe_products, jobs.dedupe_sales_facts, jobs.repeated_deliveries,
    jobs.fact_price_drift, jobs.late_arrivals_by_month, jobs.net_amount, jobs.variant_comparison,
    jobs.variant_summary, jobs.timing_percentiles_approx, jobs.conform_sales_facts,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_cartesian_product_or_python_evaluation(spark, folder, job):
    plan = plan_text(job(spark, folder))
    for operator in FORBIDDEN:
        assert operator not in plan


@pytest.mark.parametrize("job", [jobs.top_products_star, jobs.top_salespeople_snowflake])
def test_top_k_is_a_bounded_sort(spark, folder, job):
    assert "TakeOrderedAndProject" in plan_text(job(spark, folder))


def test_fact_scans_read_only_needed_columns(spark, folder):
    plan = plan_text(jobs.monthly_trend_star(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<time_id:bigint,total_amount:decimal(18,2)>" in schemas
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2023)" in plan


def test_facts_are_aggregated_per_customer_before_the_customer_join(spark, folder):
    plan = plan_text(jobs.sales_by_region_star(spark, folder))
    details = plan[plan.index("\n\n(1) "):]
    per_customer = details.index("Keys [1]: [customer_id")
    joins_on_customer = [m.start() for m in re.finditer(r"Left keys \[1\]: \[customer_id", details)]
    assert joins_on_customer
    assert per_customer < min(joins_on_customer)


@pytest.mark.parametrize("job", [jobs.category_region_quarter_star, jobs.category_region_quarter_snowflake])
def test_customers_are_not_grouped_again_once_they_have_a_region(spark, folder, job):
    keys = re.findall(r"Keys \[\d+\]: \[([^\n]*)\]", plan_text(job(spark, folder)))
    grouped_by = [{key.split("#")[0] for key in line.split(", ")} for line in keys]
    assert any("customer_id" in names for names in grouped_by)
    assert not any({"customer_id", "region_name"} <= names for names in grouped_by)


def test_latest_delivery_limits_each_group_before_the_shuffle(spark, folder):
    plan = plan_text(jobs.dedupe_sales_facts(spark, folder))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [jobs.repeated_deliveries, jobs.fact_price_drift])
def test_copies_are_combined_before_every_shuffle(spark, folder, job):
    plan = plan_text(job(spark, folder))
    tree = [line.strip(" +-:") for line in plan[: plan.index("\n\n(1) ")].splitlines()]
    below_shuffles = [tree[i + 1] for i, line in enumerate(tree) if line.startswith("Exchange")]
    assert below_shuffles
    for child in below_shuffles:
        assert re.match(r"(Hash|Sort|ObjectHash)Aggregate", child), child


@pytest.fixture(scope="module")
def stored_root(spark, folder):
    root = fresh_dir(spark, "plan-layouts")
    store_layouts(spark, read_sources(spark, folder), root).collect()
    return root


@pytest.mark.parametrize("kind", ["star", "snowflake"])
def test_small_dimension_levels_are_broadcast_on_stored_layouts(spark, stored_root, kind):
    layout = Layout.stored(spark, f"{stored_root}/{kind}", kind)
    for name, report in reports.REPORTS.items():
        assert "SortMergeJoin" not in plan_text(report(layout), "simple"), (kind, name)


@pytest.mark.parametrize("job", [jobs.sales_by_region_star, jobs.top_products_star,
                                 jobs.top_salespeople_star, jobs.category_region_quarter_star])
def test_star_levels_are_broadcast_by_the_size_of_their_files(spark, folder, job):
    assert "SortMergeJoin" not in plan_text(job(spark, folder), "simple")
