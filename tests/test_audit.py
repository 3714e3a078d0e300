"""Integrity audits and layout reconciliation."""

from __future__ import annotations

from compare import assert_matches_sql, rows_of
from helpers import base_sources, fact

from martlet import jobs
from martlet.operators import audit
from martlet.plans.layout import SNOWFLAKE, STAR, Layout


def test_audits_match_reference_sql(spark, folder, duck):
    assert_matches_sql(jobs.audit_primary_keys(spark, folder), duck, audit.AUDIT_PRIMARY_KEYS_SQL)
    assert_matches_sql(jobs.audit_not_null(spark, folder), duck, audit.AUDIT_NOT_NULL_SQL)
    assert_matches_sql(jobs.audit_unique(spark, folder), duck, audit.AUDIT_UNIQUE_SQL)
    assert_matches_sql(jobs.audit_foreign_keys(spark, folder), duck, audit.AUDIT_FOREIGN_KEYS_SQL)
    assert_matches_sql(jobs.orphan_fact_keys(spark, folder), duck, audit.ORPHAN_FACT_KEYS_SQL)
    assert_matches_sql(jobs.audit_star_keys(spark, folder), duck, audit.AUDIT_STAR_KEYS_SQL)


def test_reconciliation_matches_reference_sql(spark, folder, duck):
    assert_matches_sql(jobs.layout_reconciliation(spark, folder), duck, audit.LAYOUT_RECONCILIATION_SQL)


def _violations(df):
    return {tuple(r[:-1]): r[-1] for r in rows_of(df)}


def test_clean_tables_give_zero_rows_and_planted_faults_exact_counts(spark):
    facts = [fact(1, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00"),
             fact(2, 1, 9, 7, None, 1, "10.00", "0.000", None)]
    sources = base_sources(spark, facts)
    clean = _violations(audit.primary_keys(sources))
    assert len(clean) == 10 and set(clean.values()) == {0}
    # Repeat product 1 twice and add a row with a null key: 2 + 1 violations.
    products = sources["products"]
    sources["products"] = products.unionByName(products.where("product_id = 1")).unionByName(
        products.where("product_id = 1")).unionByName(
        spark.createDataFrame([(None, "X", "PRD", 1, None)], products.schema))
    assert _violations(audit.primary_keys(sources))[("products", "product_id")] == 3
    nulls = _violations(audit.not_null(sources))
    assert nulls[("sales_facts", "salesperson_id")] == 1
    assert nulls[("sales_facts", "total_amount")] == 1
    assert nulls[("products", "unit_price")] == 1
    assert ("customers", "email") not in nulls
    references = _violations(audit.foreign_keys(sources))
    assert references[("sales_facts", "product_id")] == 1
    assert references[("sales_facts", "customer_id")] == 1
    assert references[("sales_facts", "salesperson_id")] == 0
    orphans = rows_of(audit.orphan_fact_keys(sources))
    assert sorted(orphans) == [("customer_id", 7, 1), ("product_id", 9, 1)]


def test_unique_names_compare_exactly(spark):
    sources = base_sources(spark, [])
    cats = sources["categories"]
    sources["categories"] = cats.unionByName(
        spark.createDataFrame([(3, "Tools"), (4, "tools"), (5, None)], cats.schema))
    assert _violations(audit.unique(sources)) == {
        ("countries", "country_name"): 0, ("categories", "category_name"): 1}


def test_reconciliation_counts_rows_lost_in_the_star(spark):
    facts = [fact(1, 2, 1, 1, 1, 1, "10.00", "0.000", "10.00"),
             fact(2, 2, 2, 2, 2, 1, "20.00", "0.000", "20.00")]
    sources = base_sources(spark, facts)
    sources["countries"] = sources["countries"].where("country_id = 2")
    result = {r[0]: r[1:] for r in rows_of(audit.reconcile_layouts(
        Layout.from_sources(STAR, sources), Layout.from_sources(SNOWFLAKE, sources)))}
    assert result["sales_by_region"] == (0, 2, 2)
    assert result["monthly_trend"] == (1, 1, 0)
