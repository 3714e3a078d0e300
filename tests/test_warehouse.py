"""Flattened dimensions, both layouts and their stored forms."""

from __future__ import annotations

import os

import pytest
from compare import assert_matches_sql, rows_of
from helpers import base_sources, fact

from martlet import jobs
from martlet.operators import warehouse
from martlet.plans import lab
from martlet.session import fresh_dir


def test_flattened_dimensions_match_reference_sql(spark, folder, duck):
    assert_matches_sql(jobs.star_dim_product(spark, folder), duck, warehouse.STAR_DIM_PRODUCT_SQL)
    assert_matches_sql(jobs.star_dim_customer(spark, folder), duck, warehouse.STAR_DIM_CUSTOMER_SQL)
    assert_matches_sql(jobs.star_dim_salesperson(spark, folder), duck, warehouse.STAR_DIM_SALESPERSON_SQL)


def test_row_counts_of_both_layouts(spark, folder, duck):
    assert_matches_sql(jobs.warehouse_row_counts(spark, folder), duck, warehouse.WAREHOUSE_ROW_COUNTS_SQL)


def test_orphans_drop_and_repeated_parents_repeat(spark):
    sources = base_sources(spark, [])
    sources["cities"] = sources["cities"].unionByName(
        spark.createDataFrame([(4, "Nowhere", 99)], sources["cities"].schema)
    )
    sources["customers"] = sources["customers"].unionByName(
        spark.createDataFrame([(4, "Dee", None, None, 4, None)], sources["customers"].schema)
    )
    sources["products"] = sources["products"].unionByName(sources["products"].where("product_id = 1"))
    customers = rows_of(warehouse.flatten_customer(
        sources["customers"], sources["cities"], sources["regions"], sources["countries"]))
    assert sorted(r[0] for r in customers) == [1, 2, 3]
    products = rows_of(warehouse.flatten_product(
        sources["products"], sources["subcategories"], sources["categories"]))
    assert sorted(r[0] for r in products) == [1, 1, 2, 3]


def test_stored_build_is_idempotent(spark, folder, duck):
    sources = base_sources(spark, [fact(1, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00")])
    root = fresh_dir(spark, "build-test")
    first = sorted(rows_of(warehouse.store_tables(spark, warehouse.star_tables(sources), root)))
    second = sorted(rows_of(warehouse.store_tables(spark, warehouse.star_tables(sources), root)))
    assert first == second
    assert dict(first)["sales_facts"] == 1
    assert_matches_sql(jobs.build_star_warehouse(spark, folder), duck, warehouse.BUILD_STAR_WAREHOUSE_SQL)
    assert_matches_sql(
        jobs.build_snowflake_warehouse(spark, folder), duck, warehouse.BUILD_SNOWFLAKE_WAREHOUSE_SQL
    )


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_storage_by_layout_counts_every_data_file(spark):
    sources = base_sources(spark, [
        fact(1, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00"),
        fact(2, 2, 2, 2, 2, 2, "5.50", "0.100", "9.90"),
    ])
    root = fresh_dir(spark, "storage-test")
    out = rows_of(lab.storage_by_layout(spark, sources, root))
    assert sorted((r[0], r[1]) for r in out) == sorted(
        [("star", t) for t in warehouse.STAR_TABLES] + [("snowflake", t) for t in warehouse.SNOWFLAKE_TABLES])
    shares = {"star": 0.0, "snowflake": 0.0}
    for layout, table, row_count, files, size, per_row, share in out:
        on_disk = [
            os.path.getsize(os.path.join(d, f))
            for d, _, names in os.walk(_local(f"{root}/{layout}/{table}"))
            for f in names if f.endswith(".parquet")
        ]
        assert (files, size) == (len(on_disk), sum(on_disk)), (layout, table)
        assert row_count == spark.read.parquet(f"{root}/{layout}/{table}").count()
        assert per_row == (size / row_count if row_count else None)
        shares[layout] += share
    assert shares["star"] == pytest.approx(1.0) and shares["snowflake"] == pytest.approx(1.0)
    facts = {r[0]: r[2] for r in out if r[1] == "sales_facts"}
    assert facts == {"star": 2, "snowflake": 2}


def test_storage_job_reports_given_tables(spark, folder, duck):
    rows = {(r[0], r[1]): r[2] for r in rows_of(jobs.star_vs_snowflake_storage(spark, folder))}
    counts = {(r[0], r[1]): r[2] for r in duck.execute(warehouse.WAREHOUSE_ROW_COUNTS_SQL).fetchall()}
    assert rows == counts
