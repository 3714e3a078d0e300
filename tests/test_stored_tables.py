"""Tables kept by name, and the cube, the clean star, the customer history and the refreshed star stored in them."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_matches_sql, plan_text
from helpers import D, base_sources, fact
from pyspark.sql import functions as F

from martlet import jobs
from martlet.operators import clean_star, cube, history, replica
from martlet.operators.feed import latest_deliveries
from martlet.operators.warehouse import snowflake_tables
from martlet.sources.tables import read_sources, read_table


def values(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_latest_deliveries_of_a_bucketed_table_need_no_shuffle(spark, folder):
    first = values(jobs.fact_bucketed_write(spark, folder, buckets=6))
    assert first == values(jobs.fact_bucketed_write(spark, folder, buckets=6))
    feed = read_table(spark, folder, "sales_facts")
    assert sum(r[1] for r in first) == feed.count()
    assert sum(r[2] for r in first) == feed.select("sale_id").distinct().count()
    stored = latest_deliveries(spark.table("facts_by_sale"))
    assert "Exchange" not in plan_text(stored)
    assert "Exchange" in plan_text(latest_deliveries(feed))
    assert values(stored) == values(latest_deliveries(feed))


def test_cube_matches_sql_adds_up_and_reads_the_facts_once(spark, folder, duck):
    assert_matches_sql(jobs.sales_cube(spark, folder), duck, cube.SALES_CUBE_SQL)
    stored = spark.table("sales_cube")
    assert stored.select("level").distinct().count() == 48
    # A level's sales are those of the next level down: here regions against countries, in every other grouping.
    others = [c for c in cube.PRODUCT + cube.CALENDAR]
    by_level = stored.withColumn("geography", F.shiftright("level", 3).bitwiseAND(7))
    down = by_level.where("geography = 1").groupBy(*others, "country_name").agg(F.sum("transaction_count").alias("n"))
    up = by_level.where("geography = 3").select(*others, "country_name", F.col("transaction_count").alias("n"))
    assert values(up) == values(down)
    plan = plan_text(cube.sales_cube(read_sources(spark, folder)), "simple")
    assert plan.count("sales_facts.parquet") == 1


def test_cube_tells_a_missing_name_from_a_summed_up_level(spark):
    sources = base_sources(spark, [fact(1, 1, 1, 1, 1, 2, "10.00", "0.000", "20.00")])
    sources["categories"] = sources["categories"].withColumn("category_name", F.lit(None).cast("string"))
    rows = cube.sales_cube(sources).where("subcategory_name is null and country_name is null and year is null").collect()
    assert len(rows) == 2 and len({r.level for r in rows}) == 2 and all(r.unique_customers == 1 for r in rows)


def test_cube_counts_a_customer_once_in_each_group_without_copying_the_customers_rows(spark):
    sales = [fact(n, day, product, 1, 1, 1, "10.00", "0.000", "10.00") for n, (day, product) in enumerate([(1, 1), (2, 2), (3, 1), (4, 2)])]
    result = cube.sales_cube(base_sources(spark, [*sales, fact(9, 1, 1, 2, 1, 1, "10.00", "0.000", "10.00")]))
    grand = result.where("level = 255").collect()
    assert [(r.transaction_count, r.unique_customers) for r in grand] == [(5, 2)]
    per_year = result.where("level = 251").collect()
    assert {r.year: r.unique_customers for r in per_year} == {2023: 2, 2024: 1}
    copied = [line for line in plan_text(result, "simple").splitlines() if "Expand" in line]
    assert copied and not any("customer_id" in line for line in copied)


def test_clean_star_loses_no_sale_and_every_key_leads_to_a_row(spark, folder, duck):
    assert_matches_sql(jobs.load_clean_star(spark, folder), duck, clean_star.CLEAN_STAR_SALES_SQL)
    first = {t: spark.table(f"clean_star_{t}").count() for t in [*clean_star.KEYS, "sales_facts"]}
    jobs.load_clean_star(spark, folder)
    assert first == {t: spark.table(f"clean_star_{t}").count() for t in first}
    facts = spark.table("clean_star_sales_facts")
    assert facts.count() == read_table(spark, folder, "sales_facts").select("sale_id").distinct().count()
    for dimension, key in clean_star.KEYS.items():
        members = spark.table(f"clean_star_{dimension}")
        assert facts.join(members, key, "left_anti").isEmpty()
        assert members.groupBy(key).count().where("count > 1").isEmpty()


def test_unknown_members_keep_names_below_the_gap(spark):
    rows = [fact(1, 99, 7, 1, None, 3, "10.00", "0.050", None), fact(2, 1, 1, 3, 1, 1, "10.00", "0.000", "10.00")]
    sources = base_sources(spark, rows)
    sources["regions"] = sources["regions"].where("region_id <> 3")
    facts = clean_star.clean_facts(sources["sales_facts"])
    assert [(r.total_amount, r.salesperson_id) for r in facts.orderBy("sale_id").collect()] == [(D("28.50"), -1), (D("10.00"), 1)]
    keys, members = clean_star.fact_keys(facts), clean_star.known_members(sources)
    people = {r.customer_id: r for r in members["dim_customer"].collect()}
    assert (people[3].city_name, people[3].region_name, people[3].country_name) == ("Cedar", "Unknown", "Unknown")
    product = clean_star.with_unknown_members(members["dim_product"], "dim_product", keys).where("product_id = 7").first()
    assert (product.category_name, product.product_name) == ("Unknown", None)
    assert clean_star.with_unknown_members(members["dim_time"], "dim_time", keys).where("time_id = 99").first().year is None


def test_history_grows_only_by_moves_and_places_sales_by_date(spark):
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 2)]
    state = lambda *rows: spark.createDataFrame(rows, "customer_id long, city_id long")
    first, second, third = state((1, 1), (2, 5)), state((1, 2), (2, 5), (3, 9)), state((1, 3), (3, 9))
    versions = history.apply_snapshot(history.first_versions(first), second, days[0])
    expected = [(1, 1, 1, None, days[0]), (1, 2, 2, days[0], None), (2, 1, 5, None, None), (3, 1, 9, days[0], None)]
    assert values(versions) == sorted(expected, key=str)
    later = history.apply_snapshot(versions, third, days[1])
    for snapshot, day in ((second, days[0]), (third, days[1]), (first, dt.date(2020, 1, 1))):
        assert values(history.apply_snapshot(later, snapshot, day)) == values(later)

    # Time ids 1 to 4 are 2023-12-30 to 2024-01-02; 9 is no day of the calendar.
    sales = [fact(i, day, 1, 1, 1, 1, "1.00", "0.000", amount) for i, (day, amount) in enumerate([(1, "1.00"), (2, "2.00"), (3, None), (4, "4.00"), (9, "8.00")])]
    sources = base_sources(spark, sales)
    placed = history.sales_by_version(later, sources["sales_facts"], sources["time_dimension"])
    assert {(r.version): (r.sales, r.total_sales) for r in placed.where("customer_id = 1").collect()} == {1: (1, 1.0), 2: (2, 2.0), 3: (1, 4.0)}
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(plan_text(placed, "simple").replace("(", " ").split())


def test_clustered_facts_put_each_value_into_few_blocks(spark, folder):
    blocks = jobs.fact_clustered_write(spark, folder).collect()
    feed = read_table(spark, folder, "sales_facts")
    assert values(spark.table("facts_clustered")) == values(feed)
    assert len(blocks) == 64 and [b.block for b in sorted(blocks)] == list(range(64))
    assert max(b.row_count for b in blocks) <= 2 * feed.count() / 64
    for column in ("time_id", "product_id", "customer_id"):
        found = [r[0] for r in feed.select(column).distinct().collect()]
        holding = [sum(b[f"min_{column}"] <= v <= b[f"max_{column}"] for b in blocks) for v in found]
        assert sum(holding) / len(holding) <= 64 * 0.4


def test_generated_tables_are_replaced_by_name_with_the_given_types(spark, folder):
    for _ in range(2):
        counts = dict(jobs.generate_source_tables(spark, folder).collect())
        assert {t: spark.table(f"generated_{t}").count() for t in counts} == counts
    assert spark.table("generated_products").schema["unit_price"].dataType == read_table(spark, folder, "products").schema["unit_price"].dataType


def test_facts_by_year_are_replaced_by_name(spark, folder):
    first = values(jobs.fact_partitioned_write(spark, folder))
    assert values(jobs.fact_partitioned_write(spark, folder)) == first
    assert spark.table("facts_by_year").count() == sum(r.row_count for r in jobs.fact_partitioned_write(spark, folder).collect())


def test_replica_is_mended_where_it_differs_and_nowhere_else(spark, folder):
    facts = latest_deliveries(read_table(spark, folder, "sales_facts"))
    replica.store_facts(facts, "true_facts")
    ids = [r[0] for r in facts.where("time_id = 400 and total_amount is not null").select("sale_id").orderBy("sale_id").limit(3).collect()]
    drifted = facts.where(F.col("sale_id") != ids[0])
    # One sale has another day, 200 days later, and another has no amount.
    day = F.when(F.col("sale_id") == ids[1], 600).otherwise(F.col("time_id")).cast("long")
    amount = F.when(F.col("sale_id") != ids[2], F.col("total_amount"))
    replica.store_facts(drifted.withColumns({"time_id": day, "total_amount": amount}), "drifted_facts")
    files = lambda: {r[0] for r in spark.table("drifted_facts").select(F.input_file_name()).distinct().collect()}
    before = files()

    expected = [(ids[0], "missing", None), (ids[1], "changed", ["time_id"]), (ids[2], "changed", ["total_amount"])]
    assert values(replica.repair_replica(spark, "true_facts", "drifted_facts")) == sorted(expected, key=str)
    assert values(spark.table("drifted_facts")) == values(spark.table("true_facts"))
    parts = spark.table("true_facts").select("part").distinct().count()
    assert len({f.rsplit("/", 2)[1] for f in before - files()}) == 2 < parts
    assert replica.repair_replica(spark, "true_facts", "drifted_facts").isEmpty()
