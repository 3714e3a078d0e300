"""Runnable jobs: each takes a session and the folder of source tables.

These are the entry points a scheduler calls. Each reads the tables it needs
from ``folder`` (one ``<table>.parquet`` dataset per table) and returns the
result as a DataFrame; jobs that store tables write under the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.model import PRIMARY_KEYS, SALES_FACTS, TABLE_SCHEMAS, conform
from martlet.operators import advantage, audit, clean_star, clustering, cube, customers, feed, forecast, generate, reports, skewed, timings, trends, warehouse
from martlet.plans import lab
from martlet.plans.layout import SNOWFLAKE, STAR, Layout
from martlet.session import fresh_dir
from martlet.sources.csv import read_csv, write_csv
from martlet.sources.named import name_csv, replace_table, store_named
from martlet.sources.tables import read_sources, read_table, table_path

# Tables each layout's reports read; the rest of the sources are never touched.
_REPORT_SOURCES = [
    "countries",
    "regions",
    "cities",
    "categories",
    "subcategories",
    "products",
    "customers",
    "sales_people",
    "time_dimension",
    "sales_facts",
]


def source_layout(spark: SparkSession, folder: str, kind: str) -> Layout:
    """A layout defined directly over the source tables of ``folder``."""
    return Layout.from_sources(kind, read_sources(spark, folder, _REPORT_SOURCES))


def sales_by_region_star(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_region(source_layout(spark, folder, STAR))


def sales_by_region_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_region(source_layout(spark, folder, SNOWFLAKE))


def top_products_star(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(source_layout(spark, folder, STAR))


def top_products_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(source_layout(spark, folder, SNOWFLAKE))


def monthly_trend_star(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(source_layout(spark, folder, STAR))


def monthly_trend_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(source_layout(spark, folder, SNOWFLAKE))


def top_salespeople_star(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_salespeople(source_layout(spark, folder, STAR))


def top_salespeople_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_salespeople(source_layout(spark, folder, SNOWFLAKE))


def category_region_quarter_star(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_region_quarter(source_layout(spark, folder, STAR))


def category_region_quarter_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_region_quarter(source_layout(spark, folder, SNOWFLAKE))


def category_region_quarter_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_region_quarter(
        source_layout(spark, folder, SNOWFLAKE), approximate_customers=True
    )


# Star dimensions and warehouse builds ---------------------------------------


def star_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder, ["products", "subcategories", "categories"])
    return warehouse.flatten_product(s["products"], s["subcategories"], s["categories"])


def star_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder, ["customers", "cities", "regions", "countries"])
    return warehouse.flatten_customer(s["customers"], s["cities"], s["regions"], s["countries"])


def star_dim_salesperson(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder, ["sales_people", "regions", "countries"])
    return warehouse.flatten_salesperson(s["sales_people"], s["regions"], s["countries"])


def warehouse_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every table of both layouts, as (layout, table_name, row_count)."""
    sources = read_sources(spark, folder)
    star = warehouse.row_counts(warehouse.star_tables(sources))
    snow = warehouse.row_counts(warehouse.snowflake_tables(sources))
    return star.select(F.lit(STAR).alias("layout"), "*").unionByName(
        snow.select(F.lit(SNOWFLAKE).alias("layout"), "*")
    )


def build_star_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tables ``star_<name>``; (table_name, row_count) as written."""
    return warehouse.row_counts(store_named(spark, warehouse.star_tables(read_sources(spark, folder)), STAR))


def build_snowflake_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tables ``snowflake_<name>``; (table_name, row_count) as written."""
    return warehouse.row_counts(store_named(spark, warehouse.snowflake_tables(read_sources(spark, folder)), SNOWFLAKE))


def load_clean_star(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tables ``clean_star_<name>``; their sales per year, category and region."""
    sources = read_sources(spark, folder)
    star = store_named(spark, {"sales_facts": clean_star.clean_facts(sources["sales_facts"])}, "clean_star")
    keys = replace_table(clean_star.fact_keys(star["sales_facts"]), "clean_star_keys")
    members = clean_star.known_members(sources)
    complete = {d: clean_star.with_unknown_members(rows, d, keys) for d, rows in members.items()}
    return clean_star.sales_by_year_category_region(star | store_named(spark, complete, "clean_star"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table ``sales_cube``; its rows without the grouping id."""
    tables = ["products", "subcategories", "categories", "customers", "cities", "regions", "countries", "time_dimension", "sales_facts"]
    return replace_table(cube.sales_cube(read_sources(spark, folder, tables)), "sales_cube").drop("level")


def fact_bucketed_write(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Replace the table ``facts_by_sale``, bucketed by sale; rows and sales of each bucket."""
    facts = replace_table(read_table(spark, folder, "sales_facts"), "facts_by_sale", bucket_by=(buckets, "sale_id"))
    return warehouse.bucket_sizes(facts, buckets)



def fact_clustered_write(spark: SparkSession, folder: str, blocks: int = 64) -> DataFrame:
    """Replace the table ``facts_clustered``; rows and ranges of its blocks, each a file."""
    facts = clustering.clustered(read_table(spark, folder, "sales_facts"), blocks)
    return clustering.block_ranges(replace_table(facts, "facts_clustered"))


def star_vs_snowflake_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Store both layouts and report files, bytes and bytes per row of every table."""
    return lab.storage_by_layout(spark, read_sources(spark, folder), fresh_dir(spark, "storage"))

def conform_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "sales_facts"), SALES_FACTS)


def fact_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table ``facts_by_year``, partitioned by sale_year; rows per sale_year as stored."""
    s = read_sources(spark, folder, ["sales_facts", "time_dimension"])
    facts = warehouse.clustered_by_year(warehouse.facts_with_year(s["sales_facts"], s["time_dimension"]))
    return (
        replace_table(facts, "facts_by_year", partition_by=["sale_year"])
        .groupBy("sale_year")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.col("sale_year").cast("int"), "row_count")
    )


def monthly_trend_from_partitions(spark: SparkSession, path: str, calendar: DataFrame, year: int) -> DataFrame:
    """The monthly trend read from a year-partitioned fact table, scanning one year folder."""
    facts = spark.read.parquet(path).where(F.col("sale_year") == year).select("time_id", "total_amount")
    months = calendar.where(F.col("year") == year).select("time_id", "month", "month_name")
    return reports.monthly_totals(facts.join(months, "time_id"))


def monthly_trend_partitioned(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    s = read_sources(spark, folder, ["sales_facts", "time_dimension"])
    path = fresh_dir(spark, "facts_by_year")
    warehouse.write_facts_by_year(warehouse.facts_with_year(s["sales_facts"], s["time_dimension"]), path)
    return monthly_trend_from_partitions(spark, path, s["time_dimension"], year)


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every source table and the timing log as CSV, read back, compare as multisets."""
    root = fresh_dir(spark, "csv")
    frames = []
    for name, schema in TABLE_SCHEMAS.items():
        original = read_table(spark, folder, name)
        write_csv(original, f"{root}/{name}")
        back = read_csv(spark, f"{root}/{name}", schema)
        frames.append(
            audit.mismatched_rows(original, back).select(
                F.lit(name).alias("table_name"),
                F.col("left_rows").alias("rows_written"),
                F.col("right_rows").alias("rows_read"),
                "mismatched_rows",
            )
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# Audits ------------------------------------------------------------------------


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audit.primary_keys(read_sources(spark, folder))


def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return audit.not_null(read_sources(spark, folder))


def audit_unique(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unique(read_sources(spark, folder, ["countries", "categories"]))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audit.foreign_keys(read_sources(spark, folder))


def audit_star_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star layout and audit the stored tables."""
    root = fresh_dir(spark, "star")
    warehouse.store_tables(spark, warehouse.star_tables(read_sources(spark, folder)), root)
    return audit.star_keys(Layout.stored(spark, root, STAR))


def layout_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    sources = read_sources(spark, folder)
    return audit.reconcile_layouts(
        Layout.from_sources(STAR, sources), Layout.from_sources(SNOWFLAKE, sources)
    )


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audit.orphan_fact_keys(
        read_sources(spark, folder, ["sales_facts", "products", "customers", "sales_people", "time_dimension"])
    )


# Sales feed --------------------------------------------------------------------


def dedupe_products(spark: SparkSession, folder: str) -> DataFrame:
    return feed.dedupe_products(read_table(spark, folder, "products"))


def dedupe_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    return feed.latest_deliveries(read_table(spark, folder, "sales_facts"))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return feed.repeated_deliveries(read_table(spark, folder, "sales_facts"))


def fact_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder, ["sales_facts", "products"])
    return feed.price_drift(s["sales_facts"], s["products"])


def late_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder, ["sales_facts", "time_dimension"])
    return feed.late_arrivals_by_month(s["sales_facts"], s["time_dimension"])


def monthly_restatement(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder, ["sales_facts", "time_dimension"])
    return trends.monthly_restatement(s["sales_facts"], s["time_dimension"])


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder, ["sales_facts", "customers", "time_dimension"])
    return trends.customer_retention(s["sales_facts"], s["customers"], s["time_dimension"])


def active_customers_rolling(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Replace the table ``customers_by_day``, a summary per category and day; active customers of each period, from it alone."""
    s = read_sources(spark, folder, ["sales_facts", "products", "subcategories", "categories", "time_dimension"])
    daily = replace_table(customers.daily_customers(s), "customers_by_day")
    return customers.active_customers(daily, s["time_dimension"], days)


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder, ["sales_facts", "customers", "time_dimension"])
    return customers.value_scores(s["sales_facts"], s["customers"], s["time_dimension"])


def demand_forecast(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Units of each product in the six months from the cutoff on, forecast from what was known then."""
    s = read_sources(spark, folder, ["sales_facts", "products", "time_dimension"])
    return forecast.demand_forecast(s["sales_facts"], s["products"], s["time_dimension"], cutoff)


def net_amount(spark: SparkSession, folder: str) -> DataFrame:
    return feed.net_amounts(read_table(spark, folder, "sales_facts"))


def validate_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Store failing deliveries with reasons and passing rows; return the failing ones."""
    s = read_sources(spark, folder, ["sales_facts", "products", "customers", "sales_people", "time_dimension"])
    root = fresh_dir(spark, "validated_facts")
    checked = feed.check_deliveries(
        s["sales_facts"], s["products"], s["customers"], s["sales_people"], s["time_dimension"]
    )
    checked.write.mode("overwrite").parquet(f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    feed.quarantined(stored).write.mode("overwrite").parquet(f"{root}/quarantine")
    feed.passing(stored).write.mode("overwrite").parquet(f"{root}/sales_facts")
    return spark.read.parquet(f"{root}/quarantine")


# Timing log --------------------------------------------------------------------


def load_query_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Store failed measurements apart and the clean log; return the clean log."""
    log = read_table(spark, folder, "query_timings")
    root = fresh_dir(spark, "query_timings")
    timings.failed_measurements(log).write.mode("overwrite").parquet(f"{root}/quarantine")
    timings.clean_measurements(log).write.mode("overwrite").parquet(f"{root}/query_timings")
    return spark.read.parquet(f"{root}/query_timings")


def variant_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return timings.compare_variants(read_table(spark, folder, "query_timings"))


def variant_summary(spark: SparkSession, folder: str) -> DataFrame:
    return timings.summarize_variants(timings.compare_variants(read_table(spark, folder, "query_timings")))


def layout_speed_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return timings.speed_confidence(read_table(spark, folder, "query_timings"))


def layout_advantage_interval(spark: SparkSession, folder: str) -> DataFrame:
    return advantage.advantage_interval(read_table(spark, folder, "query_timings"))


def timing_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return timings.timing_percentiles(read_table(spark, folder, "query_timings"))



def report_latency_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per report, layout and week of the timing log: count, mean, approximate median, change."""
    return timings.latency_trend(read_table(spark, folder, "query_timings"))

# Generation --------------------------------------------------------------------

SEED = 42
AS_OF = dt.date(2024, 12, 31)
SIZES = generate.Sizes()


def _typed_like(spark: SparkSession, folder: str, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the column types of the stored table; none of its values are read."""
    stored = spark.read.parquet(table_path(folder, table)).schema
    return conform(rows, StructType([stored[c] for c in rows.columns]))


def _stored_like(spark: SparkSession, folder: str, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    root = fresh_dir(spark, name)
    for table, rows in tables.items():
        _typed_like(spark, folder, table, rows).write.parquet(f"{root}/{table}")
    return {table: spark.read.parquet(f"{root}/{table}") for table in tables}


def gen_geography(spark: SparkSession, folder: str, sizes: generate.Sizes = SIZES) -> DataFrame:
    """Generate countries, regions and cities, store them as three tables, return them as levels."""
    return generate.geography_levels(_stored_like(spark, folder, "geography", generate.geography(spark, SEED, sizes)))


def gen_taxonomy(spark: SparkSession, folder: str, sizes: generate.Sizes = SIZES) -> DataFrame:
    """Generate categories and subcategories, store them as two tables, return them joined."""
    return generate.taxonomy_rows(_stored_like(spark, folder, "taxonomy", generate.taxonomy(spark, SEED, sizes)))


def gen_products(spark: SparkSession, folder: str, sizes: generate.Sizes = SIZES) -> DataFrame:
    return _typed_like(spark, folder, "products", generate.products(spark, SEED, sizes))


def gen_customers(spark: SparkSession, folder: str, sizes: generate.Sizes = SIZES, as_of: dt.date = AS_OF) -> DataFrame:
    return _typed_like(spark, folder, "customers", generate.customers(spark, SEED, as_of, sizes))


def gen_salespeople(spark: SparkSession, folder: str, sizes: generate.Sizes = SIZES, as_of: dt.date = AS_OF) -> DataFrame:
    return _typed_like(spark, folder, "sales_people", generate.salespeople(spark, SEED, as_of, sizes))


def gen_calendar(spark: SparkSession, folder: str, sizes: generate.Sizes = SIZES) -> DataFrame:
    return _typed_like(spark, folder, "time_dimension", generate.calendar(spark, sizes.calendar_start, sizes.calendar_end))


def gen_sales_facts(spark: SparkSession, folder: str, sizes: generate.Sizes = SIZES) -> DataFrame:
    facts = generate.sales_facts(spark, SEED, generate.products(spark, SEED, sizes), sizes)
    return _typed_like(spark, folder, "sales_facts", facts)


def gen_skewed_sales(spark: SparkSession, folder: str, seed: int = SEED, n: int | None = None) -> DataFrame:
    """Sales whose days, products, customers and salespeople are as unevenly busy as in the given feed."""
    return skewed.skewed_sales(read_sources(spark, folder, ["sales_facts", *skewed.KEYS.values()]), seed, n)


def generate_source_tables(spark: SparkSession, folder: str, sizes: generate.Sizes = SIZES, as_of: dt.date = AS_OF) -> DataFrame:
    """Generate the ten source tables as headed CSV, with the types of the given ones; (table_name, row_count) as written.

    The tables ``generated_<name>`` lead to the new files, no longer to those of an earlier run.
    """
    root = fresh_dir(spark, "generated")
    given = {t: spark.read.parquet(table_path(folder, t)).schema for t in lab.GENERATED_SCHEMAS}
    schemas = {t: StructType([given[t][c] for c in schema.names]) for t, schema in lab.GENERATED_SCHEMAS.items()}
    counts = lab.generate_sources(spark, root, SEED, as_of, sizes, schemas)
    for table, schema in schemas.items():
        name_csv(spark, f"generated_{table}", f"{root}/{table}", schema)
    return counts


# The layout comparison exercise ---------------------------------------------------


def compare_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Store both layouts, time each report on each, log the timings; one row per report and layout.

    The reports' reconciliation between the layouts is stored beside the log.
    """
    return lab.compare_layouts(spark, read_sources(spark, folder), fresh_dir(spark, "layouts"))[0]


def sizes_like(spark: SparkSession, folder: str) -> generate.Sizes:
    """As many rows as the given tables have, over the same calendar. Repeated dimension rows count once."""
    s = read_sources(spark, folder)
    dimensions = ["countries", "regions", "cities", "categories", "subcategories", "products", "customers", "sales_people"]
    # Facts need a row of each dimension to refer to.
    n = {t: max(1, s[t].agg(F.count_distinct(PRIMARY_KEYS[t])).first()[0]) for t in dimensions}
    start, end = s["time_dimension"].agg(F.min("date"), F.max("date")).first()
    return generate.Sizes(
        countries=n["countries"],
        regions=n["regions"],
        cities=n["cities"],
        categories=n["categories"],
        subcategories_per_category=max(1, round(n["subcategories"] / n["categories"])),
        products=n["products"],
        customers=n["customers"],
        salespeople=n["sales_people"],
        facts=s["sales_facts"].count(),
        calendar_start=start or SIZES.calendar_start,
        calendar_end=end or SIZES.calendar_end,
    )


def lab_run(spark: SparkSession, folder: str) -> DataFrame:
    """Generate sources as large as the given tables, build, time and summarize both layouts."""
    sizes = sizes_like(spark, folder)
    return lab.lab_run(spark, fresh_dir(spark, "lab"), SEED, sizes.calendar_end, sizes)
