"""The layout comparison exercise: store both layouts, time the reports, summarize.

Timings are taken only on stored layouts, because a lazily flattened star runs
the same joins as the snowflake. Each report result is computed in full by
writing it out, which also keeps the result for reconciliation. Every timed run
is appended to a timing log with the same columns as the measurement log the
comparison jobs read.
"""

from __future__ import annotations

import datetime as dt
import statistics
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.model import QUERY_TIMINGS, SALES_FACTS, SOURCE_SCHEMAS, conform
from martlet.operators import audit, reports, timings
from martlet.operators.generate import Sizes, source_tables
from martlet.operators.warehouse import (
    SNOWFLAKE_TABLES,
    STAR_TABLES,
    snowflake_tables,
    star_tables,
    store_tables,
    stored_sizes,
)
from martlet.plans.layout import SNOWFLAKE, STAR, VARIANTS, Layout
from martlet.sources.csv import read_csv, write_csv


def store_layouts(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the star under ``root/star`` and the snowflake under ``root/snowflake``.

    Returns (layout, table_name, row_count) of what was written.
    """
    star = store_tables(spark, star_tables(sources), f"{root}/{STAR}")
    snow = store_tables(spark, snowflake_tables(sources), f"{root}/{SNOWFLAKE}")
    return star.select(F.lit(STAR).alias("layout"), "*").unionByName(
        snow.select(F.lit(SNOWFLAKE).alias("layout"), "*")
    )


def storage_by_layout(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Store both layouts under ``root`` and report what each table costs on disk.

    Returns (layout, table_name, row_count, files, bytes, bytes_per_row,
    layout_share), where layout_share is the table's fraction of its layout's
    bytes: the space side of the star/snowflake trade-off, next to the
    timings' speed side.
    """
    counts = store_layouts(spark, sources, root)
    sizes = [
        stored_sizes(spark, {name: f"{root}/{kind}/{name}" for name in names}).select(
            F.lit(kind).alias("layout"), "*"
        )
        for kind, names in ((STAR, STAR_TABLES), (SNOWFLAKE, SNOWFLAKE_TABLES))
    ]
    per_layout = Window.partitionBy("layout")
    return (
        counts.join(sizes[0].unionByName(sizes[1]), ["layout", "table_name"])
        .withColumn("bytes_per_row", F.try_divide(F.col("bytes").cast("double"), F.col("row_count")))
        .withColumn("layout_share", F.col("bytes") / F.sum("bytes").over(per_layout))
        .select("layout", "table_name", "row_count", "files", "bytes", "bytes_per_row", "layout_share")
    )


def time_reports(
    spark: SparkSession, root: str, log_path: str, warmups: int = 1, runs: int = 3
) -> DataFrame:
    """Run every report on both stored layouts; return (query_name, variant, result_rows, elapsed_ms).

    ``warmups`` untimed runs come first; elapsed_ms is the median of ``runs``
    timed runs, each of which is appended to the log at ``log_path``. The layouts
    take turns, and each goes first in every other turn, so that neither gains
    from what the other has warmed up.
    """
    run_id = uuid.uuid4().int >> 80
    measured = []
    log_rows = []
    layouts = {variant: Layout.stored(spark, f"{root}/{variant}", variant) for variant in VARIANTS}
    for name, report in reports.REPORTS.items():
        times: dict[str, list[float]] = {variant: [] for variant in VARIANTS}
        for attempt in range(warmups + runs):
            for variant in VARIANTS if attempt % 2 else reversed(VARIANTS):
                started = time.perf_counter()
                report(layouts[variant]).write.mode("overwrite").parquet(f"{root}/results/{name}_{variant}")
                if attempt >= warmups:
                    times[variant].append((time.perf_counter() - started) * 1000.0)
        for variant in VARIANTS:
            rows = spark.read.parquet(f"{root}/results/{name}_{variant}").count()
            for elapsed in times[variant]:
                log_rows.append(
                    (uuid.uuid4().int >> 80, run_id, name, variant, elapsed, rows, dt.datetime.now())
                )
            measured.append((name, variant, rows, statistics.median(times[variant])))
    spark.createDataFrame(log_rows, QUERY_TIMINGS).write.mode("append").parquet(log_path)
    return spark.createDataFrame(
        measured, "query_name string, variant string, result_rows bigint, elapsed_ms double"
    )


def reconcile_results(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the five reports between the layouts, from the results that their last timed runs stored."""
    return audit.reconcile_results(
        {
            name: tuple(spark.read.parquet(f"{root}/results/{name}_{variant}") for variant in (STAR, SNOWFLAKE))
            for name in reports.REPORTS
        }
    )


def compare_layouts(
    spark: SparkSession, sources: dict[str, DataFrame], root: str, warmups: int = 1, runs: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Store both layouts under ``root``, time the reports and reconcile them.

    Returns the per-report timings and the reconciliation; the timings are also
    appended to the log at ``root/query_log``, and the reconciliation is stored
    at ``root/reconciliation``.
    """
    store_layouts(spark, sources, root)
    measured = time_reports(spark, root, f"{root}/query_log", warmups, runs)
    reconcile_results(spark, root).write.mode("overwrite").parquet(f"{root}/reconciliation")
    return measured, spark.read.parquet(f"{root}/reconciliation")


# Generated sources are the declared tables; the facts carry no arrival time.
GENERATED_SCHEMAS = {**SOURCE_SCHEMAS, "sales_facts": SALES_FACTS}


def generate_sources(
    spark: SparkSession, root: str, seed: int, as_of: dt.date, sizes: Sizes, schemas: dict[str, StructType] | None = None
) -> DataFrame:
    """Generate the ten source tables, write each as headed CSV under ``root/<table>``.

    ``schemas`` gives the columns' types, by default the declared ones. Returns (table_name, row_count) of the written files.
    """
    counts = []
    for name, df in source_tables(spark, seed, as_of, sizes).items():
        schema = (schemas or GENERATED_SCHEMAS)[name]
        write_csv(conform(df, schema), f"{root}/{name}")
        counts.append(
            read_csv(spark, f"{root}/{name}", schema)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def read_generated(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The ten generated source tables read back from CSV with their declared schemas."""
    return {name: read_csv(spark, f"{root}/{name}", schema) for name, schema in GENERATED_SCHEMAS.items()}


def lab_run(
    spark: SparkSession,
    root: str,
    seed: int,
    as_of: dt.date,
    sizes: Sizes,
    warmups: int = 1,
    runs: int = 3,
) -> DataFrame:
    """Generate sources, build both layouts, time the reports and summarize the winner.

    Returns the one-row summary over the logged timings.
    """
    generate_sources(spark, f"{root}/sources", seed, as_of, sizes)
    sources = read_generated(spark, f"{root}/sources")
    compare_layouts(spark, sources, f"{root}/warehouse", warmups, runs)
    log = spark.read.parquet(f"{root}/warehouse/query_log")
    return timings.summarize_variants(timings.compare_variants(log))
