"""CSV round trip, overwrites, the year-partitioned fact table and merges."""

from __future__ import annotations

import datetime as dt
import os

from compare import assert_matches_sql, plan_text, rows_of
from helpers import base_sources, fact

from martlet import jobs
from martlet.model import SALES_FEED
from martlet.operators import feed, merge, reports, warehouse
from martlet.session import fresh_dir
from martlet.sources.csv import read_csv, write_csv
from martlet.sources.tables import write_table


def test_csv_round_trip_of_every_table_is_exact(spark, folder):
    out = rows_of(jobs.csv_roundtrip(spark, folder))
    assert len(out) == 11
    for table, written, read, mismatched in out:
        assert written == read and mismatched == 0, table


def test_csv_keeps_hard_text(spark):
    # Invented names and phones for the test.
    rows = [
        fact(1, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00"),
    ]
    s = base_sources(spark, rows)
    customers = spark.createDataFrame(
        [(1, 'Ольга "Оля" Кей', "", "0044 123", 1, None), (2, " Ann, O'Neil ʼ ", None, None, 1, dt.date(2024, 2, 29)),
         (3, "two\nlines", "x@y.test", "", 1, None)],
        s["customers"].schema,
    )
    path = fresh_dir(spark, "csv-test")
    write_csv(customers, path)
    back = read_csv(spark, path, customers.schema)
    assert sorted(rows_of(back)) == sorted(rows_of(customers))


def test_overwrite_keeps_only_the_second_write(spark):
    s = base_sources(spark, [fact(i, 1 + i % 4, 1, 1, 1, 1, "10.00", "0.000", "10.00") for i in range(10)])
    path = fresh_dir(spark, "overwrite-test")
    write_table(s["sales_facts"], path)
    even = s["sales_facts"].where("time_id % 2 = 0")
    write_table(even, path)
    write_table(even, path)
    assert sorted(rows_of(spark.read.parquet(path))) == sorted(rows_of(even))


def test_year_partitions_are_pruned(spark, folder, duck):
    assert_matches_sql(jobs.fact_partitioned_write(spark, folder), duck, warehouse.FACT_PARTITIONED_WRITE_SQL)
    s = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("sales_facts", "time_dimension")}
    path = fresh_dir(spark, "by-year-test")
    warehouse.write_facts_by_year(warehouse.facts_with_year(s["sales_facts"], s["time_dimension"]), path)
    df = jobs.monthly_trend_from_partitions(spark, path, s["time_dimension"], 2023)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(sale_year" in plan and "(sale_year#" in plan
    assert_matches_sql(df, duck, reports.MONTHLY_TREND_2023_SQL, ordered=True)


def test_merge_latest_is_idempotent_and_matches_dedupe(spark, folder, duck):
    facts = spark.read.schema(SALES_FEED).parquet(f"{folder}/sales_facts.parquet")
    root = fresh_dir(spark, "merge-test")
    cutoff = "ingested_at < TIMESTAMP_NTZ'2024-07-01 00:00:00'"
    merge.create_fact_table(facts.where(cutoff), f"{root}/t", 16)
    batch = facts.where(f"NOT ({cutoff})")
    merge.merge_latest(spark, f"{root}/t", batch, 16, f"{root}/s1")
    first = sorted(rows_of(merge.read_fact_table(spark, f"{root}/t")))
    merge.merge_latest(spark, f"{root}/t", batch, 16, f"{root}/s2")
    assert sorted(rows_of(merge.read_fact_table(spark, f"{root}/t"))) == first
    assert first == sorted(rows_of(feed.latest_deliveries(facts)))
    assert_matches_sql(merge.read_fact_table(spark, f"{root}/t"), duck, feed.LATEST_DELIVERIES_SQL)


def _bucket_files(path: str) -> dict[str, list[str]]:
    local = path.removeprefix("file:")
    return {
        d: sorted(f for f in os.listdir(os.path.join(local, d)) if f.endswith(".parquet"))
        for d in os.listdir(local) if d.startswith(merge.BUCKET)
    }


def test_merge_leaves_untouched_buckets_alone(spark):
    rows = [fact(i, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00", dt.datetime(2024, 1, 1)) for i in range(1, 41)]
    root = fresh_dir(spark, "merge-buckets")
    merge.create_fact_table(spark.createDataFrame(rows, SALES_FEED), f"{root}/t", 16)
    before = _bucket_files(f"{root}/t")
    correction = [fact(7, 1, 1, 1, 2, 1, "10.00", "0.000", "20.00", dt.datetime(2024, 1, 2))]
    merge.merge_latest(spark, f"{root}/t", spark.createDataFrame(correction, SALES_FEED), 16, f"{root}/s1")
    after = _bucket_files(f"{root}/t")
    touched = rows_of(spark.createDataFrame(correction, SALES_FEED).select(merge.bucket_of(16)))[0][0]
    assert {d: f for d, f in after.items() if d != f"{merge.BUCKET}={touched}"} == {
        d: f for d, f in before.items() if d != f"{merge.BUCKET}={touched}"}
    assert after[f"{merge.BUCKET}={touched}"] != before[f"{merge.BUCKET}={touched}"]
    table = {r[0]: r for r in rows_of(merge.read_fact_table(spark, f"{root}/t"))}
    assert len(table) == 40 and table[7][4] == 2

    merge.merge_latest(spark, f"{root}/t", spark.createDataFrame([], SALES_FEED), 16, f"{root}/s2")
    assert _bucket_files(f"{root}/t") == after


def test_merge_never_reads_untouched_buckets(spark):
    rows = [fact(i, 1, 1, 1, 1, 1, "10.00", "0.000", "10.00") for i in range(1, 41)]
    root = fresh_dir(spark, "merge-pruning")
    merge.create_fact_table(spark.createDataFrame(rows, SALES_FEED), f"{root}/t", 16)
    correction = spark.createDataFrame(
        [fact(7, 1, 1, 1, 2, 1, "10.00", "0.000", "20.00", dt.datetime(2024, 1, 2))], SALES_FEED)
    touched = rows_of(correction.select(merge.bucket_of(16)))[0][0]
    untouched = next(d for d in _bucket_files(f"{root}/t") if d != f"{merge.BUCKET}={touched}")
    # Made-up unreadable file: reading this bucket would fail the merge.
    with open(os.path.join(f"{root}/t".removeprefix("file:"), untouched, "part-unreadable.parquet"), "w") as f:
        f.write("not parquet")
    merge.merge_latest(spark, f"{root}/t", correction, 16, f"{root}/s1")
    merged = spark.read.parquet(f"{root}/t").where(f"{merge.BUCKET} = {touched}")
    assert (7, 2) in rows_of(merged.select("sale_id", "salesperson_id"))


def test_a_fact_table_is_stored_with_one_file_a_bucket_and_one_shuffle(spark):
    rows = spark.createDataFrame([fact(i % 300, 1, 1, 1, 1, 1, "1", "0", "1", dt.datetime(2024, 1, 1 + i // 300)) for i in range(600)], SALES_FEED)
    assert plan_text(merge._latest_by_bucket(rows, 8), "simple").count("Exchange") == 1
    root = fresh_dir(spark, "upsert-test")
    merge.create_fact_table(rows, f"{root}/t", 8)
    assert [len(files) for files in _bucket_files(f"{root}/t").values()] == [1] * 8
    assert merge.read_fact_table(spark, f"{root}/t").where("ingested_at = timestamp_ntz'2024-01-02'").count() == 300


def test_csv_files_hold_a_limited_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr("martlet.sources.csv.FILE_ROWS", 10)
    path = fresh_dir(spark, "csv-test")
    write_csv(spark.range(95).coalesce(1), path)
    back = read_csv(spark, path, spark.range(1).schema)
    assert back.count() == 95
    assert len(back.inputFiles()) == 10
