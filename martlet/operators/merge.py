"""Merging new and corrected sale rows into a stored fact table.

The stored table is partitioned by a hash bucket of sale_id. A merge reads and
rewrites only the buckets the batch touches: it unions their stored rows with
the batch, keeps the latest delivery per sale_id, stages the result, and then
replaces just those bucket folders (dynamic partition overwrite). Re-merging a batch
leaves the table unchanged, because a delivery never loses to itself.

Rows are dealt to tasks by bucket once. That puts all deliveries of a sale together,
so the latest is found without dealing them again, and each task writes one bucket as
one file. Choose the number of buckets so that a task can sort one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.feed import FEED_COLUMNS

BUCKET = "sale_bucket"


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("sale_id"), F.lit(buckets)).cast("int")


def _latest_by_bucket(deliveries: DataFrame, buckets: int) -> DataFrame:
    """The latest delivery per sale_id with its bucket, each bucket in one task."""
    dealt = deliveries.select(*FEED_COLUMNS, bucket_of(buckets).alias(BUCKET)).repartitionById(buckets, BUCKET)
    latest_first = Window.partitionBy(BUCKET, "sale_id").orderBy(F.desc("ingested_at"))
    return dealt.withColumn("_version", F.row_number().over(latest_first)).where("_version = 1").drop("_version")


def create_fact_table(rows: DataFrame, path: str, buckets: int) -> None:
    """Store the latest delivery per sale_id of ``rows`` as a bucketed fact table at ``path``."""
    _latest_by_bucket(rows, buckets).write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FEED_COLUMNS)


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, buckets: int, staging: str) -> None:
    """Upsert ``batch`` into the fact table at ``path``: the later delivery of a sale wins.

    ``staging`` is a fresh folder for the merged buckets; the table is never
    written while the same plan still reads it.
    """
    incoming = batch.select(*FEED_COLUMNS).withColumn(BUCKET, bucket_of(buckets))
    # The touched bucket numbers: at most ``buckets`` integers, whatever the
    # batch size. As a literal partition filter they prune the stored table's
    # scan to those bucket folders, independent of how the join is planned.
    touched = [row[0] for row in incoming.select(BUCKET).distinct().collect()]
    if not touched:
        return
    stored = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
    merged = _latest_by_bucket(stored.select(*FEED_COLUMNS).unionByName(incoming.drop(BUCKET)), buckets)
    merged.write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
