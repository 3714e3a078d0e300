"""Finding where a copy of the fact table has drifted from its source, and mending it.

Both tables are stored in partitions of PART_DAYS days of sale. A checksum for each day,
which doesn't depend on the order of rows, tells which days agree. Only the sales of
the other days are compared, and only partitions with such days are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.feed import FEED_COLUMNS
from martlet.session import fresh_dir
from martlet.sources.named import replace_partitions, replace_table

PART = "part"
PART_DAYS = 30
KEY = "sale_id"


def store_facts(facts: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` by ``facts``, one row per sale, in partitions of days."""
    part = F.floor(F.col("time_id") / PART_DAYS).cast("int")
    rows = facts.select(*FEED_COLUMNS, part.alias(PART)).repartitionByRange(PART, KEY)
    return replace_table(rows, name, partition_by=[PART])


def day_checksums(facts: DataFrame) -> DataFrame:
    """Rows and checksum of each day. The checksum is a sum over hashes of whole rows."""
    # xxhash64 skips nulls, so each column's nullness is hashed too.
    row = F.xxhash64(*FEED_COLUMNS, *[F.col(c).isNull() for c in FEED_COLUMNS])
    return facts.groupBy(PART, "time_id").agg(F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(20,0)")).alias("checksum"))


def differing_days(source: DataFrame, replica: DataFrame) -> DataFrame:
    """(part, time_id) of the days on which the tables don't hold the same rows."""
    both = day_checksums(source).withColumn("side", F.lit(1)).unionByName(day_checksums(replica).withColumn("side", F.lit(-1)))
    agree = (F.sum(F.col("n") * F.col("side")) == 0) & (F.sum(F.col("checksum") * F.col("side")) == 0)
    return both.groupBy(PART, "time_id").agg(agree.alias("agree")).where(~F.col("agree")).select(PART, "time_id")


def compare_sales(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Each sale that differs: sale_id, difference ('missing', 'extra' or 'changed' in the replica) and changed_columns."""
    columns = sorted(c for c in FEED_COLUMNS if c != KEY)
    side = lambda table, name: table.select(KEY, F.struct(*columns).alias(name))
    both = side(source, "source").join(side(replica, "replica"), KEY, "full")

    def differs(c: str) -> Column:
        return ~F.col("source").getField(c).eqNullSafe(F.col("replica").getField(c))

    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns]))
    kind = F.when(F.col("replica").isNull(), "missing").when(F.col("source").isNull(), "extra").when(F.size(changed) > 0, "changed")
    found = both.select(KEY, kind.alias("difference"), changed.alias("changed_columns")).where("difference is not null")
    return found.withColumn("changed_columns", F.when(F.col("difference") == "changed", F.col("changed_columns")))


def repair_replica(spark: SparkSession, source: str, replica: str) -> DataFrame:
    """Make table ``replica`` equal to table ``source``; return the sales that differed.

    The tables were stored by :func:`store_facts`. The differences are stored before
    the replica changes. Numbers of partitions with differences pass through the driver.
    """
    left, right = spark.table(source), spark.table(replica)
    path = fresh_dir(spark, "differences")
    differing_days(left, right).write.parquet(f"{path}/days")
    days = spark.read.parquet(f"{path}/days")
    parts = sorted(r[0] for r in days.select(PART).distinct().collect())
    some = lambda table: table.where(F.col(PART).isin(parts)).join(days, [PART, "time_id"], "left_semi")
    compare_sales(some(left), some(right)).write.parquet(f"{path}/sales")
    replace_partitions(left.where(F.col(PART).isin(parts)), replica, PART, parts)
    return spark.read.parquet(f"{path}/sales")
