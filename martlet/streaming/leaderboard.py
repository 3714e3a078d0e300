"""The best salespeople, kept current while sales and their corrections arrive.

Each micro-batch stores the newest delivery of each of its sales, beside what was
known of the sale before. A newer one takes back what the old one had added, also
from another salesperson. The batch also stores one row of changes per salesperson,
so the leaderboard is the sum of a small table and never reads a sale twice. A
replayed batch replaces its own rows.

A sale may be corrected at any time, so all sales are kept, as files. A micro-batch
reads four columns of those of earlier batches once, so it pays to take in many
deliveries at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.money import as_double, mean_as_double
from martlet.model import SALES_FEED
from martlet.streaming.jobs import read_stream, run_stream
from martlet.streaming.sink import BATCH, versioned_sink

#: What a sale adds to its salesperson. Amounts are in cents.
CHANGE = "salesperson_id long, sales long, amounts long, cents long"
#: A sale's newest delivery in a batch, and the one that it replaces.
SALE = "sale_id long, arrived timestamp_ntz, salesperson_id long, cents long, old_salesperson_id long, old_cents long"


def _newest(sales: DataFrame, prefix: str = "") -> DataFrame:
    values = [F.max_by(c, "arrived").alias(prefix + c) for c in ("salesperson_id", "cents")]
    return sales.groupBy("sale_id").agg(F.max("arrived").alias(f"{prefix}arrived"), *values)


def _replacing(deliveries: DataFrame, known: DataFrame) -> DataFrame:
    """The newest delivery of each sale, if none that is known is as new, with the values of the newest known one."""
    newest = _newest(deliveries)
    # Few sales are delivered again, so the known ones are matched before the newest of each is sought.
    old = _newest(known.join(newest.select("sale_id"), "sale_id", "left_semi"), "old_")
    joined = newest.join(old, "sale_id", "left").where("old_arrived is null or arrived > old_arrived")
    return joined.drop("old_arrived")


def _changes(sales: DataFrame) -> DataFrame:
    """What to add to each salesperson, and what to take back."""
    sides = [F.struct(F.col(f"{old}salesperson_id").alias("salesperson_id"), F.col(f"{old}cents").alias("cents"), F.lit(n).alias("n")) for old, n in (("", 1), ("old_", -1))]
    return (
        sales.select(F.inline(F.array(*sides)))
        .where("salesperson_id is not null")
        .groupBy("salesperson_id")
        .agg(
            F.sum("n").alias("sales"),
            F.sum(F.when(F.col("cents").isNotNull(), F.col("n")).otherwise(0)).alias("amounts"),
            F.coalesce(F.sum(F.col("cents") * F.col("n")), F.lit(0)).alias("cents"),
        )
    )


def run_leaderboard(spark: SparkSession, source_dir: str, sink_path: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Take in the deliveries that have arrived, in any order. Sales without a salesperson add nothing."""
    feed = read_stream(spark, source_dir, SALES_FEED, files_per_batch).select(
        "sale_id", F.col("ingested_at").alias("arrived"), "salesperson_id", (F.col("total_amount") * 100).cast("long").alias("cents")
    )
    sales_path = f"{sink_path}/sales"
    store_sales, store_changes = versioned_sink(sales_path), versioned_sink(f"{sink_path}/changes")
    # So that the first batch finds a table, though an empty one.
    spark.createDataFrame([], f"{SALE}, {BATCH} long").write.mode("ignore").partitionBy(BATCH).parquet(sales_path)

    def store(batch: DataFrame, batch_id: int) -> None:
        sales = batch.sparkSession.read.schema(f"{SALE}, {BATCH} long").parquet(sales_path)
        known = sales.where(F.col(BATCH) < batch_id).select("sale_id", "arrived", "salesperson_id", "cents")
        store_sales(_replacing(batch, known), batch_id)
        sales = batch.sparkSession.read.schema(f"{SALE}, {BATCH} long").parquet(sales_path)
        store_changes(_changes(sales.where(F.col(BATCH) == batch_id)), batch_id)

    run_stream(feed, "append", store, checkpoint)


def leaderboard(spark: SparkSession, sink_path: str, salespeople: DataFrame, regions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` salespeople with the largest totals as of the last batch, with their own region."""
    changes = spark.read.schema(f"{CHANGE}, {BATCH} long").parquet(f"{sink_path}/changes")
    totals = changes.groupBy("salesperson_id").agg(
        F.sum("sales").alias("deals_count"), F.sum("amounts").alias("amounts"), F.sum(F.col("cents").cast("decimal(28,0)")).alias("cents")
    )
    people = salespeople.dropDuplicates(["salesperson_id"]).select("salesperson_id", "salesperson_name", "region_id")
    named = totals.where("deals_count > 0").join(people, "salesperson_id").join(regions.dropDuplicates(["region_id"]).select("region_id", "region_name"), "region_id")
    total = F.when(F.col("amounts") > 0, (F.col("cents") / 100).cast("decimal(30,2)"))
    order = (F.col("total").desc_nulls_last(), F.col("salesperson_id"))
    best = named.withColumn("total", total).orderBy(*order).limit(n)
    # The window holds no more than the n rows that are left.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"),
        "salesperson_id",
        "salesperson_name",
        "region_name",
        as_double("total").alias("total_sales"),
        "deals_count",
        mean_as_double("total", "amounts").alias("avg_deal_size"),
    )


LEADERBOARD_SQL = """
WITH latest AS (
  SELECT * FROM sales_facts QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), totals AS (
  SELECT salesperson_id, salesperson_name, region_name, SUM(total_amount) AS total, COUNT(*) AS deals_count, COUNT(total_amount) AS amounts
  FROM latest JOIN (SELECT DISTINCT * FROM sales_people) USING (salesperson_id) JOIN (SELECT DISTINCT * FROM regions) USING (region_id)
  GROUP BY ALL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, salesperson_id) AS INTEGER) AS place, salesperson_id, salesperson_name, region_name,
       CAST(total AS DOUBLE) AS total_sales, deals_count, CAST(total AS DOUBLE) / NULLIF(amounts, 0) AS avg_deal_size
FROM totals QUALIFY place <= 20
"""
