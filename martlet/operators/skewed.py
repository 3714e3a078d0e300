"""Sales for load tests whose keys are as unevenly busy as in a real feed.

An id is drawn in proportion to its number of rows in the feed. The ids of a
dimension lie on a line, each as long as its weight, and a draw is a place on that
line. The line is cut into as many equal stretches as there are ids, and a draw finds
its id by a join on the stretch. As draws fall evenly on stretches, that join has no
hot keys, however large the share of a single customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.draw import uniform_int
from martlet.functions.money import net_amount
from martlet.model import RATE, SALES_FACTS, conform
from martlet.operators.feed import dedupe_products
from martlet.operators.generate import numbered
from martlet.session import fresh_dir

#: The fact table's keys and the tables that they lead to.
KEYS = {"time_id": "time_dimension", "product_id": "products", "customer_id": "customers", "salesperson_id": "sales_people"}
#: Parts that a line is added up in. Parts are added up side by side, then put end to end.
PARTS = 1024


def key_weights(sources: dict[str, DataFrame]) -> DataFrame:
    """(key, id, weight): the rows of each id in the feed, for ids that their dimension table has. Scans the feed once."""
    keys = F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("long").alias("id")) for k in KEYS])
    counts = sources["sales_facts"].select(F.inline(keys)).groupBy("key", "id").agg(F.count("*").alias("weight"))
    members = [sources[table].select(F.lit(k).alias("key"), F.col(k).cast("long").alias("id")) for k, table in KEYS.items()]
    return counts.join(reduce(DataFrame.union, members), ["key", "id"], "left_semi")


def lines(weights: DataFrame) -> DataFrame:
    """Adds end: where an id's stretch ends on the line of its key. It begins ``weight`` before."""
    parted = weights.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    parts = parted.groupBy("key", "part").agg(F.sum("weight").alias("whole"))
    before = F.sum("whole").over(Window.partitionBy("key").orderBy("part")) - F.col("whole")
    end = F.sum("weight").over(Window.partitionBy("key", "part").orderBy("id"))
    placed = parted.withColumn("end", end).join(parts.select("key", "part", before.alias("before")), ["key", "part"])
    return placed.select("key", "id", "weight", (F.col("end") + F.col("before")).alias("end"))


def draw_ids(rows: DataFrame, key: str, line: DataFrame, total: int, ids: int, seed: int) -> DataFrame:
    """Adds to rows with a sale_id the column ``key``, drawn by weight with replacement."""
    width = -(-total // ids)
    stretches = F.sequence(F.floor((F.col("end") - F.col("weight")) / width), F.floor((F.col("end") - 1) / width))
    found = line.select("end", "id", F.explode(stretches).alias("stretch"))
    found = found.groupBy("stretch").agg(F.sort_array(F.collect_list(F.struct("end", "id"))).alias("members"))
    place = uniform_int(seed, f"skewed_{key}", 0, total - 1, "sale_id")
    drawn = rows.withColumn("place", place).withColumn("stretch", F.floor(F.col("place") / width)).join(found, "stretch")
    member = F.filter("members", lambda m: m["end"] > F.col("place"))[0]
    return drawn.withColumn(key, member["id"]).drop("place", "stretch", "members")


def skewed_sales(sources: dict[str, DataFrame], seed: int, n: int | None = None) -> DataFrame:
    """``n`` sales, by default as many as the feed has rows.

    They depend on the seed and the tables' contents only. There are none if a
    dimension has no id that occurs in the feed.
    """
    spark = sources["sales_facts"].sparkSession
    path = fresh_dir(spark, "key_lines")
    lines(key_weights(sources)).write.partitionBy("key").parquet(path)
    line = spark.read.schema("id long, weight long, `end` long, key string").parquet(path)
    sizes = {r["key"]: r for r in line.groupBy("key").agg(F.max("end").alias("total"), F.count("*").alias("ids")).collect()}
    if len(sizes) < len(KEYS):
        return spark.createDataFrame([], SALES_FACTS)
    sales = numbered(spark, sources["sales_facts"].count() if n is None else n).select(F.col("id").alias("sale_id"))
    for key in KEYS:
        sales = draw_ids(sales, key, line.where(F.col("key") == key), sizes[key]["total"], sizes[key]["ids"], seed)
    sales = sales.withColumns(
        {
            "quantity": uniform_int(seed, "skewed_quantity", 1, 10, "sale_id").cast("int"),
            "discount": (uniform_int(seed, "skewed_discount", 0, 200, "sale_id").cast("decimal(4,0)") / 1000).cast(RATE),
        }
    )
    priced = sales.join(dedupe_products(sources["products"]).select("product_id", "unit_price"), "product_id")
    return conform(priced.withColumn("total_amount", net_amount()), SALES_FACTS)
