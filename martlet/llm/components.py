"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import fresh_dir


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """links: columns a and b, in any order, repeated or not. Returns id and component, its smallest id.

    Links are rewired to ever smaller neighbours until each points to its
    component's smallest id (alternating large-star and small-star). Every round
    is written to the shared folder, so that a lost executor costs one round.
    A node's neighbours are never gathered; only their minimum is.
    """
    links = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _stored(small.union(smallest).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component").union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state = now
