"""Generated sales are as unevenly busy as the feed, whatever the partitioning."""

from __future__ import annotations

from collections import Counter

from compare import as_multiset, rows_of
from helpers import base_sources, fact
from pyspark.sql import functions as F

from martlet.functions.money import net_amount
from martlet.operators import skewed
from martlet.sources.tables import read_sources


def test_shares_follow_the_feed(spark, folder):
    sources = read_sources(spark, folder, ["sales_facts", *skewed.KEYS.values()])
    n = 60_000
    sales = skewed.skewed_sales(sources, 7, n).cache()
    assert sales.agg(F.count("*"), F.count_distinct("sale_id"), F.min("sale_id"), F.max("sale_id")).first() == (n, n, 1, n)
    assert sales.where(F.col("total_amount") != net_amount()).isEmpty() and sales.dropna().count() == n
    weights = {(r.key, r.id): r.weight for r in skewed.key_weights(sources).collect()}
    totals = Counter()
    for (key, _), weight in weights.items():
        totals[key] += weight
    for key in skewed.KEYS:
        drawn = dict(rows_of(sales.groupBy(key).count()))
        assert {(key, i) for i in drawn} <= weights.keys()
        for (own, i), weight in weights.items():
            if own == key:
                expected = n * weight / totals[key]
                assert abs(drawn.get(i, 0) - expected) <= 6 * expected**0.5 + 6


def test_rows_depend_on_seed_and_contents_only(spark):
    # Product 3 is never sold, customer 99 doesn't exist, and customer 1 holds most sales.
    rows = [fact(i, 1 + i % 4, 1 + i % 2, 1 if i % 10 else 2, 1, 1, "10", "0", "10.00") for i in range(200)]
    rows += [fact(900, 1, 1, 99, 1, 1, "10", "0", "10.00"), fact(901, None, 1, None, 1, 1, "10", "0", "10.00")]
    sources = base_sources(spark, rows)
    first = as_multiset(rows_of(skewed.skewed_sales(sources, 1)))
    # Repeated dimension rows change nothing.
    moved = {name: (rows if name == "sales_facts" else rows.union(rows)).repartition(5) for name, rows in sources.items()}
    assert as_multiset(rows_of(skewed.skewed_sales(moved, 1))) == first and len(first) == 202
    assert as_multiset(rows_of(skewed.skewed_sales(sources, 2))) != first
    drawn = skewed.skewed_sales(sources, 1)
    assert {r[0] for r in rows_of(drawn.select("product_id").distinct())} == {1, 2}
    assert {r[0] for r in rows_of(drawn.select("customer_id").distinct())} == {1, 2}


def test_no_sales_to_learn_from(spark):
    assert rows_of(skewed.skewed_sales(base_sources(spark, []), 1, 10)) == []
