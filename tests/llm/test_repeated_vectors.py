"""Near-duplicate vectors in repeated rows and in tables much larger than the sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from martlet.llm import vectors


def test_a_repeated_row_adds_no_links(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0), (None, [1.0, 0.0], 0)]
    linked = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got = [tuple(r) for r in linked.select("vec_id", "n_links", "component_id", "kept").collect()]
    assert sorted(got, key=str) == sorted([(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (3, 0, 3, True), (None, 0, None, True)], key=str)


def test_leaves_stay_small_as_the_table_grows(spark, monkeypatch):
    """The first trees see few of the vectors, so later samples have to split on."""
    draw, sizes = np.random.default_rng(3), []
    rows = draw.normal(size=(6000, 12))
    rows[3000:] = rows[:3000] + draw.normal(scale=0.02, size=(3000, 12))
    rows[:500] = rows[0]  # can't be split
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")

    def split_further(members, *args):
        members = original(members, *args)
        sizes.extend(r[0] for r in members.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().select("count").collect())
        return members

    original = vectors._split_further
    monkeypatch.setattr(vectors, "_split_further", split_further)
    got = {r.vec_id: r.n_links for r in vectors.link_vectors(table, leaf_size=150, sample=400).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= vectors.THRESHOLD).sum(1) - 1
    assert sum(n > vectors.LARGE * 150 for n in sizes) <= vectors.TREES
    assert all(got[i] <= n for i, n in enumerate(want))
    assert sum(got.values()) >= 0.95 * want.sum()
    assert sum(got[i] for i in range(500, 6000)) >= 0.95 * want[500:].sum()
