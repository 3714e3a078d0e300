"""Near-duplicate vectors by a forest of random-projection trees.

Vectors are compared within their label. Each tree splits a label's vectors
along a random direction, again and again, until leaves are small.
Vectors near a split go to both sides, so that close pairs rarely part, and
several trees make up for those that do. Within each leaf all cosines are
computed. A pair that meets in several leaves counts in the first one only, so a
leaf returns one row for each vector, however many links it has.

The trees are fitted on a bounded sample of the vectors and then place every
vector. Where a leaf is still large, a sample of its own vectors continues the tree,
so leaves don't grow with the table. A leaf stays large only where vectors are too
close to be split; it is then compared in pairs of parts.

Vectors without a label, and vectors that are null, empty, zero or hold null or
non-finite numbers, have no links. Vectors of different length are never linked.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.rows import packed, unpacked
from martlet.session import fresh_dir

THRESHOLD = 0.98
TREES = 4
LEAF = 800
#: Vectors that the trees, and each later part of a tree, are fitted on at most.
SAMPLE = 40_000
#: Leaves of more than so many times LEAF vectors are split further.
LARGE = 4
#: Half the width of the overlap at a split, in standard deviations of the
#: distance that a linked pair has in a random direction.
OVERLAP = 1.2
#: Larger leaves are compared in pairs of parts of about this size.
PART = 1500


@dataclass
class Split:
    """A place in a tree: a leaf if it has no direction."""

    leaf: int = -1
    direction: np.ndarray | None = None
    cut: float = 0.0
    margin: float = 0.0
    low: Split | None = None
    high: Split | None = None


def unit(lists: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grow(rows: np.ndarray, share: float, threshold: float, random: np.random.Generator, leaf_size: int = LEAF, trees: int = TREES) -> list[Split]:
    """Trees for sampled vectors of one label. share: the sample's part of all vectors."""
    width = OVERLAP * ((2 - 2 * threshold) / rows.shape[1]) ** 0.5
    leaves = iter(range(1 << 31))

    def split(rows: np.ndarray) -> Split:
        if len(rows) / share > leaf_size and len(rows) >= 16:
            direction = random.normal(size=rows.shape[1])
            direction /= np.linalg.norm(direction)
            along = rows @ direction
            # Where the sides are cheapest to compare: the median, unless a cluster lies there.
            cuts, ordered = np.quantile(along, np.linspace(0.05, 0.95, 19)), np.sort(along)
            below = np.searchsorted(ordered, cuts + width, "right").astype(float)
            above = len(rows) - np.searchsorted(ordered, cuts - width).astype(float)
            work = below**2 + above**2
            if work.min() < 0.9 * len(rows) ** 2:
                cut = float(cuts[work.argmin()])
                return Split(-1, direction, cut, width, split(rows[along <= cut + width]), split(rows[along >= cut - width]))
        return Split(next(leaves))

    return [split(rows) for _ in range(trees)]


def place(trees: list[Split], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row and a leaf that it falls in."""
    found = []
    waiting = [(tree, np.arange(len(rows))) for tree in trees]
    while waiting:
        split, at = waiting.pop()
        if split.direction is None:
            found.append((at, np.full(len(at), split.leaf)))
        elif len(at):
            along = rows[at] @ split.direction
            waiting += [(split.low, at[along <= split.cut + split.margin]), (split.high, at[along >= split.cut - split.margin])]
    row, leaf = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((leaf, row))
    return row[order], leaf[order]


def links_in_leaf(part: pa.Table) -> pa.Table:
    """For each vector of a leaf its number of links not counted in an earlier leaf, and the smallest id it reaches."""
    ids, own, leaf = part["id"].to_numpy(), part["own"].to_numpy(), part["leaf"][0].as_py()
    rows = unit(part["vector"].combine_chunks())
    lists = part["leaves"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    before, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    earlier = np.zeros((len(ids), len(before)), np.float32)
    earlier[owner, column] = 1
    earlier = earlier[:, before < leaf]

    # Of two different parts only the pairs between them are new.
    across = part["i"][0].as_py() != part["j"][0].as_py()
    linked, counts = np.empty((len(ids), len(ids)), bool), np.empty(len(ids), np.int64)
    for at in range(0, len(ids), 512):
        some = slice(at, at + 512)
        linked[some] = rows[some] @ rows.T >= THRESHOLD
        fresh = linked[some] & (earlier[some] @ earlier.T == 0)
        fresh &= own[some, None] != own if across else ids[some, None] != ids
        counts[some] = fresh.sum(1)
    reach = ids.copy()
    while True:
        now = np.array([reach[row].min(initial=reach[i]) for i, row in enumerate(linked)])
        if (now == reach).all():
            return pa.table({"id": ids, "n_links": counts, "reach": reach}).filter(pa.array(linked.sum(1) > 1))
        reach = now


def _split_further(members: DataFrame, seed: int, leaf_size: int, sample: int) -> DataFrame:
    """Splits large leaves, and what comes of them, until they are small or can't be split."""

    def subtree(part: pa.Table) -> pa.Table:
        leaf, n = part["leaf"][0].as_py(), part["n"][0].as_py()
        random = np.random.default_rng([seed, leaf % (1 << 63)])
        (tree,) = grow(unit(part["vector"].combine_chunks()), min(1.0, len(part) / n), THRESHOLD, random, leaf_size, trees=1)
        one = part.select(["label", "leaf", "n"]).slice(0, 1).append_column("tree", pa.array([pickle.dumps(tree)], pa.binary()))
        return one if tree.direction is not None else one.slice(0, 0)

    def deal(part: pa.Table, trees: pa.Table) -> pa.Table:
        if not len(part) or not len(trees):
            return part.select(["id", "label", "leaf"]).slice(0, 0).append_column("inner", pa.array([], pa.int32()))
        row, inner = place([pickle.loads(trees["tree"][0].as_py())], unit(part["vector"].combine_chunks()))
        return part.select(["id", "label", "leaf"]).take(pa.array(row)).append_column("inner", pa.array(inner, pa.int32()))

    latest = members.select("id", "label", F.explode("leaves").alias("leaf"))
    while True:
        large = _stored(latest.groupBy("label", "leaf").agg(F.count("*").alias("n")).where(F.col("n") > LARGE * leaf_size), "large")
        if large.isEmpty():
            return members
        rows = _stored(latest.join(large, ["label", "leaf"]).join(members.select("id", "vector"), "id"), "large_leaves")
        drawn = F.pmod(F.xxhash64(F.lit(seed), "leaf", "id"), F.lit(1 << 30)) < sample / F.col("n") * (1 << 30)
        trees = rows.where(drawn).groupBy("label", "leaf").applyInArrow(subtree, "label string, leaf long, n long, tree binary")
        trees = _stored(trees, "trees")
        # A large leaf is dealt to many tasks, each with the leaf's tree.
        parts = F.ceil(F.col("n") / sample).cast("int")
        placed = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).groupBy("label", "leaf", "part")
        trees = trees.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).groupBy("label", "leaf", "part")
        moved = placed.cogroup(trees).applyInArrow(deal, "id long, label string, leaf long, inner int")
        moved = _stored(moved.select("id", "label", F.col("leaf").alias("old"), F.xxhash64("leaf", "inner").alias("leaf")), "moved")
        changes = moved.groupBy("id").agg(F.collect_set("old").alias("old"), F.collect_set("leaf").alias("new"))
        leaves = F.when(F.col("new").isNull(), F.col("leaves")).otherwise(F.array_union(F.array_except("leaves", "old"), "new"))
        members = _stored(members.join(changes, "id", "left").select("id", "label", "vector", leaves.alias("leaves")), "leaves")
        latest = moved.drop("old")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", seed: int = 0, leaf_size: int = LEAF, sample: int = SAMPLE) -> DataFrame:
    """Adds n_links, component_id (the smallest key that links reach) and kept (whether that is its own).

    Rows without a key link with nothing and are kept. Rows that share a key count as
    one vector, that with the smallest label and numbers, and all get its results.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    group = F.concat_ws(":", F.size(vector), F.col(label).cast("string"))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & sound).select(F.col(key).cast("long").alias("id"), group.alias("label"), F.col(vector).alias("vector"))
    if not rows.groupBy("id").count().where("count > 1").isEmpty():
        rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one")).select("id", "one.*")
    share = min(1.0, sample / max(rows.count(), 1))
    drawn = rows.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) < share * (1 << 30)).limit(2 * sample).toArrow().combine_chunks()
    random, trees = np.random.default_rng(seed), {}
    for name in sorted(set(drawn["label"].to_pylist())):
        own = drawn.filter(pc.equal(drawn["label"], name))["vector"].combine_chunks()
        trees[name] = grow(unit(own), share, THRESHOLD, random, leaf_size)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["label"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["label"], name))
                row, leaf = place(trees.get(name, [Split(0)]), unit(own["vector"]))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(own) + 1)), pa.int32()), pa.array(leaf, pa.int64()))
                yield pa.RecordBatch.from_arrays([*own.columns, lists], [*own.schema.names, "leaves"])

    kind = rows.schema["vector"].dataType.simpleString()
    members = _stored(rows.mapInArrow(placed, f"id long, label string, vector {kind}, leaves array<bigint>"), "leaves")
    members = _split_further(members, seed, leaf_size, sample)
    members = members.withColumn("leaf", F.explode("leaves"))
    sizes = members.groupBy("label", "leaf").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    members = members.join(_stored(sizes, "sizes"), ["label", "leaf"]).withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("other", "parts")
    found = _stored(members.groupBy("label", "leaf", "i", "j").applyInArrow(links_in_leaf, "id long, n_links long, reach long"), "links")

    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    out = packed(vectors, id=F.col(key).cast("long")).join(counts, "id", "left").join(components, "id", "left")
    component = F.coalesce("component", "id")
    return unpacked(out, n_links=F.coalesce("n_links", F.lit(0)), component_id=component, kept=F.coalesce(component == F.col("id"), F.lit(True)))
