"""Mixing a corpus to target shares of tokens by iterative proportional fitting.

Documents fall into cells by their traits: source, language and topic. The
cells' token weights are scaled to the target shares of each trait in turn
until all hold together. A cell whose weight fell is thinned to it by sampling
documents; a cell whose weight rose is kept whole, and its weight says how many
times a training run should read it. Resampling writes it so many times instead.

Null traits are a value of their own. Null and empty texts have no tokens;
they count as one token, so that each cell has a weight.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.rows import packed, unpacked
from martlet.session import fresh_dir

TRAITS = ("source", "lang", "topic")

#: Target shares are the traits' own shares to this power, evened out, unless they are given.
TEMPERATURE = 0.8
#: Sweeps over all traits at most. They end when no cell's weight changes by more than this share.
SWEEPS = 12
SETTLED = 1e-6
BYTES_PER_TOKEN = 4


def topic_of(text: Column) -> Column:
    """What a text mostly is: a table, marked-up text or prose."""
    text = F.coalesce(text, F.lit(""))
    share = lambda symbols: 1 - F.length(F.regexp_replace(text, symbols, "")) / F.greatest(F.length(text), F.lit(1))
    return F.when(share("[|]+") > 0.02, "table").when(share("[#*$%&<>{}]+") > 0.05, "markup").otherwise("prose")


def tokens_of(text: Column) -> Column:
    return F.greatest(F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(1)), F.lit(1))


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], traits: tuple[str, ...] = TRAITS, sweeps: int = SWEEPS) -> DataFrame:
    """cells: one row per combination of traits, with tokens. Adds weight: the tokens it should have, of the same total.

    targets: shares by trait and value; a value that a given trait leaves out gets none.
    """

    def target(trait: str) -> Column:
        if trait in targets:
            shares = F.create_map(*[F.lit(x) for pair in targets[trait].items() for x in pair])
            return F.coalesce(F.try_element_at(shares, F.coalesce(trait, F.lit(""))), F.lit(0.0))
        return F.sum("tokens").over(Window.partitionBy(trait)) ** TEMPERATURE

    spark, path = cells.sparkSession, fresh_dir(cells.sparkSession, "cells")
    cells = cells.withColumns({f"target_{t}": target(t) for t in traits}).withColumn("weight", F.col("tokens").cast("double"))
    # Each sweep is stored: one plan of all sweeps would be planned anew after each of its many shuffles.
    for sweep in range(sweeps):
        cells = cells.withColumn("before", F.col("weight"))
        for t in traits:
            now = F.sum("weight").over(Window.partitionBy(t))
            cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"target_{t}") / now).otherwise(0.0))
        cells.write.parquet(f"{path}/{sweep}")
        cells = spark.read.parquet(f"{path}/{sweep}")
        moved = cells.where("before > 0").agg(F.max(F.abs(F.col("weight") / F.col("before") - 1))).first()[0]
        if not moved or moved < SETTLED:
            break
    cells = cells.drop("before", *[f"target_{t}" for t in traits])
    sums = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    return cells.withColumn("weight", F.col("weight") * F.lit((sums[0] or 0) / (sums[1] or 1)))


def _rated(documents: DataFrame, key: str, text: str, traits: Mapping[str, Column] | None, targets: Mapping[str, Mapping[str, float]] | None, seed: int) -> DataFrame:
    """The packed documents with tokens, a draw below 1, and rate, the tokens their cell should have for each it has."""
    traits = traits or {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col(text))}
    cell = F.to_json(F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in traits.values()]))
    # Documents without a key are told apart by their text.
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.when(F.col(key).isNull(), F.col(text))), F.lit(1 << 53)) / float(1 << 53)
    rows = packed(documents, draw=draw, tokens=tokens_of(F.col(text)), cell=cell, **{f"trait_{k}": F.coalesce(c.cast("string"), F.lit("")) for k, c in traits.items()})
    names = {f"trait_{k}": k for k in traits}
    cells = rows.groupBy("cell", *names).agg(F.sum("tokens").alias("tokens")).withColumnsRenamed(names)
    rates = rake(cells, targets or {}, tuple(traits)).select("cell", (F.col("weight") / F.col("tokens")).alias("rate"))
    return rows.drop(*names).join(rates, "cell")


def mix(documents: DataFrame, key: str = "doc_id", text: str = "text", traits: Mapping[str, Column] | None = None, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """Adds tokens, weight, probability and sampled; no row is dropped.

    probability is that of the document's cell. A document is sampled by a hash
    of its key, so a rerun makes the same choice, and repeated rows share it.
    weight times the sampled tokens has the target shares.
    """
    rows = _rated(documents, key, text, traits, targets, seed)
    probability = F.least(F.col("rate"), F.lit(1.0))
    return unpacked(
        rows,
        tokens=F.col("tokens"),
        weight=F.when(probability > 0, F.col("rate") / probability).otherwise(0.0),
        probability=probability,
        sampled=F.col("draw") < probability,
    )


def resample(documents: DataFrame, key: str = "doc_id", text: str = "text", traits: Mapping[str, Column] | None = None, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """The documents in the target shares: those of thinned cells are sampled as by mix, and others are repeated.

    A document comes as often as the whole part of its cell's rate says, and once
    more with the fraction as probability, by the same hash of its key.
    """
    rows = _rated(documents, key, text, traits, targets, seed)
    whole = F.floor("rate")
    times = (whole + (F.col("draw") < F.col("rate") - whole).cast("int")).cast("int")
    return unpacked(rows.withColumn("time", F.explode(F.array_repeat(F.lit(0), times))))
