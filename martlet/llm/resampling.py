"""Choosing documents that read like a target text, by importance weights over hashed features.

A feature is a word, or a word and the next one, and falls into one of a fixed
number of buckets by its CRC-32. Each bucket has a gain: the log of how much
likelier it is in the target than in the documents. A document's weight is the
sum over its features. Adding Gumbel noise to the weights and taking the highest
scores draws documents without replacement in proportion to their weights.

Most occurrences are of few words. A first pass finds them, and their CRC states
go to all tasks, with the buckets of the frequent pairs. The CRC of any other
feature is computed where it occurs. Both give the same bucket, so what counts as
frequent changes the speed but no result.

Null and empty texts have no features and weight 0. Letters A to Z are taken in
lower case. Rows may repeat; a null key draws like any other and loses all ties.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.rows import numbered
from martlet.llm.words import BASE, Words, blocks, lowered, mix, split_words

BUCKETS = 10_000
#: Frequent words, and frequent pairs, that go to all tasks.
HEAD = 1 << 16
#: A block of text names a feature as frequent from so many occurrences on.
OFTEN = 8

#: Everything in ASCII but digits and letters.
BREAKS = np.isin(np.arange(256), [*range(48), *range(58, 97), *range(123, 128)])


@dataclass
class Head:
    """Frequent features by ascending hash: the CRC-32 of words, the bucket of pairs."""

    words: np.ndarray
    states: np.ndarray
    pairs: np.ndarray
    buckets: np.ndarray


EMPTY = Head(*[np.empty(0, t) for t in (np.uint64, np.uint32, np.uint64, np.int64)])


def _known(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place in the table where each hash would stand, and whether it does."""
    at = np.minimum(np.searchsorted(table, hashes), max(len(table) - 1, 0))
    return at, table[at] == hashes if len(table) else np.zeros(len(hashes), bool)


def states(words: Words, head: Head) -> np.ndarray:
    """The CRC-32 of each word."""
    at, known = _known(words.hashes, head.words)
    out = np.zeros(len(at), np.uint32)
    out[known] = head.states[at[known]]
    rest = np.flatnonzero(~known)
    _, first, own = np.unique(words.hashes[rest], return_index=True, return_inverse=True)
    data = words.data.tobytes()
    spans = zip(words.starts[rest[first]].tolist(), words.ends[rest[first]].tolist(), strict=True)
    out[rest] = np.array([zlib.crc32(data[a:b]) for a, b in spans], np.uint32)[own]
    return out


def pair_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each pair of neighbours in one text, and the pair's hash."""
    first = np.flatnonzero(words.text[1:] == words.text[:-1])
    return first, mix(words.hashes[first] * BASE + words.hashes[first + 1])


def pair_buckets(words: Words, state: np.ndarray, head: Head, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the bucket of each pair. The CRC of a pair goes on from the state of its first word."""
    first, hashes = pair_hashes(words)
    at, known = _known(hashes, head.pairs)
    out = np.zeros(len(first), np.int64)
    out[known] = head.buckets[at[known]]
    rest = np.flatnonzero(~known)
    _, some, own = np.unique(hashes[rest], return_index=True, return_inverse=True)
    left = first[rest[some]]
    data = words.data.tobytes()
    spans = zip(words.starts[left + 1].tolist(), words.ends[left + 1].tolist(), state[left].tolist(), strict=True)
    out[rest] = np.array([zlib.crc32(b" " + data[a:b], s) % n_buckets for a, b, s in spans], np.int64)[own]
    return first, out


def features(texts: pa.Array, head: Head, longest: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every feature of a block, and how many words each text has."""
    words = split_words(lowered(texts), BREAKS)
    state = states(words, head)
    text, bucket = words.text, (state % np.uint32(n_buckets)).astype(np.int64)
    if longest == 2:
        first, pairs = pair_buckets(words, state, head, n_buckets)
        text, bucket = np.append(text, words.text[first]), np.append(bucket, pairs)
    return text, bucket, words.counts()


def frequent(texts: DataFrame, longest: int = 1, n_buckets: int = BUCKETS, most: int = HEAD) -> Head:
    """The most frequent words and pairs of all texts, counted where they are common. texts: column text."""

    def common(hashes: np.ndarray, values: np.ndarray, size: int) -> list[pa.Array]:
        found, first, n = np.unique(hashes, return_index=True, return_counts=True)
        keep = n >= OFTEN
        return [pa.array(x) for x in (np.full(keep.sum(), size), found[keep].view(np.int64), values[first[keep]].astype(np.int64), n[keep])]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch["text"]):
                words = split_words(lowered(block), BREAKS)
                state = states(words, EMPTY)
                yield pa.RecordBatch.from_arrays(common(words.hashes, state, 1), ["size", "hash", "value", "n"])
                if longest == 2:
                    _, buckets = pair_buckets(words, state, EMPTY, n_buckets)
                    yield pa.RecordBatch.from_arrays(common(pair_hashes(words)[1], buckets, 2), ["size", "hash", "value", "n"])

    counts = texts.select("text").mapInArrow(counted, "size long, hash long, value long, n long")
    counts = counts.groupBy("size", "hash", "value").agg(F.sum("n").alias("n"))
    tables = []
    for size in (1, 2):
        top = counts.where(F.col("size") == size).orderBy(F.desc("n"), "hash").limit(most) if size <= longest else None
        rows = top.select("hash", "value").toArrow() if top else pa.table({"hash": pa.array([], pa.int64()), "value": pa.array([], pa.int64())})
        hashes = rows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        tables += [hashes[order], rows["value"].to_numpy()[order]]
    return Head(tables[0], tables[1].astype(np.uint32), tables[2], tables[3])


def totals(texts: DataFrame, head: Head, longest: int = 1, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends a count for each bucket at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, block in blocks(batch["text"]):
                seen += np.bincount(features(block, head, longest, n_buckets)[1], minlength=n_buckets)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n_buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over its share in the source, both smoothed by 1."""
    size, s, t = len(source), float(source.sum()), float(target.sum())
    ratios = [(b + 1.0) * (s + size) / ((a + 1.0) * (t + size)) for a, b in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def weigh(documents: DataFrame, target: DataFrame, longest: int = 1, n_buckets: int = BUCKETS) -> DataFrame:
    """Adds n_words, n_features and weight to documents. Both tables have a column text, which is read whole."""
    head = frequent(documents, longest, n_buckets)
    gain = gains(totals(documents, head, longest, n_buckets), totals(target, head, longest, n_buckets))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [(np.empty(0, np.int64),) * 3]
            for _, block in blocks(batch):
                text, bucket, n_words = features(block, head, longest, n_buckets)
                order = np.argsort(text, kind="stable")
                sums = np.append(0, np.cumsum(gain[bucket[order]]))
                size = np.bincount(text, minlength=len(block))
                ends = np.cumsum(size)
                parts.append((n_words, size, sums[ends] - sums[ends - size]))
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts, strict=True)]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    found = documents.withColumn("weighed", weighed("text"))
    return found.select(*documents.columns, "weighed.*")


def noise(key: Column, seed: str) -> Column:
    """Thousandths of a draw from the Gumbel distribution, fixed by seed and key."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(F.encode(text, "utf-8"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def draw(weighed: DataFrame, percent: int, seed: str, key: str = "doc_id", min_words: int = 20) -> DataFrame:
    """Adds score and rank. rank counts from 1 in order of the score, and is null for documents that aren't drawn.

    Of the documents with min_words or more, so many percent are drawn, rounded down. Ties go to the smaller key.
    """
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col(key), seed))
    eligible = F.col("n_words") >= min_words
    ranked, n = numbered(scored, [eligible.desc(), F.col("score").desc(), F.col(key).asc_nulls_last()], eligible)
    return ranked.withColumn("rank", F.when(F.col("place") <= n * percent // 100, F.col("place"))).drop("place")
