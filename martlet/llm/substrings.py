"""Passages that documents share, removed from all but the first document that has them.

Seeds are winnowed anchors: of the five-word runs in any thirteen words, the one
with the smallest hash. Equal passages have equal anchors, so documents are
joined on these, about a fifth of their words. Around an anchor that several
documents have, the match is extended to both sides by windows of thirteen
words. Windows that also start in a document with a smaller id join to maximal
repeats, whose words are removed.

Whole copies are found by a digest of their text, and only the first of them is
searched. Words are runs of characters other than ASCII white space. Windows are
compared by 64-bit hashes. Null and empty texts have no words; texts of fewer
than thirteen words are left as they are. Documents without an id are not compared.
Rows that repeat both id and text count as copies of the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.rows import digest, first_of, packed, unpacked
from martlet.llm.words import BASE, Words, blocks, mix, split_words
from martlet.session import fresh_dir

WINDOW = 13
SEED = 5


def windows_and_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word, the hash and the anchor of each window."""
    first, hashes = words.windows(WINDOW)
    if not len(first):
        return first, hashes, hashes
    total = np.zeros(len(words.hashes) - SEED + 1, np.uint64)
    for k in range(SEED):
        total = total * BASE + words.hashes[k : k + len(total)]
    runs = np.lib.stride_tricks.sliding_window_view(mix(total), WINDOW - SEED + 1)
    return first, hashes, runs.min(1)[first]


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.ListArray:
    """rows: the row of each value, in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values.view(np.int64)))


def _distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in blocks(batch["text"]):
            words = split_words(texts)
            first, _, anchors = windows_and_anchors(words)
            rows, anchors = _distinct(words.text[first], anchors)
            own = batch.slice(start, len(texts))
            yield pa.RecordBatch.from_arrays([own["id"], own["digest"], _lists(anchors, rows, len(texts))], ["id", "digest", "anchors"])


def _members(rows: np.ndarray, values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each value is in its row's list."""
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    listed = mix(lists.flatten().to_numpy().view(np.uint64) + np.repeat(np.arange(len(lists)), sizes).astype(np.uint64) * BASE)
    return np.isin(mix(values + rows.astype(np.uint64) * BASE), listed)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows around shared anchors."""
    for batch in batches:
        for start, texts in blocks(batch["text"]):
            words = split_words(texts)
            first, hashes, anchors = windows_and_anchors(words)
            own = batch.slice(start, len(texts))
            near = _members(words.text[first], anchors, own["anchors"])
            rows, hashes = _distinct(words.text[first[near]], hashes[near])
            yield pa.RecordBatch.from_arrays([own["id"].take(pa.array(rows)), pa.array(hashes.view(np.int64))], ["id", "window"])


def _keep(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    starts, text = words.starts[keep], words.text[keep]
    sizes = words.ends[keep] - starts
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    steps = sizes + ~last
    begins = np.cumsum(steps) - steps
    place = np.arange(steps.sum()) - np.repeat(begins, steps)
    source = np.repeat(starts, steps) + place
    letters = np.append(words.data, 0)[source].astype(np.uint8)
    letters[place == np.repeat(sizes, steps)] = ord(" ")
    offsets = np.append(0, np.cumsum(np.bincount(text, steps, words.n_texts))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(words.n_texts, pa.py_buffer(offsets), pa.py_buffer(letters))


def _cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts_, windows_, copies_ in batches:
        parts = []
        for start, texts in blocks(texts_):
            words = split_words(texts)
            first, hashes = words.windows(WINDOW)
            copy = copies_.slice(start, len(texts)).to_numpy(zero_copy_only=False)[words.text[first]]
            gone = first[copy | _members(words.text[first], hashes, windows_.slice(start, len(texts)))]
            cover = np.zeros(len(words.text) + WINDOW + 1, np.int64)
            np.add.at(cover, gone, 1)
            np.add.at(cover, gone + WINDOW, -1)
            removed = np.cumsum(cover)[: len(words.text)] > 0
            counts = words.counts(), np.bincount(words.text, removed, words.n_texts).astype(np.int64)
            parts.append(pa.StructArray.from_arrays([_keep(words, ~removed).cast(pa.string()), *map(pa.array, counts)], ["text", "n_words", "n_removed"]))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeated_windows(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids with something to remove, each once: copies, the digests of texts that go, and windows, the hashes of those that go."""
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    seeds = _stored(texts.withColumn("digest", digest(F.col("text"))).mapInArrow(_find_anchors, "id long, digest binary, anchors array<long>"), "anchors")

    firsts = _stored(seeds.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "copies")
    copies = _stored(seeds.select("id", "digest").join(firsts, "digest").where("id <> first").select("id", "digest").distinct(), "copies")
    single = seeds.join(copies, ["id", "digest"], "left_anti").select("id", F.explode("anchors").alias("anchor"))
    several = lambda rows, by: rows.groupBy(by).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    shared = _stored(several(single, "anchor").select("anchor"), "shared")
    places = _stored(single.join(shared, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("anchors")), "places")

    windows = _stored(texts.join(places, "id").select("id", "text", "anchors").mapInArrow(_extend, "id long, window long"), "windows")
    repeats = _stored(several(windows, "window"), "repeats")
    later = windows.join(repeats, "window").where("id > first").groupBy("id").agg(F.collect_list("window").alias("windows"))
    return _stored(later.join(copies.groupBy("id").agg(F.collect_list("digest").alias("copies")), "id", "full"), "removed")


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replaces the text by its kept words, joined by one space, and adds n_words and n_removed.

    key must be an integer. No row is dropped.
    """
    gone = repeated_windows(documents, key, text).withColumn("spread", F.lit(0).cast("long"))
    own = F.coalesce(text, F.lit(""))
    # Rows without an id match nothing; they are spread over the partitions.
    spread = F.when(F.col(key).isNull(), F.xxhash64(own)).otherwise(0)
    rows = packed(documents, id=F.col(key).cast("long"), text=own, digest=digest(own), spread=spread, place=F.monotonically_increasing_id())
    rows = rows.join(gone, ["id", "spread"], "left").withColumn("first", first_of("place", "id", "spread", "digest"))
    copy = F.coalesce(F.array_contains("copies", F.col("digest")), F.lit(False)) | (F.col("id").isNotNull() & ~F.col("first"))
    cut = F.arrow_udf(_cut, "text string, n_words long, n_removed long")
    rows = rows.withColumn("cut", cut("text", F.coalesce("windows", F.array().cast("array<long>")), copy))
    return unpacked(rows, **{text: F.col("cut.text"), "n_words": F.col("cut.n_words"), "n_removed": F.col("cut.n_removed")})
