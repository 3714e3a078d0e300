"""Near-duplicate documents by ProbMinHash of weighted word shingles.

A document is the set of its five-word shingles, each weighted by one plus the
logarithm of how often it occurs. Similarity is the probability Jaccard index
of two such sets; without repetitions that is the plain Jaccard index.

Exact copies are joined by a digest of their text, and one of them stands for
all. The others get signatures: every shingle is hashed to a sequence of
exponential arrivals, each in a random slot, and a slot keeps the shingle that
arrives first. A document's arrivals end once no slot can change. Documents that
agree on all slots of a band meet in a bucket.

Each document is first compared with its buckets' smallest ids, which settles most
groups of copies. Buckets that still hold several groups are then searched in
parts of bounded size: every pair of documents from different groups whose
signatures are near enough is compared, once, in the first band they share. Only
links that join two groups leave a part, so no bucket lists its pairs.

Texts without words, null ones included, are never duplicates. A text of fewer
than five words is one shingle. Documents without an id are not compared. Of rows
that repeat both id and text one is kept; if an id has several texts, the one with
the smallest digest is compared, and the others are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.rows import digest, first_of, packed, unpacked
from martlet.llm.words import BASE, Words, blocks, mix, ranges, split_words
from martlet.session import fresh_dir

SHINGLE = 5
THRESHOLD = 0.8
#: A pair at the threshold misses all bands once in 40,000 times.
BANDS = 20
SLOTS_PER_BAND = 4
SLOTS = BANDS * SLOTS_PER_BAND

#: Four standard deviations below the threshold, as signatures estimate it.
LIKELY = THRESHOLD - 4 * (THRESHOLD * (1 - THRESHOLD) / SLOTS) ** 0.5
#: Larger buckets are compared in pairs of parts of about so many documents and bytes of text.
PART = 2000
PART_BYTES = 4 << 20


#: The text, the hash and the weight of each shingle.
Shingles = tuple[np.ndarray, np.ndarray, np.ndarray]


def shingles(words: Words, n: int = SHINGLE) -> Shingles:
    """Text, hash and weight of the distinct shingles, ordered by text and hash."""
    first, hashes = words.windows(n)
    text = words.text[first]
    sizes = words.counts()
    for short in range(1, n):
        if (sizes == short).any():
            first, whole = words.windows(short)
            own = sizes[words.text[first]] == short
            text, hashes = np.append(text, words.text[first[own]]), np.append(hashes, whole[own])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    places = np.flatnonzero(new)
    return text[places], hashes[places], 1 + np.log(np.diff(np.append(places, len(text))))


def signatures(text: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_texts: int, slots: int = SLOTS) -> np.ndarray:
    """The element that arrives first in each slot, a row for each text; all zero without elements."""
    arrival = np.full(n_texts * slots, np.inf)
    out = np.zeros(n_texts * slots, np.uint64)
    time = np.zeros(len(elements))
    step = 0
    while len(elements):
        step += 1
        draw = mix(elements + np.uint64(step * int(BASE) % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52) / weights
        slot = text * slots + (mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(arrival, slot, time)
        won = arrival[slot] == time
        out[slot[won]] = elements[won]
        open_ = time < arrival.reshape(n_texts, slots).max(1)[text]
        text, elements, weights, time = text[open_], elements[open_], weights[open_], time[open_]
    return out.reshape(n_texts, slots)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A hash for each band, which also tells the band."""
    parts = signature.reshape(len(signature), BANDS, SLOTS_PER_BAND)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(SLOTS_PER_BAND):
        keys = mix(keys * BASE + parts[:, :, k])
    return keys


def similarity(left: Words, right: Words) -> np.ndarray:
    """The probability Jaccard index of each text on the left with its counterpart on the right."""
    return shingle_similarity(shingles(left), shingles(right), left.n_texts)


def shingle_similarity(a: Shingles, b: Shingles, n_pairs: int) -> np.ndarray:
    """The same of texts given by their shingles."""
    pair, hashes = np.append(a[0], b[0]), np.append(a[1], b[1])
    x, y = np.append(a[2], np.zeros(len(b[2]))), np.append(np.zeros(len(a[2])), b[2])
    order = np.lexsort((hashes, pair))
    pair, hashes, x, y = pair[order], hashes[order], x[order], y[order]
    common = np.flatnonzero((pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1]))
    x[common], y[common] = x[common] + x[common + 1], y[common] + y[common + 1]
    single = np.ones(len(pair), bool)
    single[common + 1] = False
    pair, x, y = pair[single], x[single], y[single]

    # A common shingle i adds 1 / sum over j of max(x_j / x_i, y_j / y_i). Ordered by
    # y / x, the first term is the larger one up to i, and the second after it.
    with np.errstate(divide="ignore"):
        order = np.lexsort((y / x, pair))
    pair, x, y = pair[order], x[order], y[order]
    begins = np.searchsorted(pair, np.arange(n_pairs + 1))
    sum_x, sum_y = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(y))
    i = np.flatnonzero((x > 0) & (y > 0))
    total = (sum_x[i + 1] - sum_x[begins[pair[i]]]) / x[i] + (sum_y[begins[pair[i] + 1]] - sum_y[i + 1]) / y[i]
    return np.bincount(pair[i], 1 / total, n_pairs)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in blocks(batch["text"]):
            words = split_words(texts)
            some = words.counts() > 0
            signature = signatures(*shingles(words), len(texts))[some]
            keys = band_keys(signature).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
            own = batch.slice(start, len(texts)).filter(pa.array(some))
            slots = pa.array([row.tobytes() for row in signature.astype(np.uint32)], pa.binary())
            yield pa.RecordBatch.from_arrays([own["id"], own["digest"], own["size"], lists, slots], ["id", "digest", "size", "bands", "slots"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, left in blocks(batch["text_a"]):
            right = batch["text_b"].slice(start, len(left)).cast(pa.large_string())
            alike = similarity(split_words(left), split_words(right)) >= THRESHOLD - 1e-9
            own = batch.slice(start, len(left)).filter(pa.array(alike))
            yield pa.RecordBatch.from_arrays([own["a"], own["b"]], ["a", "b"])


def _slots(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SLOTS)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures are near enough."""
    for batch in batches:
        equal = (_slots(batch["slots_a"]) == _slots(batch["slots_b"])).mean(1)
        own = batch.filter(pa.array(equal >= LIKELY))
        yield pa.RecordBatch.from_arrays([own["a"], own["b"]], ["a", "b"])


def _partners(slots: np.ndarray, i: int, others: np.ndarray, band: int) -> np.ndarray:
    """Those of the others that may be linked with i and share no band with it before this one."""
    equal = slots[others] == slots[i]
    near = equal.mean(1) >= LIKELY
    others, equal = others[near], equal[near]
    return others[equal.reshape(-1, BANDS, SLOTS_PER_BAND).all(2).argmax(1) == band]


def _common_band(slots: np.ndarray) -> int:
    """The first band that all documents of a part share."""
    return int((slots == slots[0]).all(0).reshape(BANDS, SLOTS_PER_BAND).all(1).argmax())


def _open(part: pa.Table) -> pa.Table:
    """The documents of a part that may be linked with one of another group."""
    slots, groups = _slots(part["slots"]), part["group_id"].to_numpy()
    band, found = _common_band(slots), np.zeros(len(groups), bool)
    for i in range(len(groups)):
        partners = _partners(slots, i, i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i]), band)
        found[partners] = True
        found[i] |= len(partners) > 0
    return part.filter(pa.array(found))


def _joining_links(part: pa.Table) -> pa.Table:
    """Links between the documents of a part, enough to join all groups that are linked there."""
    slots, ids = _slots(part["slots"]), part["id"].to_numpy()
    _, groups = np.unique(part["group_id"].to_numpy(), return_inverse=True)
    text, hashes, weights = _all_shingles(part["text"])
    _, element = np.unique(hashes, return_inverse=True)
    begins = np.searchsorted(text, np.arange(len(ids) + 1))
    sums = np.bincount(text, weights, len(ids))
    own = np.zeros(element.max(initial=0) + 1)
    band, links = _common_band(slots), []
    for i in range(len(ids)):
        mine = slice(begins[i], begins[i + 1])
        own[element[mine]] = weights[mine]
        partners = _partners(slots, i, i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i]), band)
        if len(partners):
            pair, at = ranges(begins[partners], begins[partners + 1] - begins[partners])
            x, y = own[element[at]], weights[at]
            common = x > 0
            pair_, x, y_ = pair[common], x[common], y[common]
            rest = sums[partners] - np.bincount(pair_, y_, len(partners))
            # Never below the similarity, and equal to it where no shingle is repeated.
            bound = np.bincount(pair_, 1 / (sums[i] / x + rest[pair_] / y_), len(partners))
            for j in partners[bound >= THRESHOLD - 1e-9]:
                if groups[i] == groups[j]:
                    continue
                a, b = ((np.zeros(e - s, np.int64), hashes[s:e], weights[s:e]) for s, e in (begins[[i, i + 1]], begins[[j, j + 1]]))
                if shingle_similarity(a, b, 1)[0] >= THRESHOLD - 1e-9:
                    links.append((ids[i], ids[j]))
                    groups[groups == groups[j]] = groups[i]
        own[element[mine]] = 0
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _all_shingles(texts: pa.ChunkedArray) -> Shingles:
    """The shingles of many texts, split a block at a time."""
    parts = []
    for start, block in blocks(texts.cast(pa.large_string()).combine_chunks()):
        text, hashes, weights = shingles(split_words(block))
        parts.append((text + start, hashes, weights))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose texts reach the threshold."""
    left = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
    both = left.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b")
    return _stored(both.select("a", "b", "text_a", "text_b").mapInArrow(_compare, "a long, b long"), "links")


def _links_between_groups(buckets: DataFrame, signed: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that join the groups which a bucket still holds apart."""
    placed = buckets.join(groups, "id", "left").withColumn("group_id", F.coalesce("group_id", "id"))
    mixed = placed.groupBy("bucket").agg(
        F.min("group_id").alias("low"), F.max("group_id").alias("high"), F.count("*").alias("n"), F.sum("size").alias("bytes")
    )
    parts = F.ceil(F.greatest(F.col("n") / PART, F.col("bytes") / PART_BYTES)).cast("int")
    mixed = mixed.where("low < high").select("bucket", parts.alias("parts"))
    rows = placed.join(_stored(mixed, "mixed"), "bucket").join(signed.select("id", "slots"), "id")
    # Each part of a large bucket meets each other part.
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "group_id", "slots")
    part = ["bucket", "i", "j"]
    rows = _stored(rows.groupBy(part).applyInArrow(_open, rows.schema), "open")
    rows = rows.join(texts.hint("merge"), "id")
    return _stored(rows.groupBy(part).applyInArrow(_joining_links, "a long, b long"), "links")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that have an id and words, as id, digest of the text, and group_id, the smallest id of the group.

    key must be an integer. Each id comes once.
    """
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long")
    schema = "id long, digest binary, size long, bands array<long>, slots binary"
    signed = _stored(texts.select("id", "text", digest(F.col("text")).alias("digest"), size.alias("size")).mapInArrow(_sign, schema), "signatures")
    repeated = not _stored(signed.groupBy("id").agg(F.count("*").alias("n")).where("n > 1"), "repeated").isEmpty()
    if repeated:
        one = F.min_by(F.struct(*signed.columns[1:]), "digest").alias("one")
        signed = _stored(signed.groupBy("id").agg(one).select("id", "one.*"), "signatures")

    copies = _stored(signed.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "copies")
    firsts = _stored(signed.select("id", "digest").join(copies, "digest", "left").select("id", "digest", F.coalesce("first", "id").alias("first")), "firsts")
    single = signed.join(firsts.where("id = first").select("id"), "id", "left_semi")
    buckets = _stored(single.select("id", "size", F.explode("bands").alias("bucket")), "buckets")
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = _stored(buckets.join(_stored(shared, "shared"), "bucket"), "buckets")

    pairs = buckets.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("id").alias(end), F.col("slots").alias(f"slots_{end}")), end)
    pairs = _stored(pairs.select("a", "b", "slots_a", "slots_b").mapInArrow(_alike, "a long, b long"), "pairs")
    # Only these documents are ever compared; their texts are set aside once.
    compared = buckets.select("id").distinct()
    texts = texts.hint("merge").join(compared, "id", "left_semi")
    if repeated:
        texts = texts.withColumn("digest", digest(F.col("text"))).join(signed.select("id", "digest"), ["id", "digest"], "left_semi")
        texts = texts.drop("digest").dropDuplicates(["id"])
    texts = _stored(texts, "texts")
    links = _verified(pairs, texts)
    groups = _stored(connected_components(links).withColumnRenamed("component", "group_id"), "groups")
    links = links.union(_links_between_groups(buckets.drop("hub"), signed, texts, groups))
    groups = connected_components(links).select(F.col("id").alias("first"), F.col("component").alias("group_id"))
    return firsts.join(groups, "first", "left").select("id", "digest", F.coalesce("group_id", "first").alias("group_id"))


def mark_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds group_id and kept: whether the document is the first of its group. Others are their own group.

    Rows without an id have no group_id and are kept. No row is dropped.
    """
    groups = near_duplicates(documents, key, text)
    own = digest(F.coalesce(text, F.lit("")))
    rows = packed(documents, id=F.col(key).cast("long"), digest=own, place=F.monotonically_increasing_id()).join(groups, ["id", "digest"], "left")
    rows = rows.withColumn("first", first_of("place", "id", "digest"))
    group = F.coalesce("group_id", "id")
    return unpacked(rows, group_id=group, kept=F.col("id").isNull() | ((group == F.col("id")) & F.col("first")))
