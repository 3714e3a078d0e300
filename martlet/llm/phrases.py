"""Phrases of a few words that occur together far more often than their parts would by chance.

Each language stands for itself; a null one is ``und``. Texts are cut at
punctuation and line ends, and phrases lie within the pieces. Letters A to Z are
taken in lower case. Null and empty texts have no words.

A phrase is at most as frequent as any part of it. Three passes over the texts find
the frequent words, pairs and triples, and leave them as bit sets of a fixed
size that go to all tasks. The fourth takes, at each word, as many following words
as are joined by frequent pairs and triples. Those runs are counted exactly, as weighted
automata: each task builds one for each range of beginnings from its sorted runs,
the automata of a range are united and their weights summed, and the counts of a
phrase's parts are looked up in them. A bit may stand for several words, so the bit
sets let some rare runs through, but never drop a frequent one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.transducer import Sequence, Transducer, beginnings, union
from martlet.llm.words import BASE, Words, blocks, lowered, mix, split_words
from martlet.session import fresh_dir

LONGEST = 5
LEAST = 100
#: Bits of the sets of frequent words, pairs and triples. They take up 4 MB each.
BITS = 25
#: Hashes that a task gathers before it counts them.
HASHES_AT_ONCE = 1_000_000
#: Runs that a task gathers before it writes them out as automata.
AT_ONCE = 300_000
#: Words of all texts for each range of beginnings.
RANGE_WORDS = 4_000_000

ENDS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
BREAKS = ENDS | np.isin(np.arange(256), [*b" \t"])


def _pieces(texts: pa.Array, langs: list[str]) -> tuple[Words, np.ndarray, list[str]]:
    """The words of a block, with the number of their piece as text, the language of each word, and the languages.

    The same word has another hash in another language.
    """
    words = split_words(lowered(texts), BREAKS)
    names = sorted(set(langs))
    place = {name: i for i, name in enumerate(names)}
    lang = np.array([place[x] for x in langs], np.int64)[words.text]
    seeds = mix(np.array([crc32(x.encode()) for x in names], np.uint64) + BASE)
    piece = np.append(0, np.cumsum(ENDS[words.data]))[words.starts]
    words.hashes = mix(words.hashes + seeds[lang]) if len(lang) else words.hashes
    words.text = words.text * (len(words.data) + 1) + piece
    return words, lang, names


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, list[str]]]:
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for first, block in blocks(batch["text"]):
            yield _pieces(block, langs[first : first + len(block)])


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each two neighbours of a piece, and their hash."""
    first = np.flatnonzero(words.text[1:] == words.text[:-1])
    return first, mix(words.hashes[first] * BASE + words.hashes[first + 1])


def _triples(words: Words, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each three that two frequent pairs join, and their hash. joined: whether one joins a word to the next."""
    first = np.flatnonzero(joined[:-1] & joined[1:])
    pair = mix(words.hashes[first] * BASE + words.hashes[first + 1])
    return first, mix(pair * BASE + words.hashes[first + 2])


def _joined(words: Words, frequent_words: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Whether each word and the next are a frequent pair of frequent words."""
    often = _has(frequent_words, words.hashes)
    first, hashes = _pairs(words)
    joined = np.zeros(len(often), bool)
    joined[first] = often[first] & often[first + 1] & _has(frequent_pairs, hashes)
    return joined


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _frequent(counts: DataFrame, least: int) -> np.ndarray:
    """A set of hashes that occur often enough, as bits. counts: hash and n, partly counted."""
    bit = F.shiftrightunsigned("hash", 64 - BITS)
    often = counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    # Spark numbers bits from 1 and buckets of 32,768 bits too.
    parts = often.groupBy(F.bitmap_bucket_number(bit + 1).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits"))
    out = np.zeros(1 << (BITS - 3), np.uint8)
    for part, bits in parts.toArrow().to_pandas().itertuples(index=False):
        out[(part - 1) * 4096 : part * 4096] = np.frombuffer(bits, np.uint8)
    return out


def _counted(blocks: Iterable[np.ndarray]) -> Iterator[list[pa.Array]]:
    """Distinct hashes and how often each occurs, for many blocks together."""
    waiting, size = [], 0
    for hashes in chain(blocks, [None]):
        if hashes is not None:
            waiting.append(hashes)
            size += len(hashes)
        if size and (hashes is None or size >= HASHES_AT_ONCE):
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            yield [pa.array(found.view(np.int64)), pa.array(n)]
            waiting, size = [], 0


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _range(sequence: Sequence, ranges: int) -> int:
    """Sequences that agree in the language and the first two words share a range."""
    return crc32(b" ".join(sequence[:3])) % ranges


def _runs(words: Words, frequent_words: np.ndarray, frequent_pairs: np.ndarray, frequent_triples: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each distinct run, how often it occurs, and its first and last word at one place. Every frequent word counts as a run too."""
    joined = _joined(words, frequent_words, frequent_pairs)
    start, hashes = _triples(words, joined)
    goes_on = np.zeros(len(joined) + LONGEST, bool)  # from a pair to the word after it
    goes_on[start] = _has(frequent_triples, hashes)
    begins = np.flatnonzero(joined)
    last, going = begins + 1, np.ones(len(begins), bool)
    key = mix(words.hashes[begins] * BASE + words.hashes[last])
    for k in range(LONGEST - 2):
        going = going & goes_on[begins + k]
        last = last + going
        key = np.where(going, mix(key * BASE + words.hashes[last]), key)
    single = np.flatnonzero(_has(frequent_words, words.hashes))
    found, at, n = np.unique(np.concatenate([words.hashes[single], key]), return_index=True, return_counts=True)
    return found, n, np.concatenate([single, begins])[at], np.concatenate([single, last])[at]


class _Runs:
    """Counts of runs by hash. Each run's words are kept once, in the order in which runs were found."""

    def __init__(self) -> None:
        self.sequences: list[Sequence] = []
        self.hashes = np.empty(0, np.uint64)  # sorted, as are the next two
        self.counts = np.empty(0, np.int64)
        self.places = np.empty(0, np.int64)

    def add(self, hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Adds to the counts and returns which hashes are new; their sequences have to be appended in this order."""
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        known &= at < len(self.hashes)
        self.counts[at[known]] += n[known]
        at, new = at[~known], np.flatnonzero(~known)
        self.hashes = np.insert(self.hashes, at, hashes[new])
        self.counts = np.insert(self.counts, at, n[new])
        self.places = np.insert(self.places, at, len(self.sequences) + np.arange(len(new)))
        return new

    def counted(self) -> dict[Sequence, int]:
        return {self.sequences[i]: n for i, n in zip(self.places.tolist(), self.counts.tolist(), strict=True)}


def _automata(runs: dict[Sequence, int], ranges: int) -> pa.RecordBatch:
    parts = defaultdict(list)
    for sequence in sorted(runs):
        parts[_range(sequence, ranges)].append((sequence, runs[sequence]))
    built = [Transducer.build(part).dumps() for part in parts.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array(built, pa.binary())], ["range", "automaton"])


def count_phrases(documents: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame, int]:
    """Automata with the count of every word and phrase that occurs often enough, by range; words of each language; number of ranges."""
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()

        def hashes_of_words() -> Iterator[np.ndarray]:
            for words, lang, names in _blocks(batches):
                total.update(dict(zip(names, np.bincount(lang, minlength=len(names)).tolist(), strict=True)))
                yield words.hashes

        for hashes, n in _counted(hashes_of_words()):
            yield pa.RecordBatch.from_arrays([pa.nulls(len(n), pa.string()), hashes, n], ["lang", "hash", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.nulls(len(total), pa.int64()), pa.array(list(total.values()), pa.int64())], ["lang", "hash", "n"])

    counts = texts.mapInArrow(count_words, "lang string, hash long, n long").groupBy("lang", "hash").agg(F.sum("n").alias("n"))
    counts = _stored(counts, "word_counts")
    sizes = counts.where("lang is not null").select("lang", "n")
    frequent_words = _frequent(counts.where("hash is not null"), least)

    def pairs(words: Words) -> np.ndarray:
        often = _has(frequent_words, words.hashes)
        first, hashes = _pairs(words)
        return hashes[often[first] & often[first + 1]]

    def triples(words: Words) -> np.ndarray:
        return _triples(words, _joined(words, frequent_words, frequent_pairs))[1]

    def count(hashes_of: Callable[[Words], np.ndarray]) -> DataFrame:
        def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns in _counted(hashes_of(words) for words, _, _ in _blocks(batches)):
                yield pa.RecordBatch.from_arrays(columns, ["hash", "n"])

        return texts.mapInArrow(count_hashes, "hash long, n long")

    frequent_pairs = _frequent(count(pairs), least)
    frequent_triples = _frequent(count(triples), least)
    ranges = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _Runs()
        for words, lang, names in _blocks(batches):
            found, n, first, last = _runs(words, frequent_words, frequent_pairs, frequent_triples)
            new = runs.add(found, n)
            encoded, data = [x.encode() for x in names], words.data.tobytes()
            for name, start, end in zip(lang[first[new]].tolist(), words.starts[first[new]].tolist(), words.ends[last[new]].tolist(), strict=True):
                runs.sequences.append((encoded[name], *data[start:end].split()))
            if len(runs.sequences) > AT_ONCE:
                yield _automata(runs.counted(), ranges)
                runs = _Runs()
        yield _automata(runs.counted(), ranges)

    def unite(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        # Words count as they are; what follows them may lie in another range.
        sums = beginnings(union([Transducer.loads(x.as_py()) for x in rows["automaton"]]), least, shortest=3)
        return pa.table({"range": [key[0].as_py()], "automaton": pa.array([Transducer.build(sums).dumps()], pa.binary())})

    schema = "range long, automaton binary"
    return _stored(texts.mapInArrow(build, schema).groupBy("range").applyInArrow(unite, schema), "phrase_counts"), sizes, ranges


def collocations(documents: DataFrame, least: int = LEAST, most: int = 2000) -> DataFrame:
    """The most striking phrases of 2 to 5 words of each language: lang, rank, phrase, a, l, r, n and score.

    documents: text and lang. a is how often the phrase occurs, n the number of the
    language's words. Cut after its first words, the phrase has a beginning that
    occurs l times and a rest that occurs r times; score is 1000 a n / (l r),
    rounded down, at the cut where it is lowest. A phrase that never occurs outside
    a longer one is left out.
    """
    automata, sizes, ranges = count_phrases(documents, least)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each phrase its parts, to be looked up where they are counted, and the shorter phrases that it covers."""
        for batch in batches:
            for automaton in batch["automaton"]:
                rows = []
                for (lang, *words), a in Transducer.loads(automaton.as_py()).items():
                    phrase = b" ".join(words)
                    for k in range(1, len(words)):
                        for first, part in ((True, words[:k]), (False, words[k:])):
                            rows.append((_range((lang, *part), ranges), lang, phrase, a, k, first, b" ".join(part)))
                    for size in range(2, len(words)):
                        for at in range(len(words) - size + 1):
                            rows.append((None, lang, b" ".join(words[at : at + size]), a, None, None, None))
                columns = zip(*rows, strict=True) if rows else [()] * len(asked)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, asked, strict=True)], schema=asked)

    def answer(key: tuple[pa.Scalar, ...], parts: pa.Table, automata: pa.Table) -> pa.Table:
        counts = Transducer.loads(automata["automaton"][0].as_py())
        found = [counts.weight((lang, *part.split(b" "))) for lang, part in zip(parts["lang"].to_pylist(), parts["part"].to_pylist(), strict=True)]
        return parts.select(["lang", "phrase", "a", "k", "is_first"]).append_column("n", pa.array(found, pa.int64()))

    asked = pa.schema([("range", pa.int64()), ("lang", pa.binary()), ("phrase", pa.binary()), ("a", pa.int64()), ("k", pa.int32()), ("is_first", pa.bool_()), ("part", pa.binary())])
    rows = _stored(automata.mapInArrow(ask, "range long, lang binary, phrase binary, a long, k int, is_first boolean, part binary"), "phrase_parts")
    parts = rows.where("range is not null").groupBy("range").cogroup(automata.groupBy("range"))
    parts = parts.applyInArrow(answer, "lang binary, phrase binary, a long, k int, is_first boolean, n long")

    cuts = parts.groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("is_first"), F.col("n"))).alias("l"), F.max(F.when(~F.col("is_first"), F.col("n"))).alias("r"))
    cuts = cuts.withColumn("lang", F.col("lang").cast("string")).join(sizes, "lang")
    a, n, l, r = [f"cast({c} as decimal(19,0))" for c in ("a", "n", "l", "r")]
    cuts = cuts.withColumn("score", F.expr(f"(1000 * {a} * {n}) div ({l} * {r})"))
    phrases = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    covered = rows.where("range is null").groupBy(F.col("lang").cast("string").alias("lang"), "phrase").agg(F.max("a").alias("longer"))
    alone = phrases.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = alone.withColumn("rank", place).where(F.col("rank") <= most)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), F.col("phrase").cast("string").alias("phrase"), "a", "l", "r", "n", "score")
