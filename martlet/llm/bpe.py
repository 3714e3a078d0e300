"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes.

A text is split into words by a pattern. Each distinct word starts as single
bytes; the adjacent pair whose union has the lowest rank is merged until no
union has a rank. Decoding joins the tokens' bytes.

Null texts count as empty and have no tokens. Invalid UTF-8 doesn't occur in
Spark strings; decoding returns binary, as any list of ids may cut a character.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martlet.llm.words import blocks

#: How these vocabularies split texts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct words whose tokens a task remembers; beyond it starts afresh.
REMEMBERED = 600_000
#: Longer words are merged one by one with a queue, in n log n steps.
LONG = 48


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks from a .tiktoken file, by default the 50k one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """For each pair of tokens whose union is a token: the union's rank, which is also its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.none = ranks, max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.none + right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.unions = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's union, or none."""
        keys = left * self.none + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.unions[at], self.none)

    def fold(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word as the bytes of an int32 array. All words take their next merge together."""
        out = [b""] * len(words)
        sizes: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if (rank := self.ranks.get(word)) is not None:
                out[i] = np.int32(rank).tobytes()
            elif len(word) > LONG:
                out[i] = np.array(_merge_long(word, self.ranks), np.int32).tobytes()
            else:
                sizes.setdefault(len(word), []).append(i)
        for size, rows in sizes.items():
            own = np.array(rows)
            parts = self.bytes[np.frombuffer(b"".join([words[i] for i in rows]), np.uint8).reshape(-1, size)]
            unions = self.of(parts[:, :-1], parts[:, 1:])
            while len(own):
                at = unions.argmin(1) if unions.shape[1] else np.zeros(len(own), np.int64)
                lowest = unions[np.arange(len(own)), at] if unions.shape[1] else np.full(len(own), self.none)
                done = lowest == self.none
                for i, tokens in zip(own[done].tolist(), parts[done].astype(np.int32), strict=True):
                    out[i] = tokens.tobytes()
                own, parts, unions, at, lowest = (x[~done] for x in (own, parts, unions, at, lowest))
                if not len(own):
                    break
                row, width = np.arange(len(own)), parts.shape[1] - 1
                keep = np.arange(width) + (np.arange(width) > at[:, None])
                parts = np.take_along_axis(parts, keep, 1)
                parts[row, at] = lowest
                unions = np.take_along_axis(unions, keep[:, : width - 1], 1) if width > 1 else unions[:, :0]
                for left in (at - 1, at):
                    some = (left >= 0) & (left < width - 1)
                    unions[row[some], left[some]] = self.of(parts[row[some], left[some]], parts[row[some], left[some] + 1])
        return out


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    n = len(word)
    after, before = list(range(1, n + 2)), list(range(-1, n))  # starts of the next and previous part
    queue = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapq.heapify(queue)

    def offer(start: int) -> None:
        if 0 <= start and after[start] < n:
            end = after[after[start]]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(queue, (rank, start, end))

    while queue:
        _, start, end = heapq.heappop(queue)
        middle = after[start]
        if middle >= n or middle == 0 or after[middle] != end:
            continue  # one of the two parts has changed since
        after[start], after[middle] = end, 0
        if end < n:
            before[end] = start
        offer(start)
        offer(before[start])
    out, at = [], 0
    while at < n:
        out.append(ranks[word[at : after[at]]])
        at = after[at]
    return out


class Encoder:
    """Encodes texts, remembering the tokens of what stands between two spaces."""

    def __init__(self, merges: Merges, pattern: str) -> None:
        self.merges, self.split, self.known = merges, regex.compile(pattern).findall, {}
        self.gap = regex.compile(r"\s\s").search

    def _encode(self, pieces: list[str]) -> list[bytes]:
        words = [self.split(piece) for piece in pieces]
        distinct = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        tokens = self.merges.fold([word.encode() for word in distinct])
        return [b"".join([tokens[distinct[word]] for word in own]) for own in words]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as the bytes of an int32 array."""
        # The pattern never looks past a space that stands alone, so such texts can be cut there.
        whole = [text for text in texts if self.gap(text)]
        found = dict(zip(whole, self._encode(whole), strict=True))
        cut = [None if text in found else text.split(" ") for text in texts]
        fresh = set().union(*[pieces[1:] for pieces in cut if pieces]) - self.known.keys()
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known.clear()
            fresh = set().union(*[pieces[1:] for pieces in cut if pieces])
        fresh = list(fresh)
        self.known.update(zip(fresh, self._encode([" " + piece for piece in fresh]), strict=True))
        firsts = iter(self._encode([pieces[0] for pieces in cut if pieces]))
        of = self.known.__getitem__
        return [b"".join([next(firsts), *map(of, pieces[1:])]) if pieces else found[text] for text, pieces in zip(texts, cut, strict=True)]


def encode(spark: SparkSession, text: Column, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """The ids of a text as array<int>. The ranks, a fixed number, are broadcast."""
    shared = spark.sparkContext.broadcast(Merges(ranks))

    @F.arrow_udf("array<int>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, pattern)
        for batch in batches:
            rows = [ids for _, texts in blocks(batch) for ids in encoder(texts.to_pylist())]
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return tokens(text)


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of an array of ids; null without an array. An id without a token is an error."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(shared.value, pa.binary())
        for batch in batches:
            pieces = pa.ListArray.from_arrays(batch.offsets, tokens.take(batch.values), mask=batch.is_null() if batch.null_count else None)
            yield pc.binary_join(pieces, b"")

    return joined(ids)
