"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than ASCII white space, unless a caller names other breaks. Words are compared by
64-bit hashes, all computed together from running sums over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken in blocks of so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Each byte value, but A to Z as a to z.
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)
BASE = np.uint64(0x9E3779B97F4A7C15)
#: BASE times this is 1 modulo 2^64.
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all 64 bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def ranges(begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of ranges of integers, each with the place of its range."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] + begins[owner]


@dataclass
class Words:
    """starts and ends are places in data; text is the row of each word's text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of each run of n words of one text."""
        if len(self.hashes) < n:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = np.flatnonzero(self.text[n - 1 :] == self.text[: len(self.text) - n + 1])
        total = np.zeros(len(first), np.uint64)
        for k in range(n):
            total = total * BASE + self.hashes[first + k]
        return first, mix(total)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The place of a block's first text, and the block. Nulls become empty texts."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield start, texts[start:stop]
        start = stop


def lowered(texts: pa.Array) -> pa.Array:
    """Large strings without nulls, with the letters A to Z in lower case and all others as they are."""
    _, offsets, raw = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not raw or not len(texts):
        return texts
    # Texts may be a small part of a large buffer.
    data = LOWER[np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))


def split_words(texts: pa.Array, breaks: np.ndarray = SPACE) -> Words:
    """texts: a block of large strings without nulls. breaks: whether each byte value stands between words."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw and offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, starts, ends, text, hashes, len(texts))


def split_all(texts: pa.Array) -> Words:
    """The words of texts of up to 2 GB together. Only a block's running sums are in memory at a time."""
    data, parts, at = [], [], 0
    for first, block in blocks(texts):
        words = split_words(block)
        data.append(words.data)
        parts.append(((words.starts + at).astype(np.int32), (words.ends + at).astype(np.int32), words.text + first, words.hashes))
        at += len(words.data)
    if not parts:
        return split_words(pa.array([], pa.large_string()))
    return Words(np.concatenate(data), *(np.concatenate(x) for x in zip(*parts, strict=True)), len(texts))
