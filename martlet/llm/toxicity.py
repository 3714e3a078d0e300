"""Toxicity of texts, from words that are embedded as bags of their character n-grams.

A word's vector is the mean of its n-grams' vectors, a passage's vector the mean
of its words' vectors, and a linear softmax turns it into a probability.
N-gram vectors and softmax are trained together. A misspelling that training
never saw shares most n-grams with the word it hides. A text is as toxic as its
most toxic passage, so a long text doesn't dilute an insult.

Null and empty texts have one empty passage and get its score. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.labelled import sample_texts, train_in_task
from martlet.llm.words import BASE, BYTE_VALUES, Words, mix, ranges, split_all, split_words

BUCKETS = 1 << 20
DIMENSIONS = 8
NGRAMS = (3, 4, 5)
#: Words of a passage. A shorter passage is filled up with zero vectors.
PASSAGE = 16
#: Distinct words whose n-grams are in memory together.
AT_ONCE = 50_000
#: Texts of each label that a model is trained on at most.
PER_CLASS = 3000
#: N-grams of fewer texts keep a zero vector.
MIN_TEXTS = 5
TURNS = 3
STEPS = 40
RATE = 1.0
SOFTMAX_RATE = 0.05
MOMENTUM = 0.9


def grams(words: Words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram buckets of the words at these places, the word of each, and how many each word has."""
    starts, sizes = words.starts[first], words.ends[first] - words.starts[first]
    # The words side by side, each between two marks.
    owner = np.repeat(np.arange(len(first)), sizes + 2)
    begins = np.cumsum(sizes + 2) - sizes - 2
    inside = np.arange(len(owner)) - begins[owner]
    letters = (inside > 0) & (inside <= sizes[owner])
    values = np.full(len(owner), BASE)
    values[letters] = BYTE_VALUES[words.data[(starts[owner] + inside - 1)[letters]]]
    buckets, owners = [], []
    for n in NGRAMS:
        whole = np.flatnonzero(inside + n <= sizes[owner] + 2)
        total = np.full(len(whole), n, np.uint64)
        for k in range(n):
            total = total * BASE + values[whole + k]
        buckets.append((mix(total) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[whole])
    owners = np.concatenate(owners)
    return np.concatenate(buckets), owners, np.bincount(owners, minlength=len(first))


def word_scores(words: Words, first: np.ndarray, of_bucket: np.ndarray) -> np.ndarray:
    """The mean over each word's n-grams."""
    out = np.empty(len(first))
    for at in range(0, len(first), AT_ONCE):
        buckets, owners, sizes = grams(words, first[at : at + AT_ONCE])
        out[at : at + AT_ONCE] = np.bincount(owners, of_bucket[buckets], len(sizes)) / sizes
    return out


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The passage of each word, and the text of each passage. Every text has a passage."""
    counts = words.counts()
    each = np.maximum(1, -(-counts // PASSAGE))
    begins = np.cumsum(each) - each
    place = np.arange(len(words.text)) - (np.cumsum(counts) - counts)[words.text]
    return begins[words.text] + place // PASSAGE, np.repeat(np.arange(words.n_texts), each)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float]:
    """For each n-gram bucket its part in the softmax's log-odds, and their constant."""
    if len(set(labels)) < 2:
        return np.zeros(BUCKETS, np.float32), -2.0 if not labels.any() else 2.0
    words = split_all(texts)
    _, first, own_word = np.unique(words.hashes, return_index=True, return_inverse=True)
    passage, owner = passages(words)

    # Start from how much likelier a bucket is in toxic texts, where that is no accident.
    seen = np.zeros((2, BUCKETS))
    pairs = np.unique(words.text * len(first) + own_word)
    texts_with = [np.bincount(pairs[labels[pairs // len(first)] == c] % len(first), minlength=len(first)) for c in (0, 1)]
    for at in range(0, len(first), AT_ONCE):
        buckets, owners, _ = grams(words, first[at : at + AT_ONCE])
        for c in (0, 1):
            seen[c] += np.bincount(buckets, texts_with[c][at : at + AT_ONCE][owners], BUCKETS)
    del pairs, texts_with, buckets, owners
    texts_of = np.array([(labels == 0).sum(), (labels == 1).sum()])
    expected = texts_of[1] * seen.sum(0) / len(labels)
    odds = np.log((seen[1] + 0.5) / (seen[0] + 0.5) * texts_of[0] / texts_of[1])
    odds[(seen[1] - expected) < 4 * np.sqrt(expected + 0.3)] = 0
    softmax = np.random.default_rng(seed).normal(size=DIMENSIONS) * PASSAGE**0.5
    vectors = np.outer(odds.astype(np.float32), (softmax / (softmax @ softmax) * PASSAGE).astype(np.float32))
    constant, mild = -2.0, np.empty(0, np.int64)

    order = np.argsort(passage, kind="stable")
    begins = np.searchsorted(passage[order], np.arange(len(owner) + 1))
    for _ in range(TURNS):
        # Each text teaches by its worst passage; those of other texts stay when the worst one changes.
        score = np.bincount(passage, word_scores(words, first, vectors @ softmax)[own_word], len(owner))
        ranked = np.lexsort((score, owner))
        worst = ranked[np.append(np.flatnonzero(np.diff(owner[ranked])), len(ranked) - 1)]
        mild = np.union1d(mild, worst[labels == 0])
        chosen = np.append(mild, worst[labels == 1])
        target = labels[owner[chosen]]
        weight = 0.5 / np.where(target == 1, target.sum(), (1 - target).sum())
        row, bucket, share = _entries(words, first, own_word, order, begins[chosen], begins[chosen + 1], seen.sum(0) >= MIN_TEXTS)
        used, bucket = np.unique(bucket, return_inverse=True)
        own, pace = vectors[used].astype(float), [0.0, 0.0, 0.0]
        for _ in range(STEPS):
            score = np.bincount(row, (own @ softmax)[bucket] * share, len(chosen)) + constant
            error = (1 / (1 + np.exp(-score)) - target) * weight
            slope = np.bincount(bucket, error[row] * share, len(used))
            pace = [MOMENTUM * v + g for v, g in zip(pace, (np.outer(slope, softmax), slope @ own, error.sum()), strict=True)]
            own, softmax, constant = own - RATE * pace[0], softmax - SOFTMAX_RATE * pace[1], constant - SOFTMAX_RATE * pace[2]
        vectors[used] = own
    return (vectors @ softmax).astype(np.float32), float(constant)


def _entries(words: Words, first: np.ndarray, own_word: np.ndarray, order: np.ndarray, begins: np.ndarray, ends: np.ndarray, common: np.ndarray) -> list[np.ndarray]:
    """For the n-grams of each passage: the passage, the bucket and its share in the passage's vector."""
    parts = []
    for start in range(0, len(begins), 1000):
        some = slice(start, start + 1000)
        member, at = ranges(begins[some], ends[some] - begins[some])
        used, word = np.unique(own_word[order[at]], return_inverse=True)
        buckets, owners, sizes = grams(words, first[used])
        buckets = buckets[np.argsort(owners, kind="stable")]
        entry, at = ranges((np.cumsum(sizes) - sizes)[word], sizes[word])
        keep = common[buckets[at]]
        entry, at = entry[keep], at[keep]
        share = 1 / (PASSAGE * sizes[word[entry]])
        parts.append(((member[entry] + start).astype(np.int32), buckets[at].astype(np.int32), share.astype(np.float32)))
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def probabilities(texts: pa.Array, of_bucket: np.ndarray, constant: float) -> np.ndarray:
    words = split_words(texts)
    _, first, own_word = np.unique(words.hashes, return_index=True, return_inverse=True)
    passage, owner = passages(words)
    score = np.bincount(passage, word_scores(words, first, of_bucket)[own_word], len(owner)) / PASSAGE + constant
    worst = np.maximum.reduceat(score, np.searchsorted(owner, np.arange(len(texts)))) if len(texts) else score
    return 1 / (1 + np.exp(-worst))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Callable[[pa.Array], np.ndarray]:
    """labels: doc_id and label, 1 for toxic. Returns a function that scores a block of lower-case texts."""
    of_bucket, constant = train_in_task(sample_texts(documents.withColumn("text", F.lower("text")), labels, per_class), train)
    return lambda block: probabilities(block, of_bucket, constant)
