"""Quality of texts by a factorisation machine over hashed words and statistics of form.

A text's features are the shares of its hashed words and a few numbers on how it
is written: length, letters, digits, signs, repetition. The score adds a weight
for each feature and, for each pair, the product of their factors. By the
sum-of-squares identity all pairs cost one pass over the features.

Null and empty texts have no words and get the score of their statistics alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martlet.llm.labelled import sample_texts, train_in_task
from martlet.llm.words import Words, blocks, split_words

BUCKETS = 1 << 16
FACTORS = 4
#: Texts of each label that a model is trained on at most.
PER_CLASS = 3000
STEPS = 80
RATE = 0.05
#: Pulls the weights and factors of words that training saw rarely towards zero.
DECAY = 1e-3

UPPER, DIGIT, SIGN, BAR, OTHER = range(5)
KIND = np.full(256, OTHER)
KIND[ord("A") : ord("Z") + 1] = UPPER
KIND[ord("0") : ord("9") + 1] = DIGIT
KIND[[ord(c) for c in "!\"#$%&*+/<=>?@\\^_`{}~[]()"]] = SIGN
KIND[ord("|")] = BAR


def statistics(words: Words) -> np.ndarray:
    """A row for each text, all between about 0 and 2."""
    counts = words.counts()
    sizes = np.bincount(words.text, words.ends - words.starts, words.n_texts)
    sums = np.zeros((OTHER, len(words.data) + 1))
    for kind in range(OTHER):
        np.cumsum(KIND[words.data] == kind, out=sums[kind, 1:])
    shares = [np.bincount(words.text, s[words.ends] - s[words.starts], words.n_texts) / np.maximum(sizes, 1) for s in sums]
    first, windows = words.windows(3)
    distinct = np.unique(np.column_stack([words.text[first].astype(np.uint64), windows]), axis=0)[:, 0].astype(np.int64)
    repeated = 1 - np.bincount(distinct, minlength=words.n_texts) / np.maximum(np.bincount(words.text[first], minlength=words.n_texts), 1)
    repeated[counts < 3] = 0
    return np.column_stack([np.ones(words.n_texts), np.log1p(counts) / 6, np.log1p(sizes / np.maximum(counts, 1)) / 2, *np.sqrt(shares), repeated])


@dataclass
class Features:
    """Values by text and feature; the statistics follow the word buckets."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    n_texts: int


def features(words: Words) -> Features:
    counts = words.counts()
    keys, times = np.unique(words.text * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    form = statistics(words)
    text = np.append(keys // BUCKETS, np.repeat(np.arange(len(form)), form.shape[1]))
    feature = np.append(keys % BUCKETS, np.tile(BUCKETS + np.arange(form.shape[1]), len(form)))
    return Features(text, feature, np.append(np.sqrt(times / counts[keys // BUCKETS]), form.ravel()), words.n_texts)


def _joined(parts: list[tuple[int, Features]]) -> Features:
    """The features of several blocks, each given with the row of its first text."""
    columns = zip(*[(x.text + first, x.feature, x.value) for first, x in parts], strict=True)
    return Features(*(np.concatenate(c) for c in columns), sum(x.n_texts for _, x in parts))


@dataclass
class Machine:
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each text, and its sums of factors."""
        linear = np.bincount(x.text, self.weights[x.feature] * x.value, x.n_texts)
        sums = np.empty((x.n_texts, FACTORS))
        for k in range(FACTORS):
            part = self.factors[x.feature, k] * x.value
            sums[:, k] = np.bincount(x.text, part, x.n_texts)
            linear += (sums[:, k] ** 2 - np.bincount(x.text, part**2, x.n_texts)) / 2
        return linear, sums

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(features(split_words(texts)))[0]))


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> Machine:
    """Both labels count alike, however many texts each has."""
    if len(set(labels)) < 2:
        size = BUCKETS + len(statistics(split_words(pa.array([""], pa.large_string())))[0])
        return Machine(np.zeros(size), np.zeros((size, FACTORS)))
    x = _joined([(first, features(split_words(block))) for first, block in blocks(texts)])
    size = int(x.feature.max(initial=BUCKETS)) + 1
    machine = Machine(np.zeros(size), np.random.default_rng(seed).normal(scale=0.01, size=(size, FACTORS)))
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    mean, square = np.zeros((size, FACTORS + 1)), np.zeros((size, FACTORS + 1))
    for step in range(1, STEPS + 1):
        logits, sums = machine.logits(x)
        error = ((1 / (1 + np.exp(-logits)) - labels) * balance)[x.text] * x.value
        slope = np.empty((size, FACTORS + 1))
        slope[:, 0] = np.bincount(x.feature, error, size)
        for k in range(FACTORS):
            slope[:, k + 1] = np.bincount(x.feature, error * (sums[x.text, k] - machine.factors[x.feature, k] * x.value), size)
        slope += DECAY * np.column_stack([machine.weights, machine.factors])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        machine.weights -= change[:, 0]
        machine.factors -= change[:, 1:]
    return Machine(machine.weights.astype(np.float32), machine.factors.astype(np.float32))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Callable[[pa.Array], np.ndarray]:
    """labels: doc_id and label, 1 for good. Returns a function that scores a block of texts."""
    return train_in_task(sample_texts(documents, labels, per_class), train)
