"""Reproducible random draws as column expressions.

A draw is a 64-bit hash of (seed, tag, row id), so every value depends only on
the seed, the column it feeds and the row it belongs to, never on partitioning
or on the order rows are processed. One tag per generated column keeps columns
independent of each other.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, tag: str, row_id: str | Column = "id") -> Column:
    """A non-negative 63-bit pseudo-random integer for this (seed, tag, row)."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.xxhash64(F.lit(seed), F.lit(tag), rid).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def uniform_int(seed: int, tag: str, low: int, high: int, row_id: str | Column = "id") -> Column:
    """An integer drawn uniformly from ``low``..``high``, both included."""
    return (F.lit(low) + F.pmod(draw(seed, tag, row_id), F.lit(high - low + 1))).cast("bigint")


def uniform_date(
    seed: int, tag: str, start: Column, end: Column, row_id: str | Column = "id"
) -> Column:
    """A date drawn uniformly between ``start`` and ``end``, both included."""
    span = F.datediff(end, start) + 1
    return F.date_add(start, F.pmod(draw(seed, tag, row_id), span.cast("bigint")).cast("int"))


def pick(seed: int, tag: str, words: list[str], row_id: str | Column = "id") -> Column:
    """One element of ``words`` drawn uniformly."""
    vocabulary = F.array(*[F.lit(w) for w in words])
    return F.element_at(vocabulary, uniform_int(seed, tag, 1, len(words), row_id).cast("int"))


def poisson(drawn: Column) -> Column:
    """A Poisson number of mean 1 from a draw: how often a member of a large sample is drawn again."""
    # The chances of at most 0, 1, 2, ... as places in the range of a draw; 16 is beyond its resolution.
    chances = [sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(16)]
    # As an argument the draw is computed once, not for each comparison.
    count = lambda d: reduce(add, [(d >= F.lit(int(chance * 2**63))).cast("int") for chance in chances])
    return F.transform(F.array(drawn), count)[0]
