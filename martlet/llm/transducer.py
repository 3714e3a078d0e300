"""Counts of word sequences as weighted acyclic automata.

An automaton reads a sequence of labels and gives its weight. It is built from
sorted sequences in one pass: as soon as a state can get no more arcs, it is
replaced by an equal one, if there is one. So sequences share what they have in
common at both ends, and only the states of the last sequence are open.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

Sequence = tuple[bytes, ...]


class Transducer:
    """A state is its own weight and its arcs, each a label and the state it leads to. The last state is the start."""

    def __init__(self, states: list[tuple[int, tuple[tuple[bytes, int], ...]]]) -> None:
        self.states = states
        self._arcs: dict[int, dict[bytes, int]] = {}

    @classmethod
    def build(cls, weighted: Iterable[tuple[Sequence, int]]) -> Transducer:
        """weighted: distinct sequences with their weights, sorted."""
        states: list[tuple[int, tuple[tuple[bytes, int], ...]]] = []
        known: dict[tuple[int, tuple[tuple[bytes, int], ...]], int] = {}

        def closed(weight: int, arcs: list[tuple[bytes, int]]) -> int:
            state = (weight, tuple(arcs))
            place = known.get(state)
            if place is None:
                place = known[state] = len(states)
                states.append(state)
            return place

        weights: list[int] = [0]
        arcs: list[list[tuple[bytes, int]]] = [[]]
        last: Sequence = ()

        def close_to(depth: int) -> None:
            for at in range(len(last), depth, -1):
                arcs[at - 1].append((last[at - 1], closed(weights.pop(), arcs.pop())))

        for sequence, weight in weighted:
            shared = 0
            for a, b in zip(sequence, last, strict=False):
                if a != b:
                    break
                shared += 1
            close_to(shared)
            for _ in sequence[shared:]:
                weights.append(0)
                arcs.append([])
            weights[-1] += weight
            last = sequence
        close_to(0)
        states.append((weights[0], tuple(arcs[0])))
        return cls(states)

    def weight(self, sequence: Sequence) -> int:
        """0 for a sequence that isn't in the automaton."""
        at = len(self.states) - 1
        for label in sequence:
            arcs = self._arcs.get(at)
            if arcs is None:
                arcs = self._arcs[at] = dict(self.states[at][1])
            if label not in arcs:
                return 0
            at = arcs[label]
        return self.states[at][0]

    def items(self) -> Iterator[tuple[Sequence, int]]:
        """The sequences with their weights, sorted."""
        stack: list[tuple[Sequence, int]] = [((), len(self.states) - 1)]
        while stack:
            sequence, at = stack.pop()
            weight, arcs = self.states[at]
            if weight:
                yield sequence, weight
            for label, target in reversed(arcs):
                stack.append(((*sequence, label), target))

    def dumps(self) -> bytes:
        return pickle.dumps(self.states, pickle.HIGHEST_PROTOCOL)

    @classmethod
    def loads(cls, data: bytes) -> Transducer:
        return cls(pickle.loads(data))


def union(transducers: Iterable[Transducer]) -> Iterator[tuple[Sequence, int]]:
    """The sequences of all automata, sorted, each with the sum of its weights."""
    merged = heapq.merge(*[t.items() for t in transducers])
    for sequence, same in groupby(merged, itemgetter(0)):
        yield sequence, sum(weight for _, weight in same)


def beginnings(weighted: Iterable[tuple[Sequence, int]], least: int, shortest: int) -> Iterator[tuple[Sequence, int]]:
    """The beginnings of sorted sequences, sorted, each with the sum of the weights of all sequences that start so.

    Beginnings with a sum under least are left out, and so are those of fewer
    labels than shortest, unless they are sequences of their own: these keep their
    own weight.
    """
    last: Sequence = ()
    sums: list[int] = []
    # A beginning is known only after what follows it; those of one first label wait for it.
    waiting: list[tuple[Sequence, int]] = []

    def close_to(depth: int) -> None:
        for at in range(len(sums), depth, -1):
            total = sums.pop()
            if total >= least:
                waiting.append((last[:at], total))
            if at > shortest:
                sums[-1] += total

    for sequence, weight in weighted:
        shared = 0
        for a, b in zip(sequence, last, strict=False):
            if a != b:
                break
            shared += 1
        close_to(shared)
        if not shared:
            yield from sorted(waiting)
            waiting.clear()
        sums.extend([0] * (len(sequence) - shared))
        sums[-1] += weight
        last = sequence
    close_to(0)
    yield from sorted(waiting)
