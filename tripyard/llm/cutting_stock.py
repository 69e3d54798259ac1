"""Cutting stock by column generation: which lengths share a sequence so that little room is left.

The linear program asks for the fewest sequences that hold every length as
often as it occurs. Its columns are patterns (how often each length appears in
one sequence); a knapsack prices new patterns until none lowers the count by
more than the tolerance. All sizes here depend on the number of length
classes, not on the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def valuable_patterns(lengths: np.ndarray, prices: np.ndarray, capacity: int,
                      least: float) -> tuple[float, Iterator[np.ndarray]]:
    """The highest value a pattern can have, and for each length the best pattern holding it, if worth over `least`.

    Unbounded knapsack by dynamic programming over the room left, most
    valuable pattern first.
    """
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        k = fitting[room]
        total = prices[:k] + best[room - lengths[:k]]
        i = total.argmax()
        if total[i] > best[room - 1] + 1e-12:
            best[room], chosen[room] = total[i], i
        else:
            best[room] = best[room - 1]
    filled = np.maximum.accumulate(np.where(chosen >= 0, np.arange(capacity + 1), 0))
    values = prices + best[capacity - lengths]

    def patterns() -> Iterator[np.ndarray]:
        for i in np.argsort(-values, kind="stable"):
            if values[i] <= least:
                return
            pattern, room = np.zeros(len(lengths)), capacity - lengths[i]
            pattern[i] = 1
            while filled[room]:
                item = chosen[filled[room]]
                pattern[item] += 1
                room = filled[room] - lengths[item]
            yield pattern

    return float(best[capacity]), patterns()


def solve_relaxation(lengths: np.ndarray, demand: np.ndarray, capacity: int,
                     tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, in fractions, within `tolerance` of the fewest sequences.

    New patterns are priced between the current prices and prices in
    proportion to length, which are close to the final ones when many short
    pieces can fill gaps. That needs far fewer steps than the current prices
    alone. A few hundred steps without an answer end the search: the plan then
    leaves more room but still holds everything.
    """
    n, fair = len(lengths), lengths / capacity
    patterns = np.diag((capacity // lengths).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    used, bound, pull = inverse @ demand, 0.0, 0.9
    for _ in range(4 * n):
        mixed = np.maximum(pull * fair + (1 - pull) * inverse.sum(0), 0)
        value, found = valuable_patterns(lengths, mixed, capacity, 0)
        bound = max(bound, mixed @ demand / max(value, 1e-9))
        if used.sum() <= bound * (1 + tolerance):
            break
        taken, helped = np.zeros(n, bool), False
        for pattern in found:
            if taken[pattern > 0].any() or inverse.sum(0) @ pattern <= 1 + 1e-6:
                continue
            taken |= pattern > 0
            helped = True
            change = inverse @ pattern
            falling = change > 1e-9
            ratio = np.full(n, np.inf)
            ratio[falling] = np.maximum(used[falling], 0) / change[falling]
            out = int(ratio.argmin())
            used -= ratio[out] * change
            used[out] = ratio[out]
            patterns[:, out] = pattern
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        if not helped:
            if pull < 1e-3:
                break
            pull /= 2
    return patterns, np.maximum(used, 0)


def fill_rest(lengths: np.ndarray, rest: np.ndarray, capacity: int) -> Iterator[np.ndarray]:
    """One pattern at a time for what rounding left over, the largest lengths first, each into the fullest fit."""
    rest = rest.copy()
    while rest.any():
        pattern, room = np.zeros(len(lengths), np.int64), capacity
        for i in np.flatnonzero(rest)[::-1]:
            take = min(rest[i], room // lengths[i])
            pattern[i] += take
            room -= take * lengths[i]
        rest -= pattern
        yield pattern


def plan_patterns(demand: np.ndarray, tolerance: float = 0.002) -> list[tuple[np.ndarray, int]]:
    """(pattern, copies) pairs that together hold each size 0, 1, ... exactly as often as `demand` says.

    The largest size fills a sequence.
    """
    capacity, sizes = len(demand) - 1, np.flatnonzero(demand)
    if not len(sizes):
        return []
    wanted = demand[sizes].astype(np.int64)
    patterns, used = solve_relaxation(sizes, wanted.astype(float), capacity, tolerance)
    plan, rest = [], wanted.copy()
    for i in np.argsort(-used, kind="stable"):
        pattern = patterns[:, i].astype(np.int64)
        inside = pattern > 0
        copies = int(min(used[i] + 1e-9, (rest[inside] // pattern[inside]).min()))
        if copies:
            plan.append((pattern, copies))
            rest -= copies * pattern
    plan += [(pattern, 1) for pattern in fill_rest(sizes, rest, capacity)]
    spread = [(np.zeros(capacity + 1, np.int64), copies) for _, copies in plan]
    for (whole, _), (pattern, _) in zip(spread, plan):
        whole[sizes] = pattern
    return spread


@dataclass(frozen=True)
class Share:
    """Pieces of one length, by rank, and their sequences: base + ((rank - from_rank) div bundle + shift) div each."""

    length: int
    from_rank: int
    to_rank: int
    bundle: int
    shift: int
    each: int
    base: int


def plan_sequences(counts: np.ndarray, steps: int = 256) -> list[Share]:
    """Where the pieces go, given how many pieces there are of each length; the last length fills a sequence.

    Lengths are rounded up to a 256th of a sequence. Short pieces of equal
    length are first bundled so that a bundle needs no rounding.
    """
    capacity = len(counts) - 1
    unit = -(-capacity // steps)
    items: list[list[tuple[int, int, int, int]]] = [[] for _ in range(capacity // unit + 1)]
    for length in np.flatnonzero(counts):
        length, count = int(length), int(counts[length])
        bundle = unit // math.gcd(length, unit) if length < 8 * unit and 8 * unit * unit <= capacity else 1
        whole = count // bundle * bundle if bundle > 1 else 0
        if whole:
            items[length * bundle // unit].append((length, 0, whole, bundle))
        if count > whole:  # a last size that is no whole number of units still fits one sequence
            items[min(-(-length // unit), len(items) - 1)].append((length, whole, count, 1))
    demand = np.array([sum((to - start) // bundle for _, start, to, bundle in size) for size in items])
    shares, base = [], 0
    for pattern, copies in plan_patterns(demand):
        for size in np.flatnonzero(pattern):
            each, shift = int(pattern[size]), 0
            while shift < copies * each:
                length, start, to, bundle = items[size].pop(0)
                taken = min((to - start) // bundle, copies * each - shift)
                shares.append(Share(length, start, start + taken * bundle, bundle, shift, each, base))
                shift += taken
                if start + taken * bundle < to:
                    items[size].insert(0, (length, start + taken * bundle, to, bundle))
        base += copies
    return shares
