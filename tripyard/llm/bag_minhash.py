"""Signatures of multisets whose equal places estimate the weighted Jaccard similarity.

Every element owns Poisson processes, one for each doubling of its weight.
Their points carry a time, a level and a signature place. A set sees the points
below the weight it gives the element, and each place keeps the earliest time.
Two sets agree on a place with exactly the probability of their similarity.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit value for each 64-bit value."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(owners: np.ndarray, elements: np.ndarray, weights: np.ndarray, sets: int, places: int) -> np.ndarray:
    """One row of `places` times for each of the sets 0, 1, ...; an empty set has infinite times.

    owners, elements and weights state how often (at least once) each set holds
    an element.
    """
    found = np.full((sets, places), np.inf)
    total = np.bincount(owners, weights, sets)
    until = places * (np.log(places) + 4) / np.maximum(total, 1)  # by then nearly every place has a time
    open_sets = total > 0
    while open_sets.any():
        here = open_sets[owners]
        _fill(found, owners[here], elements[here], weights[here], until)
        open_sets &= np.isinf(found).any(1)
        until *= 2
    return found


def _fill(found: np.ndarray, owners: np.ndarray, elements: np.ndarray, weights: np.ndarray, until: np.ndarray) -> None:
    """Lower `found` by the points of all processes up to each set's time."""
    places = found.shape[1]
    doublings = np.ceil(np.log2(weights)).astype(int) + 1  # levels 0-1, 1-2, 2-4, 4-8, ... below the weight
    which = np.repeat(np.arange(len(owners)), doublings)
    k = np.arange(len(which)) - np.repeat(np.cumsum(doublings) - doublings, doublings)
    low = np.where(k > 0, 2.0 ** (k - 1), 0)
    rate = np.maximum(low, 1)
    owner, weight = owners[which], weights[which]
    seed = mixed(elements[which] ^ mixed(k.astype(np.uint64)))
    time, flat, done = np.zeros(len(which)), found.reshape(-1), 0
    while len(time):
        ahead = max(1, 8192 // len(time))  # points of a process worked out at once; they don't depend on it
        value = mixed(seed[:, None] + _STEP * np.arange(done, done + ahead, dtype=np.uint64))
        done += ahead
        gaps = -np.log(((value >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / rate[:, None]
        times = np.cumsum(np.concatenate([time[:, None], gaps], axis=1), axis=1)[:, 1:]
        early = times <= until[owner][:, None]
        row, column = np.nonzero(early)
        more, at = mixed(~value[row, column]), times[row, column]
        place = ((more >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        level = low[row] + rate[row] * ((more & np.uint64(0xFFFFFFFF)).astype(float) / 2.0 ** 32)
        inside = level < weight[row]
        np.minimum.at(flat, owner[row[inside]] * places + place[inside], at[inside])
        alive = early[:, -1]
        owner, weight, low, rate, seed, time = (
            x[alive] for x in (owner, weight, low, rate, seed, times[:, -1]))
