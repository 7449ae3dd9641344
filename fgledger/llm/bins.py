"""How to fill bins with items of whole-numbered lengths, worked out on the histogram of lengths.

The fewest bins solve a linear program whose variables are configurations,
that is ways to fill one bin. It has too many to list, so multiplicative
weights solve it: every length has a price, which falls while the length is
covered beyond its share and rises while it lags; a knapsack over the prices
gives the best configuration around each length. The shares of configurations
are then rounded, and what is left goes where it fits best. The more items of
each length there are, the less is left.

The work depends on the capacity and the number of rounds, never on the number of items.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

#: Share of the bins that best fit alone has to save to be taken instead of the rounded program.
WORTHWHILE = 0.001

#: A way to fill a bin, as (length, count) pairs in ascending order.
Configuration = tuple[tuple[int, int], ...]


def _knapsack(price: np.ndarray) -> np.ndarray:
    """For each room up to the capacity, the highest value of lengths that fit in it."""
    lengths = np.flatnonzero(price > 0)
    worth = price[lengths]
    best = np.zeros(len(price))
    for room in range(1, len(price)):
        n = np.searchsorted(lengths, room, side="right")
        best[room] = max(best[room - 1], np.max(best[room - lengths[:n]] + worth[:n], initial=0))
    return best


def _fractions(counts: np.ndarray, capacity: int, rounds: int, rate: float) -> dict[Configuration, float]:
    """Shares of configurations that cover the counts but for what fits badly, by multiplicative weights."""
    shares: dict[Configuration, float] = defaultdict(float)
    covered = np.zeros(len(counts))
    size = np.arange(len(counts)) / capacity
    weight = np.ones(len(counts))
    for t in range(1, rounds + 1):
        due = counts * t / rounds - covered
        price = np.where(counts > 0, size * weight, 0)
        best = _knapsack(price)
        for length in np.flatnonzero(counts)[::-1]:
            while due[length] > 1e-6:
                held, room = Counter([int(length)]), capacity - int(length)
                while room:
                    fit = np.flatnonzero(due[:room + 1] > 1e-6)
                    if not len(fit):
                        break
                    item = int(fit[np.argmax(best[room - fit] + price[fit])])
                    held[item] += 1
                    room -= item
                if room:
                    break  # it waits for a better filling at a higher price, or for the end
                share = min(due[k] / v for k, v in held.items())
                shares[tuple(sorted(held.items()))] += share
                for k, v in held.items():
                    due[k] -= v * share
                    covered[k] += v * share
        lag = np.where(counts > 0, due / np.maximum(counts, 1) * rounds, 0)
        weight *= np.exp(rate * (np.minimum(lag, 4) - np.average(np.minimum(lag, 4), weights=counts)))
    return shares


def _fit(left: np.ndarray, groups: list[tuple[Counter, int]], capacity: int) -> list[tuple[Counter, int]]:
    """Put the lengths left, longest first, into the tightest room of these bins or new ones."""
    by_room: dict[int, list[tuple[Counter, int]]] = defaultdict(list)
    for held, n in groups:
        by_room[capacity - sum(k * v for k, v in held.items())].append((held, n))
    for length in np.flatnonzero(left)[::-1]:
        length, n = int(length), int(left[length])
        while n:
            room = min((r for r, own in by_room.items() if r >= length and own), default=None)
            if room is None:
                each = capacity // length
                held, bins = (Counter({length: each}), n // each) if n >= each else (Counter({length: n}), 1)
                by_room[capacity - length * held[length]].append((held, bins))
                n -= bins * held[length]
                continue
            held, bins = by_room[room].pop()
            used = min(bins, n)
            if bins > used:
                by_room[room].append((held, bins - used))
            by_room[room - length].append((held + Counter([length]), used))
            n -= used
    return [x for own in by_room.values() for x in own]


def fill_bins(histogram: dict[int, int], capacity: int, rounds: int = 48, rate: float = 0.05) -> list[tuple[Configuration, int]]:
    """Configurations and how many bins to fill by each, so that every item has its place.

    ``histogram`` gives the number of items of each length from 1 to ``capacity``.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    left, groups = counts.copy(), []
    for config, share in sorted(_fractions(counts, capacity, rounds, rate).items(), key=lambda x: (-x[1], x[0])):
        n = min(int(share + 1e-6), *(int(left[k]) // v for k, v in config))
        if n:
            groups.append((Counter(dict(config)), n))
            for k, v in config:
                left[k] -= n * v
    rounded, plain = _fit(left, groups, capacity), _fit(counts, [], capacity)
    # With few items of each length, much is left after rounding, and best fit alone can save bins.
    size = [sum(n for _, n in x) for x in (rounded, plain)]
    best = plain if size[1] * (1 + WORTHWHILE) < size[0] else rounded
    return [(tuple(sorted(held.items())), n) for held, n in best]
