"""Suffix arrays by linear grouping.

The longest Lyndon word that starts a suffix reaches up to the next smaller suffix. Phase one sorts suffixes into groups
with the same such word. It takes the groups in descending order; what remains before a member of the current group is
smaller, and the nearest one has its own word extended by the group's word, so it moves up to a new group. Phase two
walks through the finished part of the order and puts each suffix's left neighbours into the next places of their
groups. Both follow pointers to the previous smaller suffix; nothing is renamed and sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order. A suffix is smaller than any that it begins."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    by_symbol = np.argsort(symbols, kind="stable")
    ranked = symbols[by_symbol]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.diff(np.append(first, n))
    group = np.empty(n, np.int64)
    group[by_symbol] = np.repeat(first, sizes)
    place = np.empty(n, np.int64)
    place[by_symbol] = np.arange(n)
    size = np.zeros(n, np.int64)
    size[first] = sizes
    order, group, place, size = by_symbol.tolist(), group.tolist(), place.tolist(), size.tolist()

    # Suffixes whose group is still to come, as a linked list in text order; position -1 ends it on both sides.
    left, right = list(range(-1, n)), [*range(1, n), -1, 0]
    last = n - 1
    while last >= 0:
        start = group[order[last]]
        if start == last:
            i = order[last]
            before, after = left[i], right[i]
            right[before] = after
            left[after] = before
            last -= 1
            if before >= 0:
                old = group[before]
                size[old] -= 1
                if size[old]:
                    to = old + size[old]
                    other, at = order[to], place[before]
                    order[at], place[other] = other, at
                    order[to], place[before] = before, to
                    group[before] = to
                    size[to] = 1
                else:
                    size[old] = 1
            continue
        times: dict[int, int] = {}
        for i in sorted(order[start : last + 1]):
            before, after = left[i], right[i]
            right[before] = after
            left[after] = before
            if before >= 0:
                times[before] = times.get(before, 0) + 1
        last = start - 1
        extended = list(times)
        while extended:  # once for each time that the group's word follows
            for i in extended:
                old = group[i]
                size[old] -= 1
                to = old + size[old]
                other, at = order[to], place[i]
                order[at], place[other] = other, at
                order[to], place[i] = i, to
            for i in extended:
                to = group[i] + size[group[i]]
                times[i] -= 1
                group[i] = ~to
            for i in extended:
                group[i] = ~group[i]
                size[group[i]] += 1
            extended = [i for i in extended if times[i]]

    # ``left`` now holds the previous smaller suffix of each one.
    free = list(range(n))  # the next place of the group that starts there
    out = [-1] * n
    done = bytearray(n + 1)
    done[n] = 1  # for position -1

    def settle(i: int) -> None:
        while not done[i]:
            start = group[i]
            out[free[start]] = i
            free[start] += 1
            done[i] = 1
            i = left[i]

    settle(n - 1)
    for k in range(n):
        i = out[k] - 1
        if not done[i]:
            settle(i)
    return np.array(out)
