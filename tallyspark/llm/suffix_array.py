"""Suffix sorting by grouping, in linear time and without recursion.

Suffixes are first grouped by their longest Lyndon prefix. Groups are taken in descending order; each member points
to the nearest earlier suffix of a lower group, and the suffixes pointed at move up within their own group, the more
pointers the further. Then the order is emitted group by group: each sorted suffix settles the place of the one
before it in the text and, along the same pointers, of that one's predecessors.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a sequence of positive integers, in lexicographic order."""
    text = np.append(np.asarray(symbols, np.int64), 0)  # an end below all symbols
    by_symbol = np.argsort(text, kind="stable")
    starts = np.flatnonzero(np.diff(text[by_symbol], prepend=-1))
    sizes = np.diff(np.append(starts, len(text)))
    slots, place = by_symbol.tolist(), np.empty(len(text), np.int64)
    place[by_symbol] = np.arange(len(text))
    group = np.repeat(starts, sizes)[place].tolist()  # of a suffix: the first slot of its group
    size, place = dict(zip(starts.tolist(), sizes.tolist(), strict=True)), place.tolist()

    lower = [-1] * len(text)
    end = len(text)
    while end:
        start = group[slots[end - 1]]
        pointers: dict[int, int] = defaultdict(int)
        for at in sorted(slots[start:end]) if end - start > 1 else slots[start:end]:
            to = at - 1
            while to >= 0 and group[to] >= start:
                to = lower[to]
            lower[at] = to
            if to >= 0:
                pointers[to] += 1
        movers: dict[tuple[int, int], list[int]] = defaultdict(list)
        for to, count in pointers.items():
            movers[-count, group[to]].append(to)
        for (_, old), moved in sorted(movers.items()) if len(movers) > 1 else movers.items():
            if len(moved) == size[old]:
                continue
            tail = old + size[old]
            size[old] -= len(moved)
            for at in moved:
                tail -= 1
                other, free = slots[tail], place[at]
                slots[free], place[other] = other, free
                slots[tail], place[at] = at, tail
            size[tail] = len(moved)
            for at in moved:
                group[at] = tail
        end = start

    order, free = [-1] * len(text), {start: start for start in size}
    order[0] = len(text) - 1
    settled = [False] * len(text)
    for i in range(len(text)):
        at = order[i] - 1
        while at >= 0 and not settled[at]:
            settled[at] = True
            order[free[group[at]]] = at
            free[group[at]] += 1
            at = lower[at]
    return np.array(order[1:], np.int64)
