"""Suffix arrays by linear grouping, without renaming symbols again and again.

Suffixes start out grouped by their first symbol. The groups are processed in descending
order. Each suffix of a group looks up the nearest suffix before it that belongs to a lower
group (its previous smaller suffix), and those found leave their own group for a new one just
above it, the further up the more suffixes of the processed group point to them. In the end a
group holds the suffixes that begin with the same longest Lyndon word. A second pass over the
groups in ascending order then puts every suffix into its place: whoever is placed tells where
the suffixes belong whose Lyndon word ends just before it.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (integers) in ascending order; a shorter one comes before those it begins."""
    if not len(symbols):
        return np.empty(0, np.int64)
    text = np.concatenate([symbols, [symbols.min() - 1]])  # the end comes before everything
    first, before = _lyndon_groups(text)
    return np.array(_emit(first, before))[1:]


def _lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix, the first place of its final group and its previous smaller suffix (-1: none)."""
    order = np.argsort(text, kind="stable")
    new = np.concatenate([[True], text[order[1:]] != text[order[:-1]]])
    starts = np.flatnonzero(new)
    of = np.empty(len(text), np.int64)
    of[order] = starts[np.cumsum(new) - 1]
    members, first = order.tolist(), of.tolist()  # suffixes by group; the group of each suffix
    place = np.argsort(order).tolist()
    size = dict(zip(starts.tolist(), np.diff(np.append(starts, len(text))).tolist()))
    before = [-1] * len(text)
    end = len(text)
    while end:
        start = first[members[end - 1]]
        pointed: Counter[int] = Counter()
        for suffix in sorted(members[start:end]):
            smaller = suffix - 1
            while smaller >= 0 and first[smaller] >= start:
                smaller = before[smaller]
            before[suffix] = smaller
            if smaller >= 0:
                pointed[smaller] += 1
        moving = defaultdict(list)
        for suffix, times in pointed.items():
            moving[-times, first[suffix]].append(suffix)
        for (_, group), leaving in sorted(moving.items()):
            size[group] -= len(leaving)
            target = group + size[group]
            size[target] = len(leaving)
            for at, suffix in enumerate(leaving, target):
                other, free = members[at], place[suffix]
                members[at], members[free] = suffix, other
                place[suffix], place[other] = at, free
                first[suffix] = target
        end = start
    return first, before


def _emit(first: list[int], before: list[int]) -> list[int]:
    """All suffixes in ascending order."""
    count = len(first)
    result, filled, placed = [0] * count, [0] * count, bytearray(count)
    result[0] = count - 1
    placed[count - 1] = 1
    for at in range(count):
        suffix = result[at] - 1
        while suffix >= 0 and not placed[suffix]:
            group = first[suffix]
            result[group + filled[group]] = suffix
            filled[group] += 1
            placed[suffix] = 1
            suffix = before[suffix]
    return result
