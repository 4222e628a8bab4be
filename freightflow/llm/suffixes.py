"""Suffix arrays in linear time by grouping suffixes by their Lyndon prefix.

The longest prefix of a suffix that is a Lyndon word reaches exactly to the next
smaller suffix. First the suffixes are grouped by this prefix. Groups are
finished from the largest to the smallest; when one is finished, its word is
appended to the prefixes that end just before it, which are found over pointers
to the previous smaller suffix. Then the array is read from its smallest suffix
on: each entry tells the next free place in their groups to the suffixes whose
prefix ends there. Nothing is renamed or sorted recursively.
"""

from __future__ import annotations

from collections import defaultdict


def suffix_array(text: bytes | list[int]) -> list[int]:
    """The start positions of all suffixes of ``text`` in ascending order."""
    n = len(text)
    by_letter: dict[int, list[int]] = defaultdict(list)
    for i, letter in enumerate(text):
        by_letter[letter].append(i)

    # Unfinished groups form a chain from large to small. members[g] may still
    # name suffixes that have moved to another group since.
    letters = sorted(by_letter)
    members = [by_letter[letter] for letter in letters]
    lengths = [1] * len(letters)
    down, up = list(range(-1, len(letters) - 1)), [*range(1, len(letters)), -1]
    group_of = [0] * n
    for g, group in enumerate(members):
        for i in group:
            group_of[i] = g
    smaller = list(range(-1, n - 1))  # leads to the previous suffix of an unfinished group
    finished = bytearray(n)
    descending: list[list[int]] = []

    top = len(letters) - 1
    while top >= 0:
        own = [i for i in members[top] if group_of[i] == top]
        for i in own:
            finished[i] = 1
        copies: dict[int, int] = {}
        for i in own:
            p = smaller[i]
            while p >= 0 and finished[p]:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                copies[p] = copies.get(p, 0) + 1
        if own:
            descending.append(own)
        longer: dict[tuple[int, int], list[int]] = defaultdict(list)
        for p, k in copies.items():
            longer[group_of[p], -k].append(p)
        # The more copies of the word follow a prefix, the larger it becomes, so
        # the groups are put right above their old one from many copies to few.
        for (old, k), group in sorted(longer.items()) if len(longer) > 1 else longer.items():
            g = len(members)
            members.append(group)
            lengths.append(lengths[old] - k * lengths[top])
            down.append(old)
            up.append(up[old])
            down[up[old]] = g
            up[old] = g
            for p in group:
                group_of[p] = g
        top = down[top]

    ends: list[list[int]] = [[] for _ in range(n + 1)]
    free, start = [0] * len(members), 0
    for own in reversed(descending):
        group = group_of[own[0]]
        free[group] = start
        start += len(own)
        for i in own:
            ends[i + lengths[group]].append(i)
    order = [0] * n
    for at in range(-1, n):
        for i in ends[order[at] if at >= 0 else n]:
            group = group_of[i]
            order[free[group]] = i
            free[group] += 1
    return order
