"""Suffix automata of sample texts as flat transition tables."""

from __future__ import annotations

import numpy as np


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Edges (state, symbol, next state) of the smallest automaton that reads exactly
    the substrings of ``symbols`` from state 0. It has fewer than twice as many states
    and three times as many edges as there are symbols."""
    edges: list[dict[int, int]] = [{}]
    links, lengths = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(edges)
        edges.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = links[at]
        if at >= 0:
            to = edges[at][symbol]
            if lengths[to] != lengths[at] + 1:
                # ``to`` also stands for longer strings, which keep it; the shorter get a state of their own.
                split = len(edges)
                edges.append(dict(edges[to]))
                links.append(links[to])
                lengths.append(lengths[at] + 1)
                links[to] = split
                while at >= 0 and edges[at].get(symbol) == to:
                    edges[at][symbol] = split
                    at = links[at]
                to = split
            links[new] = to
        last = new
    return np.array([(a, s, b) for a, out in enumerate(edges) for s, b in out.items()], np.int32).reshape(-1, 3)


def parsing_table(edges: np.ndarray, letters: int) -> np.ndarray:
    """Transitions of a greedy parse into longest known substrings: entry
    ``[state, symbol]`` is twice the next state, plus 1 where the symbol begins a new
    phrase. A symbol that no sample has is a phrase of its own."""
    states = int(edges[:, [0, 2]].max(initial=0)) + 1
    start = np.zeros(letters, np.int32)
    first = edges[edges[:, 0] == 0]
    start[first[:, 1]] = first[:, 2]
    table = np.tile(2 * start + 1, (states, 1)).astype(np.int32)
    inner = edges[edges[:, 0] != 0]
    table[inner[:, 0], inner[:, 1]] = 2 * inner[:, 2]
    return table
