"""Suffix arrays by induced sorting, and common prefixes in text order, as array operations.

The text's suffixes are classed as larger or smaller than their right neighbour.  Substrings
between leftmost smaller suffixes are sorted by induction, named, and their sequence is
sorted in turn; the order of all suffixes then follows in one pass up and one pass down.
A pass handles one first letter at a time, with all its suffixes at once.
"""

from __future__ import annotations

import numpy as np


def _larger(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is larger than the next one; the last suffix counts as smaller."""
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    falls = np.r_[text[starts[1:]] < text[starts[:-1]], False]
    return np.repeat(falls, np.diff(np.r_[starts, len(text)]))


def _induced(text: np.ndarray, larger: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from the given order of leftmost smaller ones."""
    size = int(text.max()) + 1
    counts = np.bincount(text, minlength=size)
    ends = np.cumsum(counts)
    heads = ends - counts
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=size))

    def carried(found: np.ndarray, kind: bool) -> np.ndarray:
        before = found[found > 0] - 1
        return before[larger[before] == kind]

    def dealt(waiting: list[list[np.ndarray]], suffixes: np.ndarray) -> None:
        letters = text[suffixes]
        order = np.argsort(letters, kind="stable")
        letters, suffixes = letters[order], suffixes[order]
        cuts = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        for part in np.split(suffixes, cuts):
            if len(part):
                waiting[text[part[0]]].append(part)

    def whole_letter(letter: int, waiting: list[list[np.ndarray]], kind: bool) -> np.ndarray:
        """The letter's waiting suffixes, and those that they bring in before the same letter."""
        rows = waiting[letter]
        for row in rows:  # grows while it is walked through
            near = carried(row, kind)
            near = near[text[near] == letter]
            if len(near):
                rows.append(near)
        waiting[letter] = []
        return np.concatenate(rows) if rows else np.empty(0, dtype=np.int64)

    # Up: larger suffixes, each found from the one behind it.
    order = np.empty(len(text), dtype=np.int64)
    waiting: list[list[np.ndarray]] = [[] for _ in range(size)]
    larger_ends = heads.copy()
    for letter in range(size):
        own = whole_letter(letter, waiting, True)
        order[heads[letter]:heads[letter] + len(own)] = own
        larger_ends[letter] += len(own)
        seeded = seeds[seed_ends[letter - 1] if letter else 0:seed_ends[letter]]
        bring = carried(np.r_[own, seeded], True)
        dealt(waiting, bring[text[bring] != letter])
    # Down: smaller suffixes, from the largest on; the last suffix has no one behind it.
    waiting = [[] for _ in range(size)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    for letter in range(size - 1, -1, -1):
        own = whole_letter(letter, waiting, False)
        order[ends[letter] - len(own):ends[letter]] = own[::-1]
        bring = carried(np.r_[own, order[heads[letter]:larger_ends[letter]][::-1]], False)
        dealt(waiting, bring[text[bring] != letter])
    return order


def _sequence_order(names: np.ndarray) -> np.ndarray:
    """Suffixes of a sequence of names in order, by names of ever longer runs.

    In each step the runs double, and only runs that aren't told apart yet are sorted.
    """
    n, length = len(names), 1
    rank = np.unique(names, return_inverse=True)[1]
    # A rank is the place of the last of the runs that share it.
    rank = (np.cumsum(np.bincount(rank)) - 1)[rank]
    order = np.argsort(rank, kind="stable")
    while length < n:
        sorted_ranks = rank[order]
        shared = np.r_[sorted_ranks[1:] == sorted_ranks[:-1], False]
        shared[1:] |= shared[:-1]
        places = np.flatnonzero(shared)
        if not len(places):
            break
        runs = order[places]
        behind = np.where(runs + length < n, rank[np.minimum(runs + length, n - 1)] + 1, 0)
        own = np.lexsort((behind, rank[runs]))
        runs, behind = runs[own], behind[own]
        order[places] = runs
        last = np.r_[(rank[runs[1:]] != rank[runs[:-1]]) | (behind[1:] != behind[:-1]), True]
        at = np.flatnonzero(last)
        rank[runs] = places[at[np.searchsorted(at, np.arange(len(runs)))]]
        length *= 2
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of text in their order.

    text has small whole numbers and ends with a zero, which it has nowhere else.
    """
    larger = _larger(text)
    leftmost = np.flatnonzero(~larger[1:] & larger[:-1]) + 1
    if not len(leftmost):
        return _induced(text, larger, leftmost)
    ordered = _induced(text, larger, leftmost)
    marked = np.zeros(len(text), dtype=bool)
    marked[leftmost] = True
    ordered = ordered[marked[ordered]]
    # Equal substrings are neighbours now.  Each goes up to the start of the next one.
    ends = np.full(len(text), len(text), dtype=np.int64)
    ends[leftmost[:-1]] = leftmost[1:] + 1
    lengths = ends[ordered] - ordered
    same = np.r_[False, lengths[1:] == lengths[:-1]]
    at, step = np.flatnonzero(same), 0
    while len(at):
        going = lengths[at] > step
        differs = np.zeros(len(at), dtype=bool)
        here = at[going]
        differs[going] = text[ordered[here] + step] != text[ordered[here - 1] + step]
        same[at[differs]] = False
        at, step = at[going & ~differs], step + 1
    names = np.empty(len(text), dtype=np.int64)
    names[ordered] = np.cumsum(~same)
    return _induced(text, larger, leftmost[_sequence_order(names[leftmost])])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, by its start, the one before it in order and their common prefix's length.

    A suffix whose left neighbour is also the left neighbour of the one before shares one
    letter less than that does; only the others are compared.
    """
    n = len(text)
    before = np.full(n, n - 1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    first = before == 0
    first[0] = True
    first[1:] |= text[:-1] != text[np.maximum(before[1:], 1) - 1]
    starts = np.flatnonzero(first)
    shared = np.zeros(n, dtype=np.int64)
    going = starts
    while len(going):
        at = shared[going]
        going = going[text[going + at] == text[before[going] + at]]
        going = going[going != before[going]]
        shared[going] += 1
    last = np.repeat(starts, np.diff(np.r_[starts, n]))
    return before, np.maximum(shared[last] - (np.arange(n) - last), 0)
