"""Maximal repeats of byte strings, from the tree of common-prefix intervals of their suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Stands behind each string in the suffix array. UTF-8 has no such byte, and it sorts behind all others.
END = b"\xff" * 8


@dataclass(frozen=True)
class RepeatTree:
    """Places in suffix order, and what the scan of their common prefixes found.

    ``string`` and ``offset`` give each place, ``near`` the most bytes that it
    shares with another. A group is a maximal repeat:
    the first ``length`` bytes at all places from ``low`` to ``high`` are
    equal, and neither a byte on their left nor one on their right is shared
    by all. ``later`` lists places whose first ``reach`` bytes also start
    earlier, as far as they do.
    """

    string: np.ndarray
    offset: np.ndarray
    near: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    later: np.ndarray
    reach: np.ndarray


def suffix_array(strings: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """String, offset and preceding byte (-1 at the start) of all suffixes of ``least`` bytes or more in order, and the bytes each shares with the next.

    Prefix doubling ranks the suffixes by 8, 16, 32 bytes and so on; the same
    ranks then give the common prefixes, from the longest step to the shortest.
    """
    if not strings:
        return (np.empty(0, np.int64),) * 4
    sizes = np.array([len(s) for s in strings])
    begins = np.cumsum(sizes + len(END)) - sizes - len(END)
    data = np.frombuffer(END.join([*strings, END]), np.uint8)
    room = len(data) - len(END)
    owner = np.repeat(np.arange(len(sizes)), sizes + len(END))
    left = np.maximum((begins + sizes)[owner] - np.arange(room), 0)
    words = np.zeros(room, np.uint64)
    for at in range(8):
        words = words << np.uint64(8) | data[at : at + room]
    _, ranks, counts = np.unique(words, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - counts)[ranks]
    levels = [(8, ranks.astype(np.int32))]
    while True:
        # A rank counts the suffixes before it, so only ties are sorted again. Ties that have ended stay.
        width = levels[-1][0]
        tied = np.flatnonzero((np.bincount(ranks, minlength=room)[ranks] > 1) & (left >= width))
        if not len(tied):
            break
        longer = left[tied] > width
        behind = np.full(len(tied), room)
        behind[longer] = ranks[tied[longer] + width]
        keys = ranks[tied] << 32 | behind
        sort = np.argsort(keys)
        keys, tied = keys[sort], tied[sort]
        at = np.arange(len(tied))
        heads, parts = (np.maximum.accumulate(np.where(np.append(True, k[1:] != k[:-1]), at, 0)) for k in (keys >> 32, keys))
        ranks[tied] += parts - heads
        levels.append((2 * width, ranks.astype(np.int32)))
    order = np.flatnonzero(left >= least)
    order = order[np.argsort(ranks[order], kind="stable")]
    one, two = order[:-1], order[1:]
    most, shared = np.minimum(left[one], left[two]), np.zeros(max(len(order) - 1, 0), np.int64)
    steps = [(width, known) for width, known in reversed(levels)] + [(n, words >> np.uint64(64 - 8 * n)) for n in (4, 2, 1)]
    for width, known in steps:
        fits = np.flatnonzero(shared + width <= most)
        same = known[one[fits] + shared[fits]] == known[two[fits] + shared[fits]]
        shared[fits[same]] += width
    offset = order - begins[owner[order]]
    before = np.where(offset > 0, data[order - 1].astype(np.int64), -1)
    return owner[order], offset, before, np.append(shared, 0)[: len(order)]


def repeat_tree(strings: list[bytes], least: int) -> RepeatTree:
    """Maximal repeats of at least ``least`` bytes in different ``strings``, which stand in order of their places.

    One scan with a stack closes each interval of suffixes with a common
    prefix when a shorter one follows. An interval knows its earliest place and
    whether all its places have one byte on their left. Where two parts of an
    interval meet, the later of their earliest places repeats the other.
    """
    string, offset, before, shared = suffix_array(strings, least)
    near = np.maximum(shared, np.append(0, shared[:-1])[: len(shared)])
    kept = near >= least
    string, offset, near, before, shared = (x[kept] for x in (string, offset, near, before, shared))
    place = np.empty(len(string), np.int64)
    place[np.lexsort((offset, string))] = np.arange(len(string))
    groups, later, open_ = [], [], []
    at_place = np.argsort(place)
    for at, (first, left, following) in enumerate(zip(place.tolist(), before.tolist(), shared.tolist(), strict=True)):
        low = at
        while open_ and open_[-1][0] >= following:
            length, start, earliest, same = open_[-1]
            later.append((max(first, earliest), length))
            first, left, low = min(first, earliest), left if left == same else -1, start
            if length == following:
                open_[-1] = (length, low, first, left)
                break
            open_.pop()
            if left < 0:
                groups.append((low, at, length))
        else:
            if following >= least:
                open_.append((following, low, first, left))
    low, high, length = np.array(groups, np.int64).reshape(-1, 3).T
    places, reach = np.array(later, np.int64).reshape(-1, 2).T
    return RepeatTree(string, offset, near, low, high, length, at_place[places], reach)
