"""Suffix arrays and common prefixes of byte strings in numpy."""

from __future__ import annotations

import numpy as np

WORD = 8  # bytes compared at once


def words_at(text: np.ndarray, size: int, kind: str = ">u8") -> np.ndarray:
    """The eight bytes from each of the first ``size`` positions on; ``text`` is padded."""
    return np.ndarray((size,), kind, text.data, 0, (1,))


def _sorted_groups(major: np.ndarray, minor: np.ndarray, members: np.ndarray,
                   bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``members`` ordered by ``major`` and ``minor``, and where either changes."""
    if 3 * bits < 64:  # sorting plain integers is several times faster than sorting indices
        packed = (major << bits | minor) << bits | members
        packed.sort()
        members, keys = packed & ((1 << bits) - 1), packed >> bits
        return members, np.concatenate([[True], keys[1:] != keys[:-1]])
    order = np.lexsort((minor, major))
    major, minor = major[order], minor[order]
    return members[order], np.concatenate([[True], (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])])


def suffix_array(text: np.ndarray, size: int) -> np.ndarray:
    """Start positions of the suffixes of ``text[:size]`` in sorted order.

    ``text`` (uint8) has eight bytes of padding.  Larsson-Sadakane refinement:
    suffixes are first sorted by their leading bytes; then each group that is still
    equal is sorted by the group that its members reach after the sorted length,
    which doubles that length.  Sorted groups are not touched again.
    """
    bits = size.bit_length()
    length = (64 - bits) // 8
    first = words_at(text, size).astype(np.uint64) >> np.uint64(64 - 8 * length) << np.uint64(bits)
    first |= np.arange(size, dtype=np.uint64)
    first.sort()
    order = (first & np.uint64((1 << bits) - 1)).astype(np.int64)
    first >>= np.uint64(bits)
    head = np.concatenate([[True], first[1:] != first[:-1]])
    rank = np.empty(size + 1, np.int64)
    rank[order] = np.flatnonzero(head)[np.cumsum(head) - 1]
    rank[size] = -1
    while True:
        alone = head & np.append(head[1:], True)
        places = np.flatnonzero(~alone)
        if not len(places):
            return order
        members = order[places]
        members, new = _sorted_groups(rank[members], rank[np.minimum(members + length, size)] + 1, members, bits)
        order[places], head[places] = members, new
        rank[members] = places[new][np.cumsum(new) - 1]
        length *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    depth: int) -> np.ndarray:
    """Common prefix length of each suffix with the one before it in ``order``, up to ``depth``.

    Kasai's scheme: going right by one position, the common prefix shrinks by one
    at most, so only new bytes are compared, eight at once.  The ranges from
    ``starts`` to ``ends`` are scanned side by side; suffixes outside them get 0.
    ``text`` has ``depth`` and eight bytes of padding.
    """
    size = len(order)
    words = words_at(text, size + depth, "<u8")
    before = np.empty(size, np.int64)
    before[order[0]], before[order[1:]] = -1, order[:-1]
    shared = np.zeros(size, np.int64)
    at, end, known = starts, ends, np.zeros(len(starts), np.int64)
    while len(at):
        other = before[at]
        known[other < 0] = 0
        growing = np.flatnonzero((other >= 0) & (known < depth))
        while len(growing):
            reached = known[growing]
            differ = words[at[growing] + reached] ^ words[other[growing] + reached]
            # Zero bits below the lowest difference, as whole bytes.
            equal = np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3
            known[growing] = reached = reached + equal
            growing = growing[(equal == WORD) & (reached < depth)]
        known = np.minimum(known, np.minimum(depth, size - np.maximum(at, other)))
        shared[at] = known
        live = at + 1 < end
        at, end, known = at[live] + 1, end[live], np.maximum(known[live] - 1, 0)
    return shared[order]


def find_prefixes(text: np.ndarray, heads: np.ndarray, other: np.ndarray, wanted: np.ndarray,
                  depth: int) -> np.ndarray:
    """Where the ``depth`` bytes at each ``wanted`` position of ``other`` stand among ``heads``.

    ``heads`` are positions in ``text`` in sorted order, found by binary search for
    all wanted strings at once.  Returns -1 for strings that are not there.
    """
    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Sign of the byte order of the strings at ``a`` in text and ``b`` in other."""
        sign = np.zeros(len(a), np.int8)
        for offset in [*range(0, depth - WORD, WORD), depth - WORD]:
            x, y = left[a + offset], right[b + offset]
            sign = np.where(sign == 0, (x > y).astype(np.int8) - (x < y).astype(np.int8), sign)
        return sign

    left, right = (words_at(t, len(t) - WORD).astype(np.uint64) for t in (text, other))
    # The first eight bytes narrow the range before whole strings are compared.
    leading, sought = left[heads], right[wanted]
    low, high = (np.searchsorted(leading, sought, side) for side in ("left", "right"))
    while (low < high).any():
        open_ = np.flatnonzero(low < high)
        middle = (low[open_] + high[open_]) // 2
        smaller = compare(heads[middle], wanted[open_]) < 0
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
    inside = np.flatnonzero(low < len(heads))
    inside = inside[leading[low[inside]] == sought[inside]]
    same = compare(heads[low[inside]], wanted[inside]) == 0
    found = np.full(len(wanted), -1)
    found[inside[same]] = low[inside[same]]
    return found
