"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are classified as smaller (S) or larger (L) than the next one.
The leftmost smaller suffixes are sorted first, by their substrings up to
the next such place and, where those are equal, recursively by the
substrings that follow; all others are then induced from them in two linear
scans.  A scan handles one first byte at a time, since what a bucket
induces goes to the same bucket or to later ones only.
"""

from __future__ import annotations

import numpy as np

from presskeep.llm.common import SpanHasher


def _dealt(places: np.ndarray, text: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Append each place to the list of its byte, in the given order."""
    if not len(places):
        return
    first = text[places]
    order = np.argsort(first, kind="stable")
    first = first[order]
    cuts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
    for start, part in zip(cuts, np.split(places[order], cuts[1:])):
        into[first[start]].append(part)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    buckets = int(text.max()) + 1
    large: list[list[np.ndarray]] = [[] for _ in range(buckets)]
    small: list[list[np.ndarray]] = [[] for _ in range(buckets)]
    starts: list[list[np.ndarray]] = [[] for _ in range(buckets)]
    _dealt(leftmost, text, starts)
    for byte in range(buckets):
        waiting = _joined(large[byte])
        large[byte] = []
        while len(waiting):
            large[byte].append(waiting)
            before = waiting[waiting > 0] - 1
            before = before[~smaller[before]]
            # A run of one byte induces within its own bucket, one place further each time.
            same = text[before] == byte
            _dealt(before[~same], text, large)
            waiting = before[same]
        before = _joined(starts[byte])
        before = before[before > 0] - 1
        _dealt(before[~smaller[before]], text, large)
    out = []
    # Nothing induces the end of the text.
    small[0].append(np.array([len(text) - 1]))
    for byte in range(buckets - 1, -1, -1):
        waiting = _joined(small[byte])
        small[byte] = []
        while len(waiting):
            small[byte].append(waiting)
            before = waiting[waiting > 0] - 1
            before = before[smaller[before]]
            same = text[before] == byte
            _dealt(before[~same], text, small)
            waiting = before[same]
        own = _joined(large[byte])[::-1]
        before = own[own > 0] - 1
        _dealt(before[smaller[before]], text, small)
        out += [_joined(small[byte]), own]
    return _joined(out)[::-1]


def rank_recursively(names: np.ndarray) -> np.ndarray:
    """The suffixes of a sequence of names in order: pairs of names get names, until all differ."""
    width = 1
    while True:
        order = np.argsort(names, kind="stable")
        ranked = names[order]
        if (ranked[1:] != ranked[:-1]).all():
            return order
        following = np.zeros(len(names), np.int64)
        following[:-width] = names[width:] + 1
        pairs = names * (int(names.max()) + 2) + following
        names = np.unique(pairs, return_inverse=True)[1]
        width *= 2


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``data`` (bytes) in lexical order."""
    n = len(data)
    if n < 2:
        return np.arange(n)
    # The end is smaller than any byte.
    text = np.r_[data.astype(np.int64) + 1, 0]
    differs = np.flatnonzero(text[1:] != text[:-1])
    at = np.searchsorted(differs, np.arange(n))
    smaller = np.r_[text[differs[at]] < text[differs[at] + 1], True]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    by_substring = induce(text, smaller, leftmost)
    is_leftmost = np.zeros(n + 1, bool)
    is_leftmost[leftmost] = True
    by_substring = by_substring[is_leftmost[by_substring]]
    ends = np.r_[leftmost[1:] + 1, n + 1]
    ends_of = np.zeros(n + 1, np.int64)
    ends_of[leftmost] = ends
    hashed = SpanHasher(np.r_[data, np.uint8(0)])(by_substring, np.minimum(ends_of[by_substring], n + 1))
    # Only the last substring reaches the end of the text.
    hashed[by_substring == leftmost[-1]] = 0
    new = np.r_[0, np.cumsum(hashed[1:] != hashed[:-1])]
    names = np.zeros(n + 1, np.int64)
    names[by_substring] = new
    if new[-1] + 1 < len(leftmost):
        by_substring = leftmost[rank_recursively(names[leftmost])]
    return induce(text, smaller, by_substring)[1:]


def common_prefixes(data: np.ndarray, left: np.ndarray, right: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``left`` and ``right``, pair by pair, up to ``most``."""
    padded = np.r_[data, np.zeros(most + 8, np.uint8)]
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    out = np.full(len(left), most)
    alive = np.arange(len(left))
    for at in range(0, most, 8):
        differ = words[left[alive] + at] != words[right[alive] + at]
        ended = differ.any(axis=1)
        out[alive[ended]] = np.minimum(most, at + differ[ended].argmax(axis=1))
        alive = alive[~ended]
    return np.minimum(out, np.minimum(len(data) - left, len(data) - right))
