"""Sort suffixes by comparing hashes.

Two suffixes share a prefix of some length exactly if its hashes are equal, so
a binary search over lengths finds their common extension, and one comparison
takes a logarithmic number of steps. A merge sort on top of it orders many
small families of suffixes at once.
"""

from __future__ import annotations

import numpy as np

from watchkit.llm.hashing import prefix_hashes, span_hashes


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, up to ``length``, the suffixes at ``a`` and ``b`` share."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    for _ in range(length.bit_length()):
        middle = (low + high + 1) // 2
        same = span_hashes(prefix, a, a + middle) == span_hashes(prefix, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_families(data: np.ndarray, starts: np.ndarray, family: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by family and then by their first ``length`` bytes.

    Returns the order and, for each place in it, whether the suffix equals the
    one before it. All suffixes must have ``length`` bytes in ``data``.
    """
    prefix = prefix_hashes(data)
    order = np.argsort(family, kind="stable")
    first = np.flatnonzero(np.diff(family[order], prepend=family[order][:1] - 1))
    sizes = np.diff(np.append(first, len(order)))
    base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    width = 1
    while width < sizes.max(initial=0):
        here = np.flatnonzero(size > width)
        start, place = base[here], here - base[here]
        run = place // width
        other = (run ^ 1) * width
        low, high = np.zeros(len(here), np.int64), np.clip(size[here] - other, 0, width)
        on_left = run % 2 == 0
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            mine, theirs = starts[order[here[open_]]], starts[order[start[open_] + other[open_] + middle]]
            shared = common_extension(prefix, mine, theirs, length)
            at = np.minimum(shared, length - 1)
            # On equality the suffix of the left run stays in front.
            before = np.where(shared == length, ~on_left[open_], data[theirs + at] < data[mine + at])
            low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
        merged = order.copy()
        merged[start + run // 2 * 2 * width + place % width + low] = order[here]
        order, width = merged, 2 * width
    equal = np.zeros(len(order), bool)
    later = np.setdiff1d(np.arange(len(order)), first)
    equal[later] = common_extension(prefix, starts[order[later - 1]], starts[order[later]], length) == length
    same = np.flatnonzero(equal)
    windows = np.lib.stride_tricks.sliding_window_view(data, length) if len(data) >= length else data[:, None]
    for part in np.array_split(same, 1 + len(same) // 100_000):
        # Equal hashes are verified byte by byte.
        equal[part] = (windows[starts[order[part - 1]]] == windows[starts[order[part]]]).all(1)
    return order, equal
