"""Sets of word shingles, hashed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from watchkit.llm.hashing import mix, prefix_hashes, span_hashes
from watchkit.llm.storage import text_blocks

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, ends, first word of each text) of all words in a block of texts.

    Words are runs of anything but blanks, A-Z in lower case.
    """
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True  # words never run from one text into the next
    starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | cut[:-1]))
    ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | cut[1:])) + 1
    hashes = mix(span_hashes(prefix_hashes(LOWER[data]), starts, ends) ^ (ends - starts).astype(np.uint64))
    return hashes, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes) of every text's shingles of ``words`` words.

    A text with fewer words has one shingle of all its words; one without words
    has none.
    """
    for first, end, data, offsets in text_blocks(column):
        hashes, _, bounds = word_hashes(data, offsets)
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            joined = mix(joined + hashes[i : i + len(joined)])
        for row in range(first, end):
            a, b = bounds[row - first], bounds[row - first + 1]
            if b - a >= words:
                yield row, np.unique(joined[a : b - words + 1])
            else:
                whole = np.full(min(1, b - a), b - a, np.uint64)
                for h in hashes[a:b]:
                    whole = mix(whole + h)
                yield row, whole
