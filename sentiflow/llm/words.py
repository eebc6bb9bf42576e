"""Words of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from sentiflow.llm.hashing import mix, prefix_sums, substring_hashes

END, START = 0xFF, 0xFE  # bytes that UTF-8 never uses: after a text, and before it
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[9, 10, 11, 12, 13, 32, END, START]] = True


def joined(views: list[np.ndarray], margin: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased texts in one buffer, each between ``margin`` start marks and an end mark, and where each begins."""
    lead, end = np.full(margin, START, np.uint8), np.full(1, END, np.uint8)
    data = np.concatenate([part for view in views for part in (lead, view, end)])
    sizes = np.array([len(view) + margin + 1 for view in views])
    return LOWER_CASE[data], np.cumsum(sizes) - sizes


def word_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a buffer of ``joined`` texts, and where it begins."""
    blank = IS_BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1  # the buffer begins and ends with marks
    starts, ends = edges[::2], edges[1::2]
    return substring_hashes(prefix_sums(data), starts, ends).view(np.int64), starts


def shingle_sets(views: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``width`` words.

    A text of fewer words has its whole sequence as the only run; one without words has none.
    """
    data, begins = joined(views)
    keys, starts = word_keys(data)
    keys = keys.view(np.uint64)
    first = np.searchsorted(starts, np.append(begins, len(data)))
    runs = np.zeros(max(0, len(keys) - width + 1), np.uint64)
    for i in range(width):
        runs = mix(runs + keys[i:i + len(runs)])
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= width:
            sets.append(np.unique(runs[a:b - width + 1]))
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for key in keys[a:b]:
                whole = mix(whole + key)
            sets.append(whole)
    return sets
