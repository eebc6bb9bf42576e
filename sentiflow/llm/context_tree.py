"""Context-tree weighting of bytes, bit by bit, over sorted arrays of events.

An event is a byte after its last ``DEPTH`` bytes, as one integer: the nearest
byte comes first, then those before it, and last the byte itself.  Sorted events
thus hold the contexts in tree order, and taking off the farthest byte leads
from a context to the one above it.

For each beginning of a byte (up to seven bits) there is one tree, which predicts
the next bit.  Each context has a Krichevsky-Trofimov estimate from its counts,
and the weighted probability of its bits is half that of the estimate and half
the product of the contexts below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

DEPTH = 5
# The contexts of so many bytes divide the trees: what lies above them is small (65,536 contexts of 255 beginnings at
# most), and the part below each of them is worked out by one task.
TOP = 2
PART_SHIFT = 8 * (DEPTH + 1 - TOP)


def byte_events(data: np.ndarray) -> np.ndarray:
    """The event of each byte of a buffer whose texts have ``DEPTH`` start marks before them; those of the marks mean nothing."""
    codes = data.astype(np.int64)
    for back in range(1, DEPTH + 1):
        codes[back:] |= data[:-back].astype(np.int64) << 8 * (DEPTH + 1 - back)
    return codes


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln(gamma(x)) for x > 0 by Stirling's series, after moving x up by 8."""
    y = x + 8
    rising = x.copy()
    for k in range(1, 8):
        rising *= x + k
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(rising)


class Contexts(NamedTuple):
    """Sorted contexts of one depth: the known bits of the byte and the context as one integer, counts, and ln of the
    weighted probability of the counted bits."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    coded: np.ndarray


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the probability that the Krichevsky-Trofimov estimate gives to the counted bits."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def climb(below: Contexts, levels: int) -> tuple[Contexts, np.ndarray, np.ndarray, np.ndarray]:
    """Go ``levels`` bytes up from sorted contexts.

    Returns the contexts there, the place of each context of ``below`` among them,
    and two arrays: a one bit has the probability ``fixed + share * p`` if ``p`` is
    its probability in the context of ``below``.
    """
    at, place = below, np.arange(len(below.node))
    fixed, share = np.zeros(len(place)), np.ones(len(place))
    for _ in range(levels):
        node = at.node >> 8
        new = np.append(True, node[1:] != node[:-1])[:len(node)]
        first, up = np.flatnonzero(new), np.cumsum(new) - 1
        zeros, ones, parts = (np.add.reduceat(x, first) if len(first) else x for x in at[1:])
        own = _log_estimate(zeros, ones)
        coded = np.logaddexp(own, parts) - np.log(2)
        stay, place = np.exp(own - np.log(2) - coded), up[place]
        fixed = (stay * _one(zeros, ones))[place] + (1 - stay)[place] * fixed
        share = (1 - stay)[place] * share
        at = Contexts(node[first], zeros, ones, coded)
    return at, place, fixed, share


def bit_trees(events: np.ndarray, n: np.ndarray) -> Iterator[tuple[Contexts, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits, the trees of whole parts up to the contexts of ``TOP`` bytes.

    Yields those contexts, and for each event its place among them, its bit, and
    the probability of a one below them.
    """
    byte, context = events & 255, events >> 8
    for bit in range(8):
        node = ((1 << bit) | (byte >> (8 - bit))) << 8 * DEPTH | context
        is_one = (byte >> (7 - bit) & 1).astype(bool)
        nodes, own = np.unique(node, return_inverse=True)
        zeros, ones = (np.bincount(own, n * side, len(nodes)) for side in (~is_one, is_one))
        top, place, fixed, share = climb(Contexts(nodes, zeros, ones, _log_estimate(zeros, ones)), DEPTH - TOP)
        yield top, place[own], is_one, (fixed + share * _one(zeros, ones))[own]


def log_probabilities(events: np.ndarray, n: np.ndarray, tops: np.ndarray, fixed: np.ndarray, share: np.ndarray) -> np.ndarray:
    """log10 of the probability of each event's byte in its context; the last three describe all contexts of ``TOP`` bytes."""
    total = np.zeros(len(events))
    for top, place, is_one, below in bit_trees(events, n):
        at = np.searchsorted(tops, top.node)[place]
        one = fixed[at] + share[at] * below
        total += np.log10(np.where(is_one, one, 1 - one))
    return total
