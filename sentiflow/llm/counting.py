"""Counts of integer keys, gathered in sorted arrays."""

from __future__ import annotations

import numpy as np


class Counts:
    """Adds up arrays of keys, merging them whenever many have come in."""

    def __init__(self, most_waiting: int = 4_000_000):
        self.keys, self.n = np.empty(0, np.int64), np.empty(0, np.int64)
        self.most_waiting, self.waiting, self.n_waiting = most_waiting, [], 0

    def add(self, keys: np.ndarray) -> None:
        self.waiting.append(np.unique(keys, return_counts=True))
        self.n_waiting += len(self.waiting[-1][0])
        if self.n_waiting > self.most_waiting:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys so far, sorted, with their counts."""
        if self.waiting:
            keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
            n = np.concatenate([self.n, *(n for _, n in self.waiting)])
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], n[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            self.keys, self.n = keys[first], np.add.reduceat(n, first)
            self.waiting, self.n_waiting = [], 0
        return self.keys, self.n


SLOT_BITS = 22


def _slot(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)


def key_slots(keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """A hash table of the places of ``keys``; of those that share a slot the one seen most often has it."""
    slots, order = np.zeros(2**SLOT_BITS, np.int32), np.argsort(seen, kind="stable")
    slots[_slot(keys[order])] = order
    return slots


def places(wanted: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Where the ``wanted`` stand in the sorted ``keys``, or would stand; only those that miss their slot are searched for."""
    found = slots[_slot(wanted)]
    missed = np.flatnonzero(keys[found] != wanted)
    found[missed] = np.searchsorted(keys, wanted[missed])
    return found
