"""Sorting of suffixes by the deep-shallow method.

Suffixes are first sorted on a few leading words of eight bytes, as multikey
quicksort does, one word at a time among those still tied.  Suffixes that agree
on all of these have long common prefixes; each such group is ordered by a
blind trie, which stores only branching bytes, so that adding a suffix takes
one walk and one comparison with a whole suffix.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 3


def as_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """The suffixes at ``starts``, cut or zero-padded to ``width`` bytes, as rows of big-endian 8-byte words."""
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    rows = padded[starts[:, None] + np.arange(width)]
    rows[np.arange(width) >= lengths[:, None]] = 0
    return rows.view(">u8").astype(np.uint64)


def common_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the common prefix of each pair of rows of words."""
    n_bytes = a.shape[1] * 8
    differs = a.astype(">u8").view(np.uint8) != b.astype(">u8").view(np.uint8)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), n_bytes)


def blind_trie_order(suffixes: list[int], n_bytes: int) -> list[int]:
    """The positions of ``suffixes``, numbers of ``n_bytes`` bytes, in ascending order."""
    top = 8 * n_bytes
    # A node is [depth, children by byte]; a leaf is [n_bytes, positions of equal suffixes].
    root: list = [n_bytes, [0]]
    for i, suffix in enumerate(suffixes[1:], 1):
        node = root
        while node[0] < n_bytes:
            children = node[1]
            node = children.get(suffix >> (top - 8 * node[0] - 8) & 255) or next(iter(children.values()))
        difference = suffix ^ suffixes[node[1][0]]
        if not difference:
            node[1].append(i)
            continue
        depth = (top - difference.bit_length()) // 8
        above, node = None, root
        while node[0] < depth:
            above, node = node, node[1][suffix >> (top - 8 * node[0] - 8) & 255]
        leaf = [n_bytes, [i]]
        byte = suffix >> (top - 8 * depth - 8) & 255
        if node[0] == depth:
            node[1][byte] = leaf
            continue
        below = node
        while below[0] < n_bytes:
            below = next(iter(below[1].values()))
        branch = [depth, {byte: leaf, suffixes[below[1][0]] >> (top - 8 * depth - 8) & 255: node}]
        if above is None:
            root = branch
        else:
            above[1][suffix >> (top - 8 * above[0] - 8) & 255] = branch
    order: list[int] = []
    stack = [root]
    while stack:
        depth, content = stack.pop()
        if depth == n_bytes:
            order += content
        else:
            stack += [content[byte] for byte in sorted(content, reverse=True)]
    return order


def sort_suffixes(words: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of words within their groups: the order, and each row's common bytes with the row before it.

    The first row of a group has -1 common bytes.
    """
    n, n_words = words.shape
    order = np.argsort(group, kind="stable")
    tied = np.append(False, group[order][1:] == group[order][:-1])
    for depth in range(min(SHALLOW_WORDS, n_words)):
        part = np.cumsum(~tied)
        among = np.flatnonzero(tied | np.append(tied[1:], False))
        rows = order[among]
        order[among] = rows = rows[np.lexsort((words[rows, depth], part[among]))]
        same = np.append(False, words[rows[1:], depth] == words[rows[:-1], depth])
        tied[among] &= same
    starts = np.flatnonzero(~tied)
    for first, beyond in zip(starts, np.append(starts[1:], n)):
        if beyond - first > 1:
            rows = order[first:beyond]
            rest = [int.from_bytes(r, "big") for r in words[rows, SHALLOW_WORDS:].astype(">u8").view("V%d" % (
                8 * (n_words - SHALLOW_WORDS))).ravel().tolist()] if n_words > SHALLOW_WORDS else []
            if rest:
                order[first:beyond] = rows[blind_trie_order(rest, 8 * (n_words - SHALLOW_WORDS))]
    common = np.full(n, -1)
    inner = np.flatnonzero(group[order][1:] == group[order][:-1]) + 1
    common[inner] = common_bytes(words[order[inner]], words[order[inner - 1]])
    return order, common
