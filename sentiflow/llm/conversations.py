"""Prefix tree of conversations: which openings they share, and what sharing saves.

A conversation is a sequence of turns, and every distinct sequence of its first
turns is a node.  Tasks build z-fast tries of their conversations: the edges of
a compacted trie stand in a dictionary under one prefix each, that at the
"two-fattest" depth of the edge, so that a binary search over depths finds where
a new conversation leaves the trie.  Each full trie is expanded to plain nodes
with their sums, and equal nodes of all tries are added up.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.tables import bound_batches, stored

ROOT = bytes(16)  # stands for the sequence of no turns
TURNS_PER_TRIE = 200_000  # a trie that holds more is expanded, and another begun
NODES_PER_BATCH = 20_000
IDS_PER_PIECE = 50_000


def two_fattest(low: int, high: int) -> int:
    """The number in (``low``, ``high``] that is divisible by the largest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class Edge:
    """An edge of the compacted trie with the node at its lower end.

    It covers depths ``top`` + 1 to ``end`` of ``path``, the prefix digests of
    a conversation that runs through it; ``sizes`` are the bytes up to each depth.
    """

    __slots__ = ("parent", "top", "end", "path", "sizes", "children", "least", "sums")

    def __init__(self, parent: Edge | None, top: int, end: int, path: list[bytes], sizes: list[int]):
        self.parent, self.top, self.end, self.path, self.sizes = parent, top, end, path, sizes
        self.children: dict[bytes, Edge] = {}
        self.least: int | None = None
        self.sums = (0, 0)

    def handle(self) -> bytes:
        return self.path[two_fattest(self.top, self.end)]


class ZFastTrie:
    """Conversations by their prefix digests; ``path[d]`` stands for the first ``d`` turns."""

    def __init__(self):
        self.root = Edge(None, 0, 0, [ROOT], [0])
        self.handles: dict[bytes, Edge] = {}
        self.n_turns = 0

    def exit_edge(self, path: list[bytes]) -> Edge:
        """The lowest edge that ``path`` reaches, by binary search over the depths of handles."""
        low, high, edge = 0, len(path) - 1, self.root
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(path[depth])
            if found is None:
                high = depth - 1
            else:
                edge, low = found, found.end
        # The path may leave the next edge above its handle.
        while len(path) - 1 > edge.end and path[edge.end] == edge.path[edge.end]:
            below = edge.children.get(path[edge.end + 1])
            if below is None:
                break
            edge = below
        return edge

    def insert(self, path: list[bytes], sizes: list[int], member: int, sums: tuple[int, int]) -> None:
        """Add a conversation: ``member`` counts for the least id, and ``sums`` for the sums, of all its prefixes."""
        edge, last = self.exit_edge(path), len(path) - 1
        # Prefixes agree up to some depth and differ from there on.
        shared = bisect_left(range(edge.top + 1, min(edge.end, last) + 1), True,
                             key=lambda depth: path[depth] != edge.path[depth]) + edge.top
        if shared < edge.end:
            edge = self._split(edge, shared)
        if shared < last:
            leaf = Edge(edge, shared, last, path, sizes)
            edge.children[path[shared + 1]] = self.handles[leaf.handle()] = leaf
            edge = leaf
            self.n_turns += last
        edge.least = member if edge.least is None else min(edge.least, member)
        edge.sums = edge.sums[0] + sums[0], edge.sums[1] + sums[1]

    def _split(self, edge: Edge, depth: int) -> Edge:
        """Divide an edge below ``depth`` and return its upper part."""
        upper = Edge(edge.parent, edge.top, depth, edge.path, edge.sizes)
        del self.handles[edge.handle()]
        edge.parent.children[edge.path[edge.top + 1]] = upper
        upper.children[edge.path[depth + 1]] = edge
        edge.parent, edge.top = upper, depth
        self.handles[upper.handle()], self.handles[edge.handle()] = upper, edge
        return upper

    def nodes(self) -> Iterator[tuple]:
        """Every distinct prefix once: its digest, that of the one above, depth, bytes above, bytes, least member, sums."""
        order = [self.root]
        for edge in order:
            order.extend(edge.children.values())
        for edge in reversed(order):
            if up := edge.parent:
                up.least = edge.least if up.least is None else min(up.least, edge.least)
                up.sums = up.sums[0] + edge.sums[0], up.sums[1] + edge.sums[1]
            for depth in range(edge.top + 1, edge.end + 1):
                above = edge.sizes[depth - 1]
                yield (edge.path[depth], edge.path[depth - 1], depth, above, edge.sizes[depth] - above, edge.least, *edge.sums)
        if self.root.least is not None:
            yield ROOT, None, 0, 0, 0, self.root.least, *self.root.sums


PATH_DDL = "conv long, path array<binary>, sizes array<long>"
PATH = pa.schema([("conv", pa.int64()), ("path", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64()))])
NODE_DDL = "node binary, above binary, depth long, start long, size long, least long, sum_1 long, sum_2 long"
NODE = pa.schema([("node", pa.binary()), ("above", pa.binary()), *((n, pa.int64()) for n in (
    "depth", "start", "size", "least", "sum_1", "sum_2"))])


def _batches(rows: Iterator[tuple], schema: pa.Schema, weigh=lambda row: 1, most: int = NODES_PER_BATCH) -> Iterator[pa.RecordBatch]:
    """Rows as record batches, each closed when its rows weigh ``most``."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += weigh(row)
        if weight >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (conv, turn digest, bytes) rows: one row per conversation with its prefix digests."""
    def conversations():
        current, path, sizes = None, [], []
        for batch in batches:
            for conv, turn, size in zip(*(column.to_pylist() for column in batch.columns)):
                if conv != current:
                    if path:
                        yield current, path, sizes
                    current, path, sizes = conv, [ROOT], [0]
                if turn is not None:
                    path.append(blake2b(path[-1] + turn, digest_size=16).digest())
                    sizes.append(sizes[-1] + size)
        if path:
            yield current, path, sizes

    yield from _batches(conversations(), PATH, lambda row: len(row[1]))


def conversation_paths(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str,
                       also: DataFrame | None = None) -> DataFrame:
    """(conv, path, sizes) for each conversation: the digests and text bytes of its prefixes, from none of its turns to all.

    Texts are hashed before they are shuffled.  A conversation is one row of
    24 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"))).alias("digest"),
        F.octet_length(text).cast("long").alias("size"))
    if also is not None:
        rows = rows.unionByName(also.filter(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv")),
                                allowMissingColumns=True)
    ordered = rows.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "digest")
    return ordered.select("conv", "digest", "size").mapInArrow(_paths, PATH_DDL)


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (conv, path, sizes, value_1, value_2) rows: the nodes of their tries."""
    def nodes():
        trie = ZFastTrie()
        for batch in batches:
            for row in zip(*batch.columns):
                conv, path, sizes, one, two = (value.as_py() for value in row)
                trie.insert(path, sizes, conv, (one, two))
                if trie.n_turns >= TURNS_PER_TRIE:
                    yield from trie.nodes()
                    trie = ZFastTrie()
        yield from trie.nodes()

    yield from _batches(nodes(), NODE)


def summed_nodes(paths: DataFrame) -> DataFrame:
    """Every distinct prefix of (conv, path, sizes, value_1, value_2) rows, with its least conv and the sums of both values."""
    return (paths.mapInArrow(_tries, NODE_DDL).groupBy("node", "above", "depth", "start", "size")
            .agg(F.min("least").alias("conv"), F.sum("sum_1").alias("sum_1"), F.sum("sum_2").alias("sum_2")))


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (node, conv) rows: the ids of each node, comma-joined, in pieces of bounded length."""
    def pieces():
        current, ids = None, []
        for batch in batches:
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (node != current or len(ids) == IDS_PER_PIECE):
                    yield current, ids[0], ",".join(map(str, ids))
                    ids = []
                current = node
                ids.append(conv)
        if ids:
            yield current, ids[0], ",".join(map(str, ids))

    yield from _batches(pieces(), pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]),
                        lambda row: len(row[2]) // 20 + 1)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (node, ids) pieces: the SHA-256 of each node's pieces, comma-joined."""
    def digests():
        current, state = None, None
        for batch in batches:
            for node, ids in zip(*batch.columns):
                node = node.as_py()
                if state and node == current:
                    state.update(b",")
                else:
                    if state:
                        yield current, state.hexdigest()
                    current, state = node, sha256()
                state.update(ids.as_py().encode())
        if state:
            yield current, state.hexdigest()

    yield from _batches(digests(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def end_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256) for the nodes at which conversations end: the SHA-256 of their ids, ascending and comma-joined.

    Ids are first joined in slices of the sorted (node, conv) rows, so that a
    node where very many conversations end is spread over tasks, and the one
    task that hashes it reads a few long strings.
    """
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv")
    pieces = (ends.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv")
              .mapInArrow(_id_pieces, "node binary, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(_digests, "node binary, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", also: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), from the empty one of depth 0 to whole conversations.

    ``conv_id`` is the least id of the conversations that begin with it (its
    members), ``parent_conv_id`` that of the sequence one turn shorter,
    ``n_convs`` the members, ``n_children`` the sequences one turn longer,
    ``n_leaves`` those at or below it that nothing continues, ``saved_tokens``
    the text bytes that are not stored again when each node at or below it is
    kept once, and ``ends_sha256`` stands for the ids of the members that end there.

    Turns are taken in order of ``turn_col``, nulls first; equal turns follow
    each other in a fixed order, and repeated rows are turns of their own.  A
    null role or text counts as empty, and texts of any length are used whole.
    Rows without a conversation id belong to none.  Conversations without turns
    have no rows; those of ``also``, a table with the column ``conv_col``,
    count as members of the root.  Without any conversation there are no nodes.
    Columns not named here are not read.
    """
    bound_batches(turns.sparkSession)
    paths = stored(conversation_paths(turns, conv_col, turn_col, role_col, text_col, also))
    total = F.element_at("sizes", -1)
    nodes = stored(summed_nodes(paths.select("*", F.lit(1).cast("long").alias("value_1"), total.alias("value_2")))
                   .withColumnsRenamed({"sum_1": "n_convs", "sum_2": "bytes"}))
    children = nodes.filter("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, "n_children"))

    # Each node belongs to its least member, for which it and all nodes further down its path are new.
    new = nodes.groupBy("conv").agg(
        F.min("start").alias("new_from"), (F.max(F.col("start") + F.col("size")) - F.min("start")).alias("value_2"),
        (F.max_by("n_children", "depth") == 0).cast("long").alias("value_1"))
    new = stored(new)
    below = summed_nodes(paths.join(new, "conv").select("conv", "path", "sizes", "value_1", "value_2")).select(
        "node", F.col("sum_1").alias("n_leaves"), F.col("sum_2").alias("new_bytes"))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv").alias("parent_conv_id"))
    # Text bytes at or below the node: as often as members have them, less once for each distinct node.
    once = F.col("new_bytes") + F.col("new_from") - F.col("start")
    return (nodes.join(below, "node").join(new.select("conv", "new_from"), "conv")
            .join(end_digests(paths), "node", "left").join(parents, "above", "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("bytes") - F.col("n_convs") * F.col("start") - once).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
