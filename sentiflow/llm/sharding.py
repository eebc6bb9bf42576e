"""Shards of equal size from a k-d tree over document metadata.

The tree starts with all documents and splits each node, along the metadata
dimension in which it is widest, at the weighted quantile that gives both
sides their share of the bytes.  It ends when every leaf is one shard, so
documents with like metadata share shards while all shards hold the same bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.tables import read
from sentiflow.operators.sequence import sequence_number
from sentiflow.session import cut_lineage

N_SHARDS = 24
ROW_BYTES = 8  # stored with each text
DIMENSIONS = ("size", "source", "lang")

# A place along a dimension: 20 bits of the value, then 30 bits that order rows of one value.
VALUE_BITS, TIE_BITS = 20, 30
CUT_BUCKETS = 1024


def place(value: Column, kind: str, tie: Column) -> Column:
    """Where a row stands along one dimension; numbers keep their order, on a logarithmic scale."""
    most = 2**VALUE_BITS - 1
    if kind == "string":
        scaled = F.pmod(F.xxhash64(value), F.lit(most))
    else:
        scaled = F.least(F.log2(1 + F.abs(value.cast("double"))) * (most / 64), F.lit(most)).cast("long")
    return F.shiftleft(F.coalesce(scaled, F.lit(0)).cast("long"), TIE_BITS) + tie


class Tree:
    """Splits by node number: the children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``."""

    def __init__(self, n_shards: int):
        self.n_shards = {0: n_shards}
        self.first_shard = {0: 0}
        self.splits: dict[int, tuple[int, int]] = {}

    def unsplit(self) -> list[int]:
        return [i for i, n in self.n_shards.items() if n > 1 and i not in self.splits]

    def split(self, node: int, dimension: int, cut: int) -> None:
        """Rows placed below ``cut`` along ``dimension`` go left."""
        self.splits[node] = dimension, cut
        left = self.n_shards[node] // 2
        for child, shards, first in ((2 * node + 1, left, 0), (2 * node + 2, self.n_shards[node] - left, left)):
            self.n_shards[child], self.first_shard[child] = shards, self.first_shard[node] + first

    def node_of(self, places: Column) -> Column:
        """The lowest node that holds a row, reached by walking down from the root."""
        size = max(self.n_shards) + 1
        dimension = F.lit([self.splits.get(i, (-1, 0))[0] for i in range(size)])
        cut = F.lit([self.splits.get(i, (0, 2**62))[1] for i in range(size)])

        def down(node: Column, _: Column) -> Column:
            right = (F.get(places, F.get(dimension, node)) >= F.get(cut, node)).cast("int")
            return F.when(F.get(dimension, node) < 0, node).otherwise(2 * node + 1 + right)

        return F.aggregate(F.sequence(F.lit(1), F.lit(size.bit_length())), F.lit(0), down)


def _by_node(values: dict[int, int], node: Column) -> Column:
    return F.get(F.lit([values.get(i, 1) for i in range(max(values) + 1)]).cast("array<long>"), node)


def _find_cuts(rows: DataFrame, tree: Tree, along: dict[int, int], low: dict[int, int],
               high: dict[int, int]) -> dict[int, int]:
    """For each node the place that parts its bytes most nearly as its shards, found by narrowing histograms."""
    below, last, goal = dict.fromkeys(along, 0), dict.fromkeys(along, 0), {}
    node = tree.node_of(F.col("places")).alias("node")
    while max(high[i] - low[i] for i in along) > 1 or not goal:
        step = {i: max(1, -(-(high[i] - low[i]) // CUT_BUCKETS)) for i in along}
        at = F.get("places", _by_node(along, F.col("node")).cast("int")) - _by_node(low, F.col("node"))
        found = (rows.select("size", "places", node).filter(F.col("node").isin(list(along)))
                 .groupBy("node", F.floor(at / _by_node(step, F.col("node"))).alias("bucket"))
                 .agg(F.sum("size").alias("size"))
                 .filter(F.col("bucket").between(0, CUT_BUCKETS - 1)).orderBy("node", "bucket").collect())
        for i in along:
            sizes = [(r["bucket"], r["size"]) for r in found if r["node"] == i]
            goal.setdefault(i, sum(s for _, s in sizes) * (tree.n_shards[i] // 2) / tree.n_shards[i])
            for bucket, size in sizes:
                at_bucket, last[i] = low[i] + bucket * step[i], size
                if below[i] + size > goal[i]:
                    break
                below[i] += size
            low[i], high[i] = at_bucket, min(high[i], at_bucket + step[i])
    return {i: high[i] if 2 * (goal[i] - below[i]) > last[i] else low[i] for i in along}


def kd_tree(rows: DataFrame, n_dimensions: int, n_shards: int) -> Tree:
    """Split ``rows`` (size, places) until each leaf is one shard.  Only a few numbers a shard reach the driver."""
    tree = Tree(n_shards)
    while nodes := tree.unsplit():
        spans = (rows.groupBy(tree.node_of(F.col("places")).alias("node"))
                 .agg(*[f(F.get("places", F.lit(d))).alias(f"{name}{d}") for d in range(n_dimensions)
                        for name, f in (("min", F.min), ("max", F.max))]).collect())
        along, low, high = {}, {}, {}
        for span in spans:
            if (node := span["node"]) in nodes:
                along[node] = d = max(range(n_dimensions), key=lambda d: span[f"max{d}"] - span[f"min{d}"])
                low[node], high[node] = span[f"min{d}"], span[f"max{d}"] + 1
        cuts = _find_cuts(rows, tree, along, low, high) if along else {}
        for node in nodes:
            tree.split(node, along.get(node, 0), cuts.get(node, 0))
    return tree


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS, dimensions: tuple[str, ...] = DIMENSIONS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shard for every row (doc_id, size, text_crc32, shard, slot), with near-equal bytes in each.

    ``dimensions`` are metadata columns, and ``size``.  A null text is empty; a
    null in a dimension stands first.  Rows with equal metadata are told apart by
    a hash of their id, text and a row number, so one source or repeated row may
    hold most of the table.  ``slot`` numbers the rows of a shard from 0 without gaps.
    An empty table gives an empty one, and columns not named here are not read.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    kinds = {c: "string" if t == "string" else "number" for c, t in docs.dtypes}
    plain = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(data) + ROW_BYTES).cast("long").alias("size"),
                        F.crc32(data).alias("text_crc32"), F.monotonically_increasing_id().alias("row"),
                        *[F.col(d).alias(f"meta_{d}") for d in dimensions if d != "size"])
    tie = F.pmod(F.xxhash64("doc_id", "text_crc32", "row"), F.lit(2**TIE_BITS))
    places = [place(F.col("size" if d == "size" else f"meta_{d}"), "number" if d == "size" else kinds[d], tie)
              for d in dimensions]
    rows = cut_lineage(plain.select("doc_id", "size", "text_crc32", "row", F.array(*places).alias("places")))
    tree = kd_tree(rows, len(dimensions), n_shards)
    shard = _by_node(tree.first_shard, tree.node_of(F.col("places"))).cast("int")
    sharded = rows.select("doc_id", "size", "text_crc32", "row", shard.alias("shard"))
    return (sequence_number(sharded, ["shard"], ["row"], "slot").withColumn("slot", F.col("slot") - 1).drop("row"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard and its slot there; shards hold near-equal bytes."""
    return shard_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
