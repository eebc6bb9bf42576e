"""Groups of near-duplicate documents: a Jaccard join on word shingles.

Two documents link when their sets of five-word runs overlap by 80 % of their
union.  Documents with equal sets form one class and are joined as one.  Each
class files its rarest fifth of shingles in inverted lists: classes that link
share a certain number of those (``least_shared``), so the candidates are the
answers of a T-occurrence search.  The search merges the short lists with a heap
and only probes the long ones (DivideSkip).  Whole sets then confirm each link.

A crowd of near copies shares its lists, and comparing all of its pairs would
grow with its square.  So each list first names one leader, and every class is
compared with the leader that it shares most with; a few turns of this, with
other leaders each time, join a crowd.  Leaders are the classes with the fewest
shingles of their own, as these stand in the middle of their crowd and link with
most of it.  After that, lists matter only between
classes that are not joined yet, and there every pair is searched.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.components import connected_components
from sentiflow.llm.tables import NO_ID, byte_views, free_name, groups_of_bytes, pack_texts, read, stored, unpacked_views
from sentiflow.llm.words import shingle_sets

WIDTH = 5
PERCENT = 80
# Shingles in this share of the documents of a partition count as common and are filed last.
COMMON_SHARE = 0.0005
BUCKETS = 2**22
# Turns with leaders go on while they join at least this share of the classes that are still apart.
WORTHWHILE = 0.01
# Texts that a worker unpacks at once.
ROWS_AT_ONCE = 100
# Partners of one class that are searched and compared in one task.
PARTNERS_PER_TASK = 2000


def links(shared: int, a: int, b: int) -> bool:
    """Whether sets of ``a`` and ``b`` elements with ``shared`` common ones are similar enough."""
    return 100 * shared >= PERCENT * (a + b - shared)


def filed(n):
    """How many of a set's ``n`` shingles are filed, the rarest first: links need the rest and one more."""
    return n - -(-PERCENT * n // 100) + 1


def least_shared(a, b):
    """How many filed shingles two linked sets have in common at least.

    Their overlap is at least PERCENT / (100 + PERCENT) of both sizes together.
    Beyond the point where the first of the two stops filing, at most the rest of
    that set can be common.
    """
    overlap = -(-PERCENT * (a + b) // (100 + PERCENT))
    return np.maximum(1, overlap - np.maximum(a - filed(a), b - filed(b)))


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    return int(np.add.reduce(shingles * (shingles | np.uint64(1)))) - 2**63


def _sets(batches: Iterator[pa.RecordBatch], views_of=byte_views) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Each text of the last column as (its batch, its row there, its shingles)."""
    for whole in batches:
        for at in range(0, len(whole), ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            views = views_of(batch.column(batch.num_columns - 1))
            for a, b in groups_of_bytes(views):
                for i, shingles in enumerate(shingle_sets(views[a:b], WIDTH), a):
                    yield batch, i, shingles


def common_buckets(docs: DataFrame) -> np.ndarray:
    """Which of a fixed number of shingle buckets hold shingles of a large share of documents.

    It only decides the order in which shingles are filed, so a rare shingle in
    a common bucket costs time, not links.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n_docs = np.zeros(BUCKETS, np.int32), 0
        for _, _, shingles in _sets(batches):
            counts[shingles & np.uint64(BUCKETS - 1)] += 1
            n_docs += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts > max(5, COMMON_SHARE * n_docs)))], ["bucket"])

    found = docs.select("text").mapInArrow(tally, "bucket long").distinct().toArrow()
    common = np.zeros(BUCKETS, bool)
    common[found["bucket"].to_numpy()] = True
    return common


def file_classes(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Inverted lists of the shingles that two or more classes file, as rows (shingle, class, size)."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, seen = [], set()

        def ready() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)),
                 *(pa.array(np.repeat(np.array([r[k] for r in rows], np.int64), [len(r[0]) for r in rows]))
                   for k in (1, 2))], ["shingle", "class", "size"])

        for _, _, shingles in _sets(batches):
            key = class_of(shingles) if len(shingles) else None
            if key is None or key in seen:
                continue
            seen.add(key)
            is_common = shared.value[shingles & np.uint64(BUCKETS - 1)]
            rarest = np.concatenate((shingles[~is_common], shingles[is_common]))[:filed(len(shingles))]
            rows.append((rarest, key, len(shingles)))
            if len(rows) == 2000:
                yield ready()
                rows = []
        if rows:
            yield ready()

    def shared_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows in order of shingle and class: those of lists with more than one class."""
        head, given, last = (None, 0, 0), False, None  # the current list's first row, whether it is out; the last class
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(3)]
            shingle, key = columns[:2]
            new = np.append(True, (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1]))
            if len(key) and head[0] == shingle[0] and last == key[0]:
                new[0] = False
            columns = [c[new[:len(c)]] for c in columns]
            if not len(columns[0]):
                continue
            goes_on = head[0] == columns[0][0]
            if goes_on:  # the list's first row comes again at its head
                columns = [np.append(v, c) for v, c in zip(head, columns)]
            shingle, key, size = columns
            first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
            length = np.diff(np.append(first, len(shingle)))
            use = np.repeat(length > 1, length)
            use[0] &= not (goes_on and given)
            head, given, last = (shingle[first[-1]], key[first[-1]], size[first[-1]]), length[-1] > 1, key[-1]
            yield pa.RecordBatch.from_arrays([pa.array(c[use]) for c in columns], ["shingle", "class", "size"])

    rows = docs.select("text").mapInArrow(file, "shingle long, class long, size long")
    return stored(rows.repartition("shingle").sortWithinPartitions("shingle", "class")
                       .mapInArrow(shared_ones, "shingle long, class long, size long"))


def occurring(lists: list[list[int]], least: int) -> list[tuple[int, int]]:
    """The numbers that stand in at least ``least`` of the sorted lists, with how many lists have them.

    The longest lists, fewer than ``least``, are set aside.  What the others do not
    name often enough to reach ``least`` with all of those is skipped; the rest is
    looked up in them.
    """
    lists = sorted(lists, key=len)
    n_long = min(least - 1, int(least / (0.01 * np.log2(1 + len(lists[-1])) + 1))) if lists else 0
    short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
    found = []
    for number, times in groupby(heapq.merge(*short)):
        n = sum(1 for _ in times)
        if n + n_long >= least:
            for one in long:
                at = bisect_left(one, number)
                n += at < len(one) and one[at] == number
            if n >= least:
                found.append((number, n))
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (query, part, query_size, shingle, class, size) in order: the pairs that share enough shingles."""
    def answer(query: int, query_size: int, shingle: np.ndarray, key: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        classes, first, number = np.unique(key, return_index=True, return_inverse=True)
        needed = least_shared(np.int64(query_size), size[first])
        cuts = np.flatnonzero(shingle[1:] != shingle[:-1]) + 1
        found = occurring([part.tolist() for part in np.split(number, cuts)], int(needed.min()))
        good = [i for i, n in found if n >= needed[i]]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(good), query)), pa.array(classes[good]), pa.array(
            [n for i, n in found if n >= needed[i]], pa.int64())], ["a", "b", "n"])

    held: list[tuple] = []
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(6)]
        cuts = np.flatnonzero((columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])) + 1
        for part in zip(*(np.split(c, cuts) for c in columns)):
            if held and len(part[0]) and (held[-1][0][0], held[-1][1][0]) != (part[0][0], part[1][0]):
                whole = [np.concatenate(c) for c in zip(*held)]
                yield answer(whole[0][0], whole[2][0], *whole[3:])
                held = []
            if len(part[0]):
                held.append(part)
    if held:
        whole = [np.concatenate(c) for c in zip(*held)]
        yield answer(whole[0][0], whole[2][0], *whole[3:])


def search(rows: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) with their number of common shingles ``n``, from rows (query, query_size, shingle, class, size):
    the lists of each query's shingles.

    The partners of a query with many are dealt out to several tasks.
    """
    fits = (100 * F.least("size", "query_size") >= PERCENT * F.greatest("size", "query_size"))
    rows = rows.filter(fits & (F.col("class") != F.col("query")))
    crowds = (rows.groupBy("query", "shingle").agg(F.count("*").alias("n")).groupBy("query").agg(F.max("n").alias("n"))
              .filter(F.col("n") > PARTNERS_PER_TASK))
    part = F.pmod(F.xxhash64("class"), F.coalesce(F.ceil(F.col("n") / PARTNERS_PER_TASK), F.lit(1)))
    return (rows.join(crowds, "query", "left")
            .select("query", part.alias("part"), "query_size", "shingle", "class", "size")
            .repartition("query", "part").sortWithinPartitions("query", "part", "shingle", "class")
            .mapInArrow(_search, "a long, b long, n long"))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (query, part, class, text), each query's own text first: the pairs whose whole sets link."""
    query, own = None, None
    a: list[int] = []
    b: list[int] = []
    for batch, i, shingles in _sets(batches, unpacked_views):
        this, other = batch.column(0)[i].as_py(), batch.column(2)[i].as_py()
        if other == this:
            query, own = this, shingles
        elif query == this and links(len(np.intersect1d(own, shingles, assume_unique=True)), len(own), len(shingles)):
            a.append(this)
            b.append(other)
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def with_hashes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The packed ``texts`` whose hash may be among those ``wanted``.

    The filter is a table of 2**26 bits, one for each wanted hash, so its size is
    fixed; the few texts that it lets through in error go in the join that follows.
    """
    bits = wanted.groupBy(F.expr("cast(shiftright(text_hash, 6) & 1048575 as int)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(text_hash & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(2**20, np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(1).to_numpy()
            rows = batch.filter(pa.array((shared.value[hashes >> 6 & 1048575] >> (hashes & 63) & 1).astype(bool)))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pack_texts(rows.column(2))],
                                             ["doc", "text_hash", "text"])

    return texts.mapInArrow(keep, "doc long, text_hash long, text binary")


def confirm(pairs: DataFrame, texts: DataFrame, samples: DataFrame) -> DataFrame:
    """The ``pairs`` of classes that link, by the texts of one sample document each."""
    pairs = stored(pairs)
    sizes = pairs.groupBy("a").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / PARTNERS_PER_TASK)
    partners = pairs.join(sizes, "a").select(
        F.col("a").alias("query"), F.pmod(F.xxhash64("b"), parts).alias("part"), F.col("b").alias("class"))
    own = sizes.select(F.col("a").alias("query"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"),
                       F.col("a").alias("class"))
    wanted = stored(partners.union(own).join(samples, "class"))
    return stored(
        wanted.join(with_hashes(texts, wanted), ["doc", "text_hash"])
        .select("query", "part", "class", "text").repartition("query", "part")
        .sortWithinPartitions("query", "part", F.col("class") != F.col("query"))
        .mapInArrow(_confirm, "a long, b long"))


def still_apart(lists: DataFrame, joined: DataFrame) -> DataFrame:
    """The rows of lists that hold classes of more than one component, with these."""
    rows = (lists.join(joined, F.col("class") == F.col("node"), "left")
            .select("shingle", "class", "size", "shared", F.coalesce("component", "class").alias("component")))
    mixed = (rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("shingle"))
    return stored(rows.join(mixed, "shingle"))


def class_components(texts: DataFrame, samples: DataFrame) -> DataFrame:
    """(node, component) of all classes that link with another."""
    lists = file_classes(texts, common_buckets(texts))
    shares = lists.groupBy("class").agg((F.count("*") / F.first("size")).alias("shared"))
    lists = stored(lists.join(shares, "class").withColumn("component", F.col("class")))
    found = None
    for turn in count():
        # First the most central class of all leads, then that of a random half, third, and so on.
        chance = F.xxhash64("class", F.lit(turn))
        leaders = lists.groupBy("shingle").agg(F.max_by(
            F.struct("class", "size", "component"), F.struct(chance % (turn + 1) == 0, "shared", chance)).alias("leader"))
        to_leader = lists.join(leaders, "shingle").filter("component != leader.component").select(
            F.col("leader.class").alias("query"), F.col("leader.size").alias("query_size"), "shingle", "class", "size")
        nearest = search(to_leader).groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b")
        near = confirm(nearest, texts, samples)
        found = near if found is None else found.union(near)
        joined = connected_components(found)
        n_apart = lists.agg(F.count_distinct("class")).first()[0]
        lists = still_apart(lists.drop("component"), joined)
        if near.count() <= WORTHWHILE * n_apart:
            break
    queries = lists.select("shingle", F.col("class").alias("query"), F.col("size").alias("query_size"),
                           F.col("component").alias("query_component"))
    # The larger set asks, and of equal ones the later class, so that no pair is searched twice.
    across = (lists.join(queries, "shingle").filter("component != query_component")
              .filter("size < query_size or size = query_size and class < query"))
    rest = search(across.select("query", "query_size", "shingle", "class", "size")).select("a", "b")
    return connected_components(found.union(confirm(rest, texts, samples)))


def group_similar(docs: DataFrame, out: str = "similar", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a struct column ``out``: n_shingles, class, component_id, and whether the row is the ``first`` of its group.

    ``component_id`` is the smallest id that links lead to.  Rows with a null or
    blank text have no shingles, link with nothing and have their own id.  A null
    id counts as the largest one; a group of only such rows has a null component.
    Exactly one row of each group is ``first``, also if rows or ids repeat.  An
    empty table gives an empty one.
    """
    def sets(column: pa.Array) -> pa.Array:
        kind = pa.struct([("size", pa.int64()), ("class", pa.int64())])
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        return pa.array(({"size": len(s), "class": class_of(s) if len(s) else None} for _, _, s in _sets([batch])), kind)

    names = {n: free_name(docs, f"_{n}") for n in ("doc", "text_hash")}
    keyed = docs.withColumns({
        names["doc"]: F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), names["text_hash"]: F.xxhash64(text_col)})
    texts = keyed.select(F.col(names["doc"]).alias("doc"), F.col(names["text_hash"]).alias("text_hash"),
                         F.col(text_col).alias("text"))
    marks = stored(texts.select("doc", "text_hash", F.arrow_udf(sets, "size long, class long")("text").alias("set"))
                        .select("doc", "text_hash", "set.size", "set.class").distinct())
    samples = (marks.filter("class is not null").groupBy("class").agg(F.min(F.struct("doc", "text_hash")).alias("s"))
               .select("class", "s.doc", "s.text_hash"))
    samples = stored(samples)
    of_class = class_components(texts, samples)
    grouped = (samples.join(of_class, F.col("class") == F.col("node"), "left")
               .select("class", "doc", "text_hash", F.coalesce("component", "class").alias("component")))
    first = grouped.groupBy("component").agg(F.min(F.struct("doc", "text_hash")).alias("first"))
    grouped = grouped.select("class", "component").join(first, "component").select("class", "first")
    of_row = (marks.join(grouped, "class", "left").select(
        F.col("doc").alias(names["doc"]), F.col("text_hash").alias(names["text_hash"]),
        F.struct(F.col("size").alias("n_shingles"), "class",
                 F.nullif(F.coalesce("first.doc", "doc"), F.lit(NO_ID)).alias("component_id"),
                 F.coalesce(F.struct("doc", "text_hash") == F.col("first"), F.lit(True)).alias("first")).alias(out)))
    # Of repeated rows only one can be first.  They lie side by side after the join.
    same = Window.partitionBy(names["doc"], names["text_hash"]).orderBy(names["doc"])
    alone = F.col(f"{out}.class").isNull() | (F.row_number().over(same) == 1)
    return (keyed.join(of_row, [names["doc"], names["text_hash"]])
            .withColumn(out, F.col(out).withField("first", F.col(f"{out}.first") & alone))
            .drop(names["doc"], names["text_hash"]))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, unchanged: the one with the smallest id."""
    name = free_name(docs, "similar")
    return group_similar(docs, out=name).filter(F.col(f"{name}.first")).drop(name)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    docs = group_similar(read(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "similar.n_shingles", "similar.component_id")
