"""Removal of long byte strings that documents repeat, found by sorting suffixes.

Every string of ``LENGTH`` bytes that also starts earlier in the corpus is
removed.  Comparing all suffixes would shuffle the corpus many times over, so
the work is cut down without losing a repeat:

1. Each string is filed under an anchor, its 32-byte piece with the smallest
   hash.  Neighbouring strings share anchors, so a text needs one row for about
   35 bytes: the stretch of text that its strings with this anchor cover.
2. Stretches that are equal as a whole are repeats of the first one.
3. Different stretches with the same anchor repeat each other in part.  Their
   texts are gathered by anchor and sorted as suffixes, to the right of the
   anchor and, reversed, to the left.  Strings are equal if they agree as far as
   they reach on both sides, which the common prefixes of the sorted order tell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.hashing import prefix_sums, substring_hashes, window_hashes
from sentiflow.llm.suffixes import as_words, sort_suffixes
from sentiflow.llm.tables import NO_ID, byte_views, free_name, packed_text, read, unpacked_views
from sentiflow.session import cut_lineage

LENGTH = 100
ANCHOR = 32
ANCHORS = LENGTH - ANCHOR + 1  # places for an anchor in a string
# Stretches of one anchor that a task sorts; beyond, their strings are compared by hash, spread over all tasks.
MAX_STRETCHES = 100_000

# A place holds where a stretch starts (31 bits), its number of strings (10 bits) and its text's hash (22 bits).
N_BITS, TEXT_BITS = 10, 22
STRETCH_DDL = "anchor long, stretch long, doc long, place long"


def place_of(start, n, text):
    return (start << N_BITS | n) << TEXT_BITS | text


def start_of(place):
    return place >> (N_BITS + TEXT_BITS)


def n_of(place):
    return place >> TEXT_BITS & (2**N_BITS - 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by start."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's stretches: hash of the anchor, hash of the stretch, its start, its number of strings."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    sums = prefix_sums(data)
    pieces = window_hashes(sums, ANCHOR)
    least = sliding_minimum(pieces, ANCHORS)
    # A new stretch starts where the least hash changes, or its leftmost place leaves the string.
    start = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (pieces[:len(least) - 1] == least[:-1])))
    n = np.diff(np.append(start, len(least)))
    whole = substring_hashes(sums, start, start + n + LENGTH - 1) | np.uint64(1)
    return least[start].view(np.int64), whole.view(np.int64), start, n


def _file_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc, text hash, text) rows to stretches.

    Of equal stretches in one batch only the first is a candidate.  The others are
    known repeats: they travel under a random anchor with stretch 0, so copies
    in great numbers do not meet in one task.
    """
    for batch in batches:
        docs, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        found = [(*stretches(view), i) for i, view in enumerate(byte_views(batch.column(2))) if len(view) >= LENGTH]
        if not found:
            continue
        row = np.repeat([f[4] for f in found], [len(f[0]) for f in found])
        anchor, whole, start, n = (np.concatenate([f[k] for f in found]) for k in range(4))
        doc, place = docs[row], place_of(start, n, hashes[row])
        order = np.lexsort((place, doc, whole, anchor))
        anchor, whole, doc, place = anchor[order], whole[order], doc[order], place[order]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (doc != doc[first]) | (start_of(place) != start_of(place[first]))
        anchor = np.where(later, anchor ^ (doc * 0x9E3779B97F4A7C1 + place), anchor)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, np.where(later, 0, whole), doc, place)],
                                         ["anchor", "stretch", "doc", "place"])


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches in order: repeats of a whole stretch (anchor null), and stretches to compare in part.

    Only the first row of the current anchor and of the current stretch are
    kept between batches, so a group may be of any size.
    """
    def rows(anchor, doc, place, of_whole: bool) -> pa.RecordBatch:
        anchor = pa.nulls(len(doc), pa.int64()) if of_whole else pa.array(anchor, pa.int64())
        return pa.RecordBatch.from_arrays([anchor, pa.array(doc, pa.int64()), pa.array(place, pa.int64())],
                                          ["anchor", "doc", "place"])

    last: tuple | None = None  # anchor, stretch, first doc and place of the stretch
    waiting: tuple | None = None  # doc and place of an anchor's only stretch so far
    for batch in batches:
        anchor, whole, doc, place = (batch.column(i).to_numpy() for i in range(4))
        known = whole == 0
        if known.any():
            yield rows(None, doc[known], place[known], True)
            anchor, whole, doc, place = (c[~known] for c in (anchor, whole, doc, place))
        if not len(anchor):
            continue
        if last is None:
            last = (~anchor[0], 0, 0, 0)
        new_anchor = anchor != np.append(last[0], anchor[:-1])
        new = new_anchor | (whole != np.append(last[1], whole[:-1]))
        group = np.cumsum(new_anchor)
        n_stretches = np.bincount(group, new, minlength=group[-1] + 1)
        n_stretches[0] += 0 if new_anchor[0] else 1 + (waiting is None)
        if waiting and n_stretches[0] > 1 and not new_anchor[0]:
            yield rows([last[0]], [waiting[0]], [waiting[1]], False)
            waiting = None
        at = np.flatnonzero(new)
        apart = at[n_stretches[group[at]] > 1]
        yield rows(anchor[apart], doc[apart], place[apart], False)
        first = np.cumsum(new)
        first_doc, first_place = np.append(last[2], doc[at])[first], np.append(last[3], place[at])[first]
        later = (doc != first_doc) | (start_of(place) != start_of(first_place))
        yield rows(None, doc[later], place[later], True)
        if n_stretches[-1] > 1:
            waiting = None
        elif group[-1] > 0:
            waiting = first_doc[-1], first_place[-1]
        last = anchor[-1], whole[-1], first_doc[-1], first_place[-1]


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From documents with their stretches to compare: the texts of these; single strings where an anchor is crowded."""
    for batch in batches:
        doc, wanted = batch.column(0).to_numpy(), batch.column(2)
        out: list[tuple] = []
        for i, view in enumerate(unpacked_views(batch.column(1))):
            sums = None
            for item in wanted[i].as_py():
                start, n = start_of(item["place"]), n_of(item["place"])
                if item["crowded"]:
                    sums = prefix_sums(view) if sums is None else sums
                    starts = np.arange(start, start + n)
                    text = item["place"] & (2**TEXT_BITS - 1)
                    for s, key in zip(starts.tolist(), substring_hashes(sums, starts, starts + LENGTH).view(np.int64)):
                        out.append((int(key), int(doc[i]), place_of(s, 1, text), None))
                else:
                    out.append((item["anchor"], int(doc[i]), item["place"], view[start:start + n + LENGTH - 1].tobytes()))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["anchor", "doc", "place", "bytes"])


def partial_repeats(anchor: np.ndarray, doc: np.ndarray, place: np.ndarray,
                    texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The strings of stretches that also start earlier in another stretch with the same anchor, as (doc, place)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts])
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(texts)), size)
    pieces = window_hashes(prefix_sums(data), ANCHOR).view(np.int64)
    at = np.flatnonzero(pieces == anchor[owner[:len(pieces)]])
    center = at[np.searchsorted(at, begin)]  # the leftmost anchor in each stretch
    before = center - begin
    order = np.lexsort((start_of(place) + before, doc))
    anchor, doc, place, size, center, before = (c[order] for c in (anchor, doc, place, size, center, before))
    right, right_common = sort_suffixes(as_words(data, center, size - before, 104), anchor)
    left, left_common = sort_suffixes(as_words(data[::-1], len(data) - center, before, 72), anchor)
    n = n_of(place)
    middle = start_of(place) + before
    again = np.zeros((len(anchor), ANCHORS + 1), bool)  # by bytes before the anchor
    classes = np.empty((2, len(anchor)), np.int64)
    for ahead in range(ANCHORS):
        rows = np.flatnonzero((before - n < ahead) & (ahead <= before))
        if len(rows) < 2:
            continue
        classes[0, right] = np.cumsum(right_common < LENGTH - ahead)
        classes[1, left] = np.cumsum(left_common < ahead)
        key = classes[0, rows] * (len(anchor) + 1) + classes[1, rows]
        by_key = np.argsort(key, kind="stable")
        new = np.append(True, key[by_key][1:] != key[by_key][:-1])
        first = rows[by_key[np.flatnonzero(new)[np.cumsum(new) - 1]]]
        own = rows[by_key]
        again[own, ahead] = (doc[own] != doc[first]) | (middle[own] != middle[first])
    edges = np.diff(again.astype(np.int8), axis=1, prepend=0)
    row, low = np.nonzero(edges == 1)
    high = np.nonzero(edges == -1)[1] - 1  # runs of bytes before the anchor, from low to high
    return doc[row], place_of(middle[row] - high, high - low + 1, place[row] & (2**TEXT_BITS - 1))


def _sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find partial repeats among stretches that come in order of their anchors, a few anchors at a time."""
    held: list[pa.RecordBatch] = []

    def settle(table: pa.Table) -> pa.RecordBatch:
        anchor, doc, place = (table.column(i).to_numpy() for i in range(3))
        found = partial_repeats(anchor, doc, place, table.column(3).to_pylist())
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["doc", "place"])

    for batch in batches:
        anchor = batch.column(0).to_numpy()
        whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        if whole or held and len(anchor) and held[-1].column(0)[-1].as_py() != anchor[0]:
            yield settle(pa.Table.from_batches([*held, batch.slice(0, whole)]))
            held = []
        held.append(batch.slice(whole))
    if held and sum(map(len, held)):
        yield settle(pa.Table.from_batches(held))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Places (doc, place) of strings that start earlier, for ``docs`` of (doc, text_hash, text)."""
    compared = cut_lineage(
        docs.mapInArrow(_file_stretches, STRETCH_DDL).repartition("anchor")
        .sortWithinPartitions("anchor", "stretch", "doc", "place")
        .mapInArrow(_compare_stretches, "anchor long, doc long, place long"))
    partial = compared.filter("anchor is not null")
    crowded = partial.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > MAX_STRETCHES)
    text_hash = F.col("place").bitwiseAND(F.lit(2**TEXT_BITS - 1))
    wanted = (partial.join(crowded, "anchor", "left").groupBy("doc", text_hash.alias("text_hash"))
              .agg(F.collect_list(F.struct("anchor", "place", F.col("n").isNotNull().alias("crowded"))).alias("wanted")))
    texts = (docs.select("doc", "text_hash", packed_text("text").alias("text")).join(wanted, ["doc", "text_hash"])
             .select("doc", "text", "wanted").mapInArrow(_cut_out, "anchor long, doc long, place long, bytes binary"))
    no_crowd = crowded.isEmpty()
    if not no_crowd:
        texts = cut_lineage(texts)
    repeats = (compared.filter("anchor is null").select("doc", "place")
               .union(texts.filter("bytes is not null").repartition("anchor").sortWithinPartitions("anchor")
                      .mapInArrow(_sort_partition, "doc long, place long")))
    if no_crowd:
        return repeats
    strings = texts.filter("bytes is null").select("anchor", "doc", "place", F.expr(
        f"struct(doc, shiftright(place, {N_BITS + TEXT_BITS}) as start)").alias("at"))
    firsts = strings.groupBy("anchor").agg(F.min("at").alias("first"))
    return repeats.union(strings.join(firsts, "anchor").filter("at > first").select("doc", "place"))


RESULT = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("kept_sha256", pa.string()), ("text", pa.string())])
RESULT_DDL = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"


def without(data: np.ndarray, places: list[int] | None) -> dict:
    """A text's bytes without its repeated strings, and what was removed."""
    change = np.zeros(len(data) + 1, np.int32)
    at = np.array(places or [], np.int64)
    np.add.at(change, start_of(at), 1)
    np.add.at(change, start_of(at) + n_of(at) + LENGTH - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    kept = data[~gone].tobytes()
    return {"n_bytes": len(data), "n_removed": int(gone.sum()),
            "n_spans": int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0,
            "kept_sha256": hashlib.sha256(kept).hexdigest(), "text": kept.decode("utf-8", "ignore")}


def remove_repeats(docs: DataFrame, out: str = "repeats", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove repeated strings from the text column, and add a struct ``out`` that tells what was removed.

    ``out`` has n_bytes, n_removed, n_spans and kept_sha256, the digest of the bytes
    left.  The text also loses the rest of characters that were cut in two.

    A string starts earlier if its document has a smaller id, or in the same
    document if its start is smaller; a null id comes last.  Rows with the same id
    do not precede each other: of equal strings at equal starts none is removed.
    A null text counts as empty and stays null; texts under ``LENGTH`` bytes stay whole.
    An empty table gives an empty one.
    """
    doc, text_hash, places = (free_name(docs, n) for n in ("doc", "text_hash", "places"))
    keyed = docs.withColumns({doc: F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)),
                              text_hash: F.pmod(F.xxhash64(text_col), F.lit(2**TEXT_BITS))})
    found = find_repeats(keyed.select(F.col(doc).alias("doc"), F.col(text_hash).alias("text_hash"),
                                      F.col(text_col).alias("text")))
    of_doc = (found.groupBy(F.col("doc").alias(doc),
                            F.col("place").bitwiseAND(F.lit(2**TEXT_BITS - 1)).alias(text_hash))
              .agg(F.collect_set("place").alias(places)))

    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array((without(v, p.as_py()) for v, p in zip(unpacked_views(texts), lists)), RESULT)

    result: Column = F.arrow_udf(cut, RESULT_DDL)(F.col(text_col), F.col(places))
    left = F.when(F.col(text_col).isNotNull(), F.col(f"{out}.text"))
    return (keyed.withColumn(text_col, packed_text(text_col)).join(of_doc, [doc, text_hash], "left")
            .withColumn(out, result).withColumn(text_col, left)
            .withColumn(out, F.col(out).dropFields("text")).drop(doc, text_hash, places))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that start earlier are removed."""
    docs = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "repeats.*")


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """The documents without strings that start earlier; those with nothing but blanks left go."""
    name = free_name(docs, "repeats")
    clean = remove_repeats(docs, out=name).filter((F.col(f"{name}.n_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.drop(name)
