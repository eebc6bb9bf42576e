"""Benchmark decontamination: find the test passages that documents contain.

Every run of ten words of a benchmark item is searched for in every document
with the Wu-Manber method, on words instead of characters.  A table of word
pairs tells how far the search may jump because no passage has that pair so
near its end; where it may not jump, the passages that end in the pair and
begin with the right pair are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.tables import free_name, read, stored

WINDOW = 10
# Benchmark words held in memory by one search; larger benchmarks are searched for in several passes.
WORDS_PER_PASS = 200_000

# Lower-cases A-Z, keeps digits, letters and all bytes beyond ASCII, and turns the rest into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))

FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                   ("items", pa.list_(pa.string()))])
FOUND_DDL = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class PassageTables:
    """Shift table and buckets for passages of one length."""

    def __init__(self, passages: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple, list] = defaultdict(list)
        for passage, items in passages.items():
            for end in range(self.block, length + 1):
                pair = passage[end - self.block:end]
                self.shifts[pair] = min(length - end, self.shifts.get(pair, self.jump))
            self.buckets[passage[-self.block:], passage[:self.block]].append((passage, items))

    def search(self, words: list[bytes]):
        """The end and the items of each occurrence, in order."""
        shifts, jump, block, length = self.shifts, self.jump, self.block, self.length
        end, n = length, len(words)
        while end <= n:
            pair = tuple(words[end - block:end])
            shift = shifts.get(pair, jump)
            if shift:
                end += shift
                continue
            start = end - length
            for passage, items in self.buckets.get((pair, tuple(words[start:start + block])), ()):
                if tuple(words[start:end]) == passage:
                    yield end, items
            end += 1


def passage_tables(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[PassageTables]:
    """Tables for all windows of the items; items shorter than a window have tables of their own length."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[start:start + length])].add(item)
    return [PassageTables(passages, length) for length, passages in sorted(by_length.items())]


def find_passages(text: str | None, tables: list[PassageTables]) -> dict:
    """Word spans and items found in one text."""
    words = words_of(text)
    spans: list[tuple[int, int]] = []
    items: set[str | None] = set()
    for table in tables:
        for end, found in table.search(words):
            items |= found
            if spans and spans[-1][0] <= end - table.length <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(end, spans[-1][1])
            else:
                spans.append((end - table.length, end))
    return {"n_words": len(words), "spans": merged_spans(spans), "items": sorted(i for i in items if i is not None)}


def merged_spans(spans: list[tuple[int, int]]) -> list[dict]:
    merged: list[dict] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def joined_findings(findings: list[dict]) -> dict:
    """What several searches found in one text, as one."""
    return {"n_words": findings[0]["n_words"], "spans": merged_spans([(s["start"], s["end"]) for f in findings for s in f["spans"]]),
            "items": sorted({i for f in findings for i in f["items"]})}


def mark_passages(docs: DataFrame, benchmark: DataFrame, out: str = "found", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """Add a struct column ``out`` (n_words, spans, items) with the benchmark passages in each document.

    ``spans`` are merged runs of words, ``items`` the ids, as text, of the items
    that have a window there.  Null texts have no words; an item whose id is null
    marks its spans but is not listed.  Repeated items count once, repeated rows
    get equal results, and texts of any length are searched whole.  An empty
    table of documents gives an empty one, and an empty benchmark marks nothing.

    The benchmark is read in parts of about ``words_per_pass`` words.  A task
    holds one part at a time: each further part is searched for in a job of its
    own, which stores what it found by the digest of the text, so memory does not
    grow with the benchmark.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).distinct()
    size = items.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    parts = 1 + size // (5 * words_per_pass)

    def found_in(part: int) -> Column:
        chosen = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        tables = passage_tables([(r["item"], r["text"]) for r in chosen], window)
        return F.arrow_udf(lambda texts: pa.array((find_passages(t.as_py(), tables) for t in texts), FOUND), FOUND_DDL)(F.col(text_col))

    marked = docs.withColumn(out, found_in(0))
    if parts == 1:
        return marked
    digest, more = free_name(marked, "digest"), free_name(marked, "more")
    texts = docs.select(F.sha2(text_col, 256).alias(digest), text_col)
    hits = [stored(texts.select(digest, found_in(part).alias(more)).filter(F.size(f"{more}.spans") > 0).dropDuplicates([digest]))
            for part in range(1, parts)]
    hits = reduce(DataFrame.union, hits).groupBy(digest).agg(F.collect_list(more).alias(more))  # one entry for each part at most

    def join(one: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array((joined_findings([f.as_py(), *(o.as_py() or ())]) for f, o in zip(one, others)), FOUND)

    return (marked.withColumn(digest, F.sha2(text_col, 256)).join(hits, digest, "left")
            .withColumn(out, F.arrow_udf(join, FOUND_DDL)(out, more)).select(*marked.columns))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, how many lie in benchmark passages, and a digest of the items concerned."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = mark_passages(docs, read(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, unchanged."""
    name = free_name(docs, "found")
    return mark_passages(docs, benchmark, out=name).filter(F.size(f"{name}.spans") == 0).drop(name)
