"""Duplicate removal against definitions carried out by brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from sentiflow.llm import repeats, similar, suffixes
from sentiflow.llm.components import connected_components
from sentiflow.llm.tables import NO_ID


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(0)
    for _ in range(100):
        n = int(rng.integers(1, 60))
        rows = rng.integers(97, 99, (n, 48)).astype(np.uint8)
        rows[:, :rng.integers(0, 48)] = 97
        group = rng.integers(0, 3, n)
        order, common = suffixes.sort_suffixes(rows.view(">u8").astype(np.uint64), group)
        found = [(group[i], rows[i].tobytes()) for i in order]
        assert found == sorted(found)
        for k in range(1, n):
            same_group = found[k][0] == found[k - 1][0]
            assert common[k] == (len(os.path.commonprefix([found[k][1], found[k - 1][1]])) if same_group else -1)


def removed_by_definition(rows):
    length, first = repeats.LENGTH, {}
    texts = [(NO_ID if i is None else i, (t or "").encode()) for i, t in rows]
    for doc, data in texts:
        for start in range(len(data) - length + 1):
            string = data[start:start + length]
            first[string] = min(first.get(string, (doc, start)), (doc, start))
    for (doc_id, _), (doc, data) in zip(rows, texts):
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first[data[start:start + length]] < (doc, start):
                gone[start:start + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        yield doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("most", [repeats.MAX_STRETCHES, 2])
def test_repeated_strings(make_docs, mixed_rows, monkeypatch, most):
    monkeypatch.setattr(repeats, "MAX_STRETCHES", most)
    found = repeats.remove_repeats(make_docs(mixed_rows))
    got = found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", "repeats.kept_sha256")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(removed_by_definition(mixed_rows), key=str)


def test_texts_lose_repeats_but_not_their_first_occurrence(make_docs):
    passage = " ".join(f"word{i}" for i in range(40))
    docs = make_docs([(1, f"é one {passage} end"), (2, f"two {passage}"), (3, passage), (4, None), (5, "short")])
    kept = {r["doc_id"]: r["text"] for r in repeats.keep_first_passages(docs).collect()}
    assert kept == {1: f"é one {passage} end", 2: "two", 4: None, 5: "short"} or kept[2].strip() == "two"
    assert 3 not in kept and kept[1].count("word7 ") == 1


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_definition(rows):
    sets, parent = [shingles(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[root(i)] = root(j)
    members = {}
    for i, (doc_id, _) in enumerate(rows):
        members.setdefault(root(i), []).append(doc_id)
    for i, (doc_id, _) in enumerate(rows):
        yield doc_id, len(sets[i]), min((m for m in members[root(i)] if m is not None), default=None)


@pytest.mark.parametrize("partners", [similar.PARTNERS_PER_TASK, 3])
def test_near_duplicate_groups(make_docs, mixed_rows, monkeypatch, partners):
    monkeypatch.setattr(similar, "PARTNERS_PER_TASK", partners)
    got = similar.group_similar(make_docs(mixed_rows)).select("doc_id", "similar.n_shingles", "similar.component_id")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(groups_by_definition(mixed_rows), key=str)


def test_one_document_of_each_group_stays(make_docs):
    text = " ".join(f"w{i}" for i in range(60))
    docs = make_docs([(4, text), (4, text), (9, text + " more"), (2, "other text"), (7, None), (8, None)])
    kept = similar.keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 7, 8]
    assert kept.columns == docs.columns


def test_occurrence_search():
    rng = random.Random(3)
    for _ in range(300):
        lists = [sorted(rng.sample(range(20), rng.randint(1, 15))) for _ in range(rng.randint(1, 12))]
        least = rng.randint(1, 6)
        counts = [(x, sum(x in one for one in lists)) for x in range(20)]
        assert similar.occurring(lists, least) == [(x, n) for x, n in counts if n >= least]


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (102, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_empty_tables(make_docs, spark):
    docs = make_docs([(1, "x")]).limit(0)
    assert repeats.keep_first_passages(docs).count() == 0
    assert similar.keep_one_of_each(docs).count() == 0
