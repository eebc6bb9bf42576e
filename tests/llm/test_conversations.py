"""Prefix nodes of conversations against their definition."""

import hashlib
import random

import pyarrow as pa
import pytest

from sentiflow.llm import conversations


def nodes_by_definition(convs):
    """{sequence of turns: result row} for {conv_id: turns}."""
    members = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(conv)
    found = {}
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        ends = sorted(c for c in inside if len(convs[c]) == len(node))
        found[node] = (
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return found


@pytest.fixture(scope="module")
def invented():
    """Invented conversations: many share openings, some are copies, one is long."""
    rng = random.Random(3)
    turns = [("user", t) for t in ("hé", "a", "a:b", "", "long " * 50)] + [("assistant", "a"), ("", "usera")]
    convs = {i * 3 - 20: [rng.choice(turns[:rng.randint(1, 7)]) for _ in range(rng.randint(1, 9))] for i in range(150)}
    convs[1000] = [rng.choice(turns[:3]) for _ in range(170)]
    convs[1001] = convs[1000][:90] + [("user", "other")]
    convs.update({2000 + i: convs[1] for i in range(40)})
    return convs


def rows_of(convs):
    return [(c, None if d == 0 else d, role or None, text or None, "x") for c, turns in convs.items() for d, (role, text) in enumerate(turns)]


COLUMNS = "conv_id long, turn int, role string, text string, path string"


def in_order(rows):
    return sorted(rows, key=lambda row: (row[0], row[1]))


def test_nodes_by_definition(spark, invented):
    rows = rows_of(invented)
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], COLUMNS).repartition(3)
    also = spark.createDataFrame([(-500,), (1,), (None,)], "conv_id long")
    expected = in_order(nodes_by_definition(invented | {-500: []}).values())
    found = conversations.prefix_nodes(turns, also=also)
    assert in_order(tuple(r) for r in found.collect()) == expected


def test_trie_counts_every_prefix(invented):
    paths = []
    for conv, turns in invented.items():
        path, sizes = [conversations.ROOT], [0]
        for role, text in turns:
            path.append(hashlib.md5(path[-1] + repr((role, text)).encode()).digest())
            sizes.append(sizes[-1] + len(text.encode()))
        paths.append((path, sizes, conv, (1, sizes[-1])))
    trie = conversations.ZFastTrie()
    for path in paths:
        trie.insert(*path)
    found = {node: (least, n) for node, _, _, _, _, least, n, _ in trie.nodes()}
    expected = {}
    for path, _, conv, _ in paths:
        for prefix in path:
            least, n = expected.get(prefix, (conv, 0))
            expected[prefix] = min(least, conv), n + 1
    assert found == expected


def test_two_fattest_number():
    for low in range(40):
        for high in range(low + 1, 41):
            assert conversations.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_repeated_rows_and_empty_tables(spark):
    row = (7, 1, "user", "hi", "x")
    turns = spark.createDataFrame([row, row, (8, 1, "user", "hi", "x")], COLUMNS)
    expected = in_order(nodes_by_definition({7: [("user", "hi")] * 2, 8: [("user", "hi")]}).values())
    assert in_order(tuple(r) for r in conversations.prefix_nodes(turns).collect()) == expected
    assert conversations.prefix_nodes(turns.limit(0)).collect() == []


def test_digest_of_ids_in_pieces(monkeypatch):
    monkeypatch.setattr(conversations, "IDS_PER_PIECE", 4)
    ends = pa.RecordBatch.from_pydict({"node": [b"a"] * 11 + [b"b"], "conv": [*range(-3, 8), 5]})
    pieces = [batch.select(["node", "ids"]) for batch in conversations._id_pieces(iter([ends.slice(0, 5), ends.slice(5)]))]
    found = {row["node"]: row["ends_sha256"] for batch in conversations._digests(iter(pieces)) for row in batch.to_pylist()}
    assert sum(batch.num_rows for batch in pieces) == 4
    assert found == {b"a": hashlib.sha256(b"-3,-2,-1,0,1,2,3,4,5,6,7").hexdigest(), b"b": hashlib.sha256(b"5").hexdigest()}
