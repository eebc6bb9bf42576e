import math

from pyspark.sql import functions as F

from sentiflow.operators import features as feat

BUCKETS = {"": 348, "a": 99, "ab": 71, "abc": 104, "good": 280, "good!": 257, "bad": 484,
           "love": 112, "hate": 5, "day": 109, "éouan": 409}


def test_hash_buckets(spark):
    df = spark.createDataFrame([(i, [t]) for i, t in enumerate(BUCKETS)], "row_id long, terms array<string>")
    got = {r.row_id: r.idx for r in feat.with_hashed_counts(df).collect()}
    for i, t in enumerate(BUCKETS):
        assert got[i] == [BUCKETS[t]]


def test_counts_add_up(spark):
    df = spark.createDataFrame([(1, ["", "", "love", "day"])], "row_id long, terms array<string>")
    r = feat.with_hashed_counts(df).first()
    assert dict(zip(r.idx, r.tf)) == {109: 1.0, 112: 1.0, 348: 2.0}


def _width3(spark):
    rows = [(1, 0, [0, 2], [2.0, 1.0]), (2, 0, [0, 2], [1.0, 1.0]), (3, 0, [1, 2], [1.0, 1.0])]
    return spark.createDataFrame(rows, "row_id long, batch_id long, idx array<int>, tf array<double>")


def test_idf_example(spark):
    vec = feat.idf_vectors(_width3(spark), width=3).first().idf
    assert [round(v, 6) for v in vec] == [0.287682, 0.693147, 0.0]
    long = {r.bucket: (r.df, r.idf) for r in feat.fit_idf(_width3(spark)).collect()}
    assert long[0][0] == 2 and long[1][0] == 1 and long[2][0] == 3
    assert math.isclose(long[2][1], 0.0, abs_tol=1e-12)


def test_minmax_example(spark):
    got = {r.row_id: r.scaled for r in feat.minmax_scaled(_width3(spark), width=3).collect()}
    assert got == {1: [1.0, 0.0, 0.5], 2: [0.5, 0.0, 0.5], 3: [0.0, 1.0, 0.5]}


def test_minmax_of_a_batch_without_terms_is_constant(spark):
    no_terms = spark.createDataFrame([(4, 1, [], [])], "row_id long, batch_id long, idx array<int>, tf array<double>")
    got = {r.row_id: r.scaled for r in feat.minmax_scaled(_width3(spark).unionByName(no_terms), width=3).collect()}
    assert got == {1: [1.0, 0.0, 0.5], 2: [0.5, 0.0, 0.5], 3: [0.0, 1.0, 0.5], 4: [0.5, 0.5, 0.5]}


def test_index_labels_ties_and_order(spark):
    rows = [(0, 4), (0, 4), (0, 0), (1, 0), (1, 4), (2, 4)]
    df = spark.createDataFrame(rows, "batch_id long, label int")
    got = {(r.batch_id, r.label): r.label_index for r in feat.index_labels(df).collect()}
    assert got == {(0, 4): 0.0, (0, 0): 1.0, (1, 0): 0.0, (1, 4): 1.0, (2, 4): 0.0}


def test_apply_idf_sparse_and_dense(spark):
    tf = _width3(spark)
    feats = feat.apply_idf(tf, feat.idf_vectors(tf, width=3))
    r = feats.where("row_id = 1").select(feat.dense("idx", "val", 3).alias("d")).first().d
    assert [round(v, 6) for v in r] == [0.575364, 0.0, 0.0]
    assert feats.where(F.size("val") != F.size("idx")).count() == 0


def _murmur3_bucket(term: str, width: int = 512, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit of the UTF-8 bytes; non-negative remainder of the signed value."""
    data = term.encode("utf-8")
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    rotl = lambda x, r: ((x << r) | (x >> (32 - r))) & mask
    h = seed
    body = len(data) - len(data) % 4
    for i in range(0, body, 4):
        k = rotl((int.from_bytes(data[i:i + 4], "little") * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[body:]
    if tail:
        k = rotl((int.from_bytes(tail, "little") * c1) & mask, 15) * c2 & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    signed = h - (1 << 32) if h & 0x80000000 else h
    return signed % width


def test_hashed_tf_matches_plain_murmur3(spark, mid_dir):
    from collections import Counter
    from sentiflow.plans import text_jobs
    kept = {r.row_id: r.kept for r in text_jobs.remove_stopwords(spark, mid_dir).collect()}
    got = {}
    for r in text_jobs.hashed_tf(spark, mid_dir).collect():
        got.setdefault(r.row_id, {})[r.bucket] = r.tf
    assert all(_murmur3_bucket(t) == b for t, b in BUCKETS.items())
    for row_id, terms in kept.items():
        want = {b: float(n) for b, n in Counter(_murmur3_bucket(t) for t in terms).items()}
        assert got.get(row_id, {}) == want
