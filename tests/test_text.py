from pyspark.sql import functions as F

from sentiflow.functions import text as T

CLEAN_CASES = [
    ("RT @bob: Love this #day http://t.co/x", "  Love this day "),
    ("mail a@b.com", "mail a.com"),
    ("SPORTS start 10:30", "SPOS start 1030"),
    ("R#T x", " x"),
    ("R:T x", "RT x"),
    ("http: x", "http x"),
    ("ht#tp://x y", " y"),
    ("HTTP://X", "HTTP//X"),
    ("@josé hi", "é hi"),
    ("@RT", ""),
    ("", ""),
]

TOKEN_CASES = [
    ("", [""]),
    (" ", []),
    ("  A  b ", ["", "", "a", "", "b"]),
    ("Not good!", ["not", "good!"]),
    ("a\tb\nc", ["a", "b", "c"]),
    ("a\x0bb\x0cc\rd", ["a", "b", "c", "d"]),
    ("x  ", ["x"]),
]


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


def test_clean_text_examples(spark):
    got = _one(spark, [c for c, _ in CLEAN_CASES], T.clean_text)
    assert got == [e for _, e in CLEAN_CASES]


def test_single_steps(spark):
    assert _one(spark, ["SPORTS", "rt RT x", "RRTT"], T.strip_retweet_marks) == ["SPOS", "rt  x", "RT"]
    assert _one(spark, ["a @ b", "x@y_1z!"], T.strip_mentions) == ["a @ b", "x!"]
    assert _one(spark, ["Love #day"], T.strip_hash_signs) == ["Love day"]
    assert _one(spark, ["start 10:30", "a：b"], T.strip_colons) == ["start 1030", "a：b"]
    assert _one(spark, ["ht x http://a.b/c y", "http x", "HTTP://X", "xhttpy\tz"], T.strip_urls) == [
        "ht x  y", "http x", "HTTP://X", "x\tz"]


def test_strip_mentions_idempotent(spark):
    once = _one(spark, ["@a@b c", "mail a@b.com @x"], T.strip_mentions)
    assert _one(spark, once, T.strip_mentions) == once


def test_tokenize_examples(spark):
    got = _one(spark, [t for t, _ in TOKEN_CASES], T.tokenize)
    assert got == [e for _, e in TOKEN_CASES]


def test_remove_stopwords_keeps_order_repeats_and_empty(spark):
    df = spark.createDataFrame([(["", "not", "good", "this", "good", "rt", "don't"],)], "t array<string>")
    out = df.select(T.remove_stopwords("t", ["not", "this", "Don't"]).alias("k")).first().k
    assert out == ["", "good", "good", "rt"]


def test_tokenize_matches_mllib_tokenizer_on_posts(spark, mid_dir):
    import os
    from pyspark.ml.feature import Tokenizer
    posts = spark.read.parquet(os.path.join(mid_dir, "tweet_posts.parquet")).where("text IS NOT NULL")
    clean = posts.select("row_id", T.clean_text("text").alias("c"))
    ours = clean.withColumn("ours", T.tokenize("c"))
    both = Tokenizer(inputCol="c", outputCol="theirs").transform(ours)
    assert both.where(~F.expr("ours <=> theirs")).count() == 0
