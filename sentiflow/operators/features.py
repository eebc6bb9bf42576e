"""Hashed term counts, per-batch IDF and TF-IDF in sparse form.

A post's features travel as two parallel arrays: ``idx`` (sorted bucket
numbers) and ``tf`` / ``val`` (counts or weights).  That keeps rows small
(most posts use a handful of the 512 buckets) and lets per-batch statistics be
plain grouped aggregates over ``explode``d buckets, with map-side partial
aggregation.  Fitted statistics are keyed by ``keys`` (default: batch_id), so
one plan fits every batch of a table at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow import FEATURE_WIDTH
from sentiflow.functions import text as T

DEFAULT_KEYS = ("batch_id",)


def stop_word_list(stop_words: DataFrame, list_name: str | None = "english") -> list[str]:
    """The words of one list of the stop_words table, lower-cased.

    The table is a word list of fixed size.  ``None`` means no removal.
    """
    if list_name is None:
        return []
    rows = (stop_words.where(F.col("list_name") == list_name)
            .select(F.lower("word").alias("word")).distinct().collect())
    return sorted(r.word for r in rows if r.word is not None)


def with_terms(posts: DataFrame, stop_words: list[str] | None, text_col: str = "text") -> DataFrame:
    """Add ``terms``: cleaned, tokenized text without the given stop words."""
    tokens = T.tokenize(T.clean_text(F.col(text_col)))
    # Never null, even where the optimizer evaluates pushed-down predicates
    # on the hashed vector before the text's own null check.
    terms = F.coalesce(T.remove_stopwords(tokens, stop_words or []), F.array().cast("array<string>"))
    return posts.withColumn("terms", terms)


def with_hashed_counts(df: DataFrame, terms_col: str = "terms", width: int = FEATURE_WIDTH) -> DataFrame:
    """Add ``idx`` and ``tf``: term counts per MurmurHash3 bucket (seed 42), sparse.

    MLlib's HashingTF hashes on the JVM with the standard x86 32-bit
    MurmurHash3 over UTF-8 bytes; the vector is unwrapped to plain arrays.
    """
    hashed = HashingTF(numFeatures=width, inputCol=terms_col, outputCol="_tfv").transform(df)
    vec = F.unwrap_udt("_tfv")
    return (hashed.withColumn("idx", vec["indices"]).withColumn("tf", vec["values"])
            .drop("_tfv"))


def term_count_rows(posts: DataFrame, stop_words: list[str] | None, text_col: str = "text") -> DataFrame:
    return with_hashed_counts(with_terms(posts, stop_words, text_col)).drop("terms")


def long_counts(df: DataFrame, keys=DEFAULT_KEYS, value_col: str = "tf", out_col: str = "tf") -> DataFrame:
    """One row per post and used bucket (explode of the sparse arrays)."""
    z = F.explode(F.arrays_zip(F.col("idx").alias("bucket"), F.col(value_col).alias("v")))
    return (df.select("row_id", *keys, z.alias("_z"))
            .select("row_id", *keys, F.col("_z.bucket").alias("bucket"), F.col("_z.v").alias(out_col)))


def document_frequency(df: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """keys, bucket, df: posts per batch using each bucket (partial aggregation map-side)."""
    return (df.select(*keys, F.explode("idx").alias("bucket"))
            .groupBy(*keys, "bucket").agg(F.count("*").alias("df")))


def batch_sizes(df: DataFrame, keys=DEFAULT_KEYS, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def fit_idf(df: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Long-form IDF: keys, bucket, df, idf = ln((n + 1) / (df + 1)) for buckets with df >= 1."""
    n = batch_sizes(df, keys)
    return (document_frequency(df, keys).join(n, list(keys))
            .select(*keys, F.col("bucket").cast("int").alias("bucket"), "df",
                    F.log((F.col("n") + 1) / (F.col("df") + 1)).alias("idf")))


def idf_vectors(df: DataFrame, keys=DEFAULT_KEYS, width: int = FEATURE_WIDTH) -> DataFrame:
    """Dense IDF per batch: keys, n, idf ARRAY<DOUBLE>; an unused bucket gets ln(n + 1).

    One small row per batch, built from two partially aggregated counts.
    """
    from sentiflow.operators.naive_bayes import dense_from_long
    keys = list(keys)
    n = batch_sizes(df, keys)
    dfs = dense_from_long(document_frequency(df, keys), keys, "df", "_df", width, fill=0.0)
    idf = F.zip_with("_df", F.array_repeat(F.col("n"), width), lambda d, m: F.log((m + 1) / (d + 1)))
    return (n.join(dfs, keys, "left")
            .withColumn("_df", F.coalesce("_df", F.array_repeat(F.lit(0.0), width)))
            .select(*keys, "n", idf.alias("idf")))


def apply_idf(df: DataFrame, idf: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Add ``val`` = tf x idf of the post's batch (no normalisation).

    The per-batch IDF table has one row per batch; adaptive execution
    broadcasts it when its runtime size is small and falls back to a
    (skew-split) sort-merge join otherwise.
    """
    weighted = F.zip_with("idx", "tf", lambda i, t: t * F.get(F.col("_idf"), i))
    return (df.join(idf.select(*keys, F.col("idf").alias("_idf")), list(keys))
            .withColumn("val", weighted).drop("_idf"))


def dense(idx="idx", val="val", width: int = FEATURE_WIDTH, fill: float = 0.0) -> Column:
    """Dense ARRAY<DOUBLE> of ``width`` from sparse arrays of rising indices and their values; ``fill`` elsewhere."""
    return _between(idx, val, lambda start, n: F.array_repeat(F.lit(fill), n), width)


def dense_over(base: Column, idx="idx", val="val", width: int = FEATURE_WIDTH) -> Column:
    """``base``, an array of ``width``, with the values of sparse arrays in place of its own."""
    return _between(idx, val, lambda start, n: F.slice(base, start + 1, n), width)


def _between(idx, val, gap: Callable[[Column, Column], Column], width: int) -> Column:
    """Each value is put behind the ``gap`` (its start and length) between its index and the one before."""
    i = F.col(idx) if isinstance(idx, str) else idx
    v = F.col(val) if isinstance(val, str) else val
    before = F.concat(F.array(F.lit(-1)), i)  # one longer; the last has no value
    runs = F.zip_with(F.zip_with(i, v, lambda at, value: F.struct(at.alias("at"), value.alias("value"))), F.slice(before, 1, F.size(i)),
                      lambda e, last: F.concat(gap(last + 1, e["at"] - last - 1), F.array(e["value"])))
    last = F.element_at(before, -1)
    return F.concat(F.flatten(runs), gap(last + 1, width - 1 - last))


def index_labels(posts: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Per batch, label index by frequency: most frequent 0.0, ties by the label's text."""
    from pyspark.sql import Window
    counts = posts.groupBy(*keys, "label").agg(F.count("*").alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("label").cast("string"))
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def minmax_scaled(df: DataFrame, keys=DEFAULT_KEYS, width: int = FEATURE_WIDTH) -> DataFrame:
    """Per batch and bucket, (x - min) / (max - min) of raw counts; a constant bucket gives 0.5.

    min and max come from one grouped aggregate over exploded buckets plus the
    per-batch count: a bucket absent from some post has minimum 0.
    """
    lc = long_counts(df, keys)
    stats = (lc.groupBy(*keys, "bucket")
             .agg(F.count("*").alias("used"), F.min("tf").alias("mn_used"), F.max("tf").alias("mx")))
    n = batch_sizes(df, keys)
    stats = (stats.join(n, list(keys))
             .select(*keys, "bucket",
                     F.when(F.col("used") < F.col("n"), F.lit(0.0)).otherwise(F.col("mn_used")).alias("mn"),
                     "mx"))
    from sentiflow.operators.naive_bayes import dense_from_long
    per_batch = (dense_from_long(stats, keys, "mn", "_mn", width)
                 .join(dense_from_long(stats, keys, "mx", "_mx", width), list(keys)))
    # Most buckets of a post are unused, and what they scale to is worked out once per batch.
    scaled = lambda x, mn, mx: F.when(mx == mn, F.lit(0.5)).otherwise((x - mn) / (mx - mn))
    per_batch = per_batch.withColumn("_unused", F.zip_with("_mn", "_mx", lambda mn, mx: scaled(F.lit(0.0), mn, mx)))
    used = F.zip_with("idx", "tf", lambda j, x: scaled(x, F.get(F.col("_mn"), j), F.get(F.col("_mx"), j)))
    # A batch without any terms has no minimum and maximum; all its buckets are constant.
    unused = F.coalesce("_unused", F.array_repeat(F.lit(0.5), width))
    return df.join(per_batch, list(keys), "left").select("row_id", *keys, dense_over(unused, "idx", used, width).alias("scaled"))
