"""Valid labelled posts, the key-hash train/test split and batch inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow import CLASSES
from sentiflow.operators.sequence import sequence_number


def valid_posts(tweet_posts: DataFrame) -> DataFrame:
    """One row per distinct row_id with label 0 or 4 and non-null text.

    Copies of a row_id are identical rows, so filtering before the
    de-duplicating shuffle is safe and shrinks it, and ``distinct`` over the
    four columns is a hash aggregate with map-side combining (keeping "any
    row per row_id" would need a sort-based aggregate over the text).
    """
    return (tweet_posts
            .where(F.col("label").isin(*CLASSES) & F.col("text").isNotNull())
            .select("row_id", "batch_id", "label", "text")
            .distinct())


def key_hash(seed: int, key: str = "row_id") -> Column:
    """First 8 hex digits of MD5('<seed>:' || key) read as an unsigned 32-bit integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def is_train(seed: int = 3500, train_percent: int = 80, key: str = "row_id") -> Column:
    """Training side of the split: a pure function of the key, never of batch or partitioning."""
    return (key_hash(seed, key) % 100) < train_percent


def with_split(posts: DataFrame, seed: int = 3500, train_percent: int = 80) -> DataFrame:
    return posts.withColumn("is_train", is_train(seed, train_percent))


def valid_post_keys(tweet_posts: DataFrame, *cols: str) -> DataFrame:
    """row_id, batch_id and ``cols`` of the valid posts, for jobs that need no text: it is not shuffled."""
    valid = F.col("label").isin(*CLASSES) & F.col("text").isNotNull()
    return tweet_posts.where(valid).select("row_id", "batch_id", *cols).distinct()


def split_train_test(tweet_posts: DataFrame) -> DataFrame:
    return with_split(valid_post_keys(tweet_posts))


def drop_incomplete(tweet_posts: DataFrame) -> DataFrame:
    return valid_posts(tweet_posts)


def with_lag(tweet_posts: DataFrame) -> DataFrame:
    """row_id, batch_id, is_train, median_posted_at, lag_seconds of the valid posts.

    The median of a batch is its middle ``posted_at``, the earlier of two; the
    lag is how long before it a post was written.  Both are null where times
    are missing.  The middle row is found by its number, which no task needs a
    whole batch for.
    """
    posts = valid_post_keys(tweet_posts, "posted_at")
    numbered = sequence_number(posts.where("posted_at IS NOT NULL"), ["batch_id"], ["posted_at", "row_id"])
    middle = (numbered.groupBy("batch_id").agg(F.floor((F.count("*") + 1) / 2).alias("seq"))
              .join(numbered, ["batch_id", "seq"]).select("batch_id", F.col("posted_at").alias("median_posted_at")))
    lag = (F.unix_micros("median_posted_at") - F.unix_micros("posted_at")) / 1_000_000
    return posts.join(middle, "batch_id", "left").select(
        "row_id", "batch_id", is_train().alias("is_train"), "median_posted_at", lag.alias("lag_seconds"))


def batch_inventory(tweet_posts: DataFrame) -> DataFrame:
    """Per batch: posts, valid posts, both split sides and whether it can be scored.

    A single aggregation over the de-duplicated posts; validity and side are
    row-level flags, so no join is needed.
    """
    valid = F.col("label").isin(*CLASSES) & F.col("text").isNotNull()
    rows = (tweet_posts.select("row_id", "batch_id", "label", valid.alias("valid")).distinct()
            .select("batch_id", "valid", is_train().alias("train"), "label"))
    as_long = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    out = rows.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        as_long(F.col("valid")).alias("n_valid"),
        as_long(F.col("valid") & F.col("train")).alias("n_train"),
        as_long(F.col("valid") & ~F.col("train")).alias("n_test"),
        as_long(F.col("valid") & F.col("train") & (F.col("label") == 0)).alias("n_train_0"),
        as_long(F.col("valid") & F.col("train") & (F.col("label") == 4)).alias("n_train_4"),
    )
    return out.withColumn("scored", (F.col("n_train") > 0) & (F.col("n_test") > 0))
