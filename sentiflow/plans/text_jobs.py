"""Post-level jobs: validity, split, cleaning, tokens, counts, IDF and scaled features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import text as T
from sentiflow.operators import features as feat
from sentiflow.operators import posts as P
from sentiflow.plans.pipeline import english_stop_words, features_for, labelled_posts, term_counts
from sentiflow.session import cut_lineage, new_work_dir, stored
from sentiflow.sources.tables import read_table


def _posts(spark, data_dir):
    return P.valid_posts(read_table(spark, data_dir, "tweet_posts"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labelled posts: one per row_id, label 0 or 4, non-null text."""
    return _posts(spark, data_dir)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, batch_id, is_train by the seeded MD5 hash of row_id (about 80% train)."""
    return P.split_train_test(read_table(spark, data_dir, "tweet_posts"))


def batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: posts, valid posts, split sides, training posts per label, scorable or not."""
    return P.batch_inventory(read_table(spark, data_dir, "tweet_posts"))


def late_post_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per batch, posts written hours or days before the median post, and both split sides with and without them.

    Late posts carry the words of another time into a batch; the report shows
    how much they weigh there.  The late posts themselves (row_id, batch_id,
    is_train, lag_seconds) go to ``out_dir``, by default a fresh folder of the
    checkpoint root.
    """
    posts = stored(P.with_lag(read_table(spark, data_dir, "tweet_posts")))
    hour, day = 3600, 86400
    late = F.coalesce(F.col("lag_seconds") >= hour, F.lit(False))
    (posts.where(late).select("row_id", "batch_id", "is_train", "lag_seconds")
     .write.mode("overwrite").parquet(out_dir or new_work_dir(spark, "late-posts")))
    return posts.groupBy("batch_id").agg(
        F.max("median_posted_at").alias("median_posted_at"),
        F.count_if(late & (F.col("lag_seconds") < day)).alias("n_late_hours"),
        F.count_if(F.col("lag_seconds") >= day).alias("n_late_days"),
        F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"),
        F.count_if(F.col("is_train") & ~late).alias("n_train_kept"),
        F.count_if(~F.col("is_train") & ~late).alias("n_test_kept"))


def author_batch_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: valid posts, the most active author, its posts and share of the batch.

    A batch dominated by one account (a bot or a campaign) trains models on
    one voice; this report shows where that happens before scores are read.
    Ties between authors go to the smaller name.
    """
    rows = (read_table(spark, data_dir, "tweet_posts")
            .where(F.col("label").isin(0, 4) & F.col("text").isNotNull())
            .select("row_id", "batch_id", "author").distinct())
    per_author = rows.groupBy("batch_id", "author").agg(F.count("*").alias("n"))
    top = F.min_by(F.struct("author", "n"), F.struct(-F.col("n"), F.col("author")))
    out = per_author.groupBy("batch_id").agg(F.sum("n").alias("n_valid"), top.alias("_t"))
    return out.select("batch_id", "n_valid", F.col("_t.author").alias("top_author"),
                      F.col("_t.n").alias("top_posts"), (F.col("_t.n") / F.col("n_valid")).alias("top_share"))


def _text_step(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _posts(spark, data_dir).select("row_id", fn(F.col("text")).alias("text_out"))
    job.__doc__ = f"row_id, text_out: {fn.__doc__}"
    return job


strip_mentions = _text_step(T.strip_mentions)
strip_hash_signs = _text_step(T.strip_hash_signs)
strip_retweet_marks = _text_step(T.strip_retweet_marks)
strip_colons = _text_step(T.strip_colons)
strip_urls = _text_step(T.strip_urls)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, clean: mentions, hash signs, RT marks, colons and links removed in that order."""
    return _posts(spark, data_dir).select("row_id", T.clean_text("text").alias("clean"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, tokens of the cleaned text."""
    return _posts(spark, data_dir).select("row_id", T.tokenize(T.clean_text("text")).alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str, list_name: str = "english") -> DataFrame:
    """row_id, kept: tokens without the words of one stop-word list."""
    stops = english_stop_words(spark, data_dir, list_name)
    return feat.with_terms(_posts(spark, data_dir), stops).select("row_id", F.col("terms").alias("kept"))


def _counts(spark, data_dir):
    return term_counts(labelled_posts(spark, data_dir), english_stop_words(spark, data_dir))


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, batch_id, bucket, tf: term counts per hashed bucket (width 512)."""
    return feat.long_counts(_counts(spark, data_dir)).select("row_id", "batch_id", "bucket", "tf")


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, bucket, df, idf over all valid posts of each batch."""
    return feat.fit_idf(cut_lineage(_counts(spark, data_dir)))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, batch_id, bucket, tf, value = tf x batch idf."""
    feats = features_for(spark, data_dir)
    z = F.explode(F.arrays_zip(F.col("idx").alias("bucket"), F.col("tf").alias("tf"), F.col("val").alias("value")))
    return feats.select("row_id", "batch_id", z.alias("z")).select("row_id", "batch_id", "z.bucket", "z.tf", "z.value")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, label, n, label_index (most frequent label 0.0)."""
    return feat.index_labels(P.valid_post_keys(read_table(spark, data_dir, "tweet_posts"), "label"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, batch_id, scaled: per-batch min-max scaled dense raw counts."""
    return feat.minmax_scaled(cut_lineage(_counts(spark, data_dir)))


def training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, batch_id, is_train, label, features (dense 512-wide TF-IDF)."""
    return features_for(spark, data_dir).select(
        "row_id", "batch_id", "is_train", "label", feat.dense("idx", "val").alias("features"))


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# jobs above whose result plain SQL can state; the tests compare against it.
VALID_POSTS_SQL = """
SELECT DISTINCT row_id, batch_id, label, text FROM tweet_posts
WHERE label IN (0, 4) AND text IS NOT NULL
"""

DROP_INCOMPLETE_SQL = VALID_POSTS_SQL

SPLIT_TRAIN_TEST_SQL = f"""
SELECT row_id, batch_id,
       (('0x' || substr(md5('3500:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 80 AS is_train
FROM ({VALID_POSTS_SQL})
"""

BATCH_INVENTORY_SQL = """
WITH d AS (SELECT DISTINCT row_id, batch_id, label, text FROM tweet_posts),
f AS (
  SELECT batch_id, label,
         coalesce(label IN (0, 4) AND text IS NOT NULL, false) AS valid,
         (('0x' || substr(md5('3500:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 80 AS tr
  FROM d),
g AS (
  SELECT batch_id, count(*) AS n_rows,
         count(*) FILTER (WHERE valid) AS n_valid,
         count(*) FILTER (WHERE valid AND tr) AS n_train,
         count(*) FILTER (WHERE valid AND NOT tr) AS n_test,
         count(*) FILTER (WHERE valid AND tr AND label = 0) AS n_train_0,
         count(*) FILTER (WHERE valid AND tr AND label = 4) AS n_train_4
  FROM f GROUP BY batch_id)
SELECT *, n_train > 0 AND n_test > 0 AS scored FROM g
"""

_MENTIONS = "regexp_replace({}, '@[A-Za-z0-9_]+', '', 'g')"
_HASHES = "regexp_replace({}, '#', '', 'g')"
_RT = "regexp_replace({}, 'RT', '', 'g')"
_COLONS = "regexp_replace({}, ':', '', 'g')"
_URLS = "regexp_replace({}, 'http[^ \\t\\n\\x0B\\f\\r]+', '', 'g')"


def _strip_sql(pattern: str) -> str:
    return f"SELECT row_id, {pattern.format('text')} AS text_out FROM ({VALID_POSTS_SQL})"


STRIP_MENTIONS_SQL = _strip_sql(_MENTIONS)
STRIP_HASH_SIGNS_SQL = _strip_sql(_HASHES)
STRIP_RETWEET_MARKS_SQL = _strip_sql(_RT)
STRIP_COLONS_SQL = _strip_sql(_COLONS)
STRIP_URLS_SQL = _strip_sql(_URLS)
CLEAN_TEXT_SQL = (f"SELECT row_id, {_URLS.format(_COLONS.format(_RT.format(_HASHES.format(_MENTIONS.format('text')))))}"
                  f" AS clean FROM ({VALID_POSTS_SQL})")

INDEX_LABELS_SQL = f"""
WITH c AS (SELECT batch_id, label, count(*) AS n FROM ({VALID_POSTS_SQL}) GROUP BY batch_id, label)
SELECT batch_id, label, n,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE)
         AS label_index
FROM c
"""

_WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"

def tokens_sql(source: str, key: str = "row_id") -> str:
    """SQL giving (key, tokens) of the cleaned, lower-cased text of ``source``."""
    clean = _URLS.format(_COLONS.format(_RT.format(_HASHES.format(_MENTIONS.format('text')))))
    return f"""
WITH c AS (SELECT {key},
                  -- U+0130 lower-cases to 'i' + U+0307 under Unicode's full mapping
                  lower(replace({clean}, '\u0130', 'i\u0307')) AS l
           FROM ({source})),
r AS (SELECT {key}, l, regexp_replace(l, '{_WS_CLASS}+$', '') AS t FROM c)
SELECT {key},
       CASE WHEN l = '' THEN ['']
            WHEN t = '' THEN CAST([] AS VARCHAR[])
            ELSE regexp_split_to_array(t, '{_WS_CLASS}') END AS tokens
FROM r
"""


def kept_sql(source: str, key: str = "row_id") -> str:
    """SQL giving (key, kept): tokens without the 'english' stop words, order and repeats kept."""
    return f"""
WITH t AS ({tokens_sql(source, key)}),
s AS (SELECT DISTINCT lower(word) AS w FROM stop_words WHERE list_name = 'english'),
u AS (SELECT {key}, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS i FROM t),
k AS (SELECT u.{key}, list(u.tok ORDER BY u.i) AS kept
      FROM u LEFT JOIN s ON u.tok = s.w WHERE s.w IS NULL GROUP BY u.{key})
SELECT t.{key}, coalesce(k.kept, CAST([] AS VARCHAR[])) AS kept FROM t LEFT JOIN k USING ({key})
"""


TOKENIZE_SQL = tokens_sql(VALID_POSTS_SQL)

REMOVE_STOPWORDS_SQL = kept_sql(VALID_POSTS_SQL)


# MurmurHash3 (x86, 32-bit, seed 42) of a term's UTF-8 bytes in DuckDB SQL,
# mapped to a bucket as the non-negative remainder of the signed hash mod 512.
# Words are read little-endian from the hex text of the bytes; the zero-padded
# tail word is always mixed, which changes nothing when the tail is empty.
_M32 = 4294967295


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & {_M32})"


def _mix_k(k: str) -> str:
    return f"(({_rotl(f'(({k}) * 3432918353) & {_M32}', 15)} * 461845907) & {_M32})"


def _mix_h(h: str, k: str) -> str:
    return f"(({_rotl(f'xor({h}, {k})', 13)} * 5 + 3864292196) & {_M32})"


def _fmix(h: str, shift: int, mult: int | None) -> str:
    x = f"xor({h}, ({h}) >> {shift})"
    return x if mult is None else f"(({x}) * {mult}) & {_M32}"


def murmur_bucket_sql(term: str, width: int = 512) -> str:
    hexed = f"(hex(encode({term})) || '00000000')"
    n = f"octet_length(encode({term}))"
    word = ("CAST('0x' || substr({h}, i * 8 + 7, 2) || substr({h}, i * 8 + 5, 2)"
            " || substr({h}, i * 8 + 3, 2) || substr({h}, i * 8 + 1, 2) AS UBIGINT)").format(h=hexed)
    words = f"list_transform(range(0, {n} // 4 + 1), lambda i: {word})"
    body = (f"list_reduce(list_prepend(CAST(42 AS UBIGINT), "
            f"list_transform({words}[1:{n} // 4], lambda k: {_mix_k('k')})), lambda h, k: {_mix_h('h', 'k')})")
    h = f"xor(xor({body}, {_mix_k(f'{words}[{n} // 4 + 1]')}), CAST({n} AS UBIGINT))"
    h = _fmix(_fmix(_fmix(h, 16, 2246822507), 13, 3266489909), 16, None)
    signed = f"(CASE WHEN ({h}) >= 2147483648 THEN CAST({h} AS BIGINT) - 4294967296 ELSE CAST({h} AS BIGINT) END)"
    return f"CAST((({signed} % {width}) + {width}) % {width} AS INTEGER)"


def term_counts_sql(source: str, key: str = "row_id") -> str:
    """SQL giving (key, bucket, tf) for the kept terms of ``source``."""
    return f"""
WITH k AS ({kept_sql(source, key)}),
u AS (SELECT {key}, unnest(kept) AS term FROM k),
h AS (SELECT term, {murmur_bucket_sql('term')} AS bucket FROM (SELECT DISTINCT term FROM u))
SELECT u.{key}, h.bucket, CAST(count(*) AS DOUBLE) AS tf
FROM u JOIN h ON u.term = h.term GROUP BY u.{key}, h.bucket
"""


HASHED_TF_SQL = f"""
WITH c AS ({term_counts_sql(VALID_POSTS_SQL)}), v AS ({VALID_POSTS_SQL})
SELECT c.row_id, v.batch_id, c.bucket, c.tf FROM c JOIN v ON c.row_id = v.row_id
"""

FIT_IDF_SQL = f"""
WITH t AS ({HASHED_TF_SQL}),
n AS (SELECT batch_id, count(*) AS n FROM ({VALID_POSTS_SQL}) GROUP BY batch_id),
d AS (SELECT batch_id, bucket, count(*) AS df FROM t GROUP BY batch_id, bucket)
SELECT d.batch_id, d.bucket, d.df, ln((n.n + 1) / (d.df + 1)) AS idf FROM d JOIN n ON d.batch_id = n.batch_id
"""

TFIDF_FEATURES_SQL = f"""
WITH t AS ({HASHED_TF_SQL}), i AS ({FIT_IDF_SQL})
SELECT t.row_id, t.batch_id, t.bucket, t.tf, t.tf * i.idf AS value
FROM t JOIN i ON t.batch_id = i.batch_id AND t.bucket = i.bucket
"""

MINMAX_SCALE_SQL = f"""
WITH t AS ({HASHED_TF_SQL}),
vp AS ({VALID_POSTS_SQL}),
g AS (SELECT vp.row_id, vp.batch_id, b.bucket, coalesce(t.tf, 0) AS x
      FROM vp CROSS JOIN range(512) AS b(bucket)
      LEFT JOIN t ON t.row_id = vp.row_id AND t.bucket = b.bucket),
mm AS (SELECT batch_id, bucket, min(x) AS mn, max(x) AS mx FROM g GROUP BY batch_id, bucket)
SELECT g.row_id, g.batch_id,
       list(CASE WHEN mm.mx = mm.mn THEN 0.5 ELSE (g.x - mm.mn) / (mm.mx - mm.mn) END ORDER BY g.bucket) AS scaled
FROM g JOIN mm ON g.batch_id = mm.batch_id AND g.bucket = mm.bucket
GROUP BY g.row_id, g.batch_id
"""

AUTHOR_BATCH_SHARE_SQL = """
WITH r AS (SELECT DISTINCT row_id, batch_id, author FROM tweet_posts WHERE label IN (0, 4) AND text IS NOT NULL),
a AS (SELECT batch_id, author, count(*) AS n FROM r GROUP BY batch_id, author),
t AS (SELECT batch_id, sum(n) AS n_valid, arg_min(author, (-n, author)) AS top_author, max(n) AS top_posts
      FROM a GROUP BY batch_id)
SELECT batch_id, CAST(n_valid AS BIGINT) AS n_valid, top_author, top_posts, top_posts / n_valid AS top_share FROM t
"""
