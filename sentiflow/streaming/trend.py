"""Trends over arriving texts: sentiment of requests per hour, and hashtags per day.

Results are kept as the state of a streaming aggregation, which a restart takes
up where it stopped.  Rows count in their own hour or day however late they are
read, so no watermark closes one; the state holds one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import features as feat
from sentiflow.operators import models as M
from sentiflow.operators import naive_bayes as nb
from sentiflow.operators.posts import CLASSES
from sentiflow.plans.overall import KEYS, train_overall_model
from sentiflow.plans.pipeline import english_stop_words
from sentiflow.session import new_work_dir
from sentiflow.sources.tables import FILES_PER_TRIGGER, read_stream_table
from sentiflow.streaming.common import newest_of_each, path_exists, read_triggers, run, write_trigger

PREDICTIONS_DDL = "request_id bigint, received_at timestamp, prediction int"
HOURS_DDL = "hour timestamp, n_requests bigint, n_positive bigint"


def predicted_requests(requests: DataFrame, saved: DataFrame, stops: list[str]) -> DataFrame:
    """request_id, received_at, prediction of all texts with at least one character, by the saved model and IDF."""
    texts = requests.where(F.length("text") > 0).withColumn("batch_id", F.lit(0).cast("long"))
    counts = feat.term_count_rows(texts, stops).drop("text")
    # One model, and all requests have its key: joins by key would gather them in one task.
    feats = feat.apply_idf(counts, F.broadcast(M.idf_from_rows(saved, KEYS)), KEYS)
    predicted = nb.predict_naive_bayes(feats, M.nb_from_rows(saved, KEYS), KEYS, few_models=True)
    return predicted.select("request_id", "received_at", "prediction")


def hour_of(time: str) -> Column:
    """The start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def live_sentiment_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: str | None = None,
                         max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """hour, n_requests, n_positive, share_positive of the requests so far.

    Trains naive Bayes once on all labelled posts, unless ``out_dir`` has the
    model from an earlier start.  One query predicts arriving requests and
    writes each prediction once; a second reads the predictions and counts them
    per hour.  ``trigger`` is an interval such as "1 minute" for a long-running
    job; None handles what is there and stops.
    """
    out_dir = out_dir or new_work_dir(spark, "sentiment-trend")
    if not path_exists(spark, f"{out_dir}/model/_SUCCESS"):
        train_overall_model(spark, data_dir, f"{out_dir}/model")
    saved, stops = M.read_models(spark, f"{out_dir}/model"), english_stop_words(spark, data_dir)

    # The file sink keeps a log of its finished files, and readers of its folder see no others.
    requests = predicted_requests(read_stream_table(spark, data_dir, "score_requests", max_files_per_trigger), saved, stops)
    run(requests.writeStream.format("parquet").option("path", f"{out_dir}/predictions"), f"{out_dir}/_checkpoints/predictions", trigger)
    hours = (spark.readStream.schema(PREDICTIONS_DDL).parquet(f"{out_dir}/predictions")
             .groupBy(hour_of("received_at").alias("hour"))
             .agg(F.count("*").alias("n_requests"), F.count_if(F.col("prediction") == 4).alias("n_positive")))
    # Each trigger gives the new totals of the hours that it changed.
    run(hours.writeStream.outputMode("update").foreachBatch(lambda df, epoch: write_trigger(df, f"{out_dir}/hours", epoch)),
        f"{out_dir}/_checkpoints/hours", trigger)
    return sentiment_per_hour(spark, out_dir)


def sentiment_per_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trend as of the last finished trigger."""
    hours = newest_of_each(read_triggers(spark, f"{out_dir}/hours", HOURS_DDL), "hour")
    return hours.withColumn("share_positive", F.col("n_positive") / F.col("n_requests"))


def hashtags(text: Column) -> Column:
    """The distinct lower-case hashtags of a text: letters, marks, digits and _ after a #, with a letter among them."""
    tags = F.regexp_extract_all(text, F.lit(r"#([\p{L}\p{M}\p{Nd}_]+)"), 1)
    return F.array_distinct(F.transform(F.filter(tags, lambda t: t.rlike(r"\p{L}")), F.lower))


def hashtag_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: str | None = None,
                      max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """day, tag, n_posts, n_authors, n_positive, share_positive: how much each hashtag is used, by how many, in which mood.

    Each trigger stores one small row per post and tag, and a post that is
    delivered again adds equal rows, which are counted once.
    """
    out_dir = out_dir or new_work_dir(spark, "hashtags")

    def store(posts: DataFrame, epoch_id: int) -> None:
        valid = posts.where(F.col("label").isin(*CLASSES) & F.col("posted_at").isNotNull())
        uses = valid.select("row_id", F.date_from_unix_date(F.floor(F.unix_seconds("posted_at") / 86400).cast("int")).alias("day"), "author",
                            (F.col("label") == 4).alias("positive"), F.explode(hashtags(F.col("text"))).alias("tag"))
        write_trigger(uses.distinct(), f"{out_dir}/uses", epoch_id)

    posts = read_stream_table(spark, data_dir, "tweet_posts", max_files_per_trigger)
    run(posts.writeStream.foreachBatch(store), f"{out_dir}/_checkpoints/uses", trigger)
    return hashtags_per_day(spark, out_dir)


def hashtags_per_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """The use of each hashtag per day, as of the last finished trigger."""
    uses = read_triggers(spark, f"{out_dir}/uses", "row_id bigint, day date, author string, positive boolean, tag string")
    uses = uses.drop("epoch").distinct()
    # Per author first, so that no task gathers the authors of a popular tag.
    authors = uses.groupBy("day", "tag", "author").agg(F.count("*").alias("n_posts"), F.count_if("positive").alias("n_positive"))
    return authors.groupBy("day", "tag").agg(
        F.sum("n_posts").alias("n_posts"), F.count("*").alias("n_authors"), F.sum("n_positive").alias("n_positive")).withColumn(
        "share_positive", F.col("n_positive") / F.col("n_posts"))
