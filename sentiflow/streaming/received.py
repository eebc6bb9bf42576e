"""Scores of lines as they are received, for sources that cannot send a line again.

A socket forgets what it has sent.  So one query does nothing but store the
lines it receives, with their time of arrival.  A second query reads the stored
lines, which it can do as often as it needs, and trains and scores the
classifiers on micro-batches of one second of arrival.  However lines are
grouped into triggers, and after a stop of either query, each stored line counts
once in its own second.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.plans.pipeline import english_stop_words
from sentiflow.plans.score_job import SCORE_COLUMNS
from sentiflow.session import new_work_dir
from sentiflow.sources.lines import line_numbers, read_lines
from sentiflow.sources.tables import FILES_PER_TRIGGER
from sentiflow.streaming.common import path_exists, run, start, write_trigger
from sentiflow.streaming.feed_stream import current_scores, feed_line_stream, score_trigger

STORED_DDL = "line_id bigint, received_at timestamp, payload string"
LINES_PER_MS = 1 << 20


def socket_lines(spark: SparkSession, host: str = "localhost", port: int = 6100) -> DataFrame:
    """payload, received_at of the lines that a socket sends from now on."""
    lines = read_lines(spark, "socket", host=host, port=port, includeTimestamp=True)
    return lines.select(F.col("value").alias("payload"), F.col("timestamp").alias("received_at"))


def store_trigger(lines: DataFrame, epoch_id: int, path: str) -> None:
    """Store one trigger's lines.  A replayed trigger leaves the stored files, which may have been read, as they are.

    Lines without a line_id are numbered from the current millisecond times
    2^20, so that ids rise from trigger to trigger and also after a restart.
    """
    if path_exists(lines.sparkSession, f"{path}/epoch={epoch_id}/_SUCCESS"):
        return
    if "line_id" not in lines.columns:
        first = time.time_ns() // 1_000_000 * LINES_PER_MS
        lines = lines.withColumn("line_id", F.lit(first) + line_numbers(lines))
    write_trigger(lines.select("line_id", "received_at", "payload"), path, epoch_id)


def store_writer(lines: DataFrame, path: str):
    return lines.writeStream.foreachBatch(lambda df, epoch: store_trigger(df, epoch, path))


def score_writer(spark: SparkSession, out_dir: str, stops: list[str], max_files_per_trigger: int):
    """Scores each trigger of stored lines by whole seconds of arrival, which are its batch ids."""
    lines = (spark.readStream.schema(STORED_DDL).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(f"{out_dir}/lines/*/epoch=*").withColumn("batch_id", F.unix_seconds("received_at")))
    return lines.writeStream.foreachBatch(lambda df, epoch: score_trigger(df, epoch, out_dir, stops))


def second_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The scores so far, by the second in which each micro-batch began."""
    return current_scores(spark, out_dir).select(F.timestamp_seconds("batch_id").alias("batch_start"), *SCORE_COLUMNS[1:])


def start_socket_scores(spark: SparkSession, data_dir: str, out_dir: str, host: str = "localhost", port: int = 6100,
                        trigger: str = "1 second", max_files_per_trigger: int = FILES_PER_TRIGGER) -> list[StreamingQuery]:
    """Receive, store and score the lines of a socket until the two returned queries are stopped.

    ``second_scores`` reads the results.  Started again with the same
    ``out_dir``, scoring goes on where it stopped.  Lines that the socket sends
    while the first query is down, or that it holds in memory when it crashes,
    are lost.  ``data_dir`` holds the table of stop words.
    """
    # What a socket sent before a restart cannot be asked for again, so each start is a source of its own.
    session = f"start-{time.time_ns()}"
    receiver = start(store_writer(socket_lines(spark, host, port), f"{out_dir}/lines/{session}"),
                     f"{out_dir}/_checkpoints/{session}", trigger)
    scorer = start(score_writer(spark, out_dir, english_stop_words(spark, data_dir), max_files_per_trigger),
                   f"{out_dir}/_checkpoints/scores", trigger)
    return [receiver, scorer]


def received_line_scores(spark: SparkSession, data_dir: str, lines: DataFrame | None = None, out_dir: str | None = None,
                         max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Store and score all lines that a stream has to offer, then stop: the scores per second of arrival and model.

    ``lines`` is a stream with payload, received_at and, if it has one, line_id;
    by default the captured ``feed_lines``.  Below ``out_dir`` are the stored
    lines, the accepted and rejected records, the models of each second and the
    score log.
    """
    out_dir = out_dir or new_work_dir(spark, "received-lines")
    lines = feed_line_stream(spark, data_dir) if lines is None else lines
    run(store_writer(lines, f"{out_dir}/lines/stream"), f"{out_dir}/_checkpoints/lines", None)
    run(score_writer(spark, out_dir, english_stop_words(spark, data_dir), max_files_per_trigger),
        f"{out_dir}/_checkpoints/scores", None)
    return second_scores(spark, out_dir)
