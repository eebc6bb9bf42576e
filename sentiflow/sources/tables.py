"""Declared schemas of the project's tables and a reader for them.

Schemas are declared, never inferred, so stream and table readers agree and a
changed file layout fails loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "tweet_posts": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]),
    "feed_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "saved_models": T.StructType([
        T.StructField("model_row_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("component", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("saved_at", T.TimestampType()),
    ]),
    "experiment_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("log_name", T.StringType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("remove_stopwords", T.BooleanType()),
        T.StructField("feature_width", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
    ]),
    "score_log_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("log_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# A trigger's fixed cost, and what it computes anew, are shared by all files that wait for it.
FILES_PER_TRIGGER = 1000


def read_stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Read one table of ``data_dir`` as a file stream with its declared schema.

    The table may be one file, a folder of part files, or numbered files such
    as ``feed_lines-3.parquet``; files that are added later are picked up by
    later triggers.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{data_dir.rstrip('/')}/{name}{{,-[0-9]*}}.parquet"))
