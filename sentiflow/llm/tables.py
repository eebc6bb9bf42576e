"""Reading corpus tables, and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.session import new_work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows without an id sort after all others.
NO_ID = 2**63 - 1


# Rows sent to a Python worker at once.  Spark's own 10,000 is meant for short rows, and texts are long.
ROWS_PER_BATCH = 2000


def bound_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to a size that suits texts, so that workers and executors need less memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``, stored as ``<name>.parquet``; also calls ``bound_batches``."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage.

    Unlike a checkpoint, the copy is compressed and can be read by column.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(id_col: str, parts: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``parts`` (a missing id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def byte_views(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; a null gives no bytes."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    null = column.is_null().to_pylist() if column.null_count else [False] * len(column)
    return [data[:0] if gone else data[a:b] for gone, a, b in zip(null, offsets, offsets[1:])]


def groups_of_bytes(views: list[np.ndarray], most: int = 500_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``views`` with at most ``most`` bytes, or one longer view; they bound the memory of array work."""
    first = size = 0
    for i, view in enumerate(views):
        if i > first and size + len(view) > most:
            yield first, i
            first, size = i, 0
        size += len(view)
    if len(views) > first:
        yield first, len(views)


def pack_texts(texts: pa.Array) -> pa.Array:
    """Texts as compressed UTF-8 for shuffles, where they take a third of their size; nulls stay null."""
    press = zstandard.ZstdCompressor(level=3)
    return pa.array((None if t is None else press.compress(t) for t in texts.cast(pa.binary()).to_pylist()), pa.binary())


def packed_text(column: str) -> Column:
    """``pack_texts`` of a column."""
    return F.arrow_udf(pack_texts, "binary")(column)


def unpacked_views(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text of a packed column; a null gives no bytes."""
    unpress = zstandard.ZstdDecompressor()
    return [np.frombuffer(unpress.decompress(t) if t else b"", np.uint8) for t in column.to_pylist()]
