"""Pack documents into training sequences of several permitted lengths.

Pieces are placed longest first into the open sequence that they fill best.
If none has room, a new one is opened in the length with the least expected
cost per token.  In the end each sequence shrinks to the shortest permitted
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.tables import read

LENGTHS = (1024, 2048, 4096, 8192, 16384)
# Pieces packed together by one task; more give fuller sequences and need more memory.
PIECES_PER_TASK = 200_000
# Attention costs as much as the rest of the model at this length.
ATTENTION_LENGTH = 16384
# Share of a new sequence's free space that later, shorter pieces are expected to fill.
EXPECTED_FILL = 0.95

RESULT_DDL = "doc_id long, start long, length long, sequence_id long, offset long, capacity long"


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence: linear work plus attention, which grows with the square."""
    return length + length * length / ATTENTION_LENGTH


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece, given longest first: its sequence, its offset there, and the sequence's final length."""
    lengths = tuple(sorted(lengths))
    which, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    used: list[int] = []
    room: list[int] = []  # the distinct amounts of free space in open sequences, in order
    having: dict[int, list[int]] = defaultdict(list)
    for i, size in enumerate(sizes.tolist()):
        at = bisect_left(room, size)
        if at < len(room):
            free = room[at]
            sequence = having[free].pop()
            if not having[free]:
                del having[free], room[at]
        else:
            free = min((c for c in lengths if c >= size),
                       key=lambda c: (sequence_cost(c) / (size + EXPECTED_FILL * (c - size)), c))
            sequence = len(used)
            used.append(0)
        which[i], offset[i] = sequence, used[sequence]
        used[sequence] += size
        if free > size:
            if free - size not in having:
                insort(room, free - size)
            having[free - size].append(sequence)
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.empty(0, np.int64)
    return which, offset, final[which]


def pack_documents(docs: DataFrame, size: Column, id_col: str = "doc_id", lengths: tuple[int, ...] = LENGTHS,
                   pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Place every token of every document: one row for each piece.

    ``size`` is a document's number of tokens.  A document longer than the
    longest sequence is cut into pieces of that length and a rest.  ``start``
    is the piece's first token in its document, ``offset`` its place in the
    sequence, ``capacity`` the sequence's final length.  Documents of no tokens
    take no place.  Repeated rows are packed as often as they occur.  Rows are
    dealt out evenly, whatever their ids, and each task packs its own share.  An
    empty table gives an empty one.
    """
    most = max(lengths)
    sizes = docs.select(F.col(id_col).cast("long").alias("doc_id"), size.cast("long").alias("size"))
    pieces = (sizes.filter(F.col("size") > 0)
              .select("doc_id", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1,
                                                             F.lit(most).cast("long"))).alias("start"))
              .select("doc_id", "start", F.least(F.lit(most), F.col("size") - F.col("start")).alias("length")))
    tasks = 1 + pieces.count() // pieces_per_task

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "start": [], "length": []}, dtype="Int64"), *batches])
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        which, offset, capacity = pack(rows["length"].to_numpy(np.int64), lengths)
        first = TaskContext.get().partitionId() << 40
        yield rows.assign(sequence_id=which + first, offset=offset, capacity=capacity)

    return pieces.repartition(tasks).mapInPandas(place, RESULT_DDL)


def byte_tokens(text_col: str = "text") -> Column:
    """Tokens of a byte-level model: the UTF-8 bytes and one end mark; a null text is empty."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)) + 1


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of a byte-level model."""
    return pack_documents(read(spark, data_dir, "documents"), byte_tokens())
