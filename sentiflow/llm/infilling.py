"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

Cuts stand where a character, a word or a line begins.  Every byte of a group
of texts gets the class of what begins there, and a wavelet matrix over these
classes answers how many bytes of a class precede a position (a rank).  Ranks of
the classes that begin a unit add up to the units before a position, and
bisection on that sum finds both cuts of all texts of the group at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.tables import byte_views, groups_of_bytes, read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others

# What begins at a byte: nothing, a character within a word or run of blanks, or also a word, a line or both.
NOTHING, CHARACTER, WORD, LINE, WORD_AND_LINE = range(5)
CLASS_BITS = 3
UNITS = {"character": (CHARACTER, WORD, LINE, WORD_AND_LINE), "word": (WORD, WORD_AND_LINE), "line": (LINE, WORD_AND_LINE)}

RESULT = pa.struct([("n_units", pa.int64()), ("form", pa.string()), ("prefix_units", pa.int64()),
                    ("middle_units", pa.int64()), ("output", pa.string())])
RESULT_DDL = "n_units long, form string, prefix_units long, middle_units long, output string"


class WaveletMatrix:
    """Ranks over a sequence of small numbers, in a few bits for each.

    Level by level, from the highest bit down, it keeps one bit of every number
    and then moves numbers with a 0 before those with a 1.
    """

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (codes >> shift & 1).astype(bool)
            packed = np.zeros((len(codes) // 64 + 1) * 8, np.uint8)
            packed[:(len(codes) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((shift, words, before, len(codes) - int(before[-1])))
            codes = np.concatenate((codes[~ones], codes[ones]))

    def rank(self, code: int, ends: np.ndarray) -> np.ndarray:
        """How often ``code`` stands before each position of ``ends``."""
        begin = np.zeros(1, np.int64)
        for shift, words, before, n_zeros in self.levels:
            if code >> shift & 1:
                begin, ends = (n_zeros + ones_before(words, before, at) for at in (begin, ends))
            else:
                begin, ends = (at - ones_before(words, before, at) for at in (begin, ends))
        return ends - begin


def ones_before(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many bits are set before each position: ``before`` counts those of all earlier words."""
    low_bits = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
    return before[at >> 6] + np.bitwise_count(words[at >> 6] & low_bits)


def begin_classes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The class of every byte of joined UTF-8 texts that begin at the positions ``first``."""
    blank = (data == 32) | (data >= 9) & (data <= 13)
    starts_line = np.append(True, data[:-1] == 10)[:len(data)]
    after_blank = np.append(True, blank[:-1])[:len(data)]
    first = first[first < len(data)]
    starts_line[first] = after_blank[first] = True
    classes = CHARACTER + (after_blank & ~blank) + 2 * starts_line
    classes[data & 0xC0 == 0x80] = NOTHING
    return classes.astype(np.uint8)


class Boundaries:
    """Counts and finds the beginnings of units in a group of texts."""

    def __init__(self, views: list[np.ndarray], unit: str):
        sizes = np.array([len(v) for v in views], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.kinds = UNITS[unit]
        self.matrix = WaveletMatrix(begin_classes(np.concatenate(views), self.starts), CLASS_BITS)
        self.before_text = self._before(self.starts)
        self.n_units = self._before(self.ends) - self.before_text

    def _before(self, ends: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(kind, ends) for kind in self.kinds)

    def after(self, n: np.ndarray) -> np.ndarray:
        """For each text the byte, counted from its start, where the unit after its first ``n`` begins, or its end.

        No unit at all means the very start.
        """
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            mid = (low + high + 1) // 2
            fits = self._before(mid) - self.before_text <= n
            low, high = np.where(fits, mid, low), np.where(fits, high, mid - 1)
        return np.where(n == 0, 0, low - self.starts)


def rearranged(text: bytes, cuts: tuple[int, int], suffix_first: bool) -> bytes:
    """The text with its middle last, each part behind its mark."""
    prefix, middle, suffix = text[:cuts[0]], text[cuts[0]:cuts[1]], text[cuts[1]:]
    first, second = (PREFIX.encode(), prefix), (SUFFIX.encode(), suffix)
    if suffix_first:
        first, second = second, first
    return b"".join((*first, *second, MIDDLE.encode(), middle))


def fill_in_middle(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", unit: str = "character",
                   seed: int = 1, out: str = "infilling") -> DataFrame:
    """Add a struct column ``out`` with each text as a fill-in-the-middle example.

    Its fields are ``n_units`` of the text, ``form`` (``psm``: prefix, suffix,
    middle; ``spm``: suffix, prefix, middle; ``plain``: unchanged), the units
    of prefix and middle (null if plain), and the ``output``.  Cuts and forms
    follow from ``seed`` and the key alone, so repeated rows get equal results
    and a second run changes nothing; a null key counts as empty.  A null text
    counts as empty; empty texts and those that hold a mark stay plain.  Texts
    of any length are used whole, an empty table gives an empty one, and all
    other columns pass through (one named like ``out`` is replaced).
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def examples(texts: pa.Array, one: pa.Array, two: pa.Array, plain: pa.Array, order: pa.Array) -> pa.Array:
        views, rows = byte_views(texts), []
        one, two, plain, order = (column.to_numpy() for column in (one, two, plain, order))
        for a, b in groups_of_bytes(views):
            units = Boundaries(views[a:b], unit)
            cuts = np.sort([one[a:b] % (units.n_units + 1), two[a:b] % (units.n_units + 1)], axis=0)
            at = units.after(cuts[0]), units.after(cuts[1])
            for i, view in enumerate(views[a:b]):
                text, n = view.tobytes(), int(units.n_units[i])
                if not text or plain[a + i] % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in marks):
                    rows.append((n, "plain", None, None, text.decode()))
                    continue
                suffix_first = order[a + i] % 100 < SUFFIX_FIRST_PERCENT
                rows.append((n, "spm" if suffix_first else "psm", int(cuts[0][i]), int(cuts[1][i] - cuts[0][i]),
                             rearranged(text, (at[0][i], at[1][i]), suffix_first).decode()))
        columns = zip(*rows) if rows else [[]] * len(RESULT)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT)], fields=list(RESULT))

    return docs.withColumn(out, F.arrow_udf(examples, RESULT_DDL)(F.col(text_col), *draws))


def restored(output: Column, form: Column) -> Column:
    """The text from which an example was made.  Marks never occur in the parts, so they divide them without doubt."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle example, and of the text restored from it."""
    made = fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text"))
    output, form = F.col("infilling.output"), F.col("infilling.form")
    return made.select(
        "doc_id", F.col("infilling.n_units").alias("n"), form.alias("form"),
        F.col("infilling.prefix_units").alias("prefix_chars"), F.col("infilling.middle_units").alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"))
