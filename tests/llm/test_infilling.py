"""Fill-in-the-middle examples: cuts by definition, and exact round trips."""

import hashlib
import random
import re

import numpy as np
import pytest

from sentiflow.llm import infilling

BEGINS = {"character": r"(?s).", "word": r"[^\x20\x09-\x0D]+", "line": r"[^\n]*\n|[^\n]+\Z"}


def test_ranks_by_definition():
    codes = np.random.default_rng(2).integers(0, 5, 1000).astype(np.uint8)
    matrix = infilling.WaveletMatrix(codes, 3)
    ends = np.arange(1001)
    for code in range(5):
        assert (matrix.rank(code, ends) == np.append(0, np.cumsum(codes == code))).all()


@pytest.mark.parametrize("unit", BEGINS)
def test_cuts_stand_where_units_begin(mixed_rows, unit):
    texts = [text or "" for _, text in mixed_rows] + ["é\n\n 漢字 a\tb\n", "\n", " x"]
    found = infilling.Boundaries([np.frombuffer(t.encode(), np.uint8) for t in texts], unit)
    begins = [[len(t[:m.start()].encode()) for m in re.finditer(BEGINS[unit], t)] for t in texts]
    assert found.n_units.tolist() == [len(b) for b in begins]
    rng = random.Random(4)
    n = [rng.randint(0, len(b)) for b in begins]
    expected = [0 if k == 0 else (b + [len(t.encode())])[k] for k, b, t in zip(n, begins, texts)]
    assert found.after(np.array(n)).tolist() == expected


def example_by_definition(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    one, two, plain, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if order % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_by_definition(make_docs, mixed_rows):
    rows = mixed_rows + [(600 + i, f"some {mark} text") for i, mark in enumerate(("<P>", "<S>", "<M>", "<<S", "P>"))]
    made = infilling.fill_in_middle(make_docs(rows))
    back = infilling.restored(made["infilling.output"], made["infilling.form"])
    found = made.select("doc_id", "text", "found", "infilling", back.alias("back")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row["infilling"]) == example_by_definition(row["doc_id"], row["text"])
        assert row["back"] == (row["text"] or "")
        assert row["found"] == "kept"
    assert infilling.fill_in_middle(make_docs(rows).limit(0)).collect() == []
