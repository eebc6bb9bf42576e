import random

import pytest


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) rows, in several partitions, with columns named like an operator's own."""
    def make(rows):
        rows = [(i, t, "kept", k) for k, (i, t) in enumerate(rows)]
        random.Random(1).shuffle(rows)
        return spark.createDataFrame(rows, "doc_id long, text string, found string, quality int").repartition(3)

    return make


@pytest.fixture(scope="session")
def mixed_rows():
    """Invented texts: copies, near copies, shared passages, and every odd kind of row."""
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("thé", "of", "and", "erin", "wh", "tion", "ou") for b in ("st", "re", "nd", "hea", "bly", "")]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passages = [" ".join(words(25)) for _ in range(4)]
    rows = []
    for i in range(30):
        text = words(rng.randint(3, 90))
        for _ in range(rng.randint(1, 4)):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, len(copy) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            copy.append(rng.choice(["", rng.choice(passages), rng.choice(passages)[:70]]))
            rows.append((len(rows) * 3, " ".join(copy)))
    rows += [(500, None), (501, ""), (502, " \n\t"), (503, "A b"), (504, "a  B"), (None, rows[0][1]), (None, "zz yy"),
             (3, rows[5][1]), rows[6], rows[6], (505, "Thin " * 90), (506, "Thin " * 70 + "x" * 250), (507, "ab" * 130),
             (508, " ".join(words(6000)))]
    return rows
