"""The quality classifier: its parts against plain versions, and accuracy on documents it did not learn from."""

import numpy as np
from pyspark.sql import functions as F

from sentiflow.llm import classifier
from sentiflow.llm.tables import read


def test_features_approximate_the_kernel():
    rows = np.random.default_rng(1).standard_normal((40, len(classifier.STATISTICS)))
    features = classifier.FourierFeatures(np.zeros(rows.shape[1]), np.ones(rows.shape[1]), n=20_000)(rows)[:, :-1]
    distance = ((rows[:, None] - rows) ** 2).sum(2)
    assert abs(features @ features.T - np.exp(-distance / (2 * classifier.WIDTH ** 2))).max() < 0.05


def test_isotonic_regression_by_definition():
    """The fit at i is the largest mean from any j <= i to the k >= i that makes it smallest."""
    rng = np.random.default_rng(5)
    values, weights = rng.random(25), rng.integers(1, 9, 25)

    def mean(j, k):
        return np.average(values[j:k + 1], weights=weights[j:k + 1])

    expected = [max(min(mean(j, k) for k in range(i, 25)) for j in range(i + 1)) for i in range(25)]
    assert np.allclose(classifier.isotonic(values, weights), expected)


def test_accuracy_on_held_out_documents(spark, mid_dir):
    labels = read(spark, mid_dir, "labels")
    found = classifier.document_scores(spark, mid_dir).join(labels, "doc_id").filter("held_out").collect()
    for quality in (0, 1):
        assert np.mean([r["predicted"] == quality for r in found if r["quality"] == quality]) > 0.9
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)


def test_weights_solve_the_ridge_problem(spark):
    """The sums of all partitions give the weights that one least-squares problem over all rows gives."""
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((300, len(classifier.STATISTICS)))
    labels = (rows[:, 0] > 0).astype(float)
    table = spark.createDataFrame([(i, r.tolist(), y) for i, (r, y) in enumerate(zip(rows, labels.tolist()))],
                                  "doc_id long, statistics array<double>, quality double").repartition(5)
    model = classifier.fit_quality(table, "doc_id", "statistics", "quality")
    z = classifier.FourierFeatures(rows.mean(0), rows.std(0))(rows)
    penalty = classifier.RIDGE * len(rows) + 1e-6
    expected = np.linalg.lstsq(np.vstack((z, np.sqrt(penalty) * np.eye(z.shape[1]))), np.append(labels, np.zeros(z.shape[1])))[0]
    assert np.allclose(z @ model.weights, z @ expected, atol=1e-6)


def test_odd_rows(spark, make_docs, mixed_rows):
    docs = make_docs(mixed_rows)
    labels = spark.createDataFrame([(0, 1), (0, 0), (3, 1), (500, 0), (6, None), (None, 1), (99999, 1)], "doc_id long, quality int")
    found = classifier.score_quality(docs, labels, F.lit(True)).collect()
    assert len(found) == len(mixed_rows)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["score"] for r in classifier.score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert classifier.score_quality(docs.limit(0), labels, F.lit(True)).collect() == []
