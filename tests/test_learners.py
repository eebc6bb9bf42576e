import math

import pytest
from sentiflow.operators import linear as lin
from sentiflow.operators import naive_bayes as nb
from sentiflow.operators.posts import is_train, key_hash
from sentiflow.plans import evaluation


def _rows(spark, rows, width_note=""):
    return spark.createDataFrame(
        rows, "batch_id long, row_id long, label int, is_train boolean, idx array<int>, val array<double>")


def test_naive_bayes_example(spark):
    rows = [(0, 1, 4, True, [0, 2], [2.0, 1.0]), (0, 2, 4, True, [0, 2], [1.0, 1.0]),
            (0, 3, 0, True, [1, 2], [1.0, 1.0])]
    model = {r.label: r for r in nb.fit_naive_bayes(_rows(spark, rows), width=3).collect()}
    assert [round(t, 6) for t in model[0].theta] == [0.125, 0.4375, 0.4375]
    assert [round(t, 6) for t in model[4].theta] == [0.548387, 0.064516, 0.387097]
    assert math.isclose(model[0].prior, 1 / 3) and math.isclose(model[4].prior, 2 / 3)


def test_naive_bayes_one_class_and_empty_post(spark):
    rows = [(0, 1, 4, True, [0], [1.0]), (0, 2, 0, False, [1], [5.0]), (0, 3, 0, False, [], [])]
    df = _rows(spark, rows)
    preds = nb.predict_naive_bayes(df.where("NOT is_train"), nb.fit_naive_bayes(df, width=3))
    assert {r.row_id: r.prediction for r in preds.collect()} == {2: 4, 3: 4}


def test_naive_bayes_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(60):
        k = rnd.randint(0, 3)
        idx = sorted(rnd.sample(range(4), k))
        rows.append((i % 2, i, rnd.choice([0, 4]), i % 5 != 0, idx, [float(rnd.randint(1, 3)) for _ in idx]))
    df = _rows(spark, rows)
    got = {r.row_id: r.prediction for r in nb.predict_naive_bayes(df.where("NOT is_train"),
                                                                   nb.fit_naive_bayes(df, width=4)).collect()}
    for b in (0, 1):
        train = [r for r in rows if r[0] == b and r[3]]
        sums = {c: [0.0] * 4 for c in (0, 4)}
        n = {0: 0, 4: 0}
        for r in train:
            n[r[2]] += 1
            for j, v in zip(r[4], r[5]):
                sums[r[2]][j] += v
        for r in rows:
            if r[0] != b or r[3]:
                continue
            score = {}
            for c in (0, 4):
                if n[c] == 0:
                    continue
                tot = sum(sums[c]) + 0.4 * 4
                score[c] = math.log(n[c] / len(train)) + sum(
                    v * math.log((sums[c][j] + 0.4) / tot) for j, v in zip(r[4], r[5]))
            best = 4 if score.get(4, -math.inf) > score.get(0, -math.inf) else 0
            assert got[r[1]] == best


def test_linear_learners_example(spark):
    rows = [(0, 1, 4, True, [0], [1.0]), (0, 2, 0, True, [1], [2.0]), (0, 3, 4, True, [0, 1], [1.0, 1.0]),
            (0, 4, 0, True, [], [])]
    models = {r.model: r for r in lin.fit_linear(_rows(spark, rows), width=2).collect()}
    pa, sgd = models["pa"], models["sgd"]
    assert pa.n_rows == 4
    assert [round(w, 6) for w in pa.weights] == [1.1375, -0.4125] and round(pa.bias, 6) == 0.7125
    assert [round(w, 4) for w in sgd.weights] == [14.9551, -9.8366]
    assert round(sgd.bias, 4) == -4.8501


def test_linear_prefix_matches_example(spark):
    rows = [(0, 1, 4, True, [0], [1.0]), (0, 2, 0, True, [1], [2.0])]
    sgd = [r for r in lin.fit_linear(_rows(spark, rows), width=2).collect() if r.model == "sgd"][0]
    assert [round(w, 6) for w in sgd.weights] == [4.995005, -19.846297]
    assert round(sgd.bias, 6) == -4.923148


def test_linear_independent_of_partitioning(spark):
    rows = [(b, i, 4 if (i * 7) % 3 else 0, True, [i % 5, 5 + i % 3], [1.0 + i % 2, 2.0]) for b in range(3) for i in range(40)]
    df = _rows(spark, rows)
    a = sorted((r.batch_id, r.model, tuple(r.weights), r.bias) for r in lin.fit_linear(df.repartition(1), width=8).collect())
    b = sorted((r.batch_id, r.model, tuple(r.weights), r.bias) for r in lin.fit_linear(df.repartition(7), width=8).collect())
    assert a == b


def test_split_examples(spark):
    df = spark.createDataFrame([(1,), (2,), (-5,)], "row_id long")
    got = {r.row_id: (r.h % 100, r.t) for r in df.select("row_id", key_hash(3500).alias("h"), is_train().alias("t")).collect()}
    assert got[1] == (38, True) and got[2] == (60, True)


@pytest.mark.parametrize("n", [1, 5])
def test_split_is_independent_of_partitioning(spark, n):
    df = spark.range(0, 500).withColumnRenamed("id", "row_id").repartition(n)
    train = df.where(is_train()).count()
    assert 300 < train < 480


def test_cross_validated_posts_are_scored_where_they_are(spark):
    posts = spark.createDataFrame([(i, 4 * (i % 2), f"word{i % 3} and more") for i in range(60)], "row_id long, label int, text string")
    scores = evaluation.cross_validated(posts, [], (8, 16), (0.1, 1.0))
    assert "Join" not in scores._jdf.queryExecution().executedPlan().toString()
    assert scores.count() == scores.dropna().count() == 60 * 4
    # A single post is in no other fold, so there is no model for it.
    alone = evaluation.cross_validated(posts.limit(1), [], (8,)).collect()
    assert [(r.score_0, r.score_4) for r in alone] == [(None, None)]
