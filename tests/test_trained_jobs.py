"""Jobs that train on posts, against plain versions over dense vectors."""

import datetime
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from statistics import median_low

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from sentiflow.functions.text import clean_text, tokenize
from sentiflow.plans import evaluation, overall, text_jobs
from sentiflow.plans.pipeline import all_predictions, features_for
from sentiflow.streaming import carry, received, trend


def connect(data_dir, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def vectors(con, source, key, width=512):
    """{key: dense term counts} of a SQL source with key and text."""
    out = defaultdict(lambda: np.zeros(width))
    sql = text_jobs.term_counts_sql(source, key).replace("% 512", f"% {width}").replace("+ 512", f"+ {width}")
    for row_key, bucket, tf in con.execute(sql).fetchall():
        out[row_key][bucket] = tf
    return out


def split_number(row_id):
    return int(hashlib.md5(f"3500:{row_id}".encode()).hexdigest()[:8], 16) % 100


@pytest.fixture(scope="module")
def con(mid_dir):
    yield connect(mid_dir, ["tweet_posts", "stop_words", "score_requests"])


@pytest.fixture(scope="module")
def posts(con):
    """row_id, batch_id, label, text and term counts ``x`` of the valid posts, by row_id."""
    x = vectors(con, text_jobs.VALID_POSTS_SQL, "row_id")
    rows = con.execute(f"{text_jobs.VALID_POSTS_SQL} ORDER BY row_id").fetchall()
    return [{"row_id": r, "batch_id": b, "label": y, "text": t, "x": x[r], "train": split_number(r) < 80} for r, b, y, t in rows]


def idf_of(rows):
    return np.log((len(rows) + 1) / ((np.array([r["x"] for r in rows]) > 0).sum(0) + 1))


class Bayes:
    def __init__(self, x, labels, smoothing=0.4):
        self.log = {}
        for label in set(labels):
            sums = sum(v for v, y in zip(x, labels) if y == label)
            theta = (sums + smoothing) / (sums.sum() + smoothing * len(sums))
            self.log[label] = math.log(labels.count(label) / len(labels)), np.log(theta)

    def scores(self, x):
        return {label: prior + x @ theta for label, (prior, theta) in self.log.items()}

    def predict(self, x):
        s = self.scores(x)
        return 4 if s.get(4, -math.inf) > s.get(0, -math.inf) else 0


def linear_models(x, labels):
    """(weights, bias) of SGD and PA after one pass."""
    w, b, wp, bp = np.zeros(512), 0.0, np.zeros(512), 0.0
    for t, (v, label) in enumerate(zip(x, labels)):
        y, eta = (1 if label == 4 else -1), 1 / (1e-4 * (1000 + t))
        m = y * (w @ v + b)
        u = 0.0 if m > 700 else eta * y / (1 + math.exp(m))
        w, b = (1 - 1e-4 * eta) * w + u * v, b + u
        if v @ v:
            tau = min(0.7, max(0.0, 1 - y * (wp @ v + bp)) / (v @ v))
            wp, bp = wp + tau * y * v, bp + tau * y
    return {"sgd": (w, b), "pa": (wp, bp)}


def test_next_batch_scores(spark, mid_dir, posts, table_dir):
    batches = defaultdict(list)
    for r in posts:
        batches[r["batch_id"]].append(r)
    expected, earlier = {}, None
    for batch_id in sorted(batches):
        rows = batches[batch_id]
        if earlier is not None:
            learned = [r for r in batches[earlier] if r["train"]]
            idf = idf_of(batches[earlier])
            x, labels = [r["x"] * idf for r in learned], [r["label"] for r in learned]
            bayes, linear = Bayes(x, labels), linear_models(x, labels)
            right = {"nb": [bayes.predict(r["x"] * idf) == r["label"] for r in rows]}
            for m, (w, b) in linear.items():
                right[m] = [(4 if w @ (r["x"] * idf) + b > 0 else 0) == r["label"] for r in rows]
            expected.update({(batch_id, m): (earlier, len(rows), np.mean(hits)) for m, hits in right.items()})
        if any(r["train"] for r in rows):
            earlier = batch_id
    found = {(r["batch_id"], r["model"]): (r["model_batch_id"], r["n_posts"], r["accuracy"])
             for r in evaluation.next_batch_scores(spark, mid_dir, table_dir).collect()}
    assert found.keys() == expected.keys()
    for key, (batch_id, n, accuracy) in expected.items():
        assert found[key][:2] == (batch_id, n)
        assert abs(found[key][2] - accuracy) < 1e-9
    kinds = Counter(r["model"] for r in spark.read.parquet(f"{table_dir}/models").collect())
    assert kinds["idf"] == len(batches)


def cross_validation(posts, smoothing=0.4):
    """row_id: scores by the model of the other folds."""
    out = {}
    for fold in range(5):
        others = [r for r in posts if split_number(r["row_id"]) // 20 != fold]
        idf = idf_of(others)
        model = Bayes([r["x"] * idf for r in others], [r["label"] for r in others], smoothing)
        out.update({r["row_id"]: model.scores(r["x"] * idf) for r in posts if split_number(r["row_id"]) // 20 == fold})
    return out


def test_cross_validation(spark, mid_dir, con, posts):
    expected = {}
    for width in (256, 512, 1024):
        x = vectors(con, text_jobs.VALID_POSTS_SQL, "row_id", width)
        rows = [r | {"x": x[r["row_id"]]} for r in posts]
        for smoothing in (0.1, 0.4, 1.0):
            scores = cross_validation(rows, smoothing)
            expected[width, smoothing] = np.mean([(s[4] > s[0]) == (r["label"] == 4) for r in posts for s in [scores[r["row_id"]]]])
    found = evaluation.tune_naive_bayes(spark, mid_dir).collect()
    assert {(r["width"], r["smoothing"]): round(r["accuracy"], 9) for r in found} == {k: round(v, 9) for k, v in expected.items()}
    assert {r["n_posts"] for r in found} == {len(posts)}
    assert [(r["width"], r["smoothing"]) for r in found if r["is_best"]] == [min(expected, key=lambda k: (-expected[k], k))]


def test_suspect_labels_and_seen_texts(spark, mid_dir, posts):
    scores = cross_validation(posts)
    margins = {r["row_id"]: (scores[r["row_id"]][4 - r["label"]] - scores[r["row_id"]][r["label"]], r["text"]) for r in posts}
    found = {r["row_id"]: (r["margin"], r["text"]) for r in evaluation.suspect_labels(spark, mid_dir).collect()}
    assert all(abs(found[i][0] - m) < 1e-6 and found[i][1] == t if i in found else m < 1e-9 for i, (m, t) in margins.items())
    assert all(margins[i][0] > -1e-9 for i in found)

    texts = spark.createDataFrame([(r["row_id"], r["text"]) for r in posts], "row_id long, text string")
    words = {r["row_id"]: tuple(t for t in r["tokens"] if t) for r in texts.select("row_id", tokenize(clean_text("text")).alias("tokens")).collect()}
    folds = defaultdict(set)
    for i, w in words.items():
        folds[w].add(split_number(i) // 20)
    hits = defaultdict(list)
    for r in posts:
        hits[len(folds[words[r["row_id"]]]) > 1].append((scores[r["row_id"]][4] > scores[r["row_id"]][0]) == (r["label"] == 4))
    found = {r["seen"]: (r["n_posts"], round(r["accuracy"], 9)) for r in evaluation.seen_text_accuracy(spark, mid_dir).collect()}
    assert found == {seen: (len(h), round(float(np.mean(h)), 9)) for seen, h in hits.items()}


def test_term_influence(spark, mid_dir, posts):
    idf = idf_of(posts)
    model = Bayes([r["x"] * idf for r in posts], [r["label"] for r in posts])
    push = idf * (model.log[4][1] - model.log[0][1])
    kept = {r["row_id"]: set(r["kept"]) for r in text_jobs.remove_stopwords(spark, mid_dir).collect()}
    uses = {label: Counter(t for r in posts if r["label"] == label for t in kept[r["row_id"]]) for label in (0, 4)}
    found = overall.term_influence(spark, mid_dir).collect()
    assert len(found) == len({r["term"] for r in found}) == len(uses[0] | uses[4])
    in_bucket = Counter(r["bucket"] for r in found)
    for r in found:
        assert (r["n_posts_0"], r["n_posts_4"]) == (uses[0][r["term"]], uses[4][r["term"]])
        assert r["n_bucket_terms"] == in_bucket[r["bucket"]]
        assert abs(r["push"] - push[r["bucket"]]) < 1e-9
    # Each term stands in a bucket that its posts use.
    bucket = {r["term"]: r["bucket"] for r in found}
    assert all(r["x"][bucket[t]] for r in posts[:500] for t in kept[r["row_id"]])


def test_late_posts(spark, mid_dir, table_dir):
    rows = {r["row_id"]: r for r in pq.read_table(os.path.join(mid_dir, "tweet_posts.parquet")).to_pylist()
            if r["label"] in (0, 4) and r["text"] is not None}
    # A third of all posts, made up for the test, in one batch.
    extra = [dict(next(iter(rows.values())), row_id=i, batch_id=10**6, posted_at=datetime.datetime(2026, 2, 1, tzinfo=datetime.timezone.utc)
                  + datetime.timedelta(minutes=i * 7919 % 5000)) for i in range(len(rows) // 2)]
    rows.update({r["row_id"]: r for r in extra})
    schema = "row_id long, batch_id long, author string, posted_at timestamp, label int, text string"
    spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows.values()], schema).write.parquet(
        f"{table_dir}/tweet_posts.parquet")
    expected = {}
    for batch_id in {r["batch_id"] for r in rows.values()}:
        own = [r for r in rows.values() if r["batch_id"] == batch_id]
        times = [r["posted_at"] for r in own if r["posted_at"]]
        middle = median_low(times) if times else None
        lag = {r["row_id"]: (middle - r["posted_at"]).total_seconds() if r["posted_at"] else 0 for r in own}
        side = {train: [lag[r["row_id"]] for r in own if (split_number(r["row_id"]) < 80) == train] for train in (True, False)}
        expected[batch_id] = (middle and middle.timestamp(), sum(3600 <= v < 86400 for v in lag.values()), sum(v >= 86400 for v in lag.values()),
                              len(side[True]), len(side[False]), sum(v < 3600 for v in side[True]), sum(v < 3600 for v in side[False]))
    report = text_jobs.late_post_report(spark, table_dir, f"{table_dir}/late")
    found = {r[0]: tuple(r)[1:] for r in report.withColumn("median_posted_at", report["median_posted_at"].cast("double")).collect()}
    assert found == expected
    assert spark.read.parquet(f"{table_dir}/late").count() == sum(r[1] + r[2] for r in expected.values())


def copy_in_parts(data_dir, folder, name, parts, key):
    """Write a table as several files, so that a stream needs as many triggers."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    place = np.array([hash(v) % parts for v in table[key].to_pylist()])
    for k in range(parts):
        pq.write_table(table.filter(place == k), f"{folder}/{name}-{k}.parquet")


def rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_sentiment_trend(spark, mid_dir, con, posts, table_dir):
    idf = idf_of(posts)
    model = Bayes([r["x"] * idf for r in posts], [r["label"] for r in posts])
    x = vectors(con, "SELECT request_id, text FROM score_requests WHERE length(text) > 0", "request_id")
    hours = defaultdict(list)
    for request_id, second in con.execute("SELECT request_id, epoch(received_at) FROM score_requests WHERE length(text) > 0").fetchall():
        hours[int(second // 3600 * 3600)].append(model.predict(x[request_id] * idf) == 4)
    for name in ("tweet_posts", "stop_words"):
        pq.write_table(pq.read_table(os.path.join(mid_dir, f"{name}.parquet")), f"{table_dir}/{name}.parquet")
    copy_in_parts(mid_dir, table_dir, "score_requests", 3, "request_id")
    late = f"{table_dir}/score_requests-2.parquet"
    held_back = pq.read_table(late)
    pq.write_table(held_back.slice(0, 0), late)
    trend.live_sentiment_trend(spark, table_dir, f"{table_dir}/out", max_files_per_trigger=1)
    # More requests of the same hours arrive after a stop.
    pq.write_table(held_back, f"{table_dir}/score_requests-3.parquet")
    found = trend.live_sentiment_trend(spark, table_dir, f"{table_dir}/out", max_files_per_trigger=1)
    found = {int(r[0]): tuple(r)[1:3] for r in found.withColumn("hour", found["hour"].cast("long")).collect()}
    assert found == {h: (len(p), sum(p)) for h, p in hours.items()}
    # Nothing new: nothing changes.
    again = trend.live_sentiment_trend(spark, table_dir, f"{table_dir}/out", max_files_per_trigger=1).collect()
    assert sum(r["n_requests"] for r in again) == sum(map(len, hours.values()))


def test_hashtags(spark, mid_dir, table_dir):
    tags = defaultdict(set)
    for r in pq.read_table(os.path.join(mid_dir, "tweet_posts.parquet")).to_pylist():
        if r["label"] in (0, 4) and r["text"] is not None and r["posted_at"]:
            for tag in re.findall(r"#(\w+)", r["text"]):
                if re.search(r"[^\W\d_]", tag):
                    tags[r["posted_at"].date(), tag.lower()].add((r["row_id"], r["author"], r["label"]))
    expected = sorted((day, tag, len(uses), len({a for _, a, _ in uses}), sum(y == 4 for _, _, y in uses)) for (day, tag), uses in tags.items())
    copy_in_parts(mid_dir, table_dir, "tweet_posts", 2, "author")
    for _ in range(2):
        found = trend.hashtag_sentiment(spark, table_dir, f"{table_dir}/out", max_files_per_trigger=1).collect()
        assert sorted(tuple(r)[:5] for r in found) == expected


def test_carried_clusters(spark, small_dir, table_dir):
    con = connect(small_dir, ["tweet_posts", "stop_words"])
    x = vectors(con, text_jobs.VALID_POSTS_SQL, "row_id")
    batches = defaultdict(list)
    for r, b, y, _ in con.execute(f"{text_jobs.VALID_POSTS_SQL} ORDER BY row_id").fetchall():
        batches[b].append({"row_id": r, "label": y, "x": x[r], "train": split_number(r) < 80})
    idf = idf_of(batches[min(batches)])

    def draw(row_id):
        return (int(hashlib.md5(f"100:{row_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32

    expected, seeds, joined = {}, None, {0: [], 1: []}
    for b in sorted(batches):
        train = [(r["row_id"], r["x"] * idf) for r in batches[b] if r["train"]]
        if seeds is None and len({v.tobytes() for _, v in train}) > 1:
            one = min(train, key=lambda r: (draw(r[0]), r[0]))[1]
            others = [(i, v) for i, v in train if (v != one).any()]
            seeds = one, min(others, key=lambda r: (-math.log(draw(r[0])) / ((r[1] - one)**2).sum(), r[0]))[1]
        if seeds is None:
            continue
        nearer = lambda v, centres: int(((v - centres[1])**2).sum() < ((v - centres[0])**2).sum() - 1e-9)
        new = Counter(nearer(v, seeds) for _, v in train)
        for _, v in train:
            joined[nearer(v, seeds)].append(v)
        centres = [np.mean(joined[k], axis=0) for k in (0, 1)]
        test = [(nearer(r["x"] * idf, centres), r["label"]) for r in batches[b] if not r["train"]]
        for k in (0, 1):
            expected[b, k] = (new[k], len(joined[k]), sum(c == k for c, _ in test), test.count((k, 4)), centres[k])

    def check(found):
        found = {(r["batch_id"], r["cluster"]): r for r in found.collect()}
        assert found.keys() == expected.keys()
        for key, (n_new, n_total, n_test, n_test_4, centre) in expected.items():
            r = found[key]
            assert (r["n_new"], r["n_total"], r["n_test"], r["n_test_4"]) == (n_new, n_total, n_test, n_test_4)
            assert np.allclose(r["centroid"], centre, atol=1e-9)

    check(carry.carried_kmeans_stream(spark, small_dir, f"{table_dir}/whole"))
    pq.write_table(pq.read_table(os.path.join(small_dir, "stop_words.parquet")), f"{table_dir}/stop_words.parquet")
    copy_in_parts(small_dir, table_dir, "tweet_posts", 3, "batch_id")
    for _ in range(2):  # a restart finds nothing new
        check(carry.carried_kmeans_stream(spark, table_dir, f"{table_dir}/parts", max_files_per_trigger=1))


def test_replayed_triggers_change_nothing(spark, small_dir, table_dir):
    posts = spark.read.parquet(os.path.join(small_dir, "tweet_posts.parquet"))
    for learn, results in ((carry.learn_bayes, carry.cumulative_scores), (carry.move_centres, carry.carried_clusters)):
        out = f"{table_dir}/{learn.__name__}"
        middle = posts.approxQuantile("batch_id", [0.5], 0)[0]
        learn(posts.where(posts["batch_id"] <= middle), 0, out, [])
        learn(posts.where(posts["batch_id"] > middle), 1, out, [])
        once = rounded(results(spark, out))
        learn(posts.where(posts["batch_id"] > middle), 1, out, [])
        learn(posts.where(posts["batch_id"] > middle), 2, out, [])  # delivered again
        assert once and rounded(results(spark, out)) == once


def test_comparison_of_classifiers(spark, small_dir):
    right = defaultdict(dict)
    for r in all_predictions(features_for(spark, small_dir)).collect():
        right[r["row_id"]][r["model"]] = r["label"] == r["prediction"]
    for r in right.values():
        r["vote"] = sum(r.values()) >= 2
    found = evaluation.classifier_comparison(spark, small_dir).collect()
    assert [(r["model_a"], r["model_b"]) for r in found] == [("nb", "pa"), ("nb", "sgd"), ("nb", "vote"), ("pa", "sgd"), ("pa", "vote"), ("sgd", "vote")]
    for r in found:
        n = Counter((p[r["model_a"]], p[r["model_b"]]) for p in right.values())
        assert (r["n_both"], r["n_only_a"], r["n_only_b"], r["n_neither"]) == (n[True, True], n[True, False], n[False, True], n[False, False])
    for total in (1, 2, 7, 60):
        for fewer in range(total // 2 + 1):
            exact = min(1, 2 * sum(math.comb(total, k) for k in range(fewer + 1)) / 2**total)
            assert math.isclose(evaluation.two_sided_p(fewer, total), exact, rel_tol=1e-12)


def test_unnumbered_lines_get_rising_ids(spark, table_dir):
    lines = spark.range(1000).selectExpr("CAST(id AS STRING) AS payload", "current_timestamp() AS received_at").repartition(7)
    for epoch in (0, 1):
        received.store_trigger(lines, epoch, f"{table_dir}/lines")
    received.store_trigger(lines, 1, f"{table_dir}/lines")  # replayed
    ids = [[r["line_id"] for r in spark.read.parquet(f"{table_dir}/lines/epoch={e}").collect()] for e in (0, 1)]
    assert len(set(ids[0] + ids[1])) == 2000 and max(ids[0]) < min(ids[1])
