"""Learners against plain-Python versions of their definitions on small generated rows."""

import hashlib
import math
import random
from sentiflow.operators import linear as lin

WIDTH = 6
SCHEMA = "batch_id long, row_id long, label int, is_train boolean, idx array<int>, val array<double>"


def _gen(seed, batches=4, per_batch=25):
    rnd = random.Random(seed)
    rows = []
    rid = 1
    for b in range(batches):
        for _ in range(per_batch):
            idx = sorted(rnd.sample(range(WIDTH), rnd.randint(0, 3)))
            val = [float(rnd.randint(1, 4)) / 2 for _ in idx]
            rows.append((b, rid, rnd.choice([0, 4]), rnd.random() < 0.8, idx, val))
            rid += rnd.randint(1, 3)
        # a repeated vector and an all-zero row in every batch
        rows.append((b, rid, 4, True, rows[-1][4], rows[-1][5]))
        rows.append((b, rid + 1, 0, True, [], []))
        rid += 2
    # a batch with one distinct training vector only: no clusters
    rows.append((batches, rid, 0, True, [1], [1.0]))
    rows.append((batches, rid + 1, 4, True, [1], [1.0]))
    return rows


def _dense(idx, val):
    x = [0.0] * WIDTH
    for i, v in zip(idx, val):
        x[i] = v
    return x


def _u(row_id):
    h = int(hashlib.md5(f"100:{row_id}".encode()).hexdigest()[:8], 16)
    return (h + 0.5) / 2 ** 32


def _kmeans_by_definition(rows):
    out = {}
    for b in sorted({r[0] for r in rows}):
        train = sorted((r for r in rows if r[0] == b and r[3]), key=lambda r: r[1])
        pts = {r[1]: _dense(r[4], r[5]) for r in train}
        s0_id = min(pts, key=lambda k: (_u(k), k))
        s0 = pts[s0_id]
        d2 = {k: sum((a - c) ** 2 for a, c in zip(x, s0)) for k, x in pts.items()}
        cands = [k for k in pts if d2[k] > 0]
        if not cands:
            continue
        s1 = pts[min(cands, key=lambda k: (-math.log(_u(k)) / d2[k], k))]
        groups = {0: [], 1: []}
        for k, x in pts.items():
            da = sum((a - c) ** 2 for a, c in zip(x, s0))
            db = sum((a - c) ** 2 for a, c in zip(x, s1))
            groups[1 if db < da else 0].append(x)
        out[b] = {c: (len(g), [sum(col) / len(g) for col in zip(*g)]) for c, g in groups.items()}
    return out


def _linear_by_definition(rows):
    out = {}
    for b in sorted({r[0] for r in rows}):
        train = sorted((r for r in rows if r[0] == b and r[3]), key=lambda r: r[1])
        w_s, b_s, w_p, b_p = [0.0] * WIDTH, 0.0, [0.0] * WIDTH, 0.0
        for t, r in enumerate(train):
            x = _dense(r[4], r[5])
            y = 1.0 if r[2] == 4 else -1.0
            eta = 1.0 / (1e-4 * (1000 + t))
            m = sum(a * c for a, c in zip(w_s, x)) + b_s
            u = eta * y / (1 + math.exp(y * m)) if y * m < 700 else 0.0
            w_s = [(1 - 1e-4 * eta) * a + u * c for a, c in zip(w_s, x)]
            b_s += u
            sq = sum(c * c for c in x)
            if sq > 0:
                tau = min(0.7, max(0.0, 1 - y * (sum(a * c for a, c in zip(w_p, x)) + b_p)) / sq)
                w_p = [a + tau * y * c for a, c in zip(w_p, x)]
                b_p += tau * y
        out[(b, "sgd")] = (len(train), b_s, w_s)
        out[(b, "pa")] = (len(train), b_p, w_p)
    return out


def test_linear_matches_definition(spark):
    rows = _gen(5)
    got = lin.fit_linear(spark.createDataFrame(rows, SCHEMA).repartition(3), width=WIDTH).collect()
    want = _linear_by_definition(rows)
    assert {(r.batch_id, r.model) for r in got} == set(want)
    for r in got:
        n, bias, w = want[(r.batch_id, r.model)]
        assert r.n_rows == n
        assert math.isclose(r.bias, bias, rel_tol=1e-9, abs_tol=1e-9)
        assert all(math.isclose(a, c, rel_tol=1e-9, abs_tol=1e-9) for a, c in zip(r.weights, w))
