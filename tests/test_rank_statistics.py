"""Spearman and Kendall against brute-force definitions, with ties and NULLs."""

import math
import random

import numpy as np
import pytest

from tablelens.operators.correlation import kendall, spearman
from tablelens.operators.rank_pairs import pair_orders, rank_products
from tablelens.operators.ranking import prefix_sum


def brute_kendall(pairs):
    n0 = c = d = tx = ty = 0
    for i in range(len(pairs)):
        for j in range(i + 1, len(pairs)):
            (x1, y1), (x2, y2) = pairs[i], pairs[j]
            n0 += 1
            s = (x1 > x2) - (x1 < x2)
            t = (y1 > y2) - (y1 < y2)
            tx += s == 0
            ty += t == 0
            c += s * t > 0
            d += s * t < 0
    den = (n0 - tx) * (n0 - ty)
    return (c - d) / math.sqrt(den) if den > 0 else None


def avg_ranks(values):
    order = sorted(values)
    first = {}
    count = {}
    for i, v in enumerate(order):
        first.setdefault(v, i)
        count[v] = count.get(v, 0) + 1
    return [first[v] + (count[v] + 1) / 2 for v in values]


def brute_spearman(pairs):
    rx = avg_ranks([p[0] for p in pairs])
    ry = avg_ranks([p[1] for p in pairs])
    n = len(pairs)
    mx, my = sum(rx) / n, sum(ry) / n
    sxy = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    sxx = sum((a - mx) ** 2 for a in rx)
    syy = sum((b - my) ** 2 for b in ry)
    return sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None


def sample(seed, n=60):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x = rng.choice([None, *range(6)]) if rng.random() < 0.9 else None
        y = rng.choice([None, *range(8)])
        rows.append((None if x is None else float(x), None if y is None else float(y), float(rng.randint(0, 3))))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("spread", [False, True])
def test_rank_correlations_match_brute_force(spark, seed, spread):
    rows = sample(seed)
    df = spark.createDataFrame(rows, "x double, y double, z double")
    if spread:
        spark.conf.set("tablelens.ranking.maxLocalRows", "0")
    try:
        k = {(r.col_a, r.col_b): r.corr for r in kendall(df, ["x", "y", "z"]).collect()}
        s = {(r.col_a, r.col_b): r.corr for r in spearman(df, ["x", "y", "z"]).collect()}
    finally:
        spark.conf.unset("tablelens.ranking.maxLocalRows")
    cols = {"x": 0, "y": 1, "z": 2}
    for a in cols:
        for b in cols:
            complete = [(r[cols[a]], r[cols[b]]) for r in rows if r[cols[a]] is not None and r[cols[b]] is not None]
            bk, bs = brute_kendall(complete), brute_spearman(complete)
            if a == b:
                bk = bs = 1.0 if bk is not None else None
            assert k[(a, b)] == pytest.approx(bk, abs=1e-9), (a, b)
            assert s[(a, b)] == pytest.approx(bs, abs=1e-9), (a, b)


def test_prefix_sum_distributed_equals_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b"]), i, rng.randint(0, 5)) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, o long, w long")
    local = {(r.g, r.o): r.before for r in prefix_sum(df, ["o"], "w", ["g"]).collect()}
    spread = {(r.g, r.o): r.before for r in prefix_sum(df, ["o"], "w", ["g"], max_local_rows=0).collect()}
    assert local == spread
    expected = {}
    running = {}
    for g, o, w in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(g, o)] = running.get(g, 0)
        running[g] = running.get(g, 0) + w
    assert local == expected


def many_ties(seed=5, n=3000):
    """Rows with a frequent value, few values and missing ones, so that every kind of range occurs."""
    rng = np.random.default_rng(seed)
    x = np.where(rng.random(n) < 0.3, 0.5, rng.random(n))
    y = np.where(rng.random(n) < 0.1, np.nan, np.round(x + rng.random(n), 2))
    return [(float(a), None if np.isnan(b) else float(b)) for a, b in zip(x, y)]


def test_pair_orders_match_brute_force(spark):
    rows = many_ties()
    found = pair_orders(spark.createDataFrame(rows, "x double, y double"), [(0, 1)]).first()
    x, y = np.array([r for r in rows if r[1] is not None]).T
    above = lambda v: np.sign(v[:, None] - v)[np.triu_indices(len(v), 1)]
    dx, dy = above(x), above(y)
    expected = (len(x), (dx * dy < 0).sum(), (dx == 0).sum(), (dy == 0).sum(), ((dx == 0) & (dy == 0)).sum())
    assert tuple(found)[1:] == tuple(int(v) for v in expected)


@pytest.mark.parametrize("method", [kendall, spearman])
def test_rows_are_not_broadcast(spark, capsys, method):
    method(spark.createDataFrame(many_ties(), "x double, y double"), ["x", "y"]).explain()
    # Only the results, one row per pair of columns, are joined.
    assert capsys.readouterr().out.count("Join ") == 1


def test_rank_products_match_brute_force(spark):
    rows = many_ties()
    found = rank_products(spark.createDataFrame(rows, "x double, y double"), [(0, 1)]).first()
    complete = [r for r in rows if r[1] is not None]
    x, y = (np.array(avg_ranks(v)) - (len(complete) + 1) / 2 for v in zip(*complete))
    assert tuple(found)[1:] == pytest.approx((x @ x, y @ y, x @ y))
