"""The search for similar earlier rows against a comparison of all rows."""

import numpy as np
import pyarrow as pa

from tablelens.operators import nearest


def test_leaves_hold_every_row_once():
    rng = np.random.default_rng(1)
    leaves = nearest._leaves(rng.integers(0, 5, (5000, 2)).astype(float), rng.integers(0, 700, 5000))
    assert sorted(np.concatenate(leaves)) == list(range(5000))
    assert max(map(len, leaves)) <= nearest._LEAF


def test_closest_rows_match_brute_force():
    rng = np.random.default_rng(2)
    n, k, days = 3000, 5, 365
    day, apart, at = rng.integers(0, 730, n), rng.integers(0, 900, n), rng.integers(0, 9, (n, 3)) / 7
    rows = pa.table({"id": np.arange(n), "day": pa.array(day, pa.int32()), "apart": apart, "place": list(at)})
    found = {}
    for row in nearest._closest(rows.slice(0, 500), rows, k, days).to_pylist():
        found.setdefault(row["id"], []).append((row["distance"], -row["day"], row["other"]))
    for i in range(500):
        fits = np.flatnonzero((day < day[i]) & (day >= day[i] - days) & (apart != apart[i]))
        distance = np.round(np.abs(at[fits] - at[i]).sum(axis=1), 6)
        assert found.get(i, []) == sorted(zip(distance, -day[fits], fits))[:k]
