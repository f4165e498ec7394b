"""Rows that nothing beats, against a comparison of all pairs."""

import random

import pytest

from tablelens.operators import skyline
from tablelens.plans import movies
from tests.test_derived_reports import folder_with


def beats(a, b):
    return a[0] <= b[0] and a[1] >= b[1] and a[2] >= b[2] and a != b


@pytest.mark.parametrize("block", [8192, 7])
@pytest.mark.parametrize("kind", ["mixed", "hardly any beaten"])
def test_unbeaten_rows(spark, monkeypatch, block, kind):
    monkeypatch.setattr(skyline, "BLOCK", block)
    pick = random.Random(3)
    if kind == "mixed":
        values = [(pick.randint(0, 9), float(pick.randint(-5, 5)), pick.randint(0, 9)) for _ in range(300)]
    else:
        values = [(i, i / 7, 0) for i in range(60)] + [(30, 1.0, 0)]
    values += values[:40]
    odd = [(None, 9.0, 99), (0, float("nan"), 99), (0, float("inf"), 99), (0, 99.0, None)]
    df = spark.createDataFrame([(i, *v) for i, v in enumerate(values + odd)], "_n long, cost int, score double, gross long")
    found = skyline.unbeaten(df.repartition(5), least=["cost"], most=["score", "gross"])
    assert found.columns == df.columns
    want = {i for i, v in enumerate(values) if not any(beats(o, v) for o in values)}
    assert sorted(r._n for r in found.collect()) == sorted(want)
    assert skyline.unbeaten(df.limit(0), least=["cost"]).count() == 0


def test_unbeaten_films(spark, tmp_path, small):
    figures = [(10, 5, 100), (10, 6, 100), (20, 6, 100), (20, 5, 300), (5, 1, 1), (10, 6, 100), (1, 9, None)]
    films = [{"row_id": i, "name": str(i), "budget": float(b), "score": float(s), "gross": g and float(g)} for i, (b, s, g) in enumerate(figures)]
    assert {r.row_id for r in movies.unbeaten_films(spark, folder_with(spark, tmp_path, small, movies=films)).collect()} == {1, 3, 4, 5}
