"""Transcripts, prerequisites, price index, gross drivers and the merged daily panel, on worked examples."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators.profiling import logistic_fit, multiple_fit
from tablelens.plans import housing, imports, movies, panel, university


def folder_with(spark, tmp_path, small, **tables):
    """A copy of the small tables' schemas holding only the given rows (dicts)."""
    for name, rows in tables.items():
        schema = spark.read.parquet(f"{small}/{name}.parquet").schema
        full = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def records(spark, tmp_path, small):
    courses = [("X", "A", None, "2"), ("X", "B", "A, ,C", "4"), ("Y", "B", "A", "4"), ("X", "C", "", "x")]
    grades = [(1, "2019A", "A", "A"), (1, "2019a", "B", "C"), (1, "2019B", "B", "w"), (1, "2020A", "C", "A"), (None, "2019A", "B", "A")]
    empty = {n: [] for n in ("accepted", "alumni", "expelled", "unretained", "faculty")}
    return folder_with(
        spark, tmp_path, small, **empty,
        courses=[dict(zip(("dept", "course", "prereq", "credits"), c)) for c in courses],
        grades=[dict(zip(("sid", "term_id", "course", "grade"), g)) for g in grades],
    )


def test_transcripts(spark, records):
    found = sorted(map(tuple, university.student_transcripts(spark, records).collect()))
    assert found == [(1, "2019A", 10.0, 2.4, 2.4), (1, "2019B", 8.0, None, 1.33), (1, "2020A", None, None, 1.33)]


def test_prerequisites(spark, records):
    found = sorted(map(tuple, university.prerequisite_audit(spark, records).collect()))
    assert found == [(1, "2019A", "B", "A"), (1, "2019A", "B", "C"), (1, "2019B", "B", "C")]


def test_price_index(spark, tmp_path, small):
    sales = [(1, "p", 2013, 100.0), (2, "P ", 2014, 150.0), (3, "q", 2016, 80.0), (4, None, 2013, 9.0), (5, "p", 2015, 0.0)]
    rows = [{"UniqueID": i, "ParcelID": p, "SaleDate": dt.datetime(y, 3, 1), "SalePrice": v} for i, p, y, v in sales]
    found = {r.sale_year: r for r in housing.sales_price_index(spark, folder_with(spark, tmp_path, small, housing=rows)).collect()}
    assert {y: r.n_pairs for y, r in found.items()} == {2013: 0, 2014: 1, 2016: 0}
    assert found[2013].price_index == 100 and abs(found[2014].price_index - 150) < 1e-9
    assert found[2016].price_index is None


def test_gross_drivers(spark, small):
    films = movies.prepared_movies(spark, small).toPandas()
    names = ["budget", "votes", "score", "runtime", "year"]
    x = films[names].to_numpy(float)
    scaled = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    want = np.linalg.lstsq(scaled, films["gross"].to_numpy(float), rcond=None)[0][1:] / films["gross"].std(ddof=0)
    found = {r.feature: r for r in movies.gross_drivers(spark, small).collect()}
    assert np.allclose([found[n].std_coefficient for n in names], want)
    twice = movies.prepared_movies(spark, small).selectExpr("gross", "votes", "2 * votes AS double_votes")
    assert all(r.coefficient is None for r in multiple_fit(twice, "gross", ["votes", "double_votes"]).collect())


def test_merged_panel_and_trends(spark, tmp_path, small):
    day = lambda n: dt.datetime(2021, 1, n)
    deaths = [
        {"location": "L", "iso_code": "L", "date": day(1), "continent": "C", "new_cases": 4.0, "new_deaths": "412.0"},
        {"location": "L", "iso_code": "L", "date": day(1), "continent": "C", "new_cases": 2.0, "new_deaths": ""},
        {"location": "L", "iso_code": "L", "date": day(3), "new_cases": 8.0},
        {"location": "W", "iso_code": "W", "date": day(3), "new_cases": 9.0},
    ]
    doses = [{"location": "L", "iso_code": "L", "date": day(2), "new_vaccinations": "1e3", "people_vaccinated": float("nan")}]
    folder = folder_with(spark, tmp_path, small, deaths=deaths, vaccinations=doses * 2)
    merged = panel.consolidate_panel(spark, folder).orderBy("location", "date").collect()
    assert [(r.location, r.date.day, r.continent, r.new_cases, r.new_deaths) for r in merged] == [
        ("L", 1, "C", 4.0, 412.0), ("L", 2, "C", None, None), ("L", 3, "C", 8.0, None), ("W", 3, None, 9.0, None),
    ]
    assert all(r.new_vaccinations is None and r.people_vaccinated is None for r in merged)
    assert [(r.table, r.location) for r in spark.table("panel_disagreements").collect()] == [("deaths", "L")]
    trends = panel.publish_country_trends(spark, folder).orderBy("date").collect()
    assert [r.cases_7d for r in trends] == [4.0, 4.0, 6.0]


def test_logistic_fit(spark, small):
    rows = [(x / 4, (x * x + 3 * i) % 17 < x) for x in range(17) for i in range(5)] + [(None, True)]
    a, b = logistic_fit(spark.createDataFrame(rows, "x double, y boolean"), "x", "y")
    x, y = np.array(rows[:-1], float).T
    rest = y - 1 / (1 + np.exp(-(a + b * x)))
    assert abs(rest.sum()) < 1e-7 and abs((rest * x).sum()) < 1e-7
    for apart in ([(1.0, True), (2.0, True)], [(1.0, False), (2.0, False), (2.0, True)], [(1.0, True), (1.0, False)], []):
        assert logistic_fit(spark.createDataFrame(apart, "x double, y boolean"), "x", "y") is None


def test_graduation_forecast(spark, small):
    found = university.graduation_forecast(spark, small)
    current = university.status_cohorts(spark, small).where("status = 'current'").select("sid").distinct()
    assert found.count() == current.count() == found.join(current, "sid").count()
    assert found.where("first_term_gpa IS NULL AND grad_probability IS NOT NULL").isEmpty()
    assert found.where(F.col("grad_probability").between(0, 1)).count() > 0


def test_jobs_run_on_imported_csv(spark, tmp_path):
    for name, ddl in imports.SCHEMAS.items():
        header = ",".join(column.split()[0] for column in ddl.split(", "))
        (tmp_path / f"{name}.csv").write_text(header + "\n")
    # Made-up records with a line break, quotes and a cell that is no number.
    with open(tmp_path / "accepted.csv", "a") as f:
        f.write('2019A,1,"Ann ""A""\nB",, Art \n2019A,x,,,\n')
    with open(tmp_path / "grades.csv", "a") as f:
        f.write("2019A,A,1,,A\n")
    folder = imports.import_tables(spark, str(tmp_path))
    assert [tuple(r) for r in university.status_cohorts(spark, folder).select("sid", "first_name", "major").collect()] == [
        (1, 'Ann "A"\nB', " Art ")
    ]
    report = {(r.table, r.column_name): tuple(r)[2:] for r in imports.import_csv_exports(spark, str(tmp_path)).collect()}
    assert report["accepted", "sid"] == (2, 1, 1) and report["accepted", "acc_term_id"] == (2, 2, 1)
    assert report["alumni", "sid"] == (0, 0, 0)
