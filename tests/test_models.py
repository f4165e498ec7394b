"""Severity, durations, course chains, phases, delays and appraisals on worked examples."""

import datetime as dt
import itertools

import numpy as np
import pytest

from tablelens.operators import nearest
from tablelens.operators.effects import two_way_effects
from tablelens.operators.series import best_delay, straight_phases
from tablelens.plans import appraisal, housing, outbreak, student_progress
from tests.test_derived_reports import folder_with

UNIVERSITY = ("accepted", "alumni", "courses", "expelled", "faculty", "grades", "unretained")


def records(spark, tmp_path, small, **tables):
    return folder_with(spark, tmp_path, small, **{name: tables.get(name, []) for name in UNIVERSITY})


def test_grading_severity(spark, tmp_path, small):
    rows = [(1, 7, "A"), (1, 8, "C"), (2, 8, "A"), (2, 8, "A"), (3, 9, "B"), (4, 9, "w"), (None, 7, "F"), (1, None, "F")]
    grades = [{"sid": s, "fid": f, "grade": g, "course": "X", "term_id": "2019A"} for s, f, g in rows]
    found = {r.fid: r for r in student_progress.grading_severity(spark, records(spark, tmp_path, small, grades=grades)).collect()}
    assert {f: (r.n_grades, r.mean_points, r.group_id) for f, r in found.items()} == {7: (1, 4, 7), 8: (2, 3, 7), 9: (1, 3, 9)}
    assert np.allclose([found[f].adjusted_points for f in (7, 8, 9)], [14 / 3, 8 / 3, 3])


def test_two_way_effects_against_least_squares(spark):
    pick = np.random.default_rng(2)
    rows = {(int(u), int(pick.integers(8) + 8 * (u % 2))): float(pick.normal()) for u in pick.integers(40, size=150)}
    data = spark.createDataFrame([(*k, v) for k, v in rows.items()], "u long, r long, v double")
    found = {r.r: r for r in two_way_effects(data, "u", "r", "v").collect()}
    matrix = np.array([[*(u == i for i in range(40)), *(r == i for i in range(16))] for u, r in rows], float)
    values = np.array([*rows.values()])
    effect = np.linalg.lstsq(matrix, values, rcond=None)[0][40:]
    for part in (0, 1):  # even and odd units share no rater
        mine = [i for i, (_, r) in enumerate(rows) if r // 8 == part]
        raters = [r for _, r in np.array([*rows])[mine]]
        shift = values[mine].mean() - effect[raters].mean()
        assert np.allclose([found[r].effect for r in set(raters)], [effect[r] + shift for r in set(raters)], atol=1e-7)
        assert {found[r].component for r in raters} == {min(raters)}


def test_time_to_graduation(spark, tmp_path, small):
    terms = {1: ["2019A"], 2: ["2019A", "2019a "], 3: ["2019A", "2019B"], 4: ["2019B", "2020A"]}
    grades = [{"sid": s, "term_id": t, "course": "X"} for s, all_terms in terms.items() for t in all_terms]
    ids = lambda *sids: [{"sid": s} for s in sids]
    accepted = [{"sid": s, "acc_term_id": "2019A"} for s in (1, 2, 3, 4, 5, 1)]
    folder = records(spark, tmp_path, small, accepted=accepted, grades=grades, expelled=ids(1, 3), alumni=ids(3, 4, None, 4))
    found = student_progress.time_to_graduation(spark, folder).orderBy("n_terms").collect()
    assert [tuple(r) for r in found] == [(1, 4, 0, 1, 1, 0.0), (2, 2, 2, 0, 0, 0.75)]


@pytest.mark.parametrize(
    "needs, want",
    [
        ({"A": None, "B": " A,,A", "C": "B"}, {"A": (0, 1, False), "B": (1, 2, False), "C": (2, 3, False)}),
        ({"A": "C", "B": "A", "C": "B", "D": "C,Z", "E": "Z"},
         {**{c: (2, None, True) for c in "ABC"}, "D": (4, None, False), "E": (1, 2, False)}),
        ({"A": "", "B": "A", "C": "A,D", "D": "B"}, {"A": (0, 1, False), "B": (1, 2, False), "C": (3, 4, False), "D": (2, 3, False)}),
    ],
)
def test_course_chains(spark, tmp_path, small, needs, want):
    courses = [{"dept": "X", "course": c, "prereq": p} for c, p in needs.items()] * 2
    found = student_progress.course_chains(spark, records(spark, tmp_path, small, courses=courses)).collect()
    assert {r.course: tuple(r)[1:] for r in found} == want and len(found) == len(want)


def test_unmatched_records_are_counted_and_kept(spark, tmp_path, small):
    ids = lambda *sids: [{"sid": s} for s in sids]
    folder = records(spark, tmp_path, small, alumni=ids(1, 1, 2, None), accepted=[{"sid": 2, "acc_term_id": "2019A"}] * 2)
    for _ in range(2):  # a rerun replaces the quarantine
        found = {tuple(r)[:2]: tuple(r)[2:] for r in student_progress.unmatched_record_audit(spark, folder).collect()}
    assert found.pop(("alumni", "sid")) == (4, 1, 2, 1)
    assert len(found) == 5 and set(found.values()) == {(0, 0, 0, 0)}
    kept = spark.table("unmatched_records").orderBy("value").collect()
    assert [(r.value, r.record) for r in kept] == [(None, "{}"), ("1", '{"sid":1}'), ("1", '{"sid":1}')]


def best_cost(t, y):
    """Least cost over every division into runs of three or more points."""
    least = np.inf
    for cuts in itertools.product([0, 1], repeat=len(t) - 1):
        parts = np.split(np.arange(len(t)), np.flatnonzero(cuts) + 1)
        if min(map(len, parts)) >= 3:
            errors = [((y[p] - np.polyval(np.polyfit(t[p], y[p], 1), t[p])) ** 2).sum() for p in parts]
            least = min(least, sum(errors) + 2 * len(parts))
    return least


def test_phases_cost_the_least_possible():
    pick = np.random.default_rng(4)
    for n in (3, 7, 12):
        t = np.cumsum(pick.integers(1, 3, n)).astype(float)
        y = 5 * np.abs(t - t[n // 2]) * (n > 3) + pick.normal(size=n)
        found = straight_phases(t, y)
        assert [a for a, *_ in found] == [0, *(b + 1 for _, b, _ in found[:-1])] and found[-1][1] == n - 1
        cost = sum(((y[a : b + 1] - np.polyval(np.polyfit(t[a : b + 1], y[a : b + 1], 1), t[a : b + 1])) ** 2).sum() + 2 for a, b, _ in found)
        assert abs(cost - best_cost(t, y)) < 1e-9
        assert all(abs(s - np.polyfit(t[a : b + 1], y[a : b + 1], 1)[0]) < 1e-9 for a, b, s in found)
    assert straight_phases(np.arange(2.0), np.ones(2)) == []


def panel_rows(cases, deaths=None):
    first = dt.datetime(2021, 1, 4)  # a Monday
    rows = [{"location": "L", "iso_code": "L", "continent": "C", "date": first + dt.timedelta(i), "new_cases": c} for i, c in enumerate(cases)]
    for row, d in zip(rows, deaths or []):
        row["new_deaths"] = None if d is None else str(d)
    return rows


def test_outbreak_doubling_and_halving_weekly(spark, tmp_path, small):
    weeks = [2.0**i - 1 for i in (2, 4, 6, 8, 10, 12, 11, 8, 5)]
    folder = folder_with(spark, tmp_path, small, deaths=panel_rows([c for c in weeks for _ in range(7)]) * 2, vaccinations=[])
    found = outbreak.outbreak_phases(spark, folder).orderBy("phase").collect()
    assert [(r.phase, r.first_week, r.last_week, round(r.weekly_growth, 6)) for r in found] == [
        (1, dt.date(2021, 1, 4), dt.date(2021, 2, 8), 4.0), (2, dt.date(2021, 2, 15), dt.date(2021, 3, 1), 0.125),
    ]


def test_weekly_reporting_is_evened_out(spark, tmp_path, small):
    usual = [1.5, 1.25, 1.0, 1.0, 1.0, 1.25, 0.0]  # Monday to Sunday; nothing on Sundays
    cases = [100 * usual[i % 7] for i in range(12 * 7)]
    cases[30], cases[45] = 9_000.0, None  # a late booking and a missing report
    rows = panel_rows(cases) + [row | {"location": "short"} for row in panel_rows(cases[:28])]
    found = outbreak.reporting_rhythm(spark, folder_with(spark, tmp_path, small, deaths=rows, vaccinations=[])).collect()
    days = {r.date: r for r in found if r.location == "L"}
    assert len(days) == len(cases) and len(found) == len(cases) + 28
    for i, r in enumerate(days[d] for d in sorted(days)):
        assert abs(r.weekday_factor - usual[i % 7]) < 1e-9 and r.new_cases == cases[i]
        if i % 7 == 6 or i == 45:
            assert r.adjusted_cases is None
        else:
            assert abs(r.adjusted_cases - (100 if i != 30 else 9_000)) < 1e-6
    assert all(r.weekday_factor is None and r.adjusted_cases is None for r in found if r.location == "short")


def test_deaths_follow_cases(spark, tmp_path, small):
    cases = [100.0 * (1 + abs(i % 90 - 45)) for i in range(150)]
    deaths = [None] * 14 + [int(c / 50) for c in cases[:-14]]
    folder = folder_with(spark, tmp_path, small, deaths=panel_rows(cases, deaths), vaccinations=[])
    (found,) = outbreak.delayed_fatality(spark, folder).collect()
    assert (found.location, found.delay_days, found.n_days) == ("L", 14, 136)
    assert abs(found.correlation - 1) < 1e-9 and abs(found.fatality_pct - 2) < 1e-9
    assert best_delay(np.ones(50), np.arange(50.0), longest=5, fewest=3) is None


def sale(i, parcel, day, price=50_000.0, **more):
    address = {"PropertyAddress": "1 Road, TOWN", "LandUse": "HOME", "LegalReference": f"{parcel}-{day}", "SoldAsVacant": "No"}
    place = {"Acreage": 1.0, "YearBuilt": 1990, "Bedrooms": 3, "FullBath": 1, "TotalValue": 40_000.0, "TaxDistrict": "East "}
    return {"UniqueID": i, "ParcelID": parcel, "SaleDate": dt.datetime(2018, 1, 1) + dt.timedelta(day), "SalePrice": price, **address, **place, **more}


def test_a_sale_recorded_at_two_times_of_day_is_one(spark, tmp_path, small):
    folder = folder_with(spark, tmp_path, small, housing=[sale(2, "p", 3), sale(1, "P ", 3.6, LegalReference="p-3"), sale(3, "p", 4)])
    assert {r.UniqueID for r in housing.clean_housing_dedup(spark, folder).collect()} == {1, 3}
    assert [r.n_pairs for r in housing.sales_price_index(spark, folder).collect()] == [1]


@pytest.mark.parametrize("block", [4096, 1])
def test_comparable_sales(spark, tmp_path, small, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK", block)
    rows = [
        sale(1, "a", 0), sale(2, "b", 1, Bedrooms=4), sale(3, "c", 365), sale(4, "C ", 366, Bedrooms=5), sale(5, "d", 366, LandUse="FARM"),
        sale(6, "e", 366, PropertyAddress="no town"), sale(7, "f", 366, 999.0), sale(8, "g", 300, Acreage=None), sale(9, "h", 365),
    ]
    found = appraisal.comparable_sales(spark, folder_with(spark, tmp_path, small, housing=rows)).collect()
    pairs = {(r.UniqueID, r.rank): r.comparable_id for r in found}
    assert pairs == {(2, 1): 1, (3, 1): 1, (3, 2): 2, (4, 1): 2, (4, 2): 9, (9, 1): 1, (9, 2): 2}


def test_assessment_ratios(spark, tmp_path, small):
    rows = [sale(1, "a", 0, 100_000.0, TotalValue=100_000.0), sale(2, "b", 0, 200_000.0, TotalValue=100_000.0, TaxDistrict="EAST")]
    rows += [sale(3, "c", 0, TaxDistrict=None), sale(4, "d", 0, TotalValue=0.0), sale(5, "e", 0, 1.0)]
    (found,) = appraisal.assessment_ratio_study(spark, folder_with(spark, tmp_path, small, housing=rows)).collect()
    assert (found.tax_district, found.n_sales, found.median_ratio, found.price_bias) == ("EAST", 2, 0.75, 1.125)
    assert abs(found.dispersion - 100 / 3) < 1e-9
