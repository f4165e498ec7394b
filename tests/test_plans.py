"""Physical plans: no Python evaluation, filters pushed to the scan,
windows partitioned."""

import pytest

from tablelens.plans import housing, movies, panel, university

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    panel.cumulative_vaccinations,
    panel.peak_infection_rate,
    housing.fill_property_address,
    housing.find_duplicate_sales,
    movies.movies_by_gross,
    movies.movie_corr_kendall,
    movies.encode_first_seen_movies,
    university.current_gpa,
    university.instructor_grade_distribution,
    university.graduation_rate_by_gpa_bin,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, small, job):
    text = plan_text(job(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_country_filter_reaches_the_scan(spark, small):
    text = plan_text(panel.panel_base(spark, small))
    assert "PushedFilters: [IsNotNull(continent)]" in text


def test_running_total_window_is_partitioned(spark, small):
    df = panel.cumulative_vaccinations(spark, small)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("location" in line for line in windows)
    assert "SinglePartition" not in text
