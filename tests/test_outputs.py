"""Jobs that write: reruns replace instead of appending, the published view
reads its sources when read, report suites index what they wrote."""

import os
import tempfile

from tablelens.plans import housing, movies, panel, university
from tests.compare import norm_rows


def _copy_tables(spark, src, names):
    folder = tempfile.mkdtemp(prefix="tablelens-tables-")
    for name in names:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def test_staging_rerun_does_not_double(spark, small):
    first = panel.stage_vaccination_coverage(spark, small).collect()
    second = panel.stage_vaccination_coverage(spark, small).collect()
    assert norm_rows(first) == norm_rows(second)
    assert len(second) == panel.cumulative_vaccinations(spark, small).count()
    assert spark.table("PercentPopulationVaccinatedStage").count() == len(second)


def test_view_reads_current_source_contents(spark, small):
    folder = _copy_tables(spark, small, ["deaths", "vaccinations"])
    before = panel.publish_vaccination_view(spark, folder).count()
    # Re-sent rows arrive as another file in the table's folder.
    extra = spark.read.parquet(os.path.join(small, "vaccinations.parquet"))
    extra.write.mode("append").parquet(os.path.join(folder, "vaccinations.parquet"))
    after = spark.table("PercentPopulationVaccinated").count()
    assert after == 2 * before


def test_cleaning_rerun_replaces_output(spark, small):
    first = housing.clean_housing(spark, small).collect()
    second = housing.clean_housing(spark, small).collect()
    assert norm_rows(first) == norm_rows(second)
    assert len(second) == spark.read.parquet(os.path.join(small, "housing.parquet")).count()
    dedup = housing.clean_housing_dedup(spark, small)
    assert dedup.count() == dedup.select("UniqueID").distinct().count()


def test_prepared_movies_rerun_replaces_view(spark, small):
    a = movies.prepare_movies(spark, small).count()
    b = movies.prepare_movies(spark, small).count()
    assert a == b == spark.table("movies_prepared").count()


def test_report_suites_index_their_outputs(spark, small):
    for suite in (panel.panel_dashboard_export, university.student_outcomes_report):
        index = suite(spark, small).collect()
        assert index and all(r.n_rows == spark.read.parquet(r.path).count() for r in index)


def test_approx_gross_quartiles_rank_error_on_the_catalogue(spark, medium):
    q = movies.approx_gross_quartiles(spark, medium).first()
    values = sorted(r.gross for r in movies.prepared_movies(spark, medium).select("gross").collect())
    n = len(values)
    assert q.n == n
    for value, p in ((q.q1, 0.25), (q.median, 0.5), (q.q3, 0.75)):
        assert value in values
        lo = sum(v < value for v in values)
        hi = sum(v <= value for v in values)
        # Some position the value occupies lies within 0.01 n of p n.
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    assert q.q1 <= q.median <= q.q3


def test_student_suite_reports_equal_the_standalone_jobs(spark, small):
    paths = {r.report: r.path for r in university.student_outcomes_report(spark, small).collect()}
    for name in ("status_counts", "major_distribution", "graduation_rate_by_major", "current_gpa",
                 "gpa_histogram", "graduation_rate_by_gpa_bin"):
        stored = spark.read.parquet(paths[name]).collect()
        direct = getattr(university, name)(spark, small).collect()
        assert norm_rows(stored) == norm_rows(direct), name
