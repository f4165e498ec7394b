"""Cases that regular tables do not show: constant columns, refreshed inputs, stray keys."""

from pyspark.sql import functions as F

from tablelens.operators.cleaning import duplicate_rows
from tablelens.operators.correlation import correlate
from tablelens.operators.profiling import linear_fit
from tablelens.plans import movies, university


def constant_and_random(spark):
    """0.1 in every row of one column, over several partitions."""
    return spark.range(0, 1000, 1, 7).select(F.lit(0.1).alias("same"), F.rand(3).alias("x"), F.rand(4).alias("y"))


def test_correlation_with_a_constant_column_is_null(spark):
    for method in ("pearson", "spearman"):
        rows = correlate(constant_and_random(spark), ["same", "x", "y"], method).collect()
        assert all((r["corr"] is None) == ("same" in (r.col_a, r.col_b)) for r in rows)


def test_fit_on_a_constant_column_is_null(spark):
    table = constant_and_random(spark)
    by_constant = linear_fit(table, "y", "same").first()
    assert by_constant.slope is None and by_constant.r2 is None
    assert linear_fit(table, "same", "x").first().r2 is None
    assert linear_fit(table, "y", "x").first().r2 is not None


def test_encoded_correlations_follow_the_prepared_catalogue(spark, small, tmp_path):
    films = spark.read.parquet(f"{small}/movies.parquet")
    target = f"{tmp_path}/movies.parquet"
    films.where("row_id % 3 > 0").write.parquet(target)
    movies.prepare_movies(spark, str(tmp_path))
    before = {(r.col_a, r.col_b): r["corr"] for r in movies.encoded_corr_pairs(spark, str(tmp_path)).collect()}
    films.where("row_id % 3 = 0").write.mode("append").parquet(target)
    spark.catalog.refreshByPath(target)
    movies.prepare_movies(spark, str(tmp_path))
    after = {(r.col_a, r.col_b): r["corr"] for r in movies.encoded_corr_pairs(spark, str(tmp_path)).collect()}
    fresh = {(r.col_a, r.col_b): r["corr"] for r in movies.encoded_corr_pairs(spark, small).collect()}
    assert after != before
    assert all(abs(after[k] - v) < 1e-9 for k, v in fresh.items() if v is not None)


def test_ordinary_duplicates_are_spread(spark):
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    twice = spark.range(2000).selectExpr("id", "id % 1000 AS k")
    found = duplicate_rows(twice, ["k"], "id")
    assert found.count() == 1000
    assert found.select(F.spark_partition_id().alias("p")).distinct().count() > 4
    assert {r.row_num for r in found.collect()} == {2}
    spark.conf.set(merge, "true")


def test_grade_changes_need_a_student_and_ignore_term_case(spark, tmp_path, small):
    for name in ("accepted", "alumni", "unretained", "expelled", "courses", "faculty"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [("2021A", "X1", 1, 1, "A"), ("2021a", "X1", 1, 1, "B"), ("2021A", "X1", None, 1, "A"), ("2021A", "X1", None, 1, "C")]
    spark.createDataFrame(rows, "term_id string, course string, sid long, fid long, grade string").write.parquet(f"{tmp_path}/grades.parquet")
    found = university.grade_change_audit(spark, str(tmp_path)).collect()
    assert [(r.term_id, r.sid, r.n_rows, r.grades) for r in found] == [("2021A", 1, 2, "A,B")]
