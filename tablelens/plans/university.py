"""University records analysis: cohorts, enrolments, GPAs, instructor grade
shares and graduation rates.

Tables: ``accepted`` (admissions), ``grades`` (one row per enrolment and
grade), ``courses`` (catalogue with text credits), ``faculty``, and the
outcome lists ``alumni``, ``unretained`` and ``expelled``. All are read
with their declared types, so a value that does not fit becomes NULL.

Enrolled students are admissions with any grade; current students are
enrolled students on none of the outcome lists; former students are the
other enrolled students. Membership tests are semi and anti joins against
de-duplicated id lists, so neither repeats nor NULLs change row counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.grades import gpa_band, gpa_band_legacy, grade_points, register_sql_functions
from tablelens.functions.text import parse_number
from tablelens.operators.cohorts import (
    category_shares,
    flag_membership,
    member_ids,
    share_of_total,
    split_cohorts,
    weighted_mean,
)
from tablelens.operators.profiling import histogram, logistic_fit
from tablelens.operators.sizing import checked_broadcast, dealt_by
from tablelens.plans.reports import export_reports
from tablelens.sources.store import work_root, write_fresh
from tablelens.sources.tables import UNIVERSITY_SCHEMAS, read_declared, table_path

DEFAULT_TERM = "2021A"
LETTERS = ["A", "B", "C", "D", "F"]
MIN_GRADES = 100
TOP_K = 10
OUTCOME_LISTS = ["alumni", "unretained", "expelled"]


def university_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven tables read with their declared column names and types."""
    return {
        name: read_declared(spark, table_path(data_dir, name), ddl)
        for name, ddl in UNIVERSITY_SCHEMAS.items()
    }


def load_university_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each table as stored (repeats and NULL cells included)."""
    counts = [
        df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("n"))
        for name, df in university_tables(spark, data_dir).items()
    ]
    return reduce(DataFrame.unionByName, counts)


def cohorts(t: dict[str, DataFrame]) -> DataFrame:
    """Enrolled admissions with status 'current' or 'former' (read from
    ``t["_cohorts"]`` when a suite has stored the split already)."""
    if "_cohorts" in t:
        return t["_cohorts"]
    return split_cohorts(
        t["accepted"], "sid", t["grades"], [t[name] for name in OUTCOME_LISTS]
    )


def status_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted columns plus status for every enrolled admission."""
    return cohorts(university_tables(spark, data_dir))


def _with_status(t: dict[str, DataFrame], status: str) -> DataFrame:
    return cohorts(t).where(F.col("status") == status)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of accepted, enrolled, current, former and the outcome lists."""
    return _status_counts(university_tables(spark, data_dir))


def _status_counts(t: dict[str, DataFrame]) -> DataFrame:
    c = cohorts(t).agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count_if(F.col("status") == "current").alias("current"),
        F.count_if(F.col("status") == "former").alias("former"),
    )
    cohort_rows = c.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("status"), F.col(s).alias("n"))
                    for s in ("enrolled", "current", "former")
                ]
            )
        )
    )
    sizes = [
        t[name].agg(F.lit(name).alias("status"), F.count(F.lit(1)).alias("n"))
        for name in ["accepted", *OUTCOME_LISTS]
    ]
    return reduce(DataFrame.unionByName, [sizes[0], cohort_rows, *sizes[1:]])


def major_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current students and their share per major (exact text), largest first."""
    return _major_distribution(university_tables(spark, data_dir))


def _major_distribution(t: dict[str, DataFrame]) -> DataFrame:
    current = _with_status(t, "current")
    per_major = current.groupBy("major").agg(F.count(F.lit(1)).alias("n_students"))
    return share_of_total(per_major, "n_students", "prop", 4).orderBy(F.desc("prop"))


def department_enrollment(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Enrolments per department in ``term`` and their share of the term's
    enrolments (counted before matching courses), largest first.

    Enrolments are counted per course before the catalogue join, so the
    join handles one row per course instead of one per enrolment.
    """
    t = university_tables(spark, data_dir)
    per_course = (
        t["grades"].where(F.col("term_id") == term)
        .groupBy("course")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The term's enrolments, counted before matching the catalogue: one row.
    total = per_course.agg(F.sum("n").alias("_total"))
    per_dept = (
        per_course.join(t["courses"].select("dept", "course"), "course")
        .groupBy("dept")
        .agg(F.sum("n").alias("n_students"))
        .join(F.broadcast(total))
    )
    return share_of_total(
        per_dept, "n_students", "prop", 4, total="_total"
    ).drop("_total").orderBy(F.desc("prop"))


def former_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Former students per major, by major."""
    former = _with_status(university_tables(spark, data_dir), "former")
    return former.groupBy("major").agg(F.count(F.lit(1)).alias("n_former")).orderBy("major")


def alumni_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Former students who graduated, per major (majors with none absent)."""
    t = university_tables(spark, data_dir)
    former = _with_status(t, "former")
    grads = former.join(member_ids(t["alumni"], "sid"), "sid", "left_semi")
    return grads.groupBy("major").agg(F.count(F.lit(1)).alias("n_alumni")).orderBy("major")


def graduation_rate_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of former students who graduated, per non-NULL major with graduates.

    One pass over the former students with an alumni flag replaces joining
    two per-major counts.
    """
    return _graduation_rate_by_major(university_tables(spark, data_dir))


def _graduation_rate_by_major(t: dict[str, DataFrame]) -> DataFrame:
    former = flag_membership(
        _with_status(t, "former"), member_ids(t["alumni"], "sid"), "sid", "_alum"
    )
    rates = (
        former.where(F.col("major").isNotNull())
        .groupBy("major")
        .agg(F.count_if("_alum").alias("n_alumni"), F.count(F.lit(1)).alias("n_former"))
        .where(F.col("n_alumni") > 0)
    )
    return rates.withColumn(
        "grad_rate", F.round(F.col("n_alumni") / F.col("n_former"), 4)
    ).orderBy("major")


def terms_to_graduate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of graduates per count of distinct terms attended."""
    t = university_tables(spark, data_dir)
    attended = t["grades"].select("sid", "term_id").where(F.col("sid").isNotNull())
    per_student = dealt_by(attended, "sid").groupBy("sid").agg(F.count_distinct("term_id").alias("n_terms"))
    return (
        per_student.join(member_ids(t["alumni"], "sid"), "sid", "left_semi")
        .groupBy("n_terms")
        .agg(F.count(F.lit(1)).alias("n_alumni"))
        .orderBy("n_terms")
    )


def graded_rows(grades: DataFrame, courses: DataFrame) -> DataFrame:
    """Grades matched to the catalogue (a cross-listed course matches once
    per listing) with numeric points and credits."""
    return grades.join(courses.select("course", "credits"), "course").select(
        "sid",
        "term_id",
        grade_points("grade").alias("points"),
        parse_number("credits").alias("credits"),
    )


def _gpa(rows: DataFrame, keys: list[str], output: str) -> DataFrame:
    return weighted_mean(rows, keys, F.col("points"), F.col("credits"), output, 2)


def current_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-weighted GPA of every current admission with matched grades,
    lowest first. Unknown grades weigh like F; retakes all count."""
    t = university_tables(spark, data_dir)
    return _current_gpa(t)


def _current_gpa(t: dict[str, DataFrame]) -> DataFrame:
    per_student = _gpa(graded_rows(t["grades"], t["courses"]), ["sid"], "gpa")
    current = _with_status(t, "current")
    return (
        current.join(per_student, "sid")
        .select("sid", "first_name", "last_name", "major", "gpa")
        .orderBy("gpa", "sid")
    )


def perfect_gpa_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current admissions whose rounded GPA is 4.0."""
    gpa = _current_gpa(university_tables(spark, data_dir))
    return gpa.agg(F.count_if(F.col("gpa") == 4.0).alias("n"))


def gpa_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current GPAs in sixteen bins of width 0.25 over [0, 4]."""
    return _gpa_histogram(university_tables(spark, data_dir))


def _gpa_histogram(t: dict[str, DataFrame]) -> DataFrame:
    return histogram(_current_gpa(t), "gpa", 0.0, 4.0, 16)


def _instructor_shares(t: dict[str, DataFrame]) -> DataFrame:
    shares = category_shares(t["grades"], "fid", "grade", LETTERS, 2)
    return shares.join(t["faculty"], "fid").select(
        "fid", "first_name", "last_name", "dept", "N", *[f"prop{x}" for x in LETTERS]
    )


def instructor_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades given and share of each letter per instructor listing.

    Grades are counted per instructor before the faculty join, so the join
    sees one row per instructor.
    """
    return _instructor_shares(university_tables(spark, data_dir))


def strictest_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten instructors with at least 100 grades and the smallest share of A."""
    shares = _instructor_shares(university_tables(spark, data_dir))
    return (
        shares.where(F.col("N") >= MIN_GRADES)
        .orderBy(F.asc("propA"), F.asc("fid"), F.asc("dept"))
        .limit(TOP_K)
    )


def most_generous_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten instructors with at least 100 grades and the largest share of A."""
    shares = _instructor_shares(university_tables(spark, data_dir))
    return (
        shares.where(F.col("N") >= MIN_GRADES)
        .orderBy(F.desc("propA"), F.asc("fid"), F.asc("dept"))
        .limit(TOP_K)
    )


def _first_term_gpa(t: dict[str, DataFrame]) -> DataFrame:
    admitted = t["accepted"].select("sid", F.col("acc_term_id").alias("term_id"))
    known = t["grades"].where("sid IS NOT NULL AND term_id IS NOT NULL")
    in_term = dealt_by(known, ["sid", "term_id"]).join(admitted, ["sid", "term_id"])
    return _gpa(graded_rows(in_term, t["courses"]), ["sid"], "first_term_gpa")


def first_term_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-weighted GPA of each student in an admission term."""
    return _first_term_gpa(university_tables(spark, data_dir))


def _band_counts(t: dict[str, DataFrame], band, *, legacy_name: bool = False) -> DataFrame:
    ftg = _first_term_gpa(t)
    former_ids = member_ids(_with_status(t, "former"), "sid")
    flagged = flag_membership(ftg, member_ids(t["alumni"], "sid"), "sid", "_alum")
    flagged = flag_membership(flagged, former_ids, "sid", "_former")
    return flagged.withColumn("gpa_bin", band(F.col("first_term_gpa")))


def alumni_by_gpa_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduates per first-term GPA band (NULL band included)."""
    t = university_tables(spark, data_dir)
    grads = _first_term_gpa(t).join(member_ids(t["alumni"], "sid"), "sid", "left_semi")
    return (
        grads.groupBy(gpa_band("first_term_gpa").alias("gpa_bin"))
        .agg(F.count(F.lit(1)).alias("n_alumni"))
        .orderBy("gpa_bin")
    )


def former_by_gpa_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Former students per first-term GPA band (NULL band included)."""
    t = university_tables(spark, data_dir)
    former_ids = member_ids(_with_status(t, "former"), "sid")
    former = _first_term_gpa(t).join(former_ids, "sid", "left_semi")
    return (
        former.groupBy(gpa_band("first_term_gpa").alias("gpa_bin"))
        .agg(F.count(F.lit(1)).alias("n_former"))
        .orderBy("gpa_bin")
    )


def _rate_by_band(t: dict[str, DataFrame], band) -> DataFrame:
    """Graduates (among all students with a first-term GPA) over former
    students, per non-NULL band present in both counts; one pass with two
    membership flags."""
    counts = (
        _band_counts(t, band)
        .where(F.col("gpa_bin").isNotNull())
        .groupBy("gpa_bin")
        .agg(F.count_if("_alum").alias("n_alumni"), F.count_if("_former").alias("n_former"))
        .where((F.col("n_alumni") > 0) & (F.col("n_former") > 0))
    )
    return counts.withColumn(
        "grad_rate", F.round(F.col("n_alumni") / F.col("n_former"), 4)
    ).orderBy("gpa_bin")


def graduation_rate_by_gpa_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduation rate per first-term GPA band."""
    return _rate_by_band(university_tables(spark, data_dir), gpa_band)


def graduation_rate_by_gpa_bin_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduation rate per band under the older, shifted band labels."""
    return _rate_by_band(university_tables(spark, data_dir), gpa_band_legacy)


def grade_points_by_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grade spelling with its points (via the SQL function
    grade_points) and number of rows."""
    register_sql_functions(spark)
    grades = university_tables(spark, data_dir)["grades"]
    return grades.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).select(
        "grade", F.expr("grade_points(grade)").cast("int").alias("points"), "n"
    )


def grade_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments (term, course, student) recorded with more than one grade
    spelling, as late corrections leave them: number of rows and the
    distinct grades, sorted and comma-separated.

    A first aggregate counts grade spellings per enrolment with fixed-width
    hash aggregates; grade lists are then collected only for the few
    enrolments with more than one, at most one entry per spelling. Terms are
    trimmed and upper-cased, so '2021a' is 2021A; rows without a student are
    left out, since they may belong to different people.
    """
    keys = ["term_id", "course", "sid"]
    grades = university_tables(spark, data_dir)["grades"].where(F.col("sid").isNotNull())
    grades = grades.withColumn("term_id", F.upper(F.trim("term_id")))
    changed = checked_broadcast(
        dealt_by(grades.select(*keys, "grade"), "sid").groupBy(*keys)
        .agg(F.count_distinct("grade").alias("_spellings"))
        .where(F.col("_spellings") > 1)
        .select(*[F.col(k).alias(f"_{k}") for k in keys])
    )
    cond = None
    for k in keys:
        term = grades[k].eqNullSafe(changed[f"_{k}"])
        cond = term if cond is None else cond & term
    rows = grades.join(changed, cond, "left_semi")
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_join(F.sort_array(F.collect_set("grade")), ",").alias("grades"),
        )
        .orderBy(*keys)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission cohort and later term: students of the cohort, those with
    a grade row in the term, and their share (4 places).

    A student belongs to the earliest term of admission. Grade rows are
    reduced to one per student and term before the join.
    """
    t = university_tables(spark, data_dir)
    term = lambda c: F.upper(F.trim(c))
    students = (
        t["accepted"].where("sid IS NOT NULL").groupBy("sid").agg(F.min(term("acc_term_id")).alias("cohort_term"))
    )
    sizes = students.groupBy("cohort_term").agg(F.count("sid").alias("n_students"))
    active = t["grades"].where("sid IS NOT NULL").select("sid", term("term_id").alias("term_id")).distinct()
    counts = (
        active.join(students, "sid")
        .where("term_id >= cohort_term")
        .groupBy("cohort_term", "term_id")
        .agg(F.count("sid").alias("n_active"))
    )
    share = F.round(F.col("n_active").cast("decimal(20,0)") / F.col("n_students").cast("decimal(20,0)"), 4)
    return counts.join(sizes, "cohort_term").select(
        "cohort_term", "term_id", "n_students", "n_active", share.cast("double").alias("retention")
    )


def instructor_grade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instructor and term (term text trimmed and upper-cased, so
    '2019a' is 2019A): grades given (N, all spellings) and the share of
    exact 'A' grades (2 places), to follow strict or generous grading over
    time. Rows without an instructor are left out."""
    grades = university_tables(spark, data_dir)["grades"].where(F.col("fid").isNotNull())
    return (
        grades.groupBy("fid", F.upper(F.trim("term_id")).alias("term"))
        .agg(F.count(F.lit(1)).alias("N"), F.count_if(F.col("grade") == "A").alias("_a"))
        .select("fid", "term", "N", F.round(F.col("_a") / F.col("N"), 2).alias("propA"))
        .orderBy("fid", "term")
    )


def student_outcomes_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Whole university analysis written report by report; returns one row
    per report with its location and row count."""
    t = university_tables(spark, data_dir)
    # The cohort split feeds most reports; store it once for this run.
    t["_cohorts"] = spark.read.parquet(write_fresh(cohorts(t), "student_cohorts", root))
    reports = {
        "table_counts": lambda: load_university_tables(spark, data_dir),
        "status_counts": lambda: _status_counts(t),
        "major_distribution": lambda: _major_distribution(t),
        "department_enrollment": lambda: department_enrollment(spark, data_dir),
        "graduation_rate_by_major": lambda: _graduation_rate_by_major(t),
        "terms_to_graduate": lambda: terms_to_graduate(spark, data_dir),
        "current_gpa": lambda: _current_gpa(t),
        "gpa_histogram": lambda: _gpa_histogram(t),
        "instructor_grade_distribution": lambda: _instructor_shares(t),
        "strictest_instructors": lambda: strictest_instructors(spark, data_dir),
        "most_generous_instructors": lambda: most_generous_instructors(spark, data_dir),
        "graduation_rate_by_gpa_bin": lambda: _rate_by_band(t, gpa_band),
        "instructor_grade_trend": lambda: instructor_grade_trend(spark, data_dir),
        "grade_change_audit": lambda: grade_change_audit(spark, data_dir),
    }
    return export_reports(spark, "student_outcomes", reports, root)


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits, GPA and GPA so far of every student and term with matched courses.

    Points, credits and repeats count as in :func:`current_gpa`. Rows are
    summed per term first, so the running sums see one row per term.
    """
    t = university_tables(spark, data_dir)
    grades = t["grades"].where("sid IS NOT NULL").withColumn("term_id", F.upper(F.trim("term_id")))
    terms = graded_rows(grades, t["courses"]).groupBy("sid", "term_id").agg(
        F.sum("credits").alias("term_credits"), F.sum(F.col("points") * F.col("credits")).alias("_earned")
    )
    so_far = Window.partitionBy("sid").orderBy("term_id").rowsBetween(Window.unboundedPreceding, 0)
    gpa = lambda earned, credits: F.round(F.try_divide(earned, credits), 2)
    return terms.select(
        "sid",
        "term_id",
        "term_credits",
        gpa(F.col("_earned"), F.col("term_credits")).alias("term_gpa"),
        gpa(F.sum("_earned").over(so_far), F.sum("term_credits").over(so_far)).alias("cumulative_gpa"),
    )


def required_courses(courses: DataFrame) -> DataFrame:
    """(course, required), a row per code in a course's prerequisites; those of
    all listings of a cross-listed course count together."""
    codes = courses.select("course", F.explode(F.split("prereq", ",")).alias("code"))
    return codes.select("course", F.trim("code").alias("required")).where("required != ''").distinct()


def prerequisite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments in a course of which the student had not passed a required
    course (at least one grade point) in an earlier term.

    A cross-listed course requires what any of its listings does.
    """
    t = university_tables(spark, data_dir)
    required = required_courses(t["courses"]).withColumnRenamed("required", "missing_prereq")
    grades = t["grades"].where("sid IS NOT NULL").select(
        "sid", F.upper(F.trim("term_id")).alias("term_id"), "course", grade_points("grade").alias("points")
    )
    passed = grades.where("points >= 1").groupBy("sid", F.col("course").alias("missing_prereq")).agg(
        F.min("term_id").alias("_passed")
    )
    needed = grades.join(checked_broadcast(required), "course").select("sid", "term_id", "course", "missing_prereq").distinct()
    return (
        needed.join(passed, ["sid", "missing_prereq"], "left")
        .where(~F.coalesce(F.col("_passed") < F.col("term_id"), F.lit(False)))
        .select("sid", "term_id", "course", "missing_prereq")
    )


def graduation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of graduating of every current student by first-term GPA, lowest first.

    A logistic curve is fitted to the outcomes of former students, each
    counted once. The chance is NULL without a GPA, and for everyone if the
    outcomes determine no curve.
    """
    work_root(spark)
    t = university_tables(spark, data_dir)
    students = cohorts(t).select("sid", "status").distinct().join(_first_term_gpa(t), "sid", "left")
    students = flag_membership(students, member_ids(t["alumni"], "sid"), "sid", "_graduated").checkpoint()
    curve = logistic_fit(students.where("status = 'former'"), "first_term_gpa", "_graduated")
    chance = F.lit(None).cast("double")
    if curve:
        chance = 1 / (1 + F.exp(-(curve[0] + curve[1] * F.col("first_term_gpa"))))
    current = students.where("status = 'current'")
    return current.select("sid", "first_term_gpa", chance.alias("grad_probability")).orderBy("grad_probability", "sid")
