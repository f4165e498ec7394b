"""Questions about the university records that a count or a mean can't answer:
how strict instructors are, how long students take, what courses demand, and
which records the other analyses lose.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.grades import grade_points
from tablelens.operators.cohorts import any_of, flag_membership, member_ids
from tablelens.operators.effects import two_way_effects
from tablelens.operators.graph import levels, reachable
from tablelens.plans.university import cohorts, required_courses, university_tables
from tablelens.sources.store import publish

#: Columns that refer to a record of another table: (table, column, other table, its column).
REFERENCES = [
    ("grades", "sid", "accepted", "sid"),
    ("grades", "fid", "faculty", "fid"),
    ("grades", "course", "courses", "course"),
    ("alumni", "sid", "accepted", "sid"),
    ("unretained", "sid", "accepted", "sid"),
    ("expelled", "sid", "accepted", "sid"),
]


def grading_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean grade points of every instructor, as given and adjusted for their students.

    An instructor of able students gives good grades without being lenient.
    So every student and every instructor gets a number, and both together
    explain the grades best; ``adjusted_points`` is what the instructor would
    give to an average class. Only instructors of one ``group_id``, linked by
    students who took courses of both, can be compared. Grades without points
    and repeated rows do not count.
    """
    grades = university_tables(spark, data_dir)["grades"].distinct().withColumn("points", grade_points("grade"))
    found = two_way_effects(grades, "sid", "fid", "points")
    return found.select(
        "fid",
        F.col("n").alias("n_grades"),
        F.col("mean").alias("mean_points"),
        F.col("effect").alias("adjusted_points"),
        F.col("component").alias("group_id"),
    )


def time_to_graduation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of students who graduate within each number of terms.

    Current students have not graduated yet, but may. They count among those
    at risk for as long as they have been seen, and students who left count
    as never graduating. Leaving current students out would favour quick
    graduates. ``at_risk`` are the students with at least that many terms.
    """
    t = university_tables(spark, data_dir)
    terms = t["grades"].groupBy("sid").agg(F.count_distinct(F.upper(F.trim("term_id"))).alias("n_terms"))
    students = cohorts(t).select("sid").distinct().join(terms, "sid")
    students = flag_membership(students, member_ids(t["alumni"], "sid"), "sid", "graduated")
    students = flag_membership(students, any_of([t["unretained"], t["expelled"]], "sid"), "sid", "left")
    left = F.col("left") & ~F.col("graduated")
    counts = students.groupBy("n_terms").agg(
        F.count("sid").alias("n"),
        F.count_if("graduated").alias("n_graduated"),
        F.count_if(left).alias("n_left"),
        F.count_if(~F.col("graduated") & ~F.col("left")).alias("n_current"),
    )
    # One row per number of terms, so few that a single task may order them.
    rising = Window.orderBy("n_terms")
    counts = counts.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("n_terms"))))
    stay = 1 - (F.col("n_graduated") + F.col("n_left")) / F.col("at_risk")
    before = F.coalesce(F.product(stay).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    counts = counts.withColumn("step", before * F.col("n_graduated") / F.col("at_risk"))
    return counts.select(
        "n_terms", "at_risk", "n_graduated", "n_left", "n_current", F.sum("step").over(rising).alias("graduated_share")
    )


def course_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every course requires, directly or through other courses.

    ``earliest_term`` is the first term in which a student can take the
    course who takes everything as soon as possible. It is NULL where a
    circular requirement makes that impossible; ``circular`` marks the
    courses that require themselves.
    """
    courses = university_tables(spark, data_dir)["courses"]
    required = required_courses(courses)
    chains = reachable(required, "course", "required").groupBy("course").agg(
        F.count_if(F.col("course") != F.col("required")).alias("n_required"),
        F.max(F.col("course") == F.col("required")).alias("circular"),
    )
    return (
        courses.select("course").distinct()
        .join(chains, "course", "left")
        .join(levels(required, "course", "required"), "course", "left")
        .select(
            "course",
            F.coalesce("n_required", F.lit(0)).cast("long").alias("n_required"),
            F.when(F.col("n_required").isNull(), 1).otherwise(F.col("level")).alias("earliest_term"),
            F.coalesce("circular", F.lit(False)).alias("circular"),
        )
    )


def unmatched_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose student, instructor or course is NULL or unknown, counted per reference.

    Joins drop such rows without a word. They are written to the quarantine
    table, shown by the view ``unmatched_records``, as (table, column_name,
    value, record as JSON); a rerun replaces it. The source tables stay as
    they are.
    """
    t = university_tables(spark, data_dir)

    def marked(table: str, column: str, other: str, key: str) -> DataFrame:
        known = member_ids(t[other].select(F.col(key).alias(column)), column)
        return flag_membership(t[table], known, column, "_known")

    lost = [
        marked(*reference).where("NOT _known").select(
            F.lit(reference[0]).alias("table"),
            F.lit(reference[1]).alias("column_name"),
            F.col(reference[1]).cast("string").alias("value"),
            F.to_json(F.struct(*t[reference[0]].columns)).alias("record"),
        )
        for reference in REFERENCES
    ]
    stored = publish(reduce(DataFrame.unionByName, lost), "unmatched_records")
    found = stored.groupBy("table", "column_name").agg(
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count("value").alias("n_unmatched"),
        F.count_distinct("value").alias("n_unmatched_values"),
    )
    sizes = {name: df.agg(F.count(F.lit(1)).alias("n_rows")) for name, df in t.items()}
    rows = [sizes[a].select(F.lit(a).alias("table"), F.lit(c).alias("column_name"), "n_rows") for a, c, *_ in REFERENCES]
    audit = reduce(DataFrame.unionByName, rows).join(found, ["table", "column_name"], "left")
    return audit.na.fill(0, ["n_null", "n_unmatched", "n_unmatched_values"])
