"""Streaming jobs: files arriving in two steps, and a rerun with nothing new."""

import os
import tempfile

from pyspark.sql import functions as F

from tablelens.plans import university
from tablelens.streaming import grades as grade_stream
from tablelens.streaming import vaccinations as vaccination_stream
from tests.compare import norm_rows


def test_instructor_shares_resume_without_loss_or_double_count(spark, small):
    work = tempfile.mkdtemp(prefix="tablelens-stream-")
    data = os.path.join(work, "data")
    os.makedirs(data)
    faculty = spark.read.parquet(os.path.join(small, "faculty.parquet"))
    faculty.write.parquet(os.path.join(data, "faculty.parquet"))
    grades = spark.read.parquet(os.path.join(small, "grades.parquet"))
    target = os.path.join(data, "grades.parquet")
    early = F.col("term_id") < "2019"
    grades.where(early).coalesce(1).write.parquet(os.path.join(target, "part=1"))
    root = os.path.join(work, "out")
    grade_stream.streaming_instructor_grade_distribution(spark, data, root=root).collect()
    grades.where(~early).coalesce(1).write.parquet(os.path.join(target, "part=2"))
    after = grade_stream.streaming_instructor_grade_distribution(spark, data, root=root).collect()
    rerun = grade_stream.streaming_instructor_grade_distribution(spark, data, root=root).collect()
    batch = university.instructor_grade_distribution(spark, small).collect()
    assert norm_rows(after) == norm_rows(batch)
    assert norm_rows(rerun) == norm_rows(batch)


def test_vaccination_totals_count_every_arriving_row(spark, small):
    work = tempfile.mkdtemp(prefix="tablelens-stream-")
    root = os.path.join(work, "out")
    first = vaccination_stream.streaming_vaccination_totals(spark, small, root=root).collect()
    again = vaccination_stream.streaming_vaccination_totals(spark, small, root=root).collect()
    static = vaccination_stream.vaccination_totals(spark.read.parquet(os.path.join(small, "vaccinations.parquet")))
    assert norm_rows(first) == norm_rows(static.collect())
    assert norm_rows(again) == norm_rows(first)


def test_vaccination_totals_with_late_files(spark, small):
    work = tempfile.mkdtemp(prefix="tablelens-stream-")
    data = os.path.join(work, "data")
    target = os.path.join(data, "vaccinations.parquet")
    rows = spark.read.parquet(os.path.join(small, "vaccinations.parquet"))
    late = F.col("date") < "2021-01-01"
    # Later dates arrive first; earlier dates and re-sent copies arrive afterwards.
    rows.where(~late).coalesce(1).write.parquet(os.path.join(target, "part=1"))
    root = os.path.join(work, "out")
    vaccination_stream.streaming_vaccination_totals(spark, data, root=root).collect()
    rows.where(late).coalesce(1).write.parquet(os.path.join(target, "part=2"))
    rows.limit(50).coalesce(1).write.parquet(os.path.join(target, "part=3"))
    result = vaccination_stream.streaming_vaccination_totals(spark, data, root=root).collect()
    everything = spark.read.parquet(target).drop("part")
    assert everything.count() == rows.count() + 50
    assert norm_rows(result) == norm_rows(vaccination_stream.vaccination_totals(everything).collect())


def test_compacted_log_reads_the_same(spark, small):
    from tablelens.streaming.common import compact_upsert_log, stream_folder, stream_source

    work = tempfile.mkdtemp(prefix="tablelens-stream-")
    data = os.path.join(work, "data")
    target = os.path.join(data, "vaccinations.parquet")
    rows = spark.read.parquet(os.path.join(small, "vaccinations.parquet"))
    early = F.col("date") < "2021-06-01"
    rows.where(early).coalesce(1).write.parquet(os.path.join(target, "part=1"))
    root = os.path.join(work, "out")
    before = vaccination_stream.streaming_vaccination_totals(spark, data, root=root).collect()
    folder = stream_folder(spark, "vaccination_totals", stream_source(spark, target), root)
    assert compact_upsert_log(spark, folder, ["location"]) is not None
    again = vaccination_stream.streaming_vaccination_totals(spark, data, root=root).collect()
    assert norm_rows(again) == norm_rows(before)
    rows.where(~early).coalesce(1).write.parquet(os.path.join(target, "part=2"))
    after = vaccination_stream.streaming_vaccination_totals(spark, data, root=root).collect()
    assert norm_rows(after) == norm_rows(vaccination_stream.vaccination_totals(rows).collect())


def test_stream_compacts_itself_when_due(spark, small):
    from tablelens.streaming.common import _snapshots, stream_folder, stream_source

    work = tempfile.mkdtemp(prefix="tablelens-stream-")
    data = os.path.join(work, "data")
    target = os.path.join(data, "vaccinations.parquet")
    rows = spark.read.parquet(os.path.join(small, "vaccinations.parquet"))
    rows.where(F.col("date") < "2021-01-01").coalesce(1).write.parquet(os.path.join(target, "part=1"))
    root = os.path.join(work, "out")
    vaccination_stream.streaming_vaccination_totals(spark, data, root=root, compact_every=1)
    rows.where(F.col("date") >= "2021-01-01").coalesce(1).write.parquet(os.path.join(target, "part=2"))
    result = vaccination_stream.streaming_vaccination_totals(spark, data, root=root, compact_every=1).collect()
    folder = stream_folder(spark, "vaccination_totals", stream_source(spark, target), root)
    # One batch per run and compaction due after every batch: snapshots after batches 0 and 1.
    assert [upto for upto, _ in _snapshots(spark, folder)] == [0, 1]
    assert norm_rows(result) == norm_rows(vaccination_stream.vaccination_totals(rows).collect())
