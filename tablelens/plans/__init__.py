"""The analyses: each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``panel``       daily outbreak panel: rates, peaks, totals, vaccinations.
``outbreak``    the phases of each country's outbreak, and how deaths follow cases.
``housing``     property-sales cleaning: dates, fills, splits, recoding, duplicates.
``appraisal``   comparable sales, and assessed values against prices.
``movies``      film catalogue: profiling, correlation, encoding, revenue rankings.
``university``  student records: cohorts, GPAs, grade shares, graduation rates.
``student_progress``  grading severity, graduation curves, course chains, lost records.
``reports``     writing a suite of reports to their own outputs.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Independent SQL statement (DuckDB dialect) of what job ``name`` returns.

    Each file states a result directly from its definition, over views
    named after the input tables, and serves to check the Spark job.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
