"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from tablelens.plans import (
    appraisal,
    housing,
    movies,
    panel,
    reference_sql,
    reference_sql_names,
    student_progress,
    university,
)
from tablelens.streaming import grades as grade_stream
from tablelens.streaming import vaccinations as vaccination_stream
from tests.compare import diff, duck_connection
from tests.conftest import data_dir

MODULES = (panel, housing, movies, university, student_progress, appraisal, grade_stream, vaccination_stream)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


_CONNECTIONS = {}


def con_for(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_connection(folder)
    return _CONNECTIONS[folder]


# sf0.01 is the regular data; "odd" holds NULLs, repeated rows and keys.
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    result = job(name)(spark, folder)
    problem = diff(result, con_for(folder), reference_sql(name))
    assert problem is None, f"{name} on {scale}: {problem}"
