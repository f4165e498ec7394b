"""Column expressions shared by the jobs; all run inside Spark's code generation."""

from tablelens.functions.dates import calendar_date, midnight, parse_date, release_date, release_year
from tablelens.functions.grades import (
    GPA_BANDS,
    GRADE_POINTS,
    gpa_band,
    gpa_band_legacy,
    grade_points,
    register_sql_functions,
)
from tablelens.functions.numeric import percent, round_half_up, safe_ratio
from tablelens.functions.text import (
    fold_key,
    nullif_empty,
    parse_decimal,
    parse_long,
    parse_number,
    part_from_right,
    split_at_first,
    text_prefix,
)

__all__ = [
    "calendar_date",
    "midnight",
    "parse_date",
    "release_date",
    "release_year",
    "GPA_BANDS",
    "GRADE_POINTS",
    "gpa_band",
    "gpa_band_legacy",
    "grade_points",
    "register_sql_functions",
    "percent",
    "round_half_up",
    "safe_ratio",
    "fold_key",
    "nullif_empty",
    "parse_decimal",
    "parse_long",
    "parse_number",
    "part_from_right",
    "split_at_first",
    "text_prefix",
]
