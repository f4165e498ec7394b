"""Text parsing and splitting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed whole number, with spaces allowed around it.
WHOLE_NUMBER = r"^ *[+-]?[0-9]+ *$"
# An optionally signed decimal number, optionally with an exponent.
DECIMAL_NUMBER = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: str | Column) -> Column:
    """Whole-number text as a 64-bit integer; anything else is NULL.

    ``' 12 '`` gives 12; ``''``, ``'412.0'``, ``'1e3'`` and values beyond
    64 bits give NULL, never an error.
    """
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), F.trim(c).try_cast("bigint"))


def parse_number(c: str | Column) -> Column:
    """Decimal-number text as a double; anything else (``''``, ``'NaN'``) is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), F.trim(c).try_cast("double"))


def parse_decimal(c: str | Column, precision: int = 38, scale: int = 6) -> Column:
    """Decimal-number text as ``decimal(precision, scale)``; NULL otherwise."""
    c = _col(c)
    return F.when(
        c.rlike(DECIMAL_NUMBER), F.trim(c).try_cast(f"decimal({precision},{scale})")
    )


def fold_key(c: str | Column) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


def nullif_empty(c: str | Column) -> Column:
    """NULL for the empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def split_at_first(c: str | Column, sep: str = ",") -> tuple[Column, Column]:
    """(text before the first ``sep``, all text after it).

    Spaces are kept. Without ``sep`` in the text, or for NULL, both are NULL.
    """
    c = _col(c)
    pos = F.instr(c, sep)
    head = F.when(pos > 0, F.substring_index(c, sep, 1))
    tail = F.when(pos > 0, c.substr(pos + len(sep), F.length(c) + 1))
    return head, tail


def part_from_right(parts: Column, n: int) -> Column:
    """The ``n``-th element of array ``parts`` counted from the right (1 = last).

    Missing or empty elements are NULL.
    """
    return nullif_empty(F.try_element_at(parts, F.lit(-n)))


def text_prefix(c: str | Column, n: int) -> Column:
    """First ``n`` characters of the value rendered as text."""
    return F.substring(_col(c).cast("string"), 1, n)
