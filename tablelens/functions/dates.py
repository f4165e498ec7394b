"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names in calendar order.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_MONTH_DAY_YEAR = r"^(" + "|".join(MONTHS) + r") ([0-9]{1,2}), ([0-9]{4})"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: str | Column) -> Column:
    """Calendar date written in a timestamp (no time-zone shift)."""
    return _col(ts).cast("date")


def midnight(ts: str | Column) -> Column:
    """The same day at 00:00, keeping a timestamp without time zone."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def parse_date(text: str | Column, formats: list[str]) -> Column:
    """Date from text in the first of ``formats`` (Spark datetime patterns,
    tried in order) that fits; NULL when none does or the date is impossible."""
    t = _col(text)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])


def release_date(text: str | Column) -> Column:
    """Date at the start of ``text``: ``'Month D, YYYY'`` or ``'YYYY-MM-DD'``.

    Trailing text such as ``' (Country)'`` is ignored. Month names are
    case-sensitive; anything else, or an impossible date, gives NULL.
    """
    t = _col(text)
    month_name = F.regexp_extract(t, _MONTH_DAY_YEAR, 1)
    month_num = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_name)
    long_form = F.try_to_date(
        F.concat_ws(
            "-",
            F.regexp_extract(t, _MONTH_DAY_YEAR, 3),
            month_num.cast("string"),
            F.regexp_extract(t, _MONTH_DAY_YEAR, 2),
        ),
        "yyyy-M-d",
    )
    iso_form = F.try_to_date(F.regexp_extract(t, _ISO_DATE, 0), "yyyy-MM-dd")
    return F.when(t.rlike(_MONTH_DAY_YEAR), long_form).when(t.rlike(_ISO_DATE), iso_form)


def release_year(text: str | Column) -> Column:
    """Year of :func:`release_date`, else the text itself when it is four digits."""
    t = _col(text)
    return F.coalesce(
        F.year(release_date(t)),
        F.when(t.rlike(r"^[0-9]{4}$"), t.cast("int")),
    )
