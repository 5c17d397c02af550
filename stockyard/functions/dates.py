"""Date keys: ``yyyymmdd`` integers, parsed leniently from text and checked against the calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three dash-separated integers at the start of the text, after optional white space
# (at most nine digits each, so the key arithmetic cannot overflow).
DATE_PREFIX = r"^\s*([0-9]{1,9})-([0-9]{1,9})-([0-9]{1,9})"

# The calendar years accepted for fact rows unless a load is given others.
FIRST_YEAR = 1995
LAST_YEAR = 2026


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(c) -> tuple[Column, Column, Column]:
    """Year, month and day integers of a ``y-m-d`` prefix; null when the text has none."""
    col = _col(c)
    matched = col.rlike(DATE_PREFIX)
    parts = [F.when(matched, F.regexp_extract(col, DATE_PREFIX, i).try_cast("bigint")) for i in (1, 2, 3)]
    return parts[0], parts[1], parts[2]


def date_key_from_text(c) -> Column:
    """``y*10000 + m*100 + d`` of the ``y-m-d`` prefix, with no calendar check; null when absent.

    Unpadded parts and trailing text are accepted: ``2025-3-4`` is 20250304 and
    ``2026-01-02T00:00:00`` is 20260102, while ``2025/03/04`` and ``2026`` are null.
    """
    y, m, d = date_parts(c)
    return (y * 10000 + m * 100 + d).try_cast("int")


def days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (F.when(m.isin(1, 3, 5, 7, 8, 10, 12), 31)
            .when(m.isin(4, 6, 9, 11), 30)
            .when(m == 2, F.when(leap, 29).otherwise(28)))


def is_calendar_date(y: Column, m: Column, d: Column,
                     first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """True when y-m-d is a real date inside the accepted year range; never null."""
    ok = (y.between(first_year, last_year) & m.between(1, 12) & (d >= 1)
          & (d <= days_in_month(y, m)))
    return F.coalesce(ok, F.lit(False))


def valid_date_key_from_text(c, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """The date key of a real calendar date in the accepted range, else null."""
    y, m, d = date_parts(c)
    return F.when(is_calendar_date(y, m, d, first_year, last_year), (y * 10000 + m * 100 + d).cast("int"))


def date_of_key(c) -> Column:
    """The DATE of a ``yyyymmdd`` key; null when the key is not a real date (instead of failing the job)."""
    k = _col(c)
    y, m, d = (k / 10000).cast("int"), (k / 100).cast("int") % 100, k % 100
    ok = F.coalesce(m.between(1, 12) & (d >= 1) & (d <= days_in_month(y, m)) & (y >= 1), F.lit(False))
    return F.when(ok, F.make_date(y, m, d))


def key_of_date(c) -> Column:
    """The ``yyyymmdd`` key of a DATE or TIMESTAMP."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_of_key(c) -> Column:
    return (_col(c) / 10000).cast("int")


def quarter_of_key(c) -> Column:
    month = (_col(c) / 100).cast("int") % 100
    return ((month - 1) / 3).cast("int") + 1
