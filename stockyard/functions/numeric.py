"""Lenient number parsing for feed and staging text.

Feeds and staging files write numbers as text, with placeholders such as ``None``,
``null``, ``-``, ``Unknown`` or empty fields, and sometimes trailing garbage. The rules:

* leading white space is skipped, then the longest prefix that reads as a decimal
  number (optional sign, fraction and exponent) is taken: ``12.5abc`` is 12.5;
* no such prefix, or a value beyond double range (``1e999``), gives 0;
* integer fields take the longest integer prefix: ``12.9`` is 12 and ``1e999`` is 1;
  beyond 64 bits gives 0.

Every helper is a pure Column expression (regexp_extract plus try_cast), so the parse
runs vectorised in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest decimal-number prefix after optional white space: sign, digits, fraction, exponent.
DOUBLE_PREFIX = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# Longest integer prefix after optional white space.
INTEGER_PREFIX = r"^\s*([+-]?[0-9]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_prefix(c) -> Column:
    """The decimal-number prefix of the text, '' when there is none."""
    return F.regexp_extract(_col(c), DOUBLE_PREFIX, 1)


def integer_prefix(c) -> Column:
    return F.regexp_extract(_col(c), INTEGER_PREFIX, 1)


def lenient_double(c) -> Column:
    """Text to double by the lenient rules; never null."""
    value = numeric_prefix(c).try_cast("double")
    return F.when(F.coalesce(F.abs(value) == F.lit(float("inf")), F.lit(True)), F.lit(0.0)).otherwise(value)


def lenient_long(c) -> Column:
    """Text to bigint from the longest integer prefix; 0 when none or beyond 64 bits."""
    return F.coalesce(integer_prefix(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def too_long_integer(c) -> Column:
    """Whether the integer prefix is beyond 64 bits, so that :func:`lenient_long` gives 0 for it."""
    prefix = integer_prefix(c)
    return F.coalesce((prefix != "") & prefix.try_cast("bigint").isNull(), F.lit(False))


def lenient_int(c) -> Column:
    """Text to int from the longest integer prefix; 0 when none or beyond 32 bits."""
    return F.coalesce(integer_prefix(c).try_cast("int"), F.lit(0))


def lenient_decimal(c, precision: int, scale: int) -> tuple[Column, Column]:
    """Text to ``decimal(precision, scale)``, rounded half up from the exact decimal text.

    Returns ``(value, overflow)``. ``value`` is 0 where the lenient rules give 0 and
    null where the number is finite but too large for the type, which ``overflow``
    flags. Rounding works on the decimal digits of the text, so ``12.345`` becomes
    12.35 (a binary double would give 12.34).
    """
    return decimal_from_prefix(numeric_prefix(c), precision, scale)


def decimal_from_prefix(prefix: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """:func:`lenient_decimal` from an already extracted numeric prefix."""
    # The prefix is '' or a decimal literal, so the double is null only for '' and never NaN.
    is_zero = F.coalesce(F.abs(prefix.try_cast("double")) == F.lit(float("inf")), F.lit(True))
    fitted = prefix.try_cast(f"decimal({precision},{scale})")
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    value = F.when(is_zero, zero).otherwise(fitted)
    overflow = (~is_zero) & fitted.isNull()
    return value, overflow


def decimal_half_up(c, precision: int, scale: int) -> Column:
    """A double or decimal rounded half up to ``scale`` and typed ``decimal(precision, scale)``.

    Doubles go through their shortest decimal text, the same digits a user reads, so the
    rounding matches rounding the printed value.
    """
    col = _col(c)
    return col.cast("string").try_cast(f"decimal({precision},{scale})")


def strict_int(c) -> Column:
    """Whole-text integer (surrounding spaces allowed), null otherwise: ``Unknown``, '' and ``12x`` are null."""
    col = _col(c)
    return F.when(col.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(col).try_cast("int"))
