"""Column expressions used across the analyses.

Sums of a measure are exact: each value is taken as a decimal with
``MEASURE_SCALE`` places and summed without rounding, then returned as a
double. A total therefore does not depend on how Spark split or ordered the
rows, so reruns on another cluster size give the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept for a measure before exact summation (a millionth of a unit).
MEASURE_SCALE = 6
_EXACT = f"decimal(38,{MEASURE_SCALE})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_zero() -> Column:
    """0 in the exact-sum decimal type."""
    return F.lit(0).cast(_EXACT)


def exact_total(c: str | Column) -> Column:
    """Exact decimal sum of a measure (null when every value is null)."""
    return F.sum(_col(c).cast(_EXACT))


def exact_sum(c: str | Column) -> Column:
    """Sum skipping nulls, 0 for a group with no values, as a double."""
    return F.coalesce(exact_total(c), decimal_zero()).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean skipping nulls, null for a group with no values."""
    return F.try_divide(exact_total(c).cast("double"), F.count(_col(c)))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pct_change(new: str | Column, base: str | Column) -> Column:
    """(new - base) / base * 100, null when either side is null or base is 0."""
    return F.try_divide(_col(new) - _col(base), _col(base)) * F.lit(100.0)


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over the pairs where both values are present.

    Null with fewer than two pairs or when either side is constant, instead
    of NaN or an arithmetic error.
    """
    y, x = _col(y).cast("double"), _col(x).cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def national_holiday(locale: str = "locale", holiday_type: str = "type_right",
                     transferred: str = "transferred") -> Column:
    """A calendar row that closes the country: national, not a make-up work day, not moved away.

    Any null part makes the flag false.
    """
    flag = ((F.col(locale) == F.lit("National"))
            & (F.col(holiday_type) != F.lit("Work Day"))
            & (F.col(transferred) != F.lit(True)))
    return F.coalesce(flag, F.lit(False))
