"""Numeric column helpers shared by growth, scoring and reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Values within this distance of a rounding tie (after scaling) count as the tie:
# a weighted sum such as 97.165 may be held as 97.16499999999999 in binary.
TIE_TOLERANCE = 1e-7


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero: sign(x) * floor(|x| * 10^d + 0.5 + tolerance) / 10^d."""
    x = _col(c).cast("double")
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5 + TIE_TOLERANCE) / scale


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is NULL or 0 (never raises under ANSI mode)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def minmax_score(c: str | Column, low: float, high: float) -> Column:
    """Clip to [low, high] and scale to 0-100; NULL stays NULL.

    ``greatest``/``least`` skip NULLs, so the NULL guard is explicit.
    """
    x = _col(c).cast("double")
    clipped = F.least(F.greatest(x, F.lit(float(low))), F.lit(float(high)))
    return F.when(x.isNotNull(), (clipped - F.lit(float(low))) / F.lit(float(high - low)) * 100.0)


def weighted_sum(terms: list[tuple[float, Column]]) -> Column:
    """Sum of weight * score where a NULL score contributes 0."""
    total = None
    for weight, term in terms:
        part = F.coalesce(term, F.lit(0.0)) * F.lit(float(weight))
        total = part if total is None else total + part
    return total


def cagr(start: str | Column, end: str | Column, years: str | Column, digits: int = 2) -> Column:
    """Compound annual growth in percent: ((end / start) ^ (1 / years) - 1) * 100.

    NULL when an end is NULL, start <= 0, years <= 0, or end < 0 over more than
    one year (a fractional power of a negative ratio has no real value).
    """
    s = _col(start).cast("double")
    e = _col(end).cast("double")
    y = _col(years).cast("double") if not isinstance(years, (int, float)) else F.lit(float(years))
    ok = s.isNotNull() & e.isNotNull() & (s > 0) & (y > 0) & ~((e < 0) & (y != 1.0))
    value = (F.pow(F.try_divide(e, s), F.lit(1.0) / y) - 1.0) * 100.0
    return F.when(ok, round_half_away(value, digits))
