"""Exact rounding and safe ratios as Column expressions.

Averages and shares of integer counts are rounded half away from zero. Rounding the double
quotient can land on the wrong side of a tie (1.005 is stored as 1.00499…), so `ratio_half_up`
rounds the exact fraction p / q with decimal(38,0) integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    # a >= 0, b > 0, both decimal(38,0): a - a % b is an exact multiple of b.
    return (a - a % b) / b


def ratio_half_up(p, q, places: int, as_decimal: tuple[int, int] | None = None) -> Column:
    """p / q rounded half away from zero to `places` decimals; NULL when q is 0 or NULL.

    Returns a double, or a decimal(precision, scale) when `as_decimal` is given.
    """
    p_, q_ = _col(p).cast(_WHOLE), _col(q).cast(_WHOLE)
    scale = F.lit(10**places).cast(_WHOLE)
    abs_p = F.abs(p_)
    units = _floor_div(2 * scale * abs_p + q_, 2 * q_).cast(_WHOLE)
    signed = F.when(p_ < 0, -units).otherwise(units)
    if as_decimal is not None:
        precision, sc = as_decimal
        value = (signed.cast(f"decimal(38,{places})") / scale).cast(f"decimal({precision},{sc})")
    else:
        value = signed.cast("double") / F.lit(float(10**places))
    return F.when(q_.isNotNull() & (q_ != 0), value)


def round_half_up(x, places: int) -> Column:
    """Round a double half away from zero (Spark's HALF_UP on the shortest decimal form)."""
    return F.round(_col(x), places)


def safe_ratio(a, b) -> Column:
    """a / b as a double, NULL when b is 0 or NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def tenths(x) -> Column:
    """A double that holds a value rounded to one place, as an exact integer count of tenths."""
    return F.round(_col(x) * 10).cast(_WHOLE)