"""Money, ratio and mean expressions with exact decimal rounding (half up)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger.schemas import MONEY, RATIO


def to_decimal(col: Column, dtype: str = MONEY) -> Column:
    """A number as ``dtype``, rounded half up; NULL when it is NaN, infinite or too large."""
    return col.try_cast(dtype)


def bad_number(col: Column, dtype: str = MONEY) -> Column:
    """True for a non-NULL number that ``to_decimal`` cannot hold (NaN, infinity, overflow)."""
    return col.isNotNull() & to_decimal(col, dtype).isNull()


def integer_digits_limit(dtype: str) -> int:
    """10 ** (precision - scale) for a ``decimal(p,s)`` type name."""
    p, s = (int(x) for x in dtype[dtype.index("(") + 1 : -1].split(","))
    return 10 ** (p - s)


def bad_double(col: Column, dtype: str = MONEY) -> Column:
    """``bad_number`` for a double column, mostly decided without a decimal conversion.

    NaN, infinities and magnitudes at or above 10^(p-s) are bad; magnitudes more than one unit
    of the last place below that bound always fit. Only values in that last unit, where half-up
    rounding may carry over the bound, are converted to decide exactly.
    """
    limit = integer_digits_limit(dtype)
    unit = 10.0 ** -int(dtype[dtype.index(",") + 1 : -1])
    size = F.abs(col)
    return (
        F.when(col.isNull(), F.lit(False))
        .when(F.isnan(col) | (size >= F.lit(float(limit))), F.lit(True))
        .when(size < F.lit(limit - unit), F.lit(False))
        .otherwise(to_decimal(col, dtype).isNull())
    )


def net_liability(bel: Column, ra: Column, csm: Column) -> Column:
    """BEL + RA + CSM with each NULL taken as 0; never NULL."""
    zero = F.lit(0).cast(MONEY)
    return (F.coalesce(bel, zero) + F.coalesce(ra, zero) + F.coalesce(csm, zero)).cast(MONEY)


def csm_ratio_exact(csm: Column, pvfcf: Column) -> Column:
    """CSM / PVFCF unrounded; NULL when PVFCF is 0 or either side is NULL."""
    return F.when(pvfcf != 0, csm / pvfcf)


def csm_ratio(csm: Column, pvfcf: Column, scale: int = 4) -> Column:
    """CSM / PVFCF rounded half up to ``scale`` places; NULL when PVFCF is 0 or either is NULL."""
    return F.round(csm_ratio_exact(csm, pvfcf), scale).cast(f"decimal({4 + scale},{scale})")


def mean_half_up(total: Column, count: Column, scale: int = 4, dtype: str = RATIO) -> Column:
    """Exact ``total / count`` rounded half up; NULL when ``count`` is 0.

    Averaging through ``avg`` would round twice (once to the wider average type, once to
    ``dtype``), so the mean is taken from the exact sum and count instead.
    """
    return F.round(F.when(count > 0, total / count), scale).cast(dtype)
