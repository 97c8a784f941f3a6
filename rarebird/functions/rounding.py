"""Report rounding.

Reports print rates to four decimals.  ``round(x, 4)`` differs between
engines on exact halves, so rates use ``floor(x * 10000 + 0.5) / 10000`` in
doubles.  ``r4_units`` keeps the same value as an exact count of
ten-thousandths, which lets means and deviations over rounded rates be summed
in integers so that summation order can never change a result or flip a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

R4_SCALE = 10000


def r4(x: Column) -> Column:
    """Round half up to four decimals: floor(x * 10000 + 0.5) / 10000."""
    return F.floor(x * F.lit(float(R4_SCALE)) + F.lit(0.5)) / F.lit(float(R4_SCALE))


def r4_units(x: Column) -> Column:
    """The r4 rounding of x as a whole number of ten-thousandths (bigint)."""
    return F.floor(x * F.lit(float(R4_SCALE)) + F.lit(0.5)).cast("bigint")


def exact_mean(units: Column, scale: int) -> Column:
    """Mean of integer ``units`` divided by ``scale``; null when there are none."""
    total = F.sum(units.cast("decimal(38,0)"))
    count = F.count(units)
    return F.when(count > 0, total.cast("double") / (count * F.lit(scale)).cast("double"))


def exact_stdev(units: Column, scale: int) -> Column:
    """Sample standard deviation of integer ``units`` divided by ``scale``.

    Computed from exact integer sums, so every engine and every summation
    order gives the same double.  0 for one value, null for none.
    """
    wide = units.cast("decimal(38,0)")
    count = F.count(units)
    s1 = F.sum(wide)
    s2 = F.sum(wide * wide)
    spread = (count.cast("decimal(38,0)") * s2 - s1 * s1).cast("double")
    var = spread / (count * (count - F.lit(1))).cast("double")
    return (
        F.when(count == 1, F.lit(0.0))
        .when(count > 1, F.sqrt(var) / F.lit(float(scale)))
    )
