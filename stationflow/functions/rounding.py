"""Rounding expressions that reproduce how reports and messages show numbers.

Two rules are in use:

* ``round_half_even_exact`` rounds the exact binary value of a double to a
  number of decimals, exact ties going to the even digit.  This is how the
  enrichment step computes Fahrenheit and mph values and how alert messages
  print numbers.
* ``round_sig15_half_up`` first takes the double at 15 significant digits as a
  decimal and then rounds half away from zero.  This is how aggregate reports
  over the stored tables round their figures.

Both are plain column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_exact(x: Column, digits: int = 1) -> Column:
    """Round the exact binary value of ``x`` to ``digits`` decimals, ties to even.

    ``s = x * 10^d`` is rounded once by the multiplication; ``e`` recovers that
    rounding error exactly (``10x = 8x + 2x`` and both parts are exact), so a
    product that lands on ``.5`` is pushed to the side where the exact value
    lies.  Only true ties fall through to ``rint`` (half to even).  NULL stays
    NULL, NaN stays NaN.
    """
    if digits != 1:
        scale = F.lit(10.0 ** digits)
        s = x * scale
        return F.rint(s) / scale
    s = x * F.lit(10.0)
    err = (x * F.lit(2.0)) - (s - x * F.lit(8.0))
    on_half = F.abs(s - F.rint(s)) == F.lit(0.5)
    nudged = s + F.lit(0.5) * F.signum(err)
    return F.when(on_half & (err != F.lit(0.0)), nudged).otherwise(F.rint(s)) / F.lit(10.0)


def format_one_decimal(x: Column) -> Column:
    """Text of ``x`` with one decimal, rounding like :func:`round_half_even_exact`."""
    return F.format_string("%.1f", round_half_even_exact(x, 1))


def round_sig15_half_up(x: Column, digits: int = 1) -> Column:
    """Round ``x`` to ``digits`` decimals after taking it at 15 significant digits.

    The double is printed with 15 significant digits, read back as an exact
    decimal and rounded half away from zero; the result is a double again.
    NaN and infinities are returned unchanged, NULL stays NULL.
    """
    x = x.cast("double")
    as_decimal = F.format_string("%.14e", x).try_cast("decimal(38,18)")
    rounded = F.round(as_decimal, digits).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), x).otherwise(rounded)
