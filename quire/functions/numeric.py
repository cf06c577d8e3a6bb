"""Exact rounding of ratios.

Engines disagree on ties when a ratio is first computed as a double (1.005 is
stored as 1.00499...), so shares and means of integer counts are rounded with
integer arithmetic instead: half away from zero on the exact rational value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rounded_units(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` in units of ``10 ** -digits``, by whole-number division throughout."""
    doubled = F.abs(num) * (2 * 10 ** digits) + den
    magnitude = F.call_function("div", doubled, F.nullif(den * 2, F.lit(0)))
    return F.when(den > 0, F.when(num < 0, -magnitude).otherwise(magnitude))


def round_ratio(num, den, digits: int) -> Column:
    """``num / den`` rounded to ``digits`` decimals, half away from zero.

    Both inputs are integer columns; ``den`` must be positive.  The result is a
    double, or null when ``den`` is null or zero.
    """
    units = _rounded_units(_col(num).cast("long"), _col(den).cast("long"), digits)
    return units.cast("double") / F.lit(float(10 ** digits))


def scaled_ratio(num, den, digits: int, factor: int) -> Column:
    """``round_ratio(num, den, digits) * factor`` without floating drift.

    A share rounded to two decimals and shown as a percentage is a whole
    number; computing it in integers keeps it exactly so (22.0, not
    22.000000000000004).
    """
    units = _rounded_units(_col(num).cast("long"), _col(den).cast("long"), digits)
    return units.cast("double") * F.lit(float(factor)) / F.lit(float(10 ** digits))
