"""Display forms of report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int) -> Column:
    """Scale by ``10**places``, round half to even, scale back.

    This is how the dashboard rounds floating values: 1.015 gives 1.01
    because 1.015 x 100 is just below 101.5 as a double.
    """
    scale = float(10**places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def percent_text(ratio: Column, places: int = 2) -> Column:
    """``ratio x 100`` with exactly ``places`` decimals and a ``%`` sign.

    ``format_number`` rounds from the exact binary value of the double; its
    thousands separators are removed.
    """
    text = F.regexp_replace(F.format_number(ratio * F.lit(100.0), places), ",", "")
    return F.when(ratio.isNotNull(), F.concat(text, F.lit("%")))
