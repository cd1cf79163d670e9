"""Purchase amounts recorded in one of several parameter slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from eventide.functions.params import event_param

# Ordinary amounts are summed as decimals: the sum is exact, so neither row
# order nor partitioning can change a report's revenue. Up to 10^12 amounts
# within these bounds fit.
MONEY = DecimalType(38, 9)
LEAST_MONEY, MOST_MONEY = 1e-6, 1e17


def nan_to_null(column: Column) -> Column:
    """NULL in place of NaN; other values unchanged."""
    return F.when(~F.isnan(column), column)


def first_nonzero(*candidates: Column) -> Column:
    """First candidate that is neither NULL, NaN nor zero, as a double; else NULL.

    Negative values count (refunds).
    """
    picks = []
    for candidate in candidates:
        value = candidate.cast("double")
        picks.append(F.when(~F.isnan(value) & (value != F.lit(0.0)), value))
    return F.coalesce(*picks)


def purchase_amount(params: str = "event_params") -> Column:
    """Amount of a purchase event.

    The app records it, in order of preference, as ``value`` double, ``value``
    int, ``price`` double or ``price`` int (first entry per key). Text in the
    string slot never counts.
    """
    return first_nonzero(
        event_param("value", "double_value", params),
        event_param("value", "int_value", params),
        event_param("price", "double_value", params),
        event_param("price", "int_value", params),
    )


def exact_sum(amount: Column) -> Column:
    """Sum of all amounts as a double; NULL when there is none.

    Each amount is converted through its shortest decimal form, rounded to nine
    places and added exactly. Amounts too large or too small for that, infinite
    ones included, are added as doubles, where the order of several such amounts
    can change the last digit.
    """
    size = F.abs(amount)
    exact = (size == F.lit(0.0)) | size.between(F.lit(LEAST_MONEY), F.lit(MOST_MONEY))
    ordinary = F.sum(F.when(exact, amount).cast(MONEY)).cast("double")
    others = F.sum(F.when(~exact, amount))
    return F.coalesce(ordinary + others, ordinary, others)
