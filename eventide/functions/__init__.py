"""Column builders: every function returns a ``Column`` evaluated in the JVM."""

from eventide.functions.amounts import exact_sum, first_nonzero, nan_to_null, purchase_amount
from eventide.functions.dates import date_key, day_label, local_date, range_label
from eventide.functions.formatting import percent_text, round_half_even
from eventide.functions.params import (
    event_param,
    has_param_like,
    param_key_count,
    has_single_param,
)
from eventide.functions.text import extract_topic

__all__ = [
    "date_key",
    "day_label",
    "event_param",
    "exact_sum",
    "extract_topic",
    "first_nonzero",
    "has_param_like",
    "local_date",
    "nan_to_null",
    "param_key_count",
    "percent_text",
    "purchase_amount",
    "range_label",
    "round_half_even",
    "has_single_param",
]
