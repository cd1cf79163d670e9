"""DataFrame -> DataFrame building blocks of the reports."""

from eventide.operators.aggregates import (
    column_totals,
    conversion_rate,
    count_by_keys,
    count_by_platform,
    count_pivot,
    daily_count,
    daily_sum,
    first_per_key,
    row_totals,
    value_extent,
)
from eventide.operators.filters import (
    drop_incomplete,
    exclude_devices,
    exclude_values,
    explode_params,
    filter_param_like,
    name_in,
    select_slice,
)
from eventide.operators.joins import (
    align_series,
    join_daily_revenue,
    percent_of_baseline,
    rate_per_baseline,
    residual_count,
)
from eventide.operators.ordering import number_rows, sort_rows, top_k, trim_leading_days
from eventide.operators.quality import (
    duplicate_events,
    heavy_devices,
    repeated_param_keys,
    shard_date_mismatch,
)
from eventide.operators.sets import append_labelled_row
from eventide.operators.windows import share_within_group

__all__ = [
    "align_series",
    "append_labelled_row",
    "column_totals",
    "conversion_rate",
    "count_by_keys",
    "count_by_platform",
    "count_pivot",
    "daily_count",
    "daily_sum",
    "drop_incomplete",
    "exclude_devices",
    "duplicate_events",
    "exclude_values",
    "explode_params",
    "filter_param_like",
    "first_per_key",
    "heavy_devices",
    "join_daily_revenue",
    "name_in",
    "number_rows",
    "percent_of_baseline",
    "rate_per_baseline",
    "repeated_param_keys",
    "residual_count",
    "row_totals",
    "select_slice",
    "shard_date_mismatch",
    "share_within_group",
    "sort_rows",
    "top_k",
    "trim_leading_days",
    "value_extent",
]
