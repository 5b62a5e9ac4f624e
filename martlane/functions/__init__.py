"""Column expressions, all built from native Spark functions."""

from martlane.functions.arithmetic import (
    absolute_percent_error,
    percent_of,
    ratio,
    truncated_mean,
)
from martlane.functions.text import (
    contains_ignoring_case,
    first_token,
    fold,
    formatted_key,
    longer_than,
    strip_suffix,
    zero_pad,
)
from martlane.functions.timeparts import (
    combine_date_time,
    lead_time_from_micros,
    stamp_from_micros,
    time_micros,
    hours_rounded,
    lead_time_hours,
    month_start,
    seconds_between,
    time_is_valid,
    week_start,
)

__all__ = [
    "absolute_percent_error", "combine_date_time", "contains_ignoring_case",
    "first_token", "fold", "formatted_key", "hours_rounded", "lead_time_from_micros",
    "lead_time_hours", "stamp_from_micros", "time_micros",
    "longer_than", "month_start", "percent_of", "ratio", "seconds_between",
    "strip_suffix", "time_is_valid", "truncated_mean", "week_start", "zero_pad",
]
