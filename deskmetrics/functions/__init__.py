"""Column expressions shared by the jobs; all are Spark built-ins."""

from deskmetrics.functions.columns import (
    guid,
    is_guid,
    month_start,
    ntz_literal,
    time_of_day_minutes,
)
from deskmetrics.functions.xml import payload_problem, with_targets

__all__ = [
    "guid",
    "is_guid",
    "month_start",
    "ntz_literal",
    "time_of_day_minutes",
    "payload_problem",
    "with_targets",
]
