"""Column expressions used across the operators."""

from riskframe.functions.expressions import (
    days_past_due,
    flag,
    nan_to_null,
    previous_threshold,
    ratio,
    split_fraction,
    status_level,
)
