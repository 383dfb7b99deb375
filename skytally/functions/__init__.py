"""Column expressions shared by batch and streaming plans.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from skytally.functions.columns import (
    DEFAULT_CALLSIGN,
    HOUR_LABEL_FORMAT,
    default_callsign,
    epoch_hour_start,
    has_position,
    hour_label,
    hour_slot,
    is_finite,
    non_negative,
    null_if_non_finite,
    parse_hour_slot,
    round_half_even,
    utc_date,
)

__all__ = [
    "DEFAULT_CALLSIGN",
    "HOUR_LABEL_FORMAT",
    "default_callsign",
    "epoch_hour_start",
    "has_position",
    "hour_label",
    "hour_slot",
    "is_finite",
    "non_negative",
    "null_if_non_finite",
    "parse_hour_slot",
    "round_half_even",
    "utc_date",
]
