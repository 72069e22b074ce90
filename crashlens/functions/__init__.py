"""Column expressions: lenient parsing, code tables and rate arithmetic."""

from crashlens.functions.codes import (
    ACCIDENT_DEFAULTS,
    LOCATION_DEFAULTS,
    NUMERIC_FEATURES,
    RATE_FACTORS,
    SLOT_ORDER,
    TIME_SLOTS,
    UNKNOWN_SLOT,
    VEHICLE_CLASSES,
    impute,
    in_class,
    severity_rate,
    time_slot,
)
from crashlens.functions.parsing import (
    decimal_comma_double,
    hour_of,
    is_blank,
    lenient_int,
    minute_of,
    weekday_sql,
)

__all__ = [
    "ACCIDENT_DEFAULTS", "LOCATION_DEFAULTS", "NUMERIC_FEATURES", "RATE_FACTORS", "SLOT_ORDER",
    "TIME_SLOTS", "UNKNOWN_SLOT", "VEHICLE_CLASSES", "decimal_comma_double",
    "hour_of", "impute", "in_class", "is_blank", "lenient_int", "minute_of", "severity_rate",
    "time_slot", "weekday_sql",
]
