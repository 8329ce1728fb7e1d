"""Column expressions shared by the models (all JVM-side built-ins)."""
from lamina.functions.timecols import (
    epoch_days_to_date,
    iso_to_instant,
    local_day_of_instant,
    local_day_of_millis,
    millis_text_to_instant,
    millis_to_instant,
    month_start,
    utc_wall_clock_to_instant,
)

__all__ = [
    "epoch_days_to_date",
    "iso_to_instant",
    "local_day_of_instant",
    "local_day_of_millis",
    "millis_text_to_instant",
    "millis_to_instant",
    "month_start",
    "utc_wall_clock_to_instant",
]
