"""Run-wide defaults of the warehouse jobs.

Every job takes these as keyword arguments; the values here are only the
defaults used when a caller does not pass its own.
"""

from __future__ import annotations

import datetime as dt

# Run date of the daily jobs ("D"): the last business day loaded.
DEFAULT_RUN_DATE = dt.date(2024, 4, 14)

# First business day of the loaded span; snapshot-read records start here.
DEFAULT_SPAN_START = dt.date(2024, 3, 1)

# Business days are calendar dates in this fixed offset from UTC (UTC+8).
LOCAL_OFFSET_HOURS = 8

# Open end of a type-2 version or an unfinished accumulating row.
OPEN_END = dt.date(9999, 12, 31)

# Trailing windows of the daily reports, in days.
REPORT_WINDOWS = (1, 7, 30)
LONG_WINDOWS = (7, 30)
