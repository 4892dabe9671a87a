"""Reporting period and thresholds shared by the plans."""

from datetime import date

from logweir.functions.calendar import DAY, WEEK, to_epoch_day

FIRST_DAY = date(2025, 3, 3)
LAST_DAY = date(2025, 4, 27)

# Midnight at the end of the reporting period. A fixed timestamp keeps reports reproducible.
NOW = (to_epoch_day(LAST_DAY) + 1) * DAY
IDLE_SECONDS = WEEK

# Record columns included in plan output: source partition and offset, key and value.
MESSAGE_COLUMNS = ("record_partition", "record_offset", "record_key", "record_value")


def period_end() -> int:
    """Return :data:`NOW`, for use as a fixed clock."""
    return NOW
