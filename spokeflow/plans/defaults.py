"""Default dates and timestamps for the named queries. No query reads the system clock."""

from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

FIRST_DAY = date(2025, 9, 11)
LAST_DAY = date(2025, 9, 24)

RUN_TIME = datetime(2025, 9, 24, 18, tzinfo=timezone.utc)
NIGHTLY_RUN_TIME = datetime(2025, 9, 24, tzinfo=timezone.utc)
PREVIOUS_RUN_TIME = datetime(2025, 9, 22, 18, tzinfo=timezone.utc)
MAINTENANCE_TIME = datetime(2025, 9, 18, tzinfo=timezone.utc)
NOTES_CUT_OFF = datetime(2025, 9, 20, 12, 57, 57, tzinfo=ZoneInfo("America/Vancouver"))

# The range of hours with events for a full one-hour lookback and three-hour label horizon.
FIRST_EXAMPLE_TIME = datetime(2025, 9, 11, 1, tzinfo=timezone.utc)
LAST_EXAMPLE_TIME = datetime(2025, 9, 24, 21, tzinfo=timezone.utc)
