"""Default market and time range settings for the built-in queries."""

from datetime import datetime, timezone

from candlelake.hours import HourRange

LEAD_SYMBOL = "VEXAQUNO"
MAIN_ASSET = "QUNO"
REPORTING_CURRENCY = "ZELM"

CONVERTED_HOURS = HourRange.parse("2025-03-31", "21", "2025-04-01", "3")
SCANNED_HOURS = HourRange.parse("2025-03-31", "22", "2025-04-01", "2")
COVERED_HOURS = HourRange.parse("2025-03-31", "20", "2025-04-01", "5")

SCHEDULED_AT = datetime(2025, 4, 1, 0, 7, tzinfo=timezone.utc)
RETENTION_CUTOFF = datetime(2025, 3, 30, tzinfo=timezone.utc)
MAINTENANCE_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)
