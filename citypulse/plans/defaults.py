"""Reporting parameters used by the runnable jobs."""

from datetime import datetime, timezone

# The reporting instant of the telemetry tables (UTC).
AS_OF = datetime(2026, 3, 30, 23, 30, 0, tzinfo=timezone.utc)
# Day reported by the per-device daily average.
DAILY_AVERAGE_DAY = "2026-03-15"
# Name of the refine job whose failures are alerted.
REFINE_JOB = "city-telemetry-refine-prod"
# Database holding the two external tables.
DATABASE = "telemetry"
