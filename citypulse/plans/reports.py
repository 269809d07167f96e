"""Report jobs over the processed readings (``telemetry_readings`` under ``root``).

``as_of`` is the reporting time; further options go to the operator of the same name.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from citypulse.functions.timecols import instant
from citypulse.operators import analytics, anomalies, upkeep
from citypulse.plans.defaults import AS_OF, DAILY_AVERAGE_DAY
from citypulse.session import workspace
from citypulse.sources.lake import publish_file, saved_query
from citypulse.sources.tables import readings

log = logging.getLogger(__name__)

When = datetime | str


def device_overview(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Per device type in today's partition: distinct devices, readings and latest reading time."""
    return analytics.device_overview(readings(spark, root), as_of, **options)


def device_summary(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Saved query: kept as CSV in the results folder and returned."""
    return saved_query(analytics.device_summary(readings(spark, root), as_of, **options), "device_summary")


def stale_devices(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Device, type and district groups silent for more than 30 minutes before the reporting time."""
    return analytics.stale_devices(readings(spark, root), as_of, **options)


def district_stats(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Per district, device type and metric over the last seven days: mean, min, max and count."""
    return analytics.district_stats(readings(spark, root), as_of, **options)


def district_heatmap(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Saved query: kept as CSV in the results folder and returned."""
    return saved_query(
        analytics.district_heatmap(readings(spark, root), as_of, **options), "district_heatmap"
    )


def top_districts(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """The five districts with the highest mean temperature this year."""
    return analytics.top_districts(readings(spark, root), as_of, **options)


def hourly_volume(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Readings per event hour and device type over the last 24 hours."""
    return analytics.hourly_volume(readings(spark, root), as_of, **options)


def bucket_average(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Mean and count per metric in 15-minute buckets over the last six hours."""
    return analytics.bucket_average(readings(spark, root), as_of, **options)


def day_over_day(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Hourly mean CO2 today against the same hour yesterday."""
    return analytics.day_over_day(readings(spark, root), as_of, **options)


def processing_latency(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Per event hour over the last 48 hours: readings, devices, mean and max processing seconds."""
    return analytics.processing_latency(readings(spark, root), as_of, **options)


def processing_health(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Saved query: kept as CSV in the results folder and returned."""
    return saved_query(
        analytics.processing_health(readings(spark, root), as_of, **options), "processing_health"
    )


def coverage_gaps(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Hourly coverage grid of the last seven days, with the counted range starting at the reporting time."""
    return analytics.coverage_gaps(readings(spark, root), as_of, **options)


def coverage_gaps_aligned(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Hourly coverage grid of the last seven days where only real gaps read MISSING."""
    return analytics.coverage_gaps_aligned(readings(spark, root), as_of, **options)


def daily_volume(spark: SparkSession, root: str, **options) -> DataFrame:
    """The newest 30 days: readings, distinct devices and estimated megabytes per day."""
    return analytics.daily_volume(readings(spark, root), **options)


def daily_volume_approx(spark: SparkSession, root: str) -> DataFrame:
    """Every day: readings and an approximate distinct-device count (HyperLogLog)."""
    return analytics.daily_volume_approx(readings(spark, root))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Every day: approximate median, 95th and 99th percentile processing latency."""
    return analytics.latency_percentiles_approx(readings(spark, root))


def device_daily_average(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean per device and metric for one partition day."""
    return analytics.device_daily_average(readings(spark, root), DAILY_AVERAGE_DAY)


def zscore_anomalies(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Readings of the last 24 hours more than two standard deviations from their type and metric mean."""
    return anomalies.zscore_anomalies(readings(spark, root), as_of, **options)


def zscore_year_baseline(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Saved query: kept as CSV in the results folder and returned."""
    return saved_query(
        anomalies.zscore_year_baseline(readings(spark, root), as_of, **options), "zscore_year_baseline"
    )


def spike_detection(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Readings above three times the mean of up to ten earlier readings within two hours."""
    return anomalies.spike_detection(readings(spark, root), as_of, **options)


def spike_detection_week(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Spikes over a seven-day lookback, where the short default finds almost none."""
    return anomalies.spike_detection(readings(spark, root), as_of, lookback=timedelta(days=7), **options)


def device_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Devices seen in more than one district, with each district's time span and readings."""
    return analytics.device_relocations(readings(spark, root))


def district_stats_normalized(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Seven-day district statistics with district spelling variants folded together."""
    return analytics.district_stats_normalized(readings(spark, root), as_of, **options)


def silent_devices_by_district(spark: SparkSession, root: str, as_of: When = AS_OF, **options) -> DataFrame:
    """Per district, devices that reported in the previous week but not in the last day."""
    return analytics.silent_devices_by_district(readings(spark, root), as_of, **options)


def device_outages(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance list: every stretch in which a device reported itself degraded or offline."""
    return upkeep.device_outages(readings(spark, root))


def out_of_range_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings outside their metric's plausible range, per device, day and metric."""
    return upkeep.out_of_range_readings(readings(spark, root))


def traffic_impact(spark: SparkSession, root: str) -> DataFrame:
    """How closely air quality and noise follow traffic in each district, from hourly means."""
    return upkeep.traffic_impact(readings(spark, root))


def sensor_bias(spark: SparkSession, root: str) -> DataFrame:
    """Calibration list: how far each sensor reads above or below its neighbours of the same type."""
    return upkeep.sensor_bias(readings(spark, root))


def streetlight_energy(spark: SparkSession, root: str, **options) -> DataFrame:
    """Kilowatt-hours that the streetlights used per district and day."""
    return upkeep.streetlight_energy(readings(spark, root), **options)


SAVED = {
    "device_summary": analytics.device_summary,
    "district_heatmap": analytics.district_heatmap,
    "zscore_year_baseline": anomalies.zscore_year_baseline,
    "processing_health": analytics.processing_health,
}


def publish_saved_reports(spark: SparkSession, root: str, as_of: When | None = None, results: str | None = None) -> DataFrame:
    """Run the four saved queries for one time, by default now, and keep each as one CSV file under ``results``.

    Returns query, row_count and results_path. Rows are in the query's order under a header line. Every
    run has a folder of its own, so files of earlier runs stay. Without ``results``, files go to the shared folder.
    """
    as_of = instant(as_of or datetime.now(timezone.utc))
    run = f"{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    home = f"{results.rstrip('/')}/{run}" if results else workspace(spark, "results/saved-reports")
    published = []
    for name, report in SAVED.items():
        rows, path = publish_file(report(readings(spark, root), as_of), name, f"{home}/{name}")
        log.info("%s: %d rows in %s", name, rows, path)
        published.append((name, rows, path))
    return spark.createDataFrame(published, "query string, row_count bigint, results_path string")
