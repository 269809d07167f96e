"""Hourly district figures kept current while events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.operators.refine import refine
from citypulse.streaming.ingest import land_raw
from citypulse.streaming.merged import merged_days
from citypulse.streaming.refine import raw_file_stream

KEY = ["hour_bucket", "district", "device_type", "metric_name"]


def _partial(lines: DataFrame) -> DataFrame:
    readings = refine(lines).withColumn("hour_bucket", F.date_trunc("hour", "event_timestamp"))
    value = F.col("metric_value")
    return readings.groupBy(*KEY).agg(
        F.sum(value).alias("total"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.count(F.lit(1)).alias("sample_count"),
    )


def district_hours(records: DataFrame, folder: str) -> DataFrame:
    """Per hour, district, device type and metric: mean, minimum, maximum and number of readings so far.

    Stream records that have arrived are landed once each under ``folder``, and new raw files are refined and merged
    into the hours of their events. An hour is reported while it fills, and a late event
    corrects it. Records that cannot be decoded give no readings.
    """
    land_raw(records, f"{folder}/raw", f"{folder}/landing-log", f"{folder}/landing")
    # A folder for a stream of which nothing could be landed yet.
    spark = records.sparkSession
    spark.createDataFrame([], "line string").write.mode("append").text(f"{folder}/raw")
    merge = {"total": F.sum, "min_value": F.min, "max_value": F.max, "sample_count": F.sum}
    hours = merged_days(raw_file_stream(spark, f"{folder}/raw"), _partial, merge, "hour_bucket", f"{folder}/hours")
    mean = (F.col("total") / F.col("sample_count")).alias("avg_value")
    return hours.select(*KEY, mean, "min_value", "max_value", "sample_count")
