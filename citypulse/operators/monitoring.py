"""Operational series over service data points and function logs.

Periods are epoch-aligned tumbling windows (``F.window``), so the same
expressions run on batch tables and on streams with a watermark. Points are
pre-aggregated map-side before the shuffle; a busy period never ships raw rows
to one task except for the exact percentile (see ``metric_percentile``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.numeric import approx_rank, nearest_rank
from citypulse.functions.timecols import floor_to_period, period_window


# Periods are grouped on the window struct itself (streaming append mode needs the
# watermarked window in the key) and its start is projected afterwards.
def _start():
    return F.col("window.start").alias("period_start")


def metric_sum(metrics: DataFrame, period: int = 300) -> DataFrame:
    """Sum of each metric per source and period over its non-null values."""
    return (
        metrics.filter(F.col("value").isNotNull())
        .groupBy(period_window("ts", period), "source", "metric")
        .agg(F.sum("value").alias("value"))
        .select(_start(), "source", "metric", "value")
    )


def metric_percentile(metrics: DataFrame, period: int = 300, p: float = 0.99) -> DataFrame:
    """Exact nearest-rank percentile per source, metric and period.

    ``percentile_disc`` keeps a value histogram per group and merges partial
    histograms after the shuffle; for very large periods use
    ``metric_percentile_approx``.
    """
    return (
        metrics.filter(F.col("value").isNotNull())
        .groupBy(period_window("ts", period), "source", "metric")
        .agg(nearest_rank("value", p).alias("value"))
        .select(_start(), "source", "metric", "value")
    )


def metric_percentile_approx(
    metrics: DataFrame, period: int = 300, p: float = 0.99, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentile from fixed-size quantile sketches, with exact counts."""
    return (
        metrics.filter(F.col("value").isNotNull())
        .groupBy(period_window("ts", period), "source", "metric")
        .agg(F.count(F.lit(1)).alias("samples"), approx_rank("value", p, accuracy).alias("value"))
        .select(_start(), "source", "metric", "samples", "value")
    )


@dataclass(frozen=True)
class Chart:
    name: str
    series: tuple[tuple[str, str], ...]
    statistic: str  # "Sum" or "p99"
    period: int


# The operations dashboard: chart name, (source, metric) series, statistic, period.
DASHBOARD = (
    Chart("api_requests", (("api", "requests"),), "Sum", 300),
    Chart("api_latency", (("api", "latency_ms"),), "p99", 300),
    Chart("api_errors", (("api", "errors_4xx"), ("api", "errors_5xx")), "Sum", 300),
    Chart("function_invocations", (("ingest", "invocations"), ("processor", "invocations")), "Sum", 300),
    Chart("function_errors", (("ingest", "errors"), ("processor", "errors")), "Sum", 300),
    Chart("function_duration", (("ingest", "duration_ms"), ("processor", "duration_ms")), "p99", 300),
    Chart("stream_incoming", (("stream", "incoming_records"),), "Sum", 60),
    Chart("stream_iterator_age", (("stream", "iterator_age_ms"),), "p99", 60),
    Chart("stream_throttles", (("stream", "read_throttles"), ("stream", "write_throttles")), "Sum", 60),
    Chart("etl_bytes", (("etl", "bytes_read"), ("etl", "bytes_written")), "Sum", 300),
    Chart("etl_records", (("etl", "records_read"),), "Sum", 300),
)


def _chart_points(metrics: DataFrame, charts: tuple[Chart, ...]) -> DataFrame:
    """Tag each data point with every chart showing it (a point may feed several).

    The chart list is a fixed literal: it is attached with a CASE expression per
    chart, not a join, so nothing is shuffled or broadcast for it.
    """
    tags = []
    for chart in charts:
        match = None
        for source, metric in chart.series:
            cond = (F.col("source") == source) & (F.col("metric") == metric)
            match = cond if match is None else (match | cond)
        tags.append(F.when(match, F.struct(F.lit(chart.name).alias("chart"), F.lit(chart.period).alias("period"))))
    tagged = metrics.filter(F.col("value").isNotNull()).withColumn(
        "_tag", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull()))
    )
    return tagged.select(
        F.col("_tag.chart").alias("chart"),
        "ts",
        F.col("_tag.period").alias("period"),
        "source",
        "metric",
        "value",
    )


def dashboard_series(metrics: DataFrame, charts: tuple[Chart, ...] = DASHBOARD) -> DataFrame:
    """All dashboard charts as one table of points, each with its statistic and period."""
    sums = tuple(c for c in charts if c.statistic == "Sum")
    pcts = tuple(c for c in charts if c.statistic != "Sum")

    def per_period(points: DataFrame) -> DataFrame:
        step = F.col("period").cast("bigint") * F.lit(1_000_000)
        return points.withColumn("period_start", floor_to_period("ts", step))

    sum_points = (
        per_period(_chart_points(metrics, sums))
        .groupBy("chart", "period_start", "source", "metric")
        .agg(F.sum("value").alias("value"))
        .withColumn("statistic", F.lit("Sum"))
    )
    pct_points = (
        per_period(_chart_points(metrics, pcts))
        .groupBy("chart", "period_start", "source", "metric")
        .agg(nearest_rank("value", 0.99).alias("value"))
        .withColumn("statistic", F.lit("p99"))
    )
    columns = ["chart", "period_start", "source", "metric", "statistic", "value"]
    return sum_points.select(*columns).unionByName(pct_points.select(*columns))


def log_error_counts(logs: DataFrame, period: int = 300) -> DataFrame:
    """Lines containing ``ERROR`` (case-sensitive) per function and period; 0 when none."""
    return (
        logs.groupBy(period_window("ts", period), "source")
        .agg(F.count_if(F.col("message").contains("ERROR")).alias("value"))
        .select(_start(), "source", "value")
    )


def log_phrase_counts(
    logs: DataFrame, period: int = 300, phrase: str = "records written"
) -> DataFrame:
    """Processor log lines containing ``phrase`` per period: batches, not records."""
    return (
        logs.filter(F.col("source") == "processor")
        .groupBy(period_window("ts", period))
        .agg(F.count_if(F.col("message").contains(phrase)).alias("value"))
        .select(_start(), "value")
    )


def records_written_total(logs: DataFrame, period: int = 300) -> DataFrame:
    """Per period, batches reporting a record count and the sum of those counts.

    A line reports ``n`` when it holds a run of digits followed by
    `` records written``; the first such number counts.
    """
    found = F.regexp_extract("message", r"(\d+) records written", 1)
    n = F.when(found != "", found.try_cast("bigint"))
    return (
        logs.filter(F.col("source") == "processor")
        .withColumn("_reports", found != "")
        .withColumn("_n", n)
        .groupBy(period_window("ts", period))
        .agg(
            F.count_if("_reports").alias("batches"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"),
        )
        .select(_start(), "batches", "records")
    )
