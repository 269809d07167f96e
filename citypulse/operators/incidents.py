"""Incidents: alarms that were on together, with what happened meanwhile."""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.timecols import floor_to_period
from citypulse.operators.alarms import ALL_ALARMS, AlarmRule


def incident_report(
    states: DataFrame, logs: DataFrame, failures: DataFrame, readings: DataFrame, rules: tuple[AlarmRule, ...] = ALL_ALARMS
) -> DataFrame:
    """One row per incident: when it began and ended, its alarms, and the errors, job failures and readings within it.

    ``states`` is the alarms' history under ``rules``, ``failures`` the alerts of failed jobs. Periods
    in ALARM that overlap or touch, of whichever alarms, are one incident; its end is not part of it.

    All alarm periods are made up of slots of one length, so events are counted per slot where
    they are read and meet the incidents by equal slots. Slots in a row are put together
    within each day and then from day to day.
    """
    step = reduce(gcd, (rule.period for rule in rules))
    length = F.make_dt_interval(secs=F.lit(step))
    starts = F.transform(
        F.sequence(F.lit(0), F.col("period_seconds") - step, F.lit(step)),
        lambda seconds: F.timestamp_micros(F.unix_micros("period_start") + seconds.cast("bigint") * 1_000_000),
    )
    alarming = states.where("state = 'ALARM'").select("alarm", F.explode(starts).alias("slot")).groupBy("slot").agg(F.collect_set("alarm").alias("alarms"))

    def per_slot(events: DataFrame, time: str, name: str) -> DataFrame:
        return events.groupBy(floor_to_period(time, step * 1_000_000).alias("slot")).agg(F.count(F.lit(1)).alias(name))

    counted = {
        "error_lines": per_slot(logs.where(F.col("message").contains("ERROR")), "ts", "error_lines"),
        "job_failures": per_slot(failures, "ts", "job_failures"),
        "readings": per_slot(readings, "event_timestamp", "readings"),
    }
    slots = reduce(lambda left, right: left.join(right, "slot", "left"), counted.values(), alarming)

    def joined(stretches: DataFrame, *day: Column) -> DataFrame:
        """Stretches that follow on one another put together, within each day if one is given."""
        order = Window.partitionBy(*day).orderBy("started_at")
        opens = F.coalesce(F.col("started_at") != F.lag("ended_at").over(order), F.lit(True))
        numbered = stretches.select("*", opens.cast("int").alias("opens"), *[d.alias("day") for d in day])
        number = F.sum("opens").over(Window.partitionBy(*["day" for _ in day]).orderBy("started_at"))
        return numbered.withColumn("number", number).groupBy(*["day" for _ in day], "number").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.array_distinct(F.flatten(F.collect_set("alarms"))).alias("alarms"), *[F.sum(c).alias(c) for c in counted],
        )

    stretches = slots.select(
        F.col("slot").alias("started_at"), (F.col("slot") + length).alias("ended_at"), "alarms", *[F.coalesce(c, F.lit(0)).alias(c) for c in counted]
    )
    # The second step sorts a few stretches a day in one task, however many events there are.
    incidents = joined(joined(stretches, F.to_date("started_at")))
    return incidents.select("started_at", "ended_at", F.array_join(F.array_sort("alarms"), ",").alias("alarms"), *counted)
