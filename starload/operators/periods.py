"""Sweep-line operations on time intervals: dimension version audits and sessionization."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_ntz_literal


def audit_versions(versions: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Count the versions, open versions, overlapping pairs and gap days for each key.

    A version covers the interval [`start`, `end`) and is open if `end` is null. Gap days are counted
    between the key's earliest and latest start. Versions are aggregated by key and day instead of
    self-joined, so the sort stays small even for a key with millions of versions.
    """
    valid = F.isnotnull(start) & (F.isnull(end) | (F.col(start) < F.col(end)))
    boundaries = versions.select(
        key,
        valid.alias("lasts"),
        F.isnull(end).alias("open"),
        F.posexplode(F.array(start, end)).alias("edge", "day"),
    )
    is_start = F.col("edge") == 0
    daily_counts = (
        boundaries.filter(is_start | (F.col("lasts") & ~F.col("open")))
        .groupBy(key, "day")
        .agg(
            F.count_if(is_start).alias("versions"),
            F.count_if(is_start & F.col("open")).alias("open"),
            F.count_if(is_start & F.col("lasts")).alias("entering"),
            F.count_if(~is_start).alias("leaving"),
        )
    )
    window = Window.partitionBy(key).orderBy("day")
    num_starts = F.col("entering")
    running_counts = daily_counts.withColumns(
        {
            "active": F.sum(num_starts - F.col("leaving")).over(window),
            "days_to_next": F.datediff(F.lead("day").over(window), "day"),
        }
    )
    # A new version overlaps every version that is already active and every other one starting that day.
    new_overlaps = num_starts * (F.col("active") - num_starts) + F.shiftright(
        num_starts * (num_starts - 1), 1
    )
    return running_counts.groupBy(key).agg(
        F.sum("versions").alias("version_count"),
        F.sum("open").alias("current_count"),
        F.sum(new_overlaps).alias("overlap_pairs"),
        F.zeroifnull(F.sum(F.when(F.col("active") == 0, F.col("days_to_next")))).alias(
            "gap_days"
        ),
    )


def merge_sessions(
    intervals: DataFrame, key: str, max_gap: timedelta, sums: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (`session_start`, `session_end`) that are at most `max_gap` apart.

    A single event is a zero-length interval, and the resulting sessions can be merged again with later
    events. Intervals starting in the same time bucket of width `max_gap` always share a session and are
    pre-aggregated, so a key's window has one row per bucket regardless of its event count.
    """

    def merge_by(df: DataFrame, id_col: str) -> DataFrame:
        bounds = [
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
        ]
        return (
            df.groupBy(key, id_col)
            .agg(*bounds, *[F.sum(name).alias(name) for name in sums])
            .drop(id_col)
        )

    seconds = (F.col("session_start") - timestamp_ntz_literal(date.min)).cast("bigint")
    buckets = merge_by(
        intervals.withColumn("_slot", F.floor(seconds / int(max_gap.total_seconds()))),
        "_slot",
    )

    window = Window.partitionBy(key).orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.col("session_start") - max_prev_end <= F.make_dt_interval(
        secs=F.lit(max_gap.total_seconds())
    )
    flagged = buckets.withColumn("_begins", F.when(within_gap, 0).otherwise(1))
    return merge_by(
        flagged.withColumn("_session", F.sum("_begins").over(window)), "_session"
    )
