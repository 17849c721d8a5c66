"""The activity feed: pod and Spark API events of a scope in one numbered order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.bytes import clock_time
from tidewater.functions.ordering import number_within

FEED_COLUMNS = ["scope", "event_seq", "ts", "time", "type", "message"]
HOUR_MICROS = 3600 * 1_000_000


#: What tells feed events apart, in the order in which they are numbered.
EVENT_ORDER = ["ts", "source", "poll_id", "rank", "pos", "then", "name"]


def feed_events(pod_events: DataFrame, app_events: DataFrame) -> DataFrame:
    """Lifecycle events (``pod_changes.lifecycle_event_rows``) and API events
    (``api_changes.app_event_rows``) in one table, with the columns that order them.

    Order: time; at equal time pod events first; within a pod poll phase
    events by position, then absences by previous position, then name;
    within an API poll the connection event, then stage events by position,
    shuffle before completion.
    """
    pods = pod_events.select(
        "scope", F.col("poll_ts").alias("ts"), F.lit(0).alias("source"), "poll_id", F.col("_cause_rank").alias("rank"),
        "pos", F.lit(0).alias("then"), "name", F.lit("pod").alias("type"), "message")
    api = app_events.select(
        "scope", F.col("poll_ts").alias("ts"), F.lit(1).alias("source"), "poll_id", F.col("_r1").alias("rank"),
        "pos", F.col("_r2").alias("then"), F.lit("").alias("name"), "type", "message")
    return pods.unionByName(api)


def number_events(events: DataFrame) -> DataFrame:
    """The feed: ``feed_events`` numbered per scope, with clock times."""
    numbered = number_within(
        events, ["scope"], F.floor(F.unix_micros("ts") / F.lit(HOUR_MICROS)), [F.col(c) for c in EVENT_ORDER],
        out="event_seq")
    return numbered.select("scope", "event_seq", "ts", clock_time(F.col("ts")).alias("time"),
                           "type", "message")


def activity_feed(pod_events: DataFrame, app_events: DataFrame) -> DataFrame:
    """Merge lifecycle and API events and number them per scope."""
    return number_events(feed_events(pod_events, app_events))


def recent_events(feed: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest events of each scope, ``recent_rank`` 1 = newest.

    The rank filter is planned as a window group limit, which keeps only the
    top ``n`` per scope in each task before the shuffle.
    """
    w = Window.partitionBy("scope").orderBy(F.col("event_seq").desc())
    return (feed.withColumn("recent_rank", F.row_number().over(w))
            .filter(F.col("recent_rank") <= n)
            .select("scope", F.col("recent_rank").cast("int").alias("recent_rank"),
                    "event_seq", "ts", "time", "type", "message"))


def events_since(feed: DataFrame, cursors: DataFrame | int) -> DataFrame:
    """Events after each reader cursor (``cursors``: scope, cursor; or one cursor for all)."""
    if isinstance(cursors, int):
        newer = feed.filter(F.col("event_seq") > cursors)
    else:
        newer = (feed.join(cursors, "scope")
                 .filter(F.col("event_seq") > F.col("cursor")).drop("cursor"))
    return newer.orderBy("scope", "event_seq")
