"""User sessions: runs of log lines without a long pause.

A busy account may write a large share of all lines, so its lines are never
brought together.  Lines are counted per second first, which leaves at most
86,400 rows a user and day; each day is cut into sessions by itself, and only
these pieces, at most 48 a day with pauses of 30 minutes, are put together
across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60


def _runs(pieces: DataFrame, group: list[str | Column], pause: int) -> DataFrame:
    """Join the pieces of each group whose distance from the one before is at most ``pause`` seconds."""
    in_order = Window.partitionBy(*group).orderBy("session_start")
    distance = F.timestamp_diff("SECOND", F.lag("session_end").over(in_order), F.col("session_start"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (pieces.withColumn("first", F.coalesce((distance > pause).cast("int"), F.lit(1)))
            .withColumn("run", F.sum("first").over(so_far))
            .groupBy(*group, "run").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                        F.sum("events").alias("events"), F.sum("failures").alias("failures")).drop("run"))


def user_sessions(logs: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per session: user_id, session_start, session_end, events and failures.

    ``logs`` has log_id, user_id, status and a parsed ``timestamp``; a line given
    twice counts once, and lines without user or time belong to no session.  A
    line ``pause`` seconds after the user's previous one still continues the session.
    """
    lines = (logs.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
             .groupBy("log_id", "user_id", "timestamp").agg(F.first("status").alias("status")))
    seconds = (lines.groupBy("user_id", "timestamp")
               .agg(F.count("*").alias("events"), F.count_if(F.col("status") == "failure").alias("failures"))
               .select("user_id", F.to_date("timestamp").alias("day"), F.col("timestamp").alias("session_start"),
                       F.col("timestamp").alias("session_end"), "events", "failures"))
    return (_runs(_runs(seconds, ["user_id", "day"], pause).drop("day"), ["user_id"], pause)
            .select("user_id", "session_start", "session_end", "events", "failures"))
