"""Gap-based sessionisation that stays parallel for very active members.

A window partitioned by member alone would put all plays of a shared account
into one task.  Instead every member's timeline is cut into fixed time
chunks (one hour by default): ordering work (previous play, running session
count) runs in windows partitioned by (member, chunk), and the only
member-wide windows run over one summary row per non-empty chunk, whose
number is bounded by the length of the activity period, not by activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def sessionize(plays: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600,
               key: str = "member_id", ts: str = "started_at", tie: str = "play_id",
               duration: str = "watch_seconds") -> DataFrame:
    """Attach ``session_index`` (1, 2, ... per key in time order) to every row.

    A row opens a session when it is the key's first or when its ``ts`` is
    more than ``gap_seconds`` after the previous row's ``ts + duration``
    (previous in (ts, tie) order).
    """
    t = F.unix_micros(F.col(ts))
    rows = (plays
            .withColumn("_t", t)
            .withColumn("_end", t + F.coalesce(F.col(duration), F.lit(0)).cast("long") * MICROS_PER_SECOND)
            .withColumn("_chunk", F.floor(t / (chunk_seconds * MICROS_PER_SECOND))))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_t", tie)
    rows = rows.withColumn("_prev_end", F.lag("_end").over(in_chunk))

    # One row per (key, chunk): the chunk's last play end, and the previous
    # non-empty chunk's last play end for the chunk's first row.
    chunks = rows.groupBy(key, "_chunk").agg(
        F.max(F.struct("_t", tie, "_end")).getField("_end").alias("_chunk_end"))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    chunks = chunks.withColumn("_before_end", F.lag("_chunk_end").over(by_chunk))

    rows = rows.join(chunks.select(key, "_chunk", "_before_end"), [key, "_chunk"])
    prev_end = F.coalesce(F.col("_prev_end"), F.col("_before_end"))
    rows = rows.withColumn(
        "_start", (prev_end.isNull() | (F.col("_t") > prev_end + gap_seconds * MICROS_PER_SECOND))
        .cast("int"))
    rows = rows.withColumn("_local", F.sum("_start").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    starts = rows.groupBy(key, "_chunk").agg(F.sum("_start").alias("_n_starts"))
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_n_starts").over(
        by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rows = rows.join(starts.select(key, "_chunk", "_offset"), [key, "_chunk"])
    return (rows.withColumn("session_index", (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_t", "_end", "_chunk", "_prev_end", "_before_end", "_start", "_local", "_offset"))
