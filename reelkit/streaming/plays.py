"""Streaming jobs over the play log: ingestion, late-play quarantine, hourly title
counts, running member totals and viewing sessions.

Every job reads the play table as a file stream with its fixed schema, keeps
each play_id's first arrival, checkpoints its progress and state under the
dataset's work folder, and writes to an append-only (or merged)
sink.  Running a job again resumes from its checkpoint: already processed
input is neither lost nor counted twice.  ``available_now`` runs process all
input present and stop, which is how the jobs run as scheduled batches; a
long-running deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clean import trim_lower
from ..operators.dedup import PLAY_TIE_ORDER
from ..session import work_dir
from ..sources.buckets import BucketTable, by_day, by_key
from ..sources.tables import stream_table
from .sinks import STATE_LAYOUT, StreamJob, append_handler, merging_handler, run_stream

PLAY_COLUMNS = ["play_id", "member_id", "movie_id", "started_at", "received_at",
                "watch_seconds", "device"]
LATENESS_BOUND = "24 hours"
LATENESS_SECONDS = 24 * 3600


FIRST_PLAY = ("play_id", "received_at")


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play stream with clean devices, so that ties between copies are decided by what is written."""
    return stream_table(spark, data_dir, "plays").select(*PLAY_COLUMNS).withColumn(
        "device", trim_lower("device"))


def _run_append(spark: SparkSession, data_dir: str, name: str, schema,
                transform) -> DataFrame:
    root = work_dir(spark, data_dir, "streams", STATE_LAYOUT, name)
    handle, read = append_handler(spark, root, schema, transform)
    return run_stream(StreamJob(_plays(spark, data_dir), root, handle, read), FIRST_PLAY,
                      tie_order=PLAY_TIE_ORDER)


def _run_merging(spark: SparkSession, data_dir: str, name: str, schema: str, merge, summarize) -> DataFrame:
    """Merge the stream into a table of one or more rows for each member."""
    root = work_dir(spark, data_dir, "streams", STATE_LAYOUT, name)
    handle, read = merging_handler(BucketTable(spark, root, schema, by_key("member_id")), merge, summarize)
    return run_stream(StreamJob(_plays(spark, data_dir), root, handle, read), FIRST_PLAY,
                      tie_order=PLAY_TIE_ORDER)


def _exact_lateness_seconds() -> F.Column:
    """Whole seconds from started_at to received_at, rounded toward zero."""
    micros = F.unix_micros("received_at") - F.unix_micros("started_at")
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        -F.floor(-micros / 1_000_000)).cast("bigint")


def _in_time() -> F.Column:
    micros = F.unix_micros("received_at") - F.unix_micros("started_at")
    return (micros >= 0) & (micros <= LATENESS_SECONDS * 1_000_000)


def stream_ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every play once (its earliest copy) to the clean play sink."""
    schema = ("play_id BIGINT, member_id BIGINT, movie_id BIGINT, started_at TIMESTAMP, "
              "received_at TIMESTAMP, watch_seconds INT, device STRING")
    return _run_append(spark, data_dir, "ingest_plays", schema, lambda df: df)


def stream_late_plays_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divert first arrivals that are over a day late or started after receipt."""
    def late(plays: DataFrame) -> DataFrame:
        tagged = plays.withColumn("lateness_seconds", _exact_lateness_seconds()).withColumn(
            "reason", F.when(F.col("started_at") > F.col("received_at"), "clock_ahead")
            .when(~_in_time(), "late")).where(F.col("reason").isNotNull())
        return tagged.select("play_id", "movie_id", "started_at", "received_at",
                             "lateness_seconds", "reason")

    schema = ("play_id BIGINT, movie_id BIGINT, started_at TIMESTAMP, received_at TIMESTAMP, "
              "lateness_seconds BIGINT, reason STRING")
    return _run_append(spark, data_dir, "late_plays", schema, late)


def stream_plays_per_movie_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, distinct viewers and watch time per title and event-time hour.

    First arrivals more than a day late (or ahead of the server clock) go to
    a late sink.  The others are aggregated per micro-batch by (title, hour
    of started_at, member) and merged into a table with a bucket per day, where play
    counts and watch time add up.  With one row per viewer, distinct viewers stay exact and
    no row grows with a title's audience.  Because only first arrivals reach the
    merge, a play is counted once however often it is delivered.
    """
    root = work_dir(spark, data_dir, "streams", STATE_LAYOUT, "viewers_per_movie_hourly")
    keys = ["movie_id", "window_start", "member_id"]
    schema = ("movie_id BIGINT, window_start TIMESTAMP, member_id BIGINT, n_plays BIGINT, "
              "watch_seconds BIGINT")
    ws = F.when(F.col("watch_seconds").between(0, 86400), F.col("watch_seconds"))

    late_handle, _ = append_handler(
        spark, root + "/late", None,
        lambda df: df.where(~_in_time()).select("play_id", "movie_id", "started_at", "received_at"))

    def summarize(plays: DataFrame) -> DataFrame:
        return (plays.where(_in_time())
                .withColumn("window_start", F.window("started_at", "1 hour").getField("start"))
                .groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("n_plays"),
                     F.coalesce(F.sum(ws), F.lit(0)).cast("bigint").alias("watch_seconds")))

    def merge(current: DataFrame, part: DataFrame) -> DataFrame:
        return (current.unionByName(part).groupBy(*keys)
                .agg(F.sum("n_plays").alias("n_plays"),
                     F.sum("watch_seconds").cast("bigint").alias("watch_seconds")))

    count_handle, read = merging_handler(
        BucketTable(spark, root, schema, by_day("window_start")), merge, summarize)

    def handle(plays: DataFrame, batch_id: int) -> None:
        late_handle(plays, batch_id)
        count_handle(plays, batch_id)

    table = run_stream(StreamJob(_plays(spark, data_dir), root, handle, read), FIRST_PLAY,
                       tie_order=PLAY_TIE_ORDER)
    return (table.groupBy("movie_id", "window_start")
            .agg(F.sum("n_plays").alias("n_plays"), F.count("member_id").alias("n_members"),
                 F.sum("watch_seconds").alias("watch_seconds")))


def stream_member_watch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running play count, watch time and last start per member.

    Each micro-batch of first arrivals is aggregated per member and merged
    into the totals table (sums add, the latest start is a max), so a
    totals row only ever grows and a replayed batch rewrites the same version.
    """
    ws = F.when(F.col("watch_seconds").between(0, 86400), F.col("watch_seconds"))
    schema = "member_id BIGINT, n_plays BIGINT, watch_seconds BIGINT, last_started_at TIMESTAMP"

    def summarize(plays: DataFrame) -> DataFrame:
        return plays.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
            F.count(F.lit(1)).alias("n_plays"),
            F.coalesce(F.sum(ws), F.lit(0)).cast("bigint").alias("watch_seconds"),
            F.max("started_at").alias("last_started_at"))

    def merge(current: DataFrame, part: DataFrame) -> DataFrame:
        return (current.unionByName(part).groupBy("member_id")
                .agg(F.sum("n_plays").alias("n_plays"),
                     F.sum("watch_seconds").cast("bigint").alias("watch_seconds"),
                     F.max("last_started_at").alias("last_started_at")))

    return _run_merging(spark, data_dir, "member_watch_totals", schema, merge, summarize)


def merge_sessions(current: DataFrame, plays: DataFrame, gap_seconds: int = 1800,
                   chunk_seconds: int = 3600) -> DataFrame:
    """Sessions of the union of known sessions and new plays, per member.

    A session is a maximal run of plays whose consecutive starts are less
    than ``gap_seconds`` apart, so it can be treated as the interval from its
    first to its last start.  New plays are intervals of one point; sorting a
    member's intervals and joining each to the ones before it when it begins
    less than ``gap_seconds`` after the latest of their last starts gives the
    sessions of all plays.  Only members with new plays are recomputed.

    Ordering never runs over a whole member: intervals are ordered within
    (member, hour of their first start), and the member-wide windows run over
    one summary row per non-empty hour (its latest last start and its number
    of session openings), so a very active account is spread over many tasks.
    """
    gap = gap_seconds * 1_000_000
    pts = plays.groupBy("member_id", "started_at").agg(F.count(F.lit(1)).alias("n_plays")).select(
        "member_id", F.unix_micros("started_at").alias("first"),
        F.unix_micros("started_at").alias("last"), "n_plays")
    touched = pts.select("member_id").distinct()
    old = current.select("member_id", F.unix_micros("session_start").alias("first"),
                         (F.unix_micros("session_end") - gap).alias("last"), "n_plays")
    affected = (old.join(touched, "member_id", "left_semi").unionByName(pts)
                .withColumn("_chunk", F.floor(F.col("first") / (chunk_seconds * 1_000_000))))
    in_chunk = Window.partitionBy("member_id", "_chunk").orderBy("first", "last")
    by_chunk = Window.partitionBy("member_id").orderBy("_chunk")
    earlier = Window.unboundedPreceding

    chunks = affected.groupBy("member_id", "_chunk").agg(F.max("last").alias("_chunk_last"))
    chunks = chunks.withColumn("_before_last", F.max("_chunk_last").over(by_chunk.rowsBetween(earlier, -1)))
    rows = affected.join(chunks.select("member_id", "_chunk", "_before_last"), ["member_id", "_chunk"])
    prev_last = F.greatest(F.max("last").over(in_chunk.rowsBetween(earlier, -1)), F.col("_before_last"))
    rows = rows.withColumn("_open", (prev_last.isNull() | (F.col("first") - prev_last >= gap)).cast("int"))
    rows = rows.withColumn("_local", F.sum("_open").over(in_chunk.rowsBetween(earlier, Window.currentRow)))

    opens = rows.groupBy("member_id", "_chunk").agg(F.sum("_open").alias("_n_open"))
    opens = opens.withColumn("_offset", F.coalesce(
        F.sum("_n_open").over(by_chunk.rowsBetween(earlier, -1)), F.lit(0)))
    rows = rows.join(opens.select("member_id", "_chunk", "_offset"), ["member_id", "_chunk"])
    rebuilt = rows.groupBy("member_id", (F.col("_offset") + F.col("_local")).alias("_sid")).agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last") + gap).alias("session_end"),
        F.sum("n_plays").cast("bigint").alias("n_plays")).drop("_sid")
    kept = current.join(touched, "member_id", "left_anti")
    return kept.unionByName(rebuilt.select("member_id", "session_start", "session_end", "n_plays"))


def stream_member_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per-member viewing sessions with a 30-minute gap over the play stream.

    Each micro-batch of first arrivals (members only, not ahead of the server
    clock, at most a day late) is merged into the session table.
    """
    schema = "member_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, n_plays BIGINT"

    def summarize(plays: DataFrame) -> DataFrame:
        return plays.where(F.col("member_id").isNotNull() & _in_time()).select("member_id", "started_at")

    def merge(current: DataFrame, plays: DataFrame) -> DataFrame:
        return merge_sessions(current, plays, gap_minutes * 60)

    return _run_merging(spark, data_dir, "member_sessions", schema, merge, summarize)
