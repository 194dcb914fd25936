"""Streaming jobs end in the same state as the batch computation over the whole input,
also when the input arrives in several deliveries with restarts in between."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from helpers import assert_same
from reelkit.plans import ingest
from reelkit.streaming import impressions as simp
from reelkit.streaming import plays as splays

FIRST_COPY = """
WITH first_copy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY play_id ORDER BY received_at) AS rn FROM plays)
  WHERE rn = 1
)"""

INGEST_SQL = FIRST_COPY + """
SELECT play_id, member_id, movie_id, started_at, received_at, watch_seconds,
       lower(trim(device)) AS device FROM first_copy"""

TOTALS_SQL = FIRST_COPY + """
SELECT member_id, COUNT(*) AS n_plays,
       COALESCE(SUM(CASE WHEN watch_seconds BETWEEN 0 AND 86400 THEN watch_seconds END), 0)::BIGINT
         AS watch_seconds,
       MAX(started_at) AS last_started_at
FROM first_copy WHERE member_id IS NOT NULL GROUP BY member_id"""

IN_TIME = ("epoch_us(received_at) - epoch_us(started_at) BETWEEN 0 AND 86400000000")

HOURLY_SQL = FIRST_COPY + f"""
SELECT movie_id, time_bucket(INTERVAL 1 HOUR, started_at) AS window_start, COUNT(*) AS n_plays,
       COUNT(DISTINCT member_id) AS n_members,
       COALESCE(SUM(CASE WHEN watch_seconds BETWEEN 0 AND 86400 THEN watch_seconds END), 0)::BIGINT
         AS watch_seconds
FROM first_copy WHERE {IN_TIME} GROUP BY 1, 2"""

SESSIONS_SQL = FIRST_COPY + f"""
, p AS (SELECT member_id, started_at FROM first_copy WHERE member_id IS NOT NULL AND {IN_TIME}),
g AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR started_at - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
         OVER (PARTITION BY member_id ORDER BY started_at ROWS UNBOUNDED PRECEDING) AS sid
  FROM (SELECT *, lag(started_at) OVER (PARTITION BY member_id ORDER BY started_at) AS prev FROM p)
)
SELECT member_id, MIN(started_at) AS session_start,
       MAX(started_at) + INTERVAL 30 MINUTE AS session_end, COUNT(*) AS n_plays
FROM g GROUP BY member_id, sid"""

LATE_SQL = FIRST_COPY + """
SELECT play_id, movie_id, started_at, received_at,
       CAST(trunc((epoch_us(received_at) - epoch_us(started_at)) / 1e6) AS BIGINT) AS lateness_seconds,
       CASE WHEN started_at > received_at THEN 'clock_ahead' ELSE 'late' END AS reason
FROM first_copy
WHERE started_at > received_at OR epoch_us(received_at) - epoch_us(started_at) > 86400000000"""

CTR_SQL = """
WITH imp AS (SELECT DISTINCT * FROM impressions)
SELECT slot, time_bucket(INTERVAL 1 HOUR, shown_at) AS window_start, COUNT(*) AS n_impressions,
       COUNT(clicked) AS n_labelled, COUNT(*) FILTER (WHERE clicked = 1) AS n_clicks,
       CASE WHEN COUNT(clicked) > 0 THEN COUNT(*) FILTER (WHERE clicked = 1) / COUNT(clicked) END AS ctr
FROM imp GROUP BY 1, 2"""


@pytest.fixture(scope="module")
def delivered(sf_dir):
    """The play and rating tables re-delivered as three files each, in arrival order."""
    folder = tempfile.mkdtemp(prefix="reelkit-deliveries-")
    for table, order in (("plays", "received_at"), ("ratings", "rated_at")):
        t = pq.read_table(os.path.join(sf_dir, f"{table}.parquet")).sort_by(order)
        n = t.num_rows
        for i in range(3):
            part = t.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3)
            pq.write_table(part, os.path.join(folder, f"{table}-part{i}.parquet.pending"))
    return folder


def _deliver(folder: str, table: str, i: int) -> None:
    src = os.path.join(folder, f"{table}-part{i}.parquet.pending")
    shutil.copyfile(src, os.path.join(folder, f"{table}-part{i}.parquet"))


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("plays", "ratings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}-part*.parquet')")
    return con


def test_streams_equal_batch_after_restarts(spark, delivered):
    jobs = [(splays.stream_ingest_plays, INGEST_SQL),
            (splays.stream_member_watch_totals, TOTALS_SQL),
            (splays.stream_plays_per_movie_hourly, HOURLY_SQL),
            (splays.stream_member_sessions, SESSIONS_SQL),
            (splays.stream_late_plays_quarantine, LATE_SQL),
            (simp.stream_ratings_upsert, ingest.MERGE_RATINGS_CURRENT_SQL)]
    for i in range(3):
        _deliver(delivered, "plays", i)
        _deliver(delivered, "ratings", i)
        for job, _ in jobs:
            job(spark, delivered)
    con = _duck(delivered)
    for job, sql in jobs:
        assert_same(job(spark, delivered), con, sql)


def test_stream_ingest_never_repeats_a_play(spark, delivered):
    out = splays.stream_ingest_plays(spark, delivered)
    assert out.count() == out.select("play_id").distinct().count()


def test_slot_ctr_stream_equals_batch(spark, sf_dir, duck):
    assert_same(simp.stream_ctr_by_slot_hourly(spark, sf_dir), duck, CTR_SQL)
    again = simp.stream_ctr_by_slot_hourly(spark, sf_dir)
    assert_same(again, duck, CTR_SQL)


def test_stream_scores_equal_batch_scores(spark, sf_dir):
    from reelkit.plans.click_model import score_impressions_saved_model
    batch = {r.imp_id: r.probability for r in score_impressions_saved_model(spark, sf_dir).collect()}
    stream = {r.imp_id: r.probability for r in simp.stream_score_impressions(spark, sf_dir).collect()}
    assert stream.keys() == batch.keys()
    assert all(abs(stream[k] - batch[k]) < 1e-12 and 0 <= stream[k] <= 1 for k in batch)
