"""Which copy of a play counts, on made-up rows of two copies each."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from reelkit.plans import features
from reelkit.streaming import plays


def write_plays(folder, rows):
    """Rows of play_id, started_at, received_at and device, all by member 7."""
    time = pa.timestamp("us", tz="UTC")
    pq.write_table(pa.table({
        "play_id": pa.array([r[0] for r in rows], pa.int64()), "member_id": pa.array([7] * len(rows), pa.int64()),
        "movie_id": pa.array([1] * len(rows), pa.int64()), "watch_seconds": pa.array([60] * len(rows), pa.int32()),
        "started_at": pa.array([pd.Timestamp(r[1], tz="UTC") for r in rows], time),
        "received_at": pa.array([pd.Timestamp(r[2], tz="UTC") for r in rows], time),
        "device": [r[3] for r in rows]}), folder / "plays.parquet")


def test_copies_from_after_the_cutoff_hide_no_play(spark, tmp_path):
    write_plays(tmp_path, [(1, "2026-06-20", "2026-05-01", "tv"), (1, "2026-05-02", "2026-05-03", "tv")])
    pq.write_table(pa.table({"member_id": pa.array([7], pa.int64())}), tmp_path / "members.parquet")
    for name in ("payments", "ratings"):
        pq.write_table(pa.table({"member_id": pa.array([], pa.int64())}), tmp_path / f"{name}.parquet")
    row = features.member_feature_table(spark, str(tmp_path)).first()
    assert (row["n_plays"], row["watch_seconds_total"]) == (1, 60)


def test_ties_between_copies_go_by_the_clean_device(spark, tmp_path):
    write_plays(tmp_path, [(1, "2026-05-01", "2026-05-02", " TV"), (1, "2026-05-01", "2026-05-02", "phone")])
    assert [r["device"] for r in plays.stream_ingest_plays(spark, str(tmp_path)).collect()] == ["phone"]
