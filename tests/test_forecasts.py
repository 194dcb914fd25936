"""Forecasts beat simple ones in their backtests, and rows from after an origin change nothing made there."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelkit.plans import forecasts

JOBS = {
    "title_demand": (forecasts.title_demand_forecast, "plays", "received_at", forecasts.DEMAND_BACKTEST,
                     ["movie_id", "week"]),
    "member_ltv": (forecasts.member_ltv_forecast, "payments", "paid_at", forecasts.SPEND_BACKTEST, ["member_id"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_backtest_beats_the_simple_forecast(spark, sf_dir, name):
    job, *_, keys = JOBS[name]
    rows = job(spark, sf_dir).toPandas()
    error = forecasts.holdout_error(spark, sf_dir, name).first()
    off = rows.backtest_forecast - rows.backtest_actual.astype(float)
    assert error["rmse"] == pytest.approx((off ** 2).mean() ** 0.5)
    assert error["rmse"] < error["naive_rmse"]
    assert not rows.duplicated(keys).any() and not rows.isna().any().any()
    assert (rows.iloc[:, len(keys):].astype(float) >= 0).all().all()


@pytest.mark.parametrize("name", JOBS)
def test_later_rows_change_no_forecast(spark, odd_dir, tmp_path, name):
    job, table, received, origin, keys = JOBS[name]
    source = "movies" if table == "plays" else "members"
    os.symlink(os.path.join(odd_dir, f"{source}.parquet"), tmp_path / f"{source}.parquet")
    rows = pq.read_table(os.path.join(odd_dir, f"{table}.parquet"))
    early = pc.less(rows.column(received), pa.scalar(pd.Timestamp(origin, tz="UTC"), rows.schema.field(received).type))
    pq.write_table(rows.filter(early), tmp_path / f"{table}.parquet")
    full, cut = (job(spark, folder).select(*keys, F.round("backtest_forecast", 9)) for folder in (odd_dir, str(tmp_path)))
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, cut.collect()))


def test_smoothing_starts_with_the_mean(spark):
    row = spark.range(1).select(forecasts.smoothed(F.array(*map(F.lit, [4.0, 8.0, 6.0, 10.0])), 0.5).alias("s")).first()
    assert row["s"]["level"] == 8.0 and row["s"]["squares"] == 16.0 + 0.0 + 16.0


def test_empty_history(spark, tmp_path):
    pq.write_table(pa.table({"member_id": pa.array([1, 2], pa.int64())}), tmp_path / "members.parquet")
    pq.write_table(pa.table({"payment_id": pa.array([], pa.int64())}), tmp_path / "payments.parquet")
    assert [tuple(r)[1:] for r in forecasts.member_ltv_forecast(spark, str(tmp_path)).collect()] == [(0, 0, 0)] * 2
