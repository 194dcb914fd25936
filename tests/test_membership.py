"""Profile periods and survival curves: a table worked out by hand, and the laws they promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelkit.plans import ingest, membership


@pytest.fixture
def write(spark, tmp_path):
    """Write a small table whose columns ending in _at are UTC times."""
    def table(name, rows, schema):
        df = spark.createDataFrame(rows, schema)
        times = {c: F.to_timestamp(F.concat(c, F.lit(" UTC"))) for c in df.columns if c.endswith("_at")}
        df.withColumns(times).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return table


def test_survival_by_hand(spark, write):
    write("members", [
        (1, "2026-01-01 00:00:00", "basic"),    # leaves at 10 days
        (2, "2026-01-01 00:00:00", " Basic "),  # leaves at 20 days
        (3, "2026-06-21 00:00:00", "basic"),    # still there at 10 days, when the period ends
        (4, "2025-12-12 00:00:00", "basic"),    # 20 days old when the period begins
        (5, "2026-07-01 00:00:00", "basic"),    # too late
        (6, "2026-06-01 00:00:00", None)],
        "member_id BIGINT, signup_at STRING, plan STRING")
    data = write("member_updates", [
        (1, "2026-01-11 23:59:59", "delete"), (1, "2026-01-11 23:59:59", "delete"),
        (1, "2026-03-01 00:00:00", "delete"), (2, "2026-01-21 00:00:00", " DELETE "),
        (2, "2026-01-05 00:00:00", "upsert"), (3, "2026-07-01 00:00:00", "delete"),
        (4, "2025-12-20 00:00:00", "delete"), (9, "2026-02-01 00:00:00", "delete")],
        "member_id BIGINT, changed_at STRING, op STRING")
    got = membership.member_survival_curve(spark, data).collect()
    assert {(r.plan, r.age_days): (r.at_risk, r.n_left, pytest.approx(r.survival)) for r in got} == {
        ("basic", 0): (3, 0, 1.0), ("basic", 10): (3, 1, 2 / 3), ("basic", 20): (2, 1, 1 / 3),
        (None, 0): (1, 0, 1.0)}


def test_periods_never_overlap_and_open_ones_are_current(spark, odd_dir):
    history = membership.member_profile_history(spark, odd_dir).persist()
    current = ingest.apply_member_updates(spark, odd_dir).select("member_id", "plan", "city")
    still = history.where("valid_to IS NULL").select("member_id", "plan", "city")
    assert still.exceptAll(current).isEmpty() and current.exceptAll(still).isEmpty()
    a, b = history.alias("a"), history.alias("b")
    assert a.join(b, "member_id").where(
        "a.valid_from < b.valid_from AND (a.valid_to IS NULL OR a.valid_to > b.valid_from)").isEmpty()
    assert history.where("valid_to <= valid_from").isEmpty()
    history.unpersist()


def test_unchanged_profiles_make_one_period(spark, write):
    write("members", [(1, "2026-01-01 00:00:00", "basic", None), (2, "2026-01-05 00:00:00", "basic", "X")],
          "member_id BIGINT, signup_at STRING, plan STRING, city STRING")
    data = write("member_updates", [
        (1, "2026-01-02 00:00:00", "upsert", "basic", None), (1, "2026-01-03 00:00:00", "delete", None, None),
        (1, "2026-01-04 00:00:00", "upsert", "basic", None), (1, "2026-01-04 00:00:00", "UPSERT", None, "Z"),
        (2, "2026-01-05 00:00:00", "delete", None, None), (3, "2026-01-06 00:00:00", "upsert", None, None)],
        "member_id BIGINT, changed_at STRING, op STRING, plan STRING, city STRING")
    day = F.dayofmonth(F.to_utc_timestamp("valid_from", F.current_timezone()))
    until = F.dayofmonth(F.to_utc_timestamp("valid_to", F.current_timezone()))
    got = membership.member_profile_history(spark, data).select("member_id", day, until, "plan", "city").collect()
    assert sorted(map(tuple, got)) == [
        (1, 1, 3, "basic", None), (1, 4, None, "basic", None), (3, 6, None, None, None)]
