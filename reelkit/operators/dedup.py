"""Keeping one row per key out of re-delivered and re-rated rows.

All of these are one hash-partitioned aggregation on the key with a map-side
partial aggregate, so exact copies collapse before the shuffle.  Picking "the
row with the smallest/largest ordering columns" is done with ``min``/``max`` of
a struct whose leading fields are the ordering columns: ties fall through to
the later fields, so the choice is deterministic whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clean import valid_rating, valid_watch_seconds
from ..functions.time import utc_ts


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             payload: Sequence[str] = (), latest: bool = False) -> DataFrame:
    """One row per ``keys``: the one with the smallest (``latest``: largest) ``order``.

    Returns ``keys + order + payload`` columns.  Remaining ties are broken by
    the payload values, in the given column order.
    """
    cols = [c for c in [*order, *payload] if c not in keys]
    pick = (F.max if latest else F.min)(F.struct(*cols)).alias("_row")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


# Copies of a play received at the same instant are ordered by these columns
# (nulls first), then by any further requested columns.
PLAY_TIE_ORDER = ("started_at", "watch_seconds", "member_id", "movie_id")


def distinct_plays(plays: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """One row per ``play_id``: its earliest-received copy, with all of ``cols``.

    Copies of a play may differ in any column, so the whole earliest copy is
    kept; the returned frame has ``play_id``, ``received_at`` and ``cols``.
    """
    payload = [c for c in dict.fromkeys(cols) if c not in ("play_id", "received_at")]
    return first_by(plays, ["play_id"], ["received_at"], payload)


def valid_plays(plays: DataFrame, cols: Sequence[str], start: str | None = "2026-01-01",
                end: str | None = None, members_only: bool = False) -> DataFrame:
    """Distinct plays that are usable for activity metrics.

    A play counts when its earliest copy has ``started_at`` from ``start`` up
    to its ``received_at`` (and before ``end`` when given) and a watch time of
    0 to 86400 seconds.  Copies of a play need not agree, so every condition
    applies to the kept copy, after de-duplication: filtering copies first
    could promote a later copy of a play whose earliest copy is unusable.
    Only the needed columns are read, and the de-duplication is one hash
    aggregation with a map-side partial step.
    """
    cond = valid_watch_seconds("watch_seconds") & (F.col("started_at") <= F.col("received_at"))
    if start:
        cond = cond & (F.col("started_at") >= utc_ts(start))
    if end:
        cond = cond & (F.col("started_at") < utc_ts(end))
    if members_only:
        cond = cond & F.col("member_id").isNotNull()
    return distinct_plays(plays, [*PLAY_TIE_ORDER, *cols]).where(cond)


def current_ratings(ratings: DataFrame, before: str | None = None) -> DataFrame:
    """The current rating of every (member, title): the latest valid rating.

    Invalid ratings (null, off the half-star scale) are ignored; among ratings
    at the same latest instant the larger wins.  ``before`` keeps only ratings
    made strictly before that UTC date, for point-in-time features.
    """
    cond = valid_rating("rating")
    if before:
        cond = cond & (F.col("rated_at") < utc_ts(before))
    return first_by(ratings.where(cond), ["member_id", "movie_id"],
                    ["rated_at", "rating"], latest=True)
