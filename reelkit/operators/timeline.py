"""Running totals along each key's timeline that stay parallel for very active keys.

A window over a whole key would put all rows of a shared account or a popular ad into one task.
Instead each timeline is cut into chunks (one hour by default).  Rows are summed in order within
their chunk, and what came before it is added from one summary row per chunk, whose number is
bounded by the length of the period, not by activity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def running_totals(rows: DataFrame, key: str, at: str, totals: Sequence[str], tie: Sequence[str] = (),
                   chunk_seconds: int = 3600) -> DataFrame:
    """Replace each of ``totals`` by its sum over the key's rows up to and including this one.

    Rows are ordered by ``at`` (microseconds), then by ``tie``.  Rows with a null key are left out.
    """
    rows = rows.withColumn("_chunk", F.floor(F.col(at) / (chunk_seconds * MICROS_PER_SECOND)))
    inside = Window.partitionBy(key, "_chunk").orderBy(at, *tie).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(key, "_chunk").agg(*[F.sum(c).alias(f"_{c}") for c in totals])
    chunks = chunks.select(key, "_chunk", *[
        F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in totals])
    return (rows.withColumns({c: F.sum(c).over(inside) for c in totals})
            .join(chunks, [key, "_chunk"])
            .withColumns({c: F.col(c) + F.col(f"_{c}") for c in totals})
            .drop("_chunk", *[f"_{c}" for c in totals]))


def totals_before(moments: DataFrame, changes: DataFrame, key: str, at: str,
                  totals: Sequence[str]) -> DataFrame:
    """Add to each of ``moments`` the sums of ``totals`` over the key's changes strictly before it.

    Both frames have ``key`` and ``at`` (microseconds).  Moments and changes are sorted together once,
    so no pair of them is ever formed.
    """
    both = moments.select(key, at, F.struct(*moments.columns).alias("_moment"), F.lit(0).alias("_kind"),
                          *[F.lit(0).cast("bigint").alias(c) for c in totals]).unionByName(
        changes.select(key, at, F.lit(1).alias("_kind"), *[F.col(c).cast("bigint").alias(c) for c in totals]),
        allowMissingColumns=True)
    # A moment comes before the changes of its own instant.
    return (running_totals(both, key, at, totals, tie=["_kind"]).where("_kind = 0")
            .select("_moment.*", *totals))


def change(at: Column, **values: Column | int) -> Column:
    """A change of some totals from the instant ``at`` on, for ``explode``."""
    return F.struct(at.alias("at"), *[
        (v if isinstance(v, Column) else F.lit(v)).cast("bigint").alias(name) for name, v in values.items()])
