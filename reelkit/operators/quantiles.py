"""Exact quantiles without holding a group's values in one buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which grows without bound for a continuous column.  Here
each needed rank is first bracketed by ``percentile_approx`` (whose rank error
is at most n / accuracy), the bracket is verified with exact counts (falling
back to the whole range if it does not hold), and only the distinct values
inside the brackets are ranked: about 4n / accuracy values per rank, spread
over one window partition per (group, rank).  Linear interpolation at
p * (n - 1) of the sorted values, as in the usual exact definition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: str | None = None,
                    accuracy: int = 10000) -> dict:
    """{group: [quantile per prob]} (group None when ``by`` is None); nulls are ignored.

    A group without values gets None for every quantile.
    """
    spark = df.sparkSession
    keys = [by] if by else []
    base = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not by:
        base = base.withColumn("_g", F.lit(0))
        by = "_g"
    base = base.select(F.col(by).alias("_g"), "_v")

    counts = {r["_g"]: int(r["n"]) for r in base.groupBy("_g").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Ranks (0-based) needed per group: floor and ceil of p * (n - 1).
    need = {g: sorted({int(math.floor(p * (n - 1))) for p in probs}
                      | {int(math.ceil(p * (n - 1))) for p in probs}) for g, n in counts.items()}
    slack = {g: math.ceil(n / accuracy) + 1 for g, n in counts.items()}
    ask = sorted({min(1.0, max(0.0, (r + d * slack[g]) / max(n, 1)))
                  for g, n in counts.items() for r in need[g] for d in (-2, 2)})
    approx = {r["_g"]: list(r["a"]) for r in base.groupBy("_g").agg(
        F.percentile_approx("_v", ask, accuracy).alias("a")).collect()}

    brackets = []
    for g, ranks in need.items():
        n = counts[g]
        for r in ranks:
            lo = approx[g][ask.index(min(1.0, max(0.0, (r - 2 * slack[g]) / max(n, 1))))]
            hi = approx[g][ask.index(min(1.0, max(0.0, (r + 2 * slack[g]) / max(n, 1))))]
            brackets.append((g, r, float(lo), float(hi)))
    if not brackets:
        return {g: [None] * len(probs) for g in counts} if counts else {None: [None] * len(probs)}

    schema = f"_g {base.schema['_g'].dataType.simpleString()}, _r BIGINT, _lo DOUBLE, _hi DOUBLE"
    bounds = spark.createDataFrame(brackets, schema)
    # The bracket table has one row per (group, rank): small by construction.
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    checks = (base.join(F.broadcast(bounds), "_g")
              .groupBy("_g", "_r", "_lo", "_hi")
              .agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("below"),
                   F.count(F.when(inside, 1)).alias("within")).collect())
    verified = []
    for c in checks:
        ok = c["below"] <= c["_r"] < c["below"] + c["within"]
        lo, hi = (c["_lo"], c["_hi"]) if ok else (-math.inf, math.inf)
        below = c["below"] if ok else 0
        verified.append((c["_g"], c["_r"], lo, hi, below))
    bounds = spark.createDataFrame(verified, schema + ", _below BIGINT")

    per_value = (base.join(F.broadcast(bounds), "_g").where(inside)
                 .groupBy("_g", "_r", "_below", "_v").agg(F.count(F.lit(1)).alias("k")))
    w = Window.partitionBy("_g", "_r").orderBy("_v")
    upto = F.col("_below") + F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (per_value.withColumn("_upto", upto)
              .where((F.col("_upto") - F.col("k") <= F.col("_r")) & (F.col("_r") < F.col("_upto")))
              .select("_g", "_r", "_v").collect())
    at = {(p["_g"], p["_r"]): p["_v"] for p in picked}

    out = {}
    for g, n in counts.items():
        qs = []
        for p in probs:
            pos = p * (n - 1)
            a, b = int(math.floor(pos)), int(math.ceil(pos))
            va, vb = at[(g, a)], at[(g, b)]
            qs.append(va + (vb - va) * (pos - a))
        out[None if keys == [] else g] = qs
    return out
