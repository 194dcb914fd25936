"""k-means with a guaranteed nearest-mean assignment.

MLlib's ``KMeans`` stops when centres move less than a tolerance, so its last
assignment need not be a fixed point.  ``lloyd_fixed_point`` continues the
Lloyd iterations until no point changes cluster: centre means come from one
grouped aggregation (k rows reach the driver), and the reassignment is a JVM
array expression over the features -- no UDF, no per-point driver work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_center(arr: Column, centers: Sequence[Sequence[float]]) -> Column:
    """Index of the centre closest (squared Euclidean) to array column ``arr``; ties to the lower index."""
    options = []
    for i, c in enumerate(centers):
        cv = F.array(*[F.lit(float(x)) for x in c])
        d2 = F.aggregate(F.zip_with(arr, cv, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                         lambda acc, x: acc + x)
        options.append(F.struct(d2.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*options)).getField("i")


def lloyd_fixed_point(df: DataFrame, features: str, cluster: str
                      ) -> tuple[DataFrame, list[list[float]]]:
    """Iterate means and reassignment until stable; returns assignments and centres.

    Centres are renumbered densely over non-empty clusters.  Each round's
    assignment is checkpointed so the plan does not grow with the iterations.
    """
    cur = df.withColumn("_arr", vector_to_array(features)).select("*")
    centers: list[list[float]] = []
    while True:
        rows = (cur.groupBy(cluster).agg(Summarizer.mean(F.col(features)).alias("m"))
                .orderBy(cluster).collect())
        centers = [list(r["m"].toArray()) for r in rows]
        nxt = cur.withColumn("_new", nearest_center(F.col("_arr"), centers).cast("int"))
        old_ids = [r[cluster] for r in rows]
        remap = F.element_at(F.array(*[F.lit(int(x)) for x in old_ids]), F.col("_new") + 1)
        nxt = nxt.withColumn("_new", remap).checkpoint()
        changed = nxt.where(F.col("_new") != F.col(cluster)).limit(1).count()
        cur = nxt.withColumn(cluster, F.col("_new")).drop("_new")
        if changed == 0:
            break
    dense = {old: i for i, old in enumerate(sorted({r for r in old_ids}))}
    mapping = F.create_map(*[x for k, v in dense.items() for x in (F.lit(int(k)), F.lit(v))])
    out = cur.withColumn(cluster, F.element_at(mapping, F.col(cluster)).cast("int")).drop("_arr")
    return out, centers
