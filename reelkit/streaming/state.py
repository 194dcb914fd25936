"""First-arrival de-duplication for streams, kept in the JVM.

Per micro-batch: the earliest copy of each key within the batch is chosen
with a grouped minimum, then keys already emitted by earlier batches are
removed, however long ago that was.  Emitted keys are written in order, so that
files of other key ranges are skipped, and a small batch is broadcast to the rest.
The keys emitted by batch N are written to their own folder, so a batch
replayed after a failure rewrites exactly the same folder and sees the same
rows again.

Copies can land in the same micro-batch, which is why Spark's built-in
``dropDuplicates`` (keeping whichever copy it meets first) is not used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.dedup import first_by
from ..sources.sinks import path_exists

def first_arrival_batches(root: str, key: str, arrival: str,
                          handle: Callable[[DataFrame, int], None],
                          tie_order: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that passes each batch's first arrivals to ``handle``.

    Copies arriving at the same instant are ordered by ``tie_order``, then by
    the remaining columns.
    """
    emitted_root = f"{root}/emitted"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rest = [c for c in batch.columns if c not in (key, arrival)]
        payload = [c for c in tie_order if c in rest] + [c for c in rest if c not in tie_order]
        firsts = first_by(batch, [key], [arrival], payload).persist()
        low, high, n = firsts.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
        if not n:
            firsts.unpersist()
            return
        new = firsts
        if path_exists(spark, emitted_root):
            emitted = StructType([batch.schema[key], StructField("batch", LongType())])
            seen = spark.read.schema(emitted).parquet(emitted_root).where(F.col("batch") < batch_id)
            # Keys emitted long ago are only scanned, in the files whose range the batch reaches; those it has
            # again, never more than its own rows, are all that a shuffle can see.
            again = seen.where(F.col(key).between(low, high)).join(firsts.select(key), key, "left_semi")
            new = firsts.join(again.select(key), key, "left_anti")
        new.select(key).orderBy(key).write.mode("overwrite").parquet(f"{emitted_root}/batch={batch_id}")
        handle(new.select(*batch.columns), batch_id)
        firsts.unpersist()

    return run
