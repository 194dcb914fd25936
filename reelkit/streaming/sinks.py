"""Sinks and triggers for the streaming jobs.

All jobs use ``foreachBatch`` with outputs that are a pure function of the
micro-batch and of earlier batches' outputs, written under the batch id:

* append sinks write batch N to their own folder ``batch=N`` (overwritten
  if the batch is replayed after a failure), so every row lands once;
* merged tables (running totals, current ratings, windowed counts) take batch N
  by rewriting the buckets it touches, from the latest version below N, so a
  replayed batch is never applied twice.

The query's checkpoint records which batches are done; a restarted query
continues after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.buckets import BucketTable
from ..sources.sinks import path_exists
from .state import first_arrival_batches

# Folder segment naming the layout of checkpoints and state tables; a change
# of a job's state layout bumps it, so old checkpoints are never resumed by
# a job that cannot read them.
STATE_LAYOUT = "layout4"


@dataclass
class StreamJob:
    stream: DataFrame
    root: str
    handle: Callable[[DataFrame, int], None]
    read_result: Callable[[], DataFrame]


def append_handler(spark: SparkSession, root: str, schema: StructType | str | None,
                   transform: Callable[[DataFrame], DataFrame] = lambda df: df):
    """(handler, reader) of an append-only sink made of per-batch folders."""
    data = f"{root}/data"

    def handle(df: DataFrame, batch_id: int) -> None:
        transform(df).write.mode("overwrite").parquet(f"{data}/batch={batch_id}")

    def read() -> DataFrame:
        if not path_exists(spark, data):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(data).drop("batch")

    return handle, read


def merging_handler(table: BucketTable, merge: Callable[[DataFrame, DataFrame], DataFrame],
                    summarize: Callable[[DataFrame], DataFrame] = lambda df: df):
    """(handler, reader) of a table that takes each batch by merging it into the buckets it touches.

    ``summarize`` turns a batch into what ``merge`` adds to the current rows.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        table.merge(summarize(df), merge, version=batch_id + 1)

    return handle, table.read


def run_stream(job: StreamJob, first_arrival: tuple[str, str] | None = None,
               available_now: bool = True, tie_order: tuple[str, ...] = ()) -> DataFrame:
    """Run a stream over all available input, resuming from its checkpoint, and
    return the sink's current content.

    With ``first_arrival = (key, arrival)``, each batch is first reduced to
    the earliest copy of every key not emitted before.
    """
    handle = job.handle
    if first_arrival:
        handle = first_arrival_batches(job.root, first_arrival[0], first_arrival[1], handle,
                                       tie_order=tie_order)
    writer = (job.stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{job.root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()
    return job.read_result()
