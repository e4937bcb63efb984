"""Running streaming queries to completion and writing their results idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything that has landed, then return it."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that replaces ``path`` with the batch: replaying a batch gives the same files."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def trigger_args(available_now: bool, interval: str | None) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval or "30 seconds"}


def start_with_state_partitions(spark, partitions: int | None, start: Callable[[], object]):
    """Start a stateful query with ``partitions`` shuffle/state partitions, then restore the session.

    A streaming query copies the session settings when it starts and keeps the partition count in
    its checkpoint, so this only shapes the new query. Small keyed states (a few models, a handful of
    counters) need few partitions; the default is the cluster's default parallelism.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return start()
    finally:
        spark.conf.set(key, old)
