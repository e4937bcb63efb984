"""Logs of a stream that stay quick to read: one folder per batch, merged into runs of FAN, FAN², ... batches.

A log is a folder of runs ``run=<start>-<end>``, each with the rows of the batches from ``start`` up to
but without ``end``. Which runs are merged follows from the batch number alone, so that a reader knows
the few runs that cover all batches without listing the log, and a batch that is repeated after a stop
writes the same ones. Each row is merged once per level. A run that lies within a longer one is no
longer read and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parley.sources.split_folders import exists, folder_names

#: Runs that are merged into one of the next level.
FAN = 16


def folder(log: str, start: int, end: int) -> str:
    return f"{log}/run={start}-{end}"


def covering(end: int, start: int = 0) -> list[tuple[int, int]]:
    """The longest runs that together hold the batches from ``start`` to before ``end``."""
    found = []
    while start < end:
        size = 1
        while start % (size * FAN) == 0 and start + size * FAN <= end:
            size *= FAN
        found.append((start, start + size))
        start += size
    return found


def read(spark: SparkSession, log: str, schema: str, runs: list[tuple[int, int]]) -> DataFrame:
    """The rows of the given runs; columns that folders within a run are named for are read as well."""
    if not runs:
        return spark.createDataFrame([], schema)
    paths = [folder(log, *run) for run in runs]
    return spark.read.option("basePath", log).schema(f"{schema}, run string").parquet(*paths).drop("run")


def merge(spark: SparkSession, log: str, schema: str, batch: int, fold: Callable[[DataFrame], DataFrame],
          by: tuple[str, ...] = ()) -> None:
    """Write the merged runs that end just before ``batch``, the short ones first, unless they are complete.

    ``fold`` reduces the rows of several runs to those still needed.
    """
    size = FAN
    while batch and batch % size == 0:
        start, part = batch - size, size // FAN
        own = folder(log, start, batch)
        if not exists(spark, f"{own}/_SUCCESS"):
            rows = read(spark, log, schema, [(at, at + part) for at in range(start, batch, part)])
            fold(rows).write.mode("overwrite").partitionBy(*by).parquet(own)
        size *= FAN


def stored(spark: SparkSession, log: str) -> list[tuple[int, int]]:
    """Runs that hold all batches whose rows are complete. The last batch is not in a merged run yet."""
    ends = {int(name.rpartition("-")[2]) for name in folder_names(spark, log)} if exists(spark, log) else set()
    last = max(ends, default=0)
    if last and not exists(spark, f"{folder(log, last - 1, last)}/_SUCCESS"):
        last -= 1
    return [*covering(last - 1), (last - 1, last)] if last else []
