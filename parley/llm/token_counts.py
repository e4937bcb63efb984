"""Tokens per document in flat token files: a vectorised scan for separators, stitched across blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.common import store
from parley.session import ship_package
from parley.sources.dialog_files import filesystem

BLOCK_IDS = 8 << 20


def _blocks(files: DataFrame, id_bytes: int, block_ids: int) -> DataFrame:
    """(path, block) for every block of every file; sizes are looked up in tasks."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, name = filesystem(path)
                size = fs.get_file_info(name).size or 0
                if size % id_bytes:
                    raise ValueError(f"{path} holds {size} bytes, not whole ids of {id_bytes}")
                blocks = np.arange(-(-size // (id_bytes * block_ids)))
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(blocks), pa.string()), pa.array(blocks)],
                                                 ["path", "block"])

    return files.where("path IS NOT NULL").select("path").distinct().mapInArrow(measure, "path string, block long")


def document_tokens(files: DataFrame, separator: int, id_bytes: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document of flat token files: path, ordinal (from 0), first_token, n_tokens, ended.

    A file is a run of little-endian unsigned ids of ``id_bytes`` bytes without an index, each
    document followed by ``separator``, which isn't counted. Blocks of a file are scanned in
    different tasks; running sums over one small row per block then tell how many documents and ids
    came before, so documents may span any number of blocks. Ids after the last separator make a
    document that has not ``ended``. Empty documents count 0 tokens, empty files have none, and null or
    repeated paths add nothing. ``files`` needs path (a URI or a path every executor can read).
    """
    ship_package(files.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                fs, name = filesystem(path)
                with fs.open_input_file(name) as file:
                    data = file.read_at(id_bytes * block_ids, id_bytes * block_ids * block)
                ids = np.frombuffer(data, f"<u{id_bytes}")
                ends = np.flatnonzero(ids == separator)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([np.diff(ends, prepend=-1) - 1], pa.list_(pa.int64())),
                     pa.array([len(ids) - 1 - (ends[-1] if len(ends) else -1)], pa.int64())],
                    ["path", "block", "counts", "rest"])

    scanned = store(_blocks(files, id_bytes, block_ids).repartition("path", "block").mapInArrow(
        scan, "path string, block long, counts array<long>, rest long"), "token-blocks")
    inner = Window.partitionBy("path").orderBy("block")
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    closes = F.col("closed_here") > 0
    totals = scanned.select("path", "block", F.size("counts").alias("closed_here"), "rest")
    placed = (totals.withColumn("documents", F.coalesce(F.sum("closed_here").over(before), F.lit(0)))
              .withColumn("closed", F.coalesce(F.max(F.when(closes, F.col("block"))).over(before), F.lit(-1)))
              .withColumn("final", F.lead("block").over(inner).isNull()))
    # Ids that earlier blocks left open: their rests since the last block with a separator.
    since = Window.partitionBy("path", "closed").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last_rest = F.last(F.when(closes, F.col("rest")), ignorenulls=True).over(before)
    carry = F.coalesce(last_rest, F.lit(0)) + F.coalesce(F.sum("rest").over(since), F.lit(0))
    carried = placed.withColumn("carry", carry).join(scanned.select("path", "block", "counts"), ["path", "block"])
    whole = F.expr("transform(counts, (n, i) -> named_struct('n', if(i = 0, n + carry, n), 'ended', true))")
    left = F.col("rest") + F.when(closes, 0).otherwise(F.col("carry"))
    tail = F.when(F.col("final") & (left > 0), F.array(F.struct(left.alias("n"), F.lit(False).alias("ended"))))
    start = F.col("block") * block_ids - F.col("carry")
    none = F.array().cast("array<struct<n:bigint,ended:boolean>>")
    rows = carried.select("path", "documents", start.alias("start"),
                          F.posexplode(F.concat(whole, F.coalesce(tail, none))).alias("position", "document"))
    earlier = Window.partitionBy("path", "documents", "start").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("path", (F.col("documents") + F.col("position")).alias("ordinal"),
                       (F.col("start") + F.coalesce(F.sum(F.col("document.n") + 1).over(earlier), F.lit(0))).alias("first_token"),
                       F.col("document.n").alias("n_tokens"), F.col("document.ended").alias("ended"))
