"""CSV files of any size whose values may span lines, read by several tasks.

A line break ends a record only outside quotes, which a task that starts in the middle of a file
can't see. A first pass therefore counts the quotes of every byte range; their running total, over
one small row per range, tells in which state each range begins. A range then owns the records that
start in it and reads on beyond its end to finish the last. Records are parsed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.session import ship_package
from parley.sources.dialog_files import CHUNK_BYTES, filesystem, list_files

_QUOTE, _BREAK = 0x22, 0x0A
#: Bytes read at a time beyond a range.
_STEP = 1 << 20


def record_ends(data: bytes, inside: bool) -> tuple[np.ndarray, bool]:
    """Positions after the line breaks outside quotes, and whether ``data`` ends inside quotes."""
    raw = np.frombuffer(data, np.uint8)
    odd = np.cumsum(raw == _QUOTE, dtype=np.uint8) % 2 != inside
    return np.flatnonzero((raw == _BREAK) & ~odd) + 1, bool(odd[-1]) if len(odd) else inside


def read_records(file, size: int, start: int, end: int, inside: bool) -> list[bytes]:
    """The records that start in [start, end), without their line breaks; ``inside`` is the state at ``start``."""
    file.seek(max(start - 1, 0))
    before = file.read(1) if start else b"\n"
    data = file.read(end - start)
    ends, state = record_ends(data, inside)
    begins = 0 if before == b"\n" and not inside else int(ends[0]) if len(ends) else len(data)
    if begins >= len(data):
        return []
    parts, at = [data], end
    while at < size and not (len(ends) and ends[-1] == len(data)):
        more = file.read(min(_STEP, size - at))
        if not more:
            raise OSError("file ended early")
        found, state = record_ends(more, state)
        parts.append(more[:found[0]] if len(found) else more)
        at += len(more)
        if len(found):
            break
    whole = b"".join(parts)
    edges = [begins, *ends[ends > begins].tolist()]
    if edges[-1] < len(whole):
        edges.append(len(whole))
    return [whole[a:b].removesuffix(b"\n").removesuffix(b"\r") for a, b in zip(edges, edges[1:])]


def read_csv_records(spark: SparkSession, root: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every record of the CSV files under ``root`` but the header: (rel, chunk_no, record).

    Quotes within quoted values must be doubled. Empty lines are left out, a file that can't be read
    raises, and line breaks within values stay as they are.
    """
    ship_package(spark)
    n = F.greatest(F.ceil(F.col("size") / chunk_bytes), F.lit(1)).cast("long")
    files = list_files(spark, root).where("NOT regexp(rel, '(^|/)[._]')")
    ranges = files.select("path", "rel", "size", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("chunk_no"))
    tasks = max(1, min(ranges.count(), 32 * spark.sparkContext.defaultParallelism))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, _ = filesystem(root)
        for rows in batches:
            found = []
            for row in rows.itertuples():
                with fs.open_input_file(row.path) as file:
                    file.seek(row.chunk_no * chunk_bytes)
                    found.append(file.read(chunk_bytes).count(b'"'))
            yield rows.assign(quotes=found)

    counted = ranges.repartition(tasks).mapInPandas(count, "path string, rel string, size long, chunk_no long, quotes long")
    before = Window.partitionBy("rel").orderBy("chunk_no").rowsBetween(Window.unboundedPreceding, -1)
    known = counted.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, _ = filesystem(root)
        for rows in batches:
            for row in rows.itertuples():
                start = row.chunk_no * chunk_bytes
                with fs.open_input_file(row.path) as file:
                    records = read_records(file, row.size, start, min(start + chunk_bytes, row.size), row.inside)
                records = [r for r in records[0 if start else 1:] if r]
                yield pd.DataFrame({"rel": row.rel, "chunk_no": row.chunk_no, "record": records})

    return (known.repartition(tasks).mapInPandas(read, "rel string, chunk_no long, record binary")
            .withColumn("record", F.col("record").cast("string")))
