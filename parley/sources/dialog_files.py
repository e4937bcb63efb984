"""Raw dialogue file trees: list every file, read it in newline-aligned byte ranges, parse turn lines.

Spark's file sources skip names starting with '_' or '.' and drop a leading byte-order mark, and
both carry meaning here, so files are read as plain bytes through ``pyarrow.fs`` inside tasks. A
file larger than ``chunk_bytes`` is cut into byte ranges; each range owns the lines that start in
it. Line numbers need the newline count of all earlier ranges of the same file: those counts come
from a first, content-free pass over multi-range files only, summed over a table of one small row
per range, and are joined to the range descriptors before any content is read. Decoding, line
splitting, stripping and field splitting are native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from time import time_ns

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.text import strip_ws
from parley.session import checkpoint_root, ship_package

CHUNK_BYTES = 64 * 1024 * 1024
# Bytes that a task collects from short files before it hands them on, each file counting FILE_BYTES more.
FRAME_BYTES = 4 * 1024 * 1024
FILE_BYTES = 1024
LISTING_SCHEMA = "path string, rel string, size long"
CHUNK_COLUMNS = ["rel", "chunk_no", "first_line_no", "data", "failed"]
# Seconds for which a folder's modification time may still stand for several changes.
SETTLED = 2
# Upper bound of read tasks for each core; beyond it a task reads several ranges, one after another.
RANGE_WAVES = 32


def filesystem(uri: str):
    """(pyarrow filesystem, path) for a local path or a URI.

    Hadoop-qualified local paths (``file:/x`` or ``file:///x``) are local files; Hadoop's s3a://
    and s3n:// names map to s3://.
    """
    import os

    from pyarrow import fs as pafs
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    for hadoop_scheme in ("s3a://", "s3n://"):
        if uri.startswith(hadoop_scheme):
            uri = "s3://" + uri[len(hadoop_scheme):]
    return pafs.FileSystem.from_uri(uri)


def walk(spark: SparkSession, root: str, seen: DataFrame | None = None) -> DataFrame:
    """What lies under ``root`` at any depth, whatever its name: rows (kind, path, rel, size, modified).

    The tree is walked level by level, each folder listed by a task. Files and folders have a row
    each, and every folder that was listed one more of kind ``state`` with its modification time.
    With these as ``seen`` (path, modified), a later walk lists only folders that have changed since or
    are new. A folder without a time, as in object stores, or changed within SETTLED seconds of its
    listing is listed again. Levels are checkpointed, so later uses of the result don't list again. A
    root that doesn't exist raises.
    """
    from pyarrow import fs as pafs
    ship_package(spark)
    checkpoint_root(spark)
    fs, base = filesystem(root)
    base = base.rstrip("/")
    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        raise FileNotFoundError(root)

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lfs, _ = filesystem(root)
        for pdf in batches:
            for folder, known in zip(pdf["path"], pdf["modified"]):
                time = lfs.get_file_info(folder).mtime_ns
                if time is not None and known == str(time):
                    continue
                settled = time is not None and time < time_ns() - SETTLED * 10**9
                found = lfs.get_file_info(pafs.FileSelector(folder, recursive=False, allow_not_found=True))
                kinds = ["folder" if i.type == pafs.FileType.Directory else "file" for i in found]
                yield pd.DataFrame({
                    "kind": [*kinds, "state"], "path": [*(i.path for i in found), folder],
                    "rel": [*(i.path[len(base):].lstrip("/") for i in found), None],
                    "size": pd.array([*(i.size for i in found), None], dtype="Int64"),
                    "modified": [*(None for _ in found), str(time) if settled else None]})

    folders = spark.createDataFrame([(base, None)], "path string, modified string")
    if seen is not None:
        seen = seen.select("path", "modified").checkpoint()
        folders = folders.join(seen, "path", "left_anti").union(seen).repartition(spark.sparkContext.defaultParallelism)
    levels = []
    while not folders.isEmpty():
        level = folders.mapInPandas(entries, f"kind string, {LISTING_SCHEMA}, modified string").checkpoint()
        levels.append(level)
        folders = level.where("kind = 'folder'").select("path", "modified")
        if seen is not None:
            folders = folders.join(seen, "path", "left_anti")
        folders = folders.repartition(spark.sparkContext.defaultParallelism)
    return reduce(DataFrame.unionByName, levels)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` at any depth, whatever its name: (path, rel, size)."""
    return walk(spark, root).where("kind = 'file'").select("path", "rel", "size")


def _read_range(fs, path: str, size: int, start: int, end: int) -> bytes:
    """Bytes of the lines that start in [start, end) of a file that held ``size`` bytes when listed."""
    block = 1 << 20
    with fs.open_input_file(path) as f:
        if f.size() < size:
            raise OSError(f"{path} is shorter than when it was listed")
        first = start
        if start > 0:
            pos = start - 1
            f.seek(pos)
            while True:
                buf = f.read(min(block, size - pos))
                if not buf:
                    return b""
                i = buf.find(b"\n")
                if i >= 0:
                    first = pos + i + 1
                    break
                pos += len(buf)
        if first >= end:
            return b""
        f.seek(first)
        parts = [f.read(end - first)]
        pos = end
        while pos < size and not parts[-1].endswith(b"\n"):
            buf = f.read(min(block, size - pos))
            if not buf:
                raise OSError(f"{path} ended early")
            parts.append(buf[: buf.find(b"\n") + 1] or buf)
            pos += len(buf)
        return b"".join(parts)


def _ranges(files: DataFrame, chunk_bytes: int) -> DataFrame:
    n = F.greatest(F.ceil(F.col("size") / chunk_bytes), F.lit(1)).cast("long")
    return files.select("path", "rel", "size", n.alias("n_chunks"),
                        F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("chunk_no"))


def _spread(ranges: DataFrame, tasks: int) -> DataFrame:
    """Deal ranges over ``tasks`` tasks: their rows are tiny, so Spark would read them all in one."""
    return ranges.repartition(tasks)


def read_chunks(spark: SparkSession, root: str, chunk_bytes: int = CHUNK_BYTES,
                listing: DataFrame | None = None) -> DataFrame:
    """Chunks of every file: (rel, chunk_no, first_line_no, data binary, failed boolean).

    Empty files give one empty chunk. A file with any unreadable range gives a single chunk 0 with
    ``failed`` set and no data, so a file is either read whole or not at all. ``listing`` (path, rel,
    size) restricts the read to given files, e.g. the new files of a stream; it is read several
    times and should be stored.
    """
    ship_package(spark)
    files = (listing if listing is not None else list_files(spark, root)).select("path", "rel", "size")
    n_files, n_bytes = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    parallelism = spark.sparkContext.defaultParallelism
    tasks = max(1, min(n_files, parallelism), min(-(-n_bytes // chunk_bytes), RANGE_WAVES * parallelism))
    ranges = _ranges(files, chunk_bytes)

    def read_range(fs, row) -> bytes:
        start = row.chunk_no * chunk_bytes
        return _read_range(fs, row.path, row.size, start, min(start + chunk_bytes, row.size))

    def count_newlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, _ = filesystem(root)
        for pdf in batches:
            counts = []
            for row in _rows(pdf):
                try:
                    counts.append(read_range(fs, row).count(b"\n"))
                except OSError:
                    counts.append(None)
            yield pd.DataFrame({"rel": pdf["rel"], "chunk_no": pdf["chunk_no"], "n_nl": pd.array(counts, dtype="Int64")})

    newlines = _spread(ranges.where(F.col("n_chunks") > 1), tasks).mapInPandas(
        count_newlines, "rel string, chunk_no long, n_nl long")
    of_file = Window.partitionBy("rel")
    before = of_file.orderBy("chunk_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = newlines.select("rel", "chunk_no", (F.coalesce(F.sum("n_nl").over(before), F.lit(0)) + 1).alias("first_line_no"),
                              F.bool_or(F.col("n_nl").isNull()).over(of_file).alias("failed"))
    described = (ranges.join(offsets, ["rel", "chunk_no"], "left")
                 .withColumn("first_line_no", F.coalesce("first_line_no", F.lit(1)).cast("long"))
                 .withColumn("failed", F.coalesce("failed", F.lit(False)))
                 .where(~F.col("failed") | (F.col("chunk_no") == 0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, _ = filesystem(root)

        def chunks() -> Iterator[tuple]:
            for pdf in batches:
                for row in _rows(pdf):
                    data = None
                    if not row.failed:
                        try:
                            data = read_range(fs, row)
                        except OSError:
                            # All ranges of a longer file were readable while lines were counted: try the task again.
                            if row.n_chunks > 1:
                                raise
                    yield row.rel, row.chunk_no, row.first_line_no, data, data is None

        yield from _frames(chunks())

    return _spread(described, tasks).mapInPandas(
        read, "rel string, chunk_no long, first_line_no long, data binary, failed boolean")


def _frames(chunks: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    """Chunks in frames that end once they hold FRAME_BYTES, so a worker never has much more than one range."""
    out: list[tuple] = []
    held = 0
    for chunk in chunks:
        out.append(chunk)
        held += len(chunk[3] or b"") + FILE_BYTES
        if held >= FRAME_BYTES:
            yield pd.DataFrame(out, columns=CHUNK_COLUMNS)
            out, held = [], 0
    if out:
        yield pd.DataFrame(out, columns=CHUNK_COLUMNS)


def _rows(pdf: pd.DataFrame):
    return pdf.itertuples(index=False)


def parse_turn_lines(chunks: DataFrame) -> DataFrame:
    """One turn per non-blank line: decode (invalid UTF-8 becomes U+FFFD), split at '\\n', strip
    Unicode whitespace, split on tabs into timestamp, speaker, addressee and the rest as message."""
    text = F.make_valid_utf8(F.col("data").cast("string"))
    lines = chunks.where(~F.col("failed")).select(
        "rel", "first_line_no", F.posexplode(F.split(text, "\n", -1)).alias("pos", "raw"))
    stripped = lines.select(F.col("rel").alias("dialogue_id"),
                            (F.col("first_line_no") + F.col("pos")).alias("line_no"),
                            strip_ws("raw").alias("line")).where(F.col("line") != "")
    parts = F.split(F.col("line"), "\t", 4)
    field = [F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit("")) for i in (1, 2, 3, 4)]
    return stripped.select("dialogue_id", "line_no", field[0].alias("timestamp"), field[1].alias("speaker"),
                           field[2].alias("addressee"), field[3].alias("message"))


def _text(chunks: DataFrame):
    return F.make_valid_utf8(F.col("data").cast("string"))


def lines_per_chunk(chunks: DataFrame) -> DataFrame:
    """Add ``n_lines``: the non-blank lines of each chunk (0 for an unreadable one), without exploding."""
    lines = F.split(_text(chunks), "\n", -1)
    n = F.size(F.filter(lines, lambda line: strip_ws(line) != ""))
    return chunks.withColumn("n_lines", F.when(F.col("failed"), F.lit(0)).otherwise(n).cast("long"))


def ingest_report(chunks: DataFrame) -> DataFrame:
    """Files found, turn lines parsed, and files that could not be read, as one row in one pass.

    Every file has exactly one chunk 0, so files are counted there without a distinct; an unreadable
    file has no other chunk.
    """
    first = F.col("chunk_no") == 0
    return lines_per_chunk(chunks).agg(
        F.count_if(first).alias("n_files"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.count_if(first & F.col("failed")).alias("n_failed"),
    )
