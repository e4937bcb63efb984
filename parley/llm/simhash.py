"""SimHash near-duplicates: an inverted index over positional bytes of 64-bit fingerprints with count filtering.

A fingerprint is eight bytes. Fingerprints that differ in at most d bits differ in at most d bytes,
so two linked ones share at least 8 - d bytes at the same position (the guaranteed minimum).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import split_large_groups, store
from parley.llm.components import components
from parley.llm.links import forest
from parley.session import ship_package

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
#: Largest part of a posting list that one task compares with another part.
PART = 4096
#: Postings that a task compares at a time, in whole lists or parts.
COMPARED = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text over its ``shingle``-word shingles, repeats included.

    A-Z are lower-cased; words are runs of characters other than space and U+0009-U+000D. A text of
    fewer words is one shingle; one without words (or null) has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[:len(words) - last].tolist(),
                                                                 ends[last:].tolist())], dtype="<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, ``code`` (the fingerprint as a signed 64-bit integer) and a hash of the text of every document."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64)), batch.column(2)],
                                             ["doc_id", "code", "text_hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        encode, f"doc_id {kind}, code long, text_hash long")


def index_keys(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``shared`` of the eight positions contain one of them.

    Sets of one position fewer than guaranteed make short posting lists; the positions lie on a
    ring of three groups, and a set within one group or with all but one in a group and one in
    the next suffices for four shared bytes. Other minimums use every set of that size.
    """
    if shared != 4:
        return list(combinations(range(8), min(shared, 4)))
    group = (0, 0, 0, 1, 1, 1, 2, 2)
    keys = []
    for key in combinations(range(8), 3):
        a, b, c = sorted(group[i] for i in key)
        if a == b == c or (a == b and c == (a + 1) % 3) or (b == c and a == (b + 1) % 3):
            keys.append(key)
    return keys


def _near(codes: np.ndarray, runs: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal index keys: pairs that share enough bytes and differ in few enough bits."""
    left, right = [], []
    at, step = np.arange(len(codes) - 1), 1
    while len(at):
        at = at[at + step < len(codes)]
        at = at[runs[at] == runs[at + step]]
        differ = codes[at] ^ codes[at + step]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        hit = shared >= 8 - distance
        hit[hit] = np.bitwise_count(differ[hit]) <= distance
        left.append(at[hit])
        right.append(at[hit] + step)
        if sum(map(len, left)) > 1 << 20:
            a, b = forest(np.concatenate(left), np.concatenate(right))
            left, right = [a], [b]
        step += 1
    if not left:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return forest(np.concatenate(left), np.concatenate(right))


def runs_of_cells(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``size`` rows; rows with equal values in the first three columns stay together."""
    held, n = [], 0
    for batch in batches:
        if n >= size and len(batch):
            rows = pa.Table.from_batches([*held, batch])
            names = np.stack([rows.column(i).to_numpy() for i in range(3)])
            new = np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1
            if len(new):
                yield rows.slice(0, new[-1])
                rows = rows.slice(new[-1])
            held, n = rows.to_batches(), len(rows)
        else:
            held.append(batch)
            n += len(batch)
    if n:
        yield pa.Table.from_batches(held)


def link_codes(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in ``code`` at most ``distance`` bits apart.

    Every pair of that kind is examined; of the links within one part of the index only a spanning
    forest is returned, so a dense group gives as many links as it has members. ``distance`` may be
    0 to 7. Long posting lists are cut into parts that meet pairwise in different tasks.
    """
    if not 0 <= distance < 8:
        raise ValueError("distance must lie between 0 and 7")
    ship_package(codes.sparkSession)
    keys = index_keys(8 - distance)
    masks = [sum(0xFF << 8 * i for i in key) for key in keys]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    postings = codes.select("code", F.explode(lists).alias("key"))
    cells = split_large_groups(postings, "key", "code", PART)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_cells(batches, COMPARED):
            key, cell_a, cell_b, code = (c.to_numpy() for c in rows.columns)
            new = (np.diff(key) != 0) | (np.diff(cell_a) != 0) | (np.diff(cell_b) != 0)
            a, b = _near(code.view(np.uint64), np.concatenate(([0], np.cumsum(new))), distance)
            yield pa.RecordBatch.from_arrays([pa.array(code[a]), pa.array(code[b])], ["a", "b"])

    return (cells.select("key", "cell_a", "cell_b", "code").repartition("key", "cell_a", "cell_b")
            .sortWithinPartitions("key", "cell_a", "cell_b")
            .mapInArrow(compare, "a long, b long").distinct())


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The fingerprints of ``docs`` with component_id."""
    coded = store(fingerprints(docs, shingle), "fingerprints")
    distinct = coded.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    roots = components(link_codes(distinct, distance))
    grouped = store(distinct.join(roots, F.col("code") == F.col("node"), "left")
                    .select("code", "first_id", F.coalesce("root", "code").alias("root")), "simhash-groups")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = (grouped.withColumnRenamed("root", "_root").join(smallest, F.col("_root") == F.col("root"))
             .select(F.col("code").alias("_code"), "component_id"))
    return coded.join(named, F.col("code") == F.col("_code")).drop("_code")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; component_id
    is the smallest doc_id that links reach, itself included. Null and wordless texts have
    fingerprint 0 and are linked like any other. Ids that repeat give a row each; a document with a
    null id has the component of its fingerprint. An empty table gives an empty result. ``docs`` needs
    doc_id and text.
    """
    return _grouped(docs, shingle, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without those that have a near-duplicate with a smaller doc_id in their group.

    Columns are kept as they are. Documents with a null id stay. Of different texts with one id, only
    those with such a near-duplicate go. An empty table stays empty.
    """
    drop = _grouped(docs, shingle, distance).where(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("_dropped"), F.col("text_hash").alias("_text_hash")).distinct()
    same = (docs["doc_id"] == drop["_dropped"]) & (F.xxhash64(docs["text"]) == drop["_text_hash"])
    return docs.join(drop, same, "left_anti")
