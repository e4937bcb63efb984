"""Removal of passages that an earlier document already has, found from fixed blocks of words.

Every document is cut into blocks of words that don't overlap, short enough that any window of full
length contains a whole one. A passage that two documents share therefore shows up where the rolling
windows of one meet a block of the other. Such hits are extended on both sides to windows of full
length, and repeated windows that adjoin form the maximal repeats that are removed.

Texts are held in compressed chunks of whole documents. Chunks compare hashes: each sends its
distinct ones, sorted, to the tasks that hold their ranges and gets back one bit for each. A passage
copied any number of times thus costs one hash per chunk, and pairs of copies are never listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import store
from parley.llm.numbers import pack_numbers, unpack_numbers
from parley.llm.words import hashes, slices, split_words
from parley.session import ship_package

#: Bytes of text in a chunk, about; a longer text has a chunk of its own.
CHUNK = 4 << 20
#: Hashes that one task compares, about.
HELD = 4_000_000
#: Bits of the hashes that find candidates. Whether windows are equal is decided by 96 bits.
ANCHOR_BITS = 48
_NO_ID = -(1 << 63)
_MOST = (1 << 63) - 1

_ASKED = "part long, chunk long, size long, numbers array<binary>"
_ASKED_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
_ANSWERED = "stage int, chunk long, part long, size long, bits binary"


def pack_texts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) in compressed chunks of about ``most`` bytes of text: data, words."""
    def pack(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(rows).combine_chunks())
        words = sum(len(split_words(r.column(1)).start) for r in rows)
        return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()]), pa.array([words])], ["data", "words"])

    held, size = [], 0
    for batch in batches:
        for rows in slices(batch, 1):
            held.append(rows)
            size += rows.nbytes
            if size >= most:
                yield pack(held)
                held, size = [], 0
    if held:
        yield pack(held)


class Anchors(NamedTuple):
    """Distinct block-length windows: their hashes, whether a fixed block is among them and several ids have them.

    Window i of the chunk starts at word ``start[i]`` and has hash ``keys[at[i]]``.
    """
    keys: np.ndarray
    fixed: np.ndarray
    several: np.ndarray
    start: np.ndarray
    at: np.ndarray


class Candidates(NamedTuple):
    """Distinct full windows around hits: two hashes and the smallest document here; ``start`` and ``at`` as in Anchors."""
    keys: np.ndarray
    check: np.ndarray
    least: np.ndarray
    start: np.ndarray
    at: np.ndarray


class Chunk:
    """The words of some documents, with hashes of the windows over them."""

    def __init__(self, data: bytes, window: int):
        with pa.ipc.open_stream(data) as stream:
            ids, texts = stream.read_all().combine_chunks().columns
        self.window, self.block = window, (window + 1) // 2
        self.ids = ids.combine_chunks()
        self.order = self.ids.cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        self.words = split_words(texts.combine_chunks())
        self.hash, = hashes(self.words)
        self.first = np.searchsorted(self.words.doc, np.arange(self.words.texts + 1))

    def windows(self, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``length`` words within one document."""
        n = max(len(self.hash) - length + 1, 0)
        factor, total = np.uint64(0x9E3779B97F4A7C15 + 2 * seed), np.zeros(n, np.uint64)
        for k in range(length):
            total *= factor
            total += self.hash[k:n + k]
            total ^= total >> np.uint64(31)
        doc = self.words.doc
        start = np.flatnonzero(doc[:n] == doc[len(doc) - n:])
        return start, total[start] * factor

    def anchors(self) -> Anchors:
        start, h = self.windows(self.block, 1)
        doc = self.words.doc[start]
        keys, at = np.unique(h >> np.uint64(64 - ANCHOR_BITS), return_inverse=True)
        fixed = np.zeros(len(keys), bool)
        fixed[at[(start - self.first[doc]) % self.block == 0]] = True
        least, most = np.full(len(keys), _MOST), np.full(len(keys), _NO_ID)
        np.minimum.at(least, at, self.order[doc])
        np.maximum.at(most, at, self.order[doc])
        return Anchors(keys, fixed, least != most, start, at)

    def candidates(self, shared: np.ndarray) -> Candidates:
        """Extend the hits: all full windows with an anchor that ``shared`` marks."""
        found = self.anchors()
        hits = np.zeros(len(self.hash) + 1, np.int64)
        hits[found.start[shared[found.at]] + 1] = 1
        hits = np.cumsum(hits)
        start, keys = self.windows(self.window, 2)
        near = hits[start + self.window - self.block + 1] > hits[start]
        check = self.windows(self.window, 3)[1][near] >> np.uint64(32)
        start, keys = start[near], keys[near]
        order = np.lexsort((check, keys))
        new = np.ones(len(keys), bool)
        new[1:] = (np.diff(keys[order]) != 0) | (np.diff(check[order]) != 0)
        at = np.empty(len(keys), np.int64)
        at[order] = np.cumsum(new) - 1
        least = np.full(np.count_nonzero(new), _MOST)
        np.minimum.at(least, at, self.order[self.words.doc[start]])
        return Candidates(keys[order][new], check[order][new], least, start, at)

    def without(self, drop: np.ndarray) -> pa.Table:
        """The documents less the words that the full windows starting at ``drop`` cover."""
        words, n = self.words, len(self.hash)
        edge = np.zeros(n + 1, np.int64)
        edge[drop] += 1
        edge[drop + self.window] -= 1
        gone = np.cumsum(edge)[:n] > 0
        joined = np.zeros(n + 1, bool)
        joined[1:n] = gone[1:] & gone[:-1] & (words.doc[1:] == words.doc[:-1])
        begin, end = np.flatnonzero(gone & ~joined[:n]), np.flatnonzero(gone & ~joined[1:]) + 1
        raw, starts, ends = words.data.tobytes(), words.start, words.end
        kept = []
        for a, b in zip(self.first[:-1], self.first[1:]):
            left = np.flatnonzero(~gone[a:b]) + a
            kept.append(b" ".join([raw[i:j] for i, j in zip(starts[left].tolist(), ends[left].tolist())]))
        origin = self.first[words.doc[begin]]
        runs = pa.StructArray.from_arrays([pa.array(begin - origin), pa.array(end - origin)], ["start", "end"])
        at = np.searchsorted(words.doc[begin], np.arange(words.texts + 1)).astype(np.int32)
        return pa.table({
            "doc_id": self.ids, "n_words": np.diff(self.first),
            "n_removed": np.bincount(words.doc[gone], minlength=words.texts).astype(np.int64),
            "removed": pa.ListArray.from_arrays(pa.array(at), runs),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def _ask(chunk: int, ranges: int, bits: int, keys: np.ndarray, *notes: np.ndarray) -> pa.Table:
    """A row for each range of sorted ``keys`` (``bits`` bits wide), with further numbers on each key."""
    part = (keys >> np.uint64(bits - 32)) * np.uint64(ranges) >> np.uint64(32)
    edges = np.flatnonzero(np.diff(part, prepend=np.uint64(ranges), append=np.uint64(ranges))).tolist()
    rows = [(int(part[a]), chunk, b - a, [pack_numbers(x[a:b]) for x in (keys, *notes)])
            for a, b in zip(edges, edges[1:])]
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, _ASKED_TYPES)], ["part", "chunk", "size", "numbers"])


def _answers(asked: DataFrame, stage: int, mark: Callable[..., np.ndarray]) -> DataFrame:
    """One bit for each key asked about, from ``mark`` over the numbers of all chunks in a range."""
    def answer(rows: pa.Table) -> pa.Table:
        sizes = rows.column("size").to_pylist()
        numbers = [[unpack_numbers(x, n) for x in row] for row, n in zip(rows.column("numbers").to_pylist(), sizes)]
        found = np.split(mark(*map(np.concatenate, zip(*numbers))), np.cumsum(sizes)[:-1])
        return pa.table({"stage": pa.repeat(pa.scalar(stage, pa.int32()), len(rows)),
                         **{c: rows.column(c) for c in ("chunk", "part", "size")},
                         "bits": pa.array([np.packbits(x).tobytes() for x in found])})

    return asked.groupBy("part").applyInArrow(answer, _ANSWERED)


def _bits(answers: pa.Table, stage: int) -> np.ndarray:
    """The answers to one chunk, in the order of its keys."""
    rows = sorted((r["part"], r["size"], r["bits"]) for r in answers.to_pylist() if r["stage"] == stage)
    return np.concatenate([np.zeros(0, bool), *(
        np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool) for _, size, bits in rows)])


def _shared_blocks(keys: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Keys that are a fixed block somewhere (flag 1) and occur in several documents (flag 2, or several chunks)."""
    order = np.argsort(keys, kind="stable")
    begin = np.flatnonzero(np.diff(keys[order], prepend=-1))
    times = np.diff(begin, append=len(keys))
    seen = np.bitwise_or.reduceat(flags[order], begin) | np.where(times > 1, 2, 0)
    found = np.empty(len(keys), bool)
    found[order] = np.repeat(seen == 3, times)
    return found


def _in_smaller(keys: np.ndarray, check: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Windows (keys, check) that another chunk has in a document below ``least``."""
    order = np.lexsort((least, check, keys))
    keys, check, least = keys[order], check[order], least[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (check[1:] != check[:-1])
    found = np.empty(len(keys), bool)
    found[order] = least > least[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    return found


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Documents without the passages of ``window`` or more words that a smaller doc_id has too.

    Words are runs of characters other than space and U+0009-U+000D. A word goes if it lies in
    ``window`` consecutive words that also occur in a document with a smaller id; repeats within one
    document stay. Returns per document: doc_id, n_words, n_removed, removed (maximal runs of removed
    words: start and end, counted in words) and kept_text (the other words, joined by single spaces).

    Null texts have no words. A null id is below every other, and rows that share an id don't remove
    from each other. An empty table gives an empty result. ``docs`` needs doc_id (an integer) and
    text; other columns are ignored.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    ship_package(docs.sparkSession)
    most = CHUNK
    packed = docs.select("doc_id", "text").mapInArrow(lambda rows: pack_texts(rows, most), "data binary, words long")
    chunks = store(packed.withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")
    ranges = 1 + (chunks.agg(F.sum("words")).first()[0] or 0) // HELD
    texts = chunks.select("chunk", "data")

    def ask_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(*batch.columns):
                found = Chunk(data.as_py(), window).anchors()
                yield from _ask(chunk.as_py(), ranges, ANCHOR_BITS, found.keys, found.fixed + 2 * found.several).to_batches()

    def ask_windows(text: pa.Table, answers: pa.Table) -> pa.Table:
        found = Chunk(text.column("data")[0].as_py(), window).candidates(_bits(answers, 1))
        return _ask(text.column("chunk")[0].as_py(), ranges, 64, found.keys, found.check, found.least)

    def remove(text: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(text.column("data")[0].as_py(), window)
        found = chunk.candidates(_bits(answers, 1))
        later = chunk.order[chunk.words.doc[found.start]] > found.least[found.at]
        return chunk.without(found.start[later | _bits(answers, 2)[found.at]])

    shared = store(_answers(texts.mapInArrow(ask_blocks, _ASKED), 1, _shared_blocks), "shared-blocks")
    asked = texts.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(ask_windows, _ASKED)
    answers = shared.unionByName(_answers(asked, 2, _in_smaller))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, removed array<struct<start: long, end: long>>, "
                "kept_text string")
