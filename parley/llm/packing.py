"""Packing documents into training sequences along a space-filling curve, so that neighbours are alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import store
from parley.llm.vocabulary import ship_tokenizer, word_encoder
from parley.session import ship_package

DIMENSIONS = 4
#: Bits of each coordinate on the curve.
BITS = 10


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below 2**bits.

    Follows the bit-plane transformation that J. Skilling published in 2004: undo the excess
    rotations from the highest plane down, Gray-encode, then interleave the planes.
    """
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    for plane in range(bits - 1, 0, -1):
        bit, low = 1 << plane, (1 << plane) - 1
        for i in range(n):
            on = (x[:, i] & bit) != 0
            swap = np.where(on, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(on, low, swap)
            x[:, i] ^= swap
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    for plane in range(bits - 1, 0, -1):
        turn ^= np.where(x[:, -1] & (1 << plane), (1 << plane) - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for plane in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[:, i] >> plane & 1)
    return key


def directions(size: int) -> np.ndarray:
    """A random sign for every token id and dimension: the projection of hashed token counts."""
    return np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (size, DIMENSIONS))


def curve_cells(means: np.ndarray) -> np.ndarray:
    """Coordinates from mean projections, spread by a sigmoid over the range of the curve."""
    return np.minimum((1 << BITS) / (1 + np.exp(-8 * means)), (1 << BITS) - 1).astype(np.int64)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, place on the curve and token ids (packed little-endian) of every document."""
    ship_package(docs.sparkSession)
    definition = ship_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        signs = directions(1 << 16)
        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.concatenate([encoder.encode(t.as_py()), end]) for t in part.column(1)]
                means = np.stack([signs[i & 0xFFFF].mean(0) for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(hilbert_keys(curve_cells(means))),
                     pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array(np.full(len(part), encoder.dtype.itemsize, np.int32))],
                    ["doc_id", "curve", "ids", "id_bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, curve long, ids binary, id_bytes int")


class _Sequences:
    """Cuts a stream of documents into sequences; holds no more than the open one."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            n = min(self.length - self.filled, len(ids) - start)
            self.open.append((doc_id, start, ids[start:start + n], len(ids)))
            self.filled += n
            start += n
            if self.filled == self.length:
                yield from self.close(self.length)

    def close(self, size: int) -> Iterator[tuple]:
        """Emit the first ``size`` ids of the open pieces as one sequence."""
        offset, rest = 0, []
        for doc_id, start, ids, total in self.open:
            n = min(len(ids), size - offset)
            if n:
                yield doc_id, start, n, total, self.next_id, offset, ids[:n].astype("<u4").tobytes()
            if n < len(ids):
                rest.append((doc_id, start + n, ids[n:], total))
            offset += n
        self.open, self.filled = rest, self.filled - size
        self.next_id += 1

    def finish(self) -> Iterator[tuple]:
        """The remainder goes to sequences whose lengths are powers of two and need no padding."""
        while self.filled:
            yield from self.close(1 << self.filled.bit_length() - 1)


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut all documents, each followed by ``end_id``, into sequences of ``length`` ids.

    Documents are sorted by the Hilbert key of their projected token counts, so that a sequence
    holds similar ones. The range partitions of that order are packed side by side; what is left at
    the end of each goes to shorter sequences, powers of two, so that nothing is padded. ``length``
    must be a power of two itself.

    Returns one row per piece: doc_id, start (ids of its document before it), length, doc_tokens,
    sequence_id, offset (in the sequence) and ids (binary, little-endian 32 bits each). A null or
    empty text is its end id alone; rows that repeat are packed as often as they occur; an empty
    table gives no pieces. ``docs`` needs doc_id and text.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    coded = store(tokenized(docs, tokenizer, end_id), "token-ids")
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    doc_id = coded.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(length, TaskContext.get().partitionId() << 32)
        kind = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            types = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        rows: list[tuple] = []
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, ids, size in zip(*(batch.column(i) for i in range(3))):
                rows.extend(sequences.add(doc.as_py(), np.frombuffer(ids.as_py(), f"<u{size.as_py()}")))
                if len(rows) >= 1000:
                    yield batch_of(rows)
                    rows = []
        rows.extend(sequences.finish())
        if rows:
            yield batch_of(rows)

    order = ["curve", "doc_id", F.xxhash64("ids")]
    return (coded.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids", "id_bytes")
            .mapInArrow(cut, f"doc_id {doc_id}, start long, length long, doc_tokens long, sequence_id long, "
                             "offset long, ids binary"))
