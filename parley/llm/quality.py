"""Quality scores: random-indexing word vectors pooled per document, then a small calibrated network."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import id_remainder
from parley.llm.learning import Adam, sample_features, score_texts, sigmoid
from parley.llm.words import hashes, slices, split_words
from parley.session import ship_package

#: Word vectors are kept for hashed words and for hashed word shapes; DIMENSIONS numbers each.
WORDS, SHAPES, DIMENSIONS = 8192, 2048, 32
HIDDEN = 24
#: Bytes of text scored at once. Word positions and vectors take about a hundred times as much.
SCORED_BYTES = 1 << 18

#: Classes of bytes in a word shape: capitals, small letters, digits and parts of other letters; the rest stay.
_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[48:58], _SHAPE[128:] = 65, 97, 48, 97


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Text number, word term and shape term of every word.

    A shape is the class of the first two and the last two bytes; a word equal to the one before it
    has a shape of its own.
    """
    words = split_words(texts)
    if not len(words.start):
        empty = np.empty(0, np.int64)
        return empty, empty, empty, words.texts
    code = hashes(words)[0]
    shape, last = _SHAPE[words.data], words.end - 1
    ends = shape[words.start] | shape[np.minimum(words.start + 1, last)] << 8 | \
        shape[np.maximum(last - 1, words.start)] << 16 | shape[last] << 24
    ends = 1 + (ends * np.uint32(0x9E3779B1) >> np.uint32(8)) % (SHAPES - 1)
    again = np.zeros(len(code), bool)
    again[1:] = (code[1:] == code[:-1]) & (words.doc[1:] == words.doc[:-1])
    return (words.doc, (code % WORDS).astype(np.int64), WORDS + np.where(again, 0, ends).astype(np.int64), words.texts)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Random indexing: two places and signs for every term."""
    rng = np.random.default_rng(3)
    return rng.integers(0, DIMENSIONS, (2, WORDS + SHAPES)), rng.choice([-1.0, 1.0], (2, WORDS + SHAPES))


def context_sums(texts: pa.Array) -> np.ndarray:
    """For every term, the sum of the index vectors of the terms next to it."""
    places, signs = _index_vectors()
    doc, word, shape, _ = terms(texts)
    total = np.zeros((WORDS + SHAPES) * DIMENSIONS)
    together = np.flatnonzero(doc[1:] == doc[:-1])
    for own in (word, shape):
        for near in (word, shape):
            for a, b in ((own[together], near[together + 1]), (own[together + 1], near[together])):
                for place, sign in zip(places, signs):
                    total += np.bincount(a * DIMENSIONS + place[b], sign[b], len(total))
    return total.reshape(-1, DIMENSIONS)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all terms from their neighbours in every document.

    Each task sums over its documents; the table has a fixed size, so little is shuffled.
    """
    ship_package(docs.sparkSession)
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WORDS + SHAPES, DIMENSIONS))
        for batch in batches:
            for part in slices(batch, 0):
                total += context_sums(part.column(0))
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in total[seen].astype(np.int64).T)],
                                         ["term", *names])

    sums = (docs.select("text").mapInArrow(add, ", ".join(["term long", *(f"{n} long" for n in names)]))
            .groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    vectors = np.zeros((WORDS + SHAPES, DIMENSIONS), np.float32)
    vectors[sums["term"].to_numpy(np.int64)] = sums[names].to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word and mean shape vector of each text; zeros without words."""
    doc, word, shape, n = terms(texts)
    out = np.zeros((n, 2 * DIMENSIONS), np.float32)
    if len(doc):
        first = np.flatnonzero(np.diff(doc, prepend=-1))
        size = np.diff(first, append=len(doc))[:, None]
        out[doc[first], :DIMENSIONS] = np.add.reduceat(vectors[word], first) / size
        out[doc[first], DIMENSIONS:] = np.add.reduceat(vectors[shape], first) / size
    return out


class Network(NamedTuple):
    """Two layers over standardised inputs; ``scale`` is the inverse temperature."""
    mean: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    scale: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.spread @ self.w1 + self.b1) @ self.w2 + self.b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.logits(x))


def fit(x: np.ndarray, label: np.ndarray, steps: int = 500) -> Network:
    """Train on four fifths of the rows and set the temperature on the others."""
    rng = np.random.default_rng(5)
    share = (label.sum() + 0.5) / (len(label) + 1)
    w1 = rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)).astype(np.float32)
    b1, w2 = np.zeros(HIDDEN, np.float32), np.zeros(HIDDEN, np.float32)
    b2 = np.array([np.log(share / (1 - share))], np.float32)
    if not 0 < label.sum() < len(label):
        return Network(np.float32(0), np.float32(1), w1, b1, w2, b2, 1.0)
    model = Network(x.mean(0), x.std(0) + 1e-3, w1, b1, w2, b2, 1.0)
    aside = np.arange(len(x)) % 5 == 4
    z, y = ((x - model.mean) / model.spread)[~aside], label[~aside]
    adam = Adam([w1, b1, w2, b2], 0.01)
    for _ in range(steps):
        h = np.tanh(z @ w1 + b1)
        error = ((sigmoid(h @ w2 + b2) - y) / len(y)).astype(np.float32)
        back = error[:, None] * w2 * (1 - h * h)
        adam.update([z.T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum(keepdims=True)])
    if not aside.any():
        return model
    logits, truth = model.logits(x[aside]), label[aside]
    scales = np.geomspace(0.1, 4, 40)
    loss = [np.logaddexp(0, np.where(truth == 1, -s, s) * logits).mean() for s in scales]
    return model._replace(scale=float(scales[int(np.argmin(loss))]))


def quality_scorer(docs: DataFrame, labels: DataFrame, mod: int, remainder: int) -> Callable[[pa.Array], np.ndarray]:
    """Learn from ``docs`` and ``labels`` a function from texts to scores; see score_quality."""
    vectors = word_vectors(docs)
    sample = sample_features(docs, labels, "quality", id_remainder(labels["doc_id"], mod) != remainder,
                             lambda texts: [x.tobytes() for x in pooled(texts, vectors)])
    x = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, 2 * DIMENSIONS)
    model = fit(x, sample["label"].to_numpy())
    return lambda texts: model.score(pooled(texts, vectors))


def score_quality(docs: DataFrame, labels: DataFrame, mod: int = 3, remainder: int = 1) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: more likely good) and predicted of every document.

    Word vectors come from all documents. The network learns ``labels.quality`` from a bounded
    sample, never from documents whose crc32(doc_id as text) mod ``mod`` is ``remainder``
    (held_out). Only the text enters a score. Empty and null texts are scored as a text without
    words; without labels of both kinds every text gets the share of good ones. Repeated rows are
    scored alike, null labels are ignored, and an empty table gives an empty result.
    """
    return score_texts(docs, quality_scorer(docs, labels, mod, remainder), id_remainder(docs["doc_id"], mod) == remainder)


def drop_low_quality(docs: DataFrame, labels: DataFrame, mod: int = 3, remainder: int = 1) -> DataFrame:
    """``docs`` without those that score below 0.5; all columns stay as they are, and nothing shuffles."""
    score, text = quality_scorer(docs, labels, mod, remainder), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SCORED_BYTES):
                yield part.filter(pa.array(score(part.column(text)) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
