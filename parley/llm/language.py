"""Language identification with a blended-spectrum string kernel on Nyström landmarks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.common import SALTS, id_remainder
from parley.llm.words import slices
from parley.session import ship_package

UNKNOWN = "und"
#: Documents learned from per language, and how many of them are landmarks, at most.
ROWS, LANDMARKS = 400, 60
#: Columns, as bits, that the n-grams of each length are hashed to.
COLUMN_BITS = 18
#: Signs of text that are compared at a time.
PIECE = 400
#: A text to learn from that is longer than LEARNED_PIECES pieces gives that many, evenly spread over all of it.
LEARNED_PIECES = 50
LEARNED = f"""if(length(text) > {PIECE * LEARNED_PIECES}, array_join(transform(
    sequence(0, {LEARNED_PIECES - 1}),
    i -> substring(text, cast(i * (length(text) - {PIECE}L) div {LEARNED_PIECES - 1} AS int) + 1, {PIECE})), ' '), text)"""
#: Characters of a long text that are prepared at a time.
PART = 40_000
#: n-gram lengths blended in the kernel.
LENGTHS = (1, 2, 3)


class LanguageModel(NamedTuple):
    """``weights`` are the landmarks' n-grams times the ridge solution, one matrix per n-gram length."""
    grams: list[np.ndarray]
    weights: list[np.ndarray]
    bias: np.ndarray
    languages: list[str]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


class Pieces(NamedTuple):
    """Texts as code points of letters, one 0 for each run of other characters, in pieces of about PIECE signs."""
    signs: np.ndarray
    piece: np.ndarray
    doc: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Column and piece of every n-gram; none spans two texts."""
        size = len(self.signs) - n + 1
        code = np.zeros(max(size, 0), np.uint64)
        for k in range(n):
            code = (code + self.signs[k:k + len(code)]) * np.uint64(0x9E3779B97F4A7C15)
        code = (code >> np.uint64(64 - COLUMN_BITS)).astype(np.int32)
        whole = self.doc[self.piece[:len(code)]] == self.doc[self.piece[n - 1:]]
        return code[whole], self.piece[:len(code)][whole]


def cut_pieces(texts: list[str]) -> Pieces:
    letters = letter_table()
    signs, piece, doc, first = [], [], [], 0
    for i, text in enumerate(texts):
        points = code_points(text)
        own = np.concatenate(([0], points * letters[points], [0]))
        own = own[np.concatenate(([True], (own[1:] != 0) | (own[:-1] != 0)))]
        n = -(-len(own) // PIECE)
        signs.append(own)
        piece.append(first + np.arange(len(own)) * n // len(own))
        doc.append(np.full(n, i))
        first += n
    return Pieces(np.concatenate(signs).astype(np.uint64), np.concatenate(piece), np.concatenate(doc))


def presence(pieces: Pieces, grams: list[np.ndarray]) -> list[np.ndarray]:
    """One matrix per n-gram length: a unit row for each piece over the n-grams ``grams`` present in it."""
    blocks = []
    for n, known in zip(LENGTHS, grams):
        column = np.full(1 << COLUMN_BITS, len(known), np.int32)
        column[known] = np.arange(len(known))
        code, piece = pieces.grams(n)
        x = np.zeros((len(pieces.doc), len(known) + 1), np.float32)
        x[piece, column[code]] = 1
        x = x[:, :-1]
        blocks.append(x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1)))
    return blocks


def kernel(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """Blended spectrum: mean over the lengths of the share of common n-grams."""
    return sum(a @ b.T for a, b in zip(x, y)) / len(x)


def fit(texts: list[str], languages: list[str], ridge: float = 1e-3) -> LanguageModel | None:
    """One-versus-rest kernel ridge regression on Nyström features; None without texts to learn from.

    Landmarks are one piece of each of the first texts of a language.
    """
    if not texts:
        return None
    names = sorted(set(languages))
    turn = pd.Series(languages).groupby(languages).cumcount().to_numpy()
    chosen = cut_pieces([t for t, k in zip(texts, turn) if k < LANDMARKS])
    grams = [np.unique(chosen.grams(n)[0]) for n in LENGTHS]
    landmarks = [x[np.unique(chosen.doc, return_index=True)[1]] for x in presence(chosen, grams)]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    good = values > 1e-6 * max(values[-1], 1e-9)
    root = vectors[:, good] / np.sqrt(values[good])
    left, right = ridge * np.eye(root.shape[1] + 1), np.zeros((root.shape[1] + 1, len(names)))
    for at in range(0, len(texts), 50):
        pieces = cut_pieces(texts[at:at + 50])
        own = [languages[at + i] for i in pieces.doc]
        features = np.hstack([kernel(presence(pieces, grams), landmarks) @ root, np.ones((len(own), 1))])
        size = np.array([1 / languages.count(x) for x in own]) / np.bincount(pieces.doc)[pieces.doc]
        left += features.T @ (size[:, None] * features)
        right += features.T @ (size[:, None] * np.array([[2.0 * (x == name) - 1 for name in names] for x in own]))
    solution = np.linalg.solve(left, right)
    dual = root @ solution[:-1] / len(LENGTHS)
    return LanguageModel(grams, [(x.T @ dual).astype(np.float32) for x in landmarks], solution[-1], names)


def predict(model: LanguageModel | None, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text: the mean over its pieces decides, so a short foreign passage doesn't."""
    named, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if model is None:
        return named, scores
    parts = [(i, t[at:at + PART]) for i, t in enumerate(texts) if t and any(map(str.isalpha, t))
             for at in range(0, len(t), PART)]
    total, count = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for at in range(0, len(parts), 100):
        own = np.array([i for i, _ in parts[at:at + 100]])
        pieces = cut_pieces([t for _, t in parts[at:at + 100]])
        values = sum(x @ w for x, w in zip(presence(pieces, model.grams), model.weights)) + model.bias
        np.add.at(total, own[pieces.doc], values)
        np.add.at(count, own[pieces.doc], 1)
    known = np.flatnonzero(count)
    value = total[known] / count[known, None]
    value = np.exp(4 * (value - value.max(1, keepdims=True)))
    scores[known] = value.max(1) / value.sum(1)
    for i, k in zip(known, value.argmax(1)):
        named[i] = model.languages[k]
    return named, scores


def identify_languages(docs: DataFrame, mod: int = 3, remainder: int = 1) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) of every document.

    Learns from text and non-null ``lang`` of at most ROWS documents per language, never
    from those whose crc32(doc_id as text) mod ``mod`` is ``remainder`` (held_out). Only the text
    enters a prediction. Texts that are null or have no letter are ``und`` with score 0, and so are
    all texts when there is nothing to learn from. Repeated rows are predicted alike; an empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    order = F.xxhash64("doc_id"), "doc_id"
    salt = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SALTS))
    usable = docs.where(F.col("lang").isNotNull() & (id_remainder(F.col("doc_id"), mod) != remainder))
    chosen = usable.select("doc_id", "lang", salt.alias("salt"))
    for group in (["lang", "salt"], ["lang"]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= ROWS)
    sample = (docs.select(F.col("doc_id").alias("_id"), F.expr(LEARNED).alias("text")).join(F.broadcast(chosen), F.col("_id") == F.col("doc_id"))
              .where("text IS NOT NULL").orderBy("lang", "turn").select("text", "lang").toPandas())
    model = fit(sample["text"].tolist(), sample["lang"].tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                named, scores = predict(model, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(named, pa.string()), pa.array(scores)],
                    ["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", (id_remainder(F.col("doc_id"), mod) == remainder).alias("held_out")).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
