"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parley.llm.common import id_remainder
from parley.llm.learning import Adam, sample_features, score_texts, sigmoid
from parley.llm.words import LOWER, hashes, split_words

#: Besides whole words, their first bytes are terms, so that inflected forms share one.
PREFIXES = (4, 5, 6)
#: Terms in the model at most, and factors of each term's interactions.
TERMS, FACTORS = 1024, 4
#: Terms, the commonest of toxic texts, that are tested in pairs, and pairs that add their terms at most.
PAIRED, PAIRS = 2048, 256


class FactorizationMachine(NamedTuple):
    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 32-bit hash of every word and word beginning; A-Z are lower-cased."""
    words = split_words(texts, LOWER)
    found = hashes(words, *PREFIXES)
    return np.tile(words.doc, len(found)), np.concatenate(found).astype(np.uint32)


def term_sets(texts: pa.Array) -> list[bytes]:
    doc, term = hashed_terms(texts)
    return [np.unique(term[doc == i]).tobytes() for i in range(len(texts))]


def _presence(doc: np.ndarray, term: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
    """1 where text ``doc`` has the term, a column for each of the sorted ``terms``."""
    here = np.zeros(1 << 16, bool)
    here[terms & 0xFFFF] = True
    maybe = np.flatnonzero(here[term & 0xFFFF])
    at = np.minimum(np.searchsorted(terms, term[maybe]), max(len(terms) - 1, 0))
    hit = terms[at] == term[maybe] if len(terms) else np.zeros(0, bool)
    x = np.zeros((n, len(terms)), np.float32)
    x[doc[maybe[hit]], at[hit]] = 1
    return x


def select_terms(doc: np.ndarray, term: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Terms whose presence depends on the label beyond chance, by a likelihood-ratio test.

    The threshold grows with the number of terms tested, so that rare words don't slip in. Terms that
    tell more together than either does alone are taken too, such as a group's name and a verb that
    clean texts have one at a time.
    """
    terms, at = np.unique(term, return_inverse=True)
    n1, n0 = label.sum(), (1 - label).sum()
    a = np.bincount(at, label[doc], len(terms))
    gain = _gain(a, np.bincount(at, minlength=len(terms)) - a, n1, n0)
    best = np.argsort(-gain, kind="stable")[:TERMS]
    best = best[gain[best] > 2 * np.log(max(len(terms), 2))]
    common = np.sort(np.argsort(-a, kind="stable")[:PAIRED])
    together = common[_pairs(_presence(doc, term, terms[common], len(label)), label, gain[common])]
    return terms[np.union1d(best, together)]


def _gain(a: np.ndarray, b: np.ndarray, n1: float, n0: float) -> np.ndarray:
    """Likelihood ratio of labels and presence in ``a`` of n1 toxic and ``b`` of n0 clean texts."""
    def fit(k, n, p):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(k > 0, k * np.log(p), 0) + np.where(n > k, (n - k) * np.log1p(-p), 0)

    share = (a + b) / (n1 + n0)
    return 2 * (fit(a, n1, a / n1) + fit(b, n0, b / n0) - fit(a, n1, share) - fit(b, n0, share))


def _pairs(x: np.ndarray, label: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Columns of the presence rows ``x`` whose joint presence marks toxic texts better than either alone."""
    toxic, clean, found = x[label == 1], x[label == 0], [np.empty((3, 0))]
    least = 2 * np.log(max(x.shape[1] ** 2 / 2, 2))
    for at in range(0, x.shape[1], 256):
        a, b = (rows[:, at:at + 256].T @ rows for rows in (toxic, clean))
        i, j = np.nonzero(a * len(clean) > b * len(toxic))
        i, j = i[at + i < j], j[at + i < j]
        more = _gain(a[i, j].astype(float), b[i, j].astype(float), len(toxic), len(clean)) - np.maximum(
            alone[at + i], alone[j])
        found.append(np.stack([more, at + i, j])[:, more > least])
    more, i, j = np.hstack(found)
    best = np.argsort(-more, kind="stable")[:PAIRS]
    return np.union1d(i[best], j[best]).astype(np.int64)


def fit(sets: list[np.ndarray], label: np.ndarray, steps: int = 400) -> FactorizationMachine:
    """Learn from the term sets of labelled texts; near-copies of one text with the same label count once."""
    signs = {(tuple(s[:8].tolist()) or i, label[i]): i for i, s in enumerate(sets)}
    kept = sorted(signs.values())
    sets, label = [sets[i] for i in kept], label[kept]
    share = (label.sum() + 0.5) / (len(label) + 1)
    bias = np.array([np.log(share / (1 - share))], np.float32)
    if not 0 < label.sum() < len(label):
        return FactorizationMachine(np.empty(0, np.uint32), bias, np.empty(0, np.float32), np.empty((0, FACTORS), np.float32))
    doc, term = np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(sets)
    terms = select_terms(doc, term, label)
    x = _presence(doc, term, terms, len(sets))
    rng = np.random.default_rng(0)
    w, v = np.zeros(len(terms), np.float32), rng.normal(0, 0.05, (len(terms), FACTORS)).astype(np.float32)
    adam = Adam([bias, w, v], 0.03)
    for _ in range(steps):
        error = ((predict(FactorizationMachine(terms, bias, w, v), x) - label) / len(label)).astype(np.float32)
        pull = x.T @ error
        adam.update([error.sum(keepdims=True), pull + 1e-4 * w,
                     x.T @ (error[:, None] * (x @ v)) - pull[:, None] * v + 1e-3 * v])
    return FactorizationMachine(terms, bias, w, v)


def predict(model: FactorizationMachine, x: np.ndarray) -> np.ndarray:
    """Probability from presence rows: bias, term weights and all pairwise products of factors."""
    pairs = ((x @ model.factors) ** 2 - x @ model.factors ** 2).sum(1) / 2
    return sigmoid(model.bias + x @ model.weights + pairs)


def score_toxicity(docs: DataFrame, labels: DataFrame, mod: int = 5, remainder: int = 0) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: more likely toxic) and predicted of every document.

    Learns ``labels.toxic`` from a bounded sample of documents, never from those whose
    crc32(doc_id as text) mod ``mod`` is ``remainder`` (held_out). Only the text enters a score.
    Whole texts are scored; empty and null texts get the score of a text without known terms, and
    without labels of both kinds every text gets the share of toxic ones. Repeated rows are scored
    alike, null labels are ignored, and an empty table gives an empty result.
    """
    sample = sample_features(docs, labels, "toxic", id_remainder(labels["doc_id"], mod) != remainder, term_sets)
    model = fit([np.frombuffer(f, np.uint32) for f in sample["features"]], sample["label"].to_numpy())

    def score(texts: pa.Array) -> np.ndarray:
        doc, term = hashed_terms(texts)
        return predict(model, _presence(doc, term, model.terms, len(texts)))

    return score_texts(docs, score, id_remainder(docs["doc_id"], mod) == remainder)
