"""Fitting a classifier on a bounded sample of labelled documents and scoring all documents with it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.words import slices
from parley.session import ship_package

#: Labelled documents that a classifier learns from at most.
SAMPLE_ROWS = 8000


def sample_features(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    features: Callable[[pa.Array], list[bytes]], rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """Features (bytes) and label of at most ``rows`` labelled documents, fetched to Spark's driver.

    Documents with a non-null ``label`` that satisfy ``usable`` are taken in the order of a hash of
    their id. Only features leave the executors.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col(label).isNotNull() & usable)
              .select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(features(part.column(0)), pa.binary()), part.column(1), part.column(2)],
                    ["features", "label", "doc_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
             .select("text", "label", "doc_id")
             .mapInArrow(extract, f"features binary, label double, doc_id {kind}"))
    return found.toPandas().sort_values("doc_id", ignore_index=True)


def score_texts(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], held_out: Column) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from 0.5 on) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                scores = np.asarray(score(part.column(1)), np.float64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, score double, predicted int")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Adam:
    """Adam steps (Kingma and Ba, 2015) over a list of arrays changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.step)) / (np.sqrt(s / (1 - 0.999 ** self.step)) + 1e-8)
