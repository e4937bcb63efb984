"""ROUGE-L between reference and predicted answers, computed per row on the executors.

Tokenising (lower-case, runs of [a-z0-9]) is a native expression; only stemming and the
longest-common-subsequence length run in Python, vectorised over Arrow batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.operators.porter import stem
from parley.session import ship_package

SCORE_TYPE = T.StructType([
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
])


def tokens(text: str | Column) -> Column:
    """Lower-cased runs of [a-z0-9]; NULL text gives an empty list."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit("([a-z0-9]+)"), 1)


def stem_tokens(toks) -> list[str]:
    return [stem(t) if len(t) > 3 else t for t in toks]


def lcs_length(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence (bit-parallel, one big-int step per token of b)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, x in enumerate(a):
        masks[x] = masks.get(x, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for y in b:
        u = v & masks.get(y, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def score(reference_tokens, prediction_tokens) -> tuple[float, float, float]:
    ref = stem_tokens(reference_tokens)
    pred = stem_tokens(prediction_tokens)
    lcs = lcs_length(ref, pred)
    if lcs == 0:
        return 0.0, 0.0, 0.0
    p, r = lcs / len(pred), lcs / len(ref)
    return p, r, 2 * p * r / (p + r)


@F.pandas_udf(SCORE_TYPE)
def _rouge_udf(ref: pd.Series, pred: pd.Series) -> pd.DataFrame:
    rows = [score(list(a) if a is not None else [], list(b) if b is not None else []) for a, b in zip(ref, pred)]
    return pd.DataFrame(rows, columns=["precision", "recall", "f1"], dtype="float64")


def rouge_l(df: DataFrame, reference: str = "reference", prediction: str = "prediction") -> DataFrame:
    """Add precision, recall and f1 of stemmed ROUGE-L (a NULL prediction counts as empty)."""
    ship_package(df.sparkSession)
    s = _rouge_udf(tokens(reference), tokens(prediction))
    return df.withColumn("_rl", s).select("*", "_rl.precision", "_rl.recall", "_rl.f1").drop("_rl")
