"""Jobs that prepare training inputs (tokens, packed sequences) and generate answers for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import evaluate, inference, tokens
from parley.sources.tables import read_transcripts


def tokenize_corpus(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids and counts of every transcript, from a tokenizer vocabulary file."""
    vocab = vocabulary or tokens.default_vocabulary()
    if vocab is None:
        raise RuntimeError("no tokenizer vocabulary given and TOKENIZER_DIR is not set")
    t = read_transcripts(spark, root).select("sample_id", "split", "full_text")
    return tokens.tokenize(t, vocab).select("sample_id", "split", "n_tokens", "token_ids")


def pack_sequences(spark: SparkSession, root: str, length: int = 2048) -> DataFrame:
    """Per split, transcripts laid end to end in rank order and cut into ``length``-token sequences."""
    t = read_transcripts(spark, root).where(F.col("full_text").isNotNull()).select(
        "split", "sample_id", "sample_rank", (F.floor(F.char_length("full_text") / 4) + 1).cast("long").alias("n_tokens"))
    return tokens.pack_sequences(t, length)


PACK_SEQUENCES_SQL = """
WITH d AS (
  SELECT split, sample_id, sample_rank, CAST(floor(length(full_text) / 4) + 1 AS BIGINT) AS n_tokens
  FROM chat_transcripts WHERE full_text IS NOT NULL
),
p AS (
  SELECT *, coalesce(sum(n_tokens) OVER (PARTITION BY split ORDER BY sample_rank, sample_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
  FROM d
),
q AS (SELECT *, s + n_tokens AS e, unnest(range(CAST(s // 2048 AS BIGINT), CAST((s + n_tokens - 1) // 2048 + 1 AS BIGINT))) AS seq_no FROM p)
SELECT split, CAST(seq_no AS BIGINT) AS seq_no, sample_id,
       CAST(greatest(seq_no * 2048, s) - s AS BIGINT) AS start,
       CAST(least((seq_no + 1) * 2048, e) - greatest(seq_no * 2048, s) AS BIGINT) AS n
FROM q
"""


def predict_answers(spark: SparkSession, root: str, make_predictor=None, max_new_tokens: int = 150) -> DataFrame:
    """Generated answers for every evaluable test prompt, from a caller-supplied predictor.

    Without a predictor the model-free last-user-turn baseline runs, which keeps the job runnable
    on machines without a language model.
    """
    t = read_transcripts(spark, root).where(F.col("split") == "test").select("sample_id", "split", "full_text")
    samples = evaluate.with_prompt(evaluate.filter_evaluable(evaluate.split_last_answer(t)))
    factory = make_predictor or inference.last_user_turn_baseline
    return inference.predict_batch(samples.select("sample_id", "prompt"), factory, max_new_tokens)
