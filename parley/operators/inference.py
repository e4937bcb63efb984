"""Batch inference: run a caller-supplied text generator over a table of prompts on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from parley.functions.chat import END_OF_TURN, USER_HEADER
from parley.session import ship_package

# A predictor factory is called once per task and returns generate(prompts, max_new_tokens) -> texts.
PredictorFactory = Callable[[], Callable[[list[str], int], list[str]]]
#: Tokens that a batch may hold once its prompts are padded to the longest, answers included.
BATCH_TOKENS = 32_768
CHARS_PER_TOKEN = 4


def length_batches(prompts: list[str], max_new_tokens: int, batch_tokens: int) -> Iterator[list[int]]:
    """Positions of ``prompts`` in batches of similar length.

    A batch costs its size times its longest prompt. Prompts are taken from short to long, so a very
    long one ends up with its like or alone; a prompt beyond ``batch_tokens`` is a batch of its own.
    """
    cost = [len(p) // CHARS_PER_TOKEN + 1 + max_new_tokens for p in prompts]
    held: list[int] = []
    for i in sorted(range(len(prompts)), key=cost.__getitem__):
        if held and (len(held) + 1) * cost[i] > batch_tokens:
            yield held
            held = []
        held.append(i)
    if held:
        yield held


def predict_batch(prompts: DataFrame, make_predictor: PredictorFactory, max_new_tokens: int = 150,
                  key: str = "sample_id", prompt: str = "prompt", batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Add ``prediction``: the generated continuation of each prompt, stripped of surrounding whitespace.

    The model is built once per task (not per row) and sees batches of prompts of similar length,
    bounded by ``batch_tokens``. Every row gets one answer, also where keys repeat; a null prompt
    counts as empty. Prompts with nothing but a key come back as (key, prediction).
    """
    ship_package(prompts.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = make_predictor()
        for pdf in batches:
            texts = pdf[prompt].fillna("").tolist()
            answers: list[str | None] = [None] * len(texts)
            for batch in length_batches(texts, max_new_tokens, batch_tokens):
                for i, answer in zip(batch, generate([texts[i] for i in batch], max_new_tokens), strict=True):
                    answers[i] = answer.strip() if answer is not None else None
            yield pdf.assign(prediction=answers)

    schema = StructType([*prompts.schema.fields, StructField("prediction", StringType())])
    out = prompts.mapInPandas(run, schema)
    return out if len(prompts.columns) > 2 else out.select(key, "prediction")


def last_user_turn_baseline() -> Callable[[list[str], int], list[str]]:
    """A model-free baseline: answer with the last user message, cut to ``max_new_tokens`` words.

    Useful to exercise the evaluation end to end and as a floor that trained models must beat.
    """
    def generate(prompts: list[str], max_new_tokens: int) -> list[str]:
        out = []
        for p in prompts:
            last = p.rsplit(USER_HEADER, 1)[-1].split(END_OF_TURN, 1)[0] if USER_HEADER in p else ""
            out.append(" ".join(last.split()[:max_new_tokens]))
        return out
    return generate
