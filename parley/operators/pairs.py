"""Context/response pairs: build from adjacent turns, filter by gap and length, render, deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import char_length
from parley.operators.neighbours import SEGMENT_SECONDS, with_neighbours, with_turn_segments

PAIR_PROMPT = ("### Human:\n", "\n### Assistant:\n")


def build_pairs(turns: DataFrame, segment_seconds: int = SEGMENT_SECONDS, dense_turns: int | None = None) -> DataFrame:
    """Pair each cleaned turn with the previous surviving turn of its dialogue (n turns give n-1 pairs).

    Order is time (NULLs first), then line number; identical repeated rows are separate turns.
    """
    ordered = [F.coalesce(F.col("timestamp_epoch").isNotNull().cast("int"), F.lit(0)),
               F.coalesce("timestamp_epoch", F.lit(0)), F.col("line_no")]
    nb = with_neighbours(with_turn_segments(turns, segment_seconds, dense_turns), ["dialogue_id"], ordered, None,
                         ["message", "timestamp_epoch"], next_name=None)
    return nb.where(F.col("_prev").isNotNull()).select(
        "dialogue_id",
        "line_no",
        F.col("_prev.message").alias("context"),
        F.col("message").alias("response"),
        F.col("_prev.timestamp_epoch").alias("context_ts_epoch"),
        F.col("timestamp_epoch").alias("response_ts_epoch"),
    )


def filter_by_gap(pairs: DataFrame, max_seconds: int = 600) -> DataFrame:
    """Add the reply delay and keep 0 <= gap <= max_seconds (NULL gaps dropped)."""
    gap = F.col("response_ts_epoch") - F.col("context_ts_epoch")
    return pairs.withColumn("time_gap_seconds", gap).where(F.col("time_gap_seconds").between(0, max_seconds))


def filter_by_length(pairs: DataFrame, max_chars: int = 7500) -> DataFrame:
    """Add the combined character length of context and response and keep it at most max_chars."""
    total = (char_length("context") + char_length("response")).cast("int")
    return pairs.withColumn("combined_length", total).where(F.col("combined_length") <= max_chars)


def format_pair_prompt(pairs: DataFrame) -> DataFrame:
    """Add ``text``: the Human/Assistant rendering of the pair, texts inserted unchanged."""
    return pairs.withColumn(
        "text", F.concat(F.lit(PAIR_PROMPT[0]), F.col("context"), F.lit(PAIR_PROMPT[1]), F.col("response")))


def dedupe_pairs(pairs: DataFrame, keep: tuple[str, ...] = ("time_gap_seconds",)) -> DataFrame:
    """One row per exact (context, response): the member with the lowest (dialogue_id, line_no).

    Grouping on the texts themselves (no hashing) avoids collisions; ``min`` of a struct is a partial
    aggregate, so a pair repeated millions of times is folded map-side before the shuffle.
    """
    best = F.min(F.struct("dialogue_id", "line_no", *keep)).alias("_best")
    return (pairs.groupBy("context", "response")
            .agg(best, F.count(F.lit(1)).alias("n_copies"))
            .select("context", "response", "_best.*", "n_copies"))
