"""From pairs to dialogues: cap each dialogue, clean markers, fold into exchanges, render transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.chat import render_chat as render_expr
from parley.functions.text import clean_context, clean_response
from parley.lexicons import DEFAULT_SYSTEM_PROMPT

ORDERS = {"gap": "time_gap_seconds", "time": "response_ts_epoch"}


def keep_last_turns(pairs: DataFrame, max_turns: int = 5, order: str = "gap",
                    group: tuple[str, ...] = ("split", "dialogue_id")) -> DataFrame:
    """Keep the last ``max_turns`` pairs of each group in (order column, line_no) order; add ``pos``.

    ``order="gap"`` sorts by reply delay, keeping the slowest replies; ``order="time"`` keeps the
    conversation's actual end. Filtering on a descending ``row_number`` lets Spark run the limit
    map-side (WindowGroupLimit), so even a huge dialogue ships at most ``max_turns`` rows per task.
    """
    key = ORDERS.get(order, order)
    desc = Window.partitionBy(*group).orderBy(F.col(key).desc_nulls_first(), F.col("line_no").desc())
    kept = pairs.withColumn("_rn", F.row_number().over(desc)).where(F.col("_rn") <= max_turns)
    asc = Window.partitionBy(*group).orderBy(F.col(key).asc_nulls_last(), F.col("line_no").asc())
    return kept.withColumn("pos", F.row_number().over(asc).cast("int")).drop("_rn")


def strip_corpus_markers(pairs: DataFrame) -> DataFrame:
    """Add clean_context and clean_response with the corpus markers removed."""
    return pairs.withColumn("clean_context", clean_context("context")).withColumn(
        "clean_response", clean_response("response"))


def assemble_dialogues(pairs: DataFrame, max_turns: int = 5, order: str = "gap",
                       group: tuple[str, ...] = ("split", "dialogue_id")) -> DataFrame:
    """One row per group: the capped, cleaned exchanges in order, and their number.

    The cap runs before ``collect_list``, so every collected array holds at most ``max_turns`` items.
    """
    kept = strip_corpus_markers(keep_last_turns(pairs, max_turns, order, group))
    item = F.struct(F.col("pos"), F.struct(F.col("clean_context").alias("context"),
                                           F.col("clean_response").alias("response")).alias("x"))
    folded = kept.groupBy(*group).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return folded.select(*group, F.transform("_items", lambda i: i["x"]).alias("exchanges"),
                         F.size("_items").cast("int").alias("num_turns"))


def render_chat(dialogues: DataFrame, system_prompt: str = DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Add ``full_text``: the transcript in the header/end-mark chat format."""
    return dialogues.withColumn("full_text", render_expr("exchanges", system_prompt))


def filter_by_turns(dialogues: DataFrame, lo: int = 2, hi: int = 15) -> DataFrame:
    return dialogues.where(F.col("num_turns").between(lo, hi))
