"""Speaker and addressee repair over the ordered turns of each dialogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import is_blank
from parley.operators.neighbours import SEGMENT_SECONDS, with_neighbours, with_turn_segments

UNKNOWN = "unknown"


def impute_speakers(turns: DataFrame, segment_seconds: int = SEGMENT_SECONDS, keep_segment: bool = False,
                    dense_turns: int | None = None) -> DataFrame:
    """A blank speaker takes the next turn's original speaker, else the previous one's, else 'unknown'.

    Neighbours are tested only for NULL or exactly '' (untrimmed), so a space-only neighbour is copied.
    """
    ordered = [F.coalesce(F.col("timestamp_epoch").isNotNull().cast("int"), F.lit(0)),
               F.coalesce("timestamp_epoch", F.lit(0)), F.col("line_no")]
    nb = with_neighbours(with_turn_segments(turns, segment_seconds, dense_turns), ["dialogue_id"], ordered, None,
                         ["speaker"], keep_segment=keep_segment)
    filled = F.coalesce(F.nullif(F.col("_next.speaker"), F.lit("")),
                        F.nullif(F.col("_prev.speaker"), F.lit("")), F.lit(UNKNOWN))
    return nb.withColumn("speaker", F.when(is_blank("speaker"), filled).otherwise(F.col("speaker"))).drop(
        "_prev", "_next")


def impute_addressees(turns: DataFrame, segment_seconds: int = SEGMENT_SECONDS,
                      dense_turns: int | None = None) -> DataFrame:
    """A blank addressee takes the previous turn's (already imputed) speaker, else 'unknown'.

    Given the output of ``impute_speakers(..., keep_segment=True)`` it reuses that partitioning.
    """
    ordered = [F.coalesce(F.col("timestamp_epoch").isNotNull().cast("int"), F.lit(0)),
               F.coalesce("timestamp_epoch", F.lit(0)), F.col("line_no")]
    cut = turns if "_seg" in turns.columns else with_turn_segments(turns, segment_seconds, dense_turns)
    nb = with_neighbours(cut, ["dialogue_id"], ordered, None, ["speaker"], next_name=None)
    filled = F.coalesce(F.col("_prev.speaker"), F.lit(UNKNOWN))
    return nb.withColumn("addressee", F.when(is_blank("addressee"), filled).otherwise(F.col("addressee"))).drop(
        "_prev")


def impute_speakers_and_addressees(turns: DataFrame, segment_seconds: int = SEGMENT_SECONDS,
                                   dense_turns: int | None = None) -> DataFrame:
    """Both repairs in one neighbour pass: the same result as ``impute_speakers`` followed by
    ``impute_addressees``.

    The previous turn's imputed speaker depends only on its own speaker, the current turn's
    original speaker and the speaker two turns back, so one lookup of the previous, next and
    second-previous turns is enough.
    """
    ordered = [F.coalesce(F.col("timestamp_epoch").isNotNull().cast("int"), F.lit(0)),
               F.coalesce("timestamp_epoch", F.lit(0)), F.col("line_no")]
    nb = with_neighbours(with_turn_segments(turns, segment_seconds, dense_turns), ["dialogue_id"], ordered, None,
                         ["speaker"], prev2_name="_prev2")
    own = F.coalesce(F.nullif(F.col("_next.speaker"), F.lit("")),
                     F.nullif(F.col("_prev.speaker"), F.lit("")), F.lit(UNKNOWN))
    prev_imputed = F.when(
        is_blank(F.col("_prev.speaker")),
        F.coalesce(F.nullif(F.col("speaker"), F.lit("")), F.nullif(F.col("_prev2.speaker"), F.lit("")), F.lit(UNKNOWN)),
    ).otherwise(F.col("_prev.speaker"))
    addressee_fill = F.when(F.col("_prev").isNull(), F.lit(UNKNOWN)).otherwise(prev_imputed)
    return nb.select(
        *[c for c in turns.columns if c not in ("speaker", "addressee")],
        F.when(is_blank("speaker"), own).otherwise(F.col("speaker")).alias("speaker"),
        F.when(is_blank("addressee"), addressee_fill).otherwise(F.col("addressee")).alias("addressee"),
    )
