"""Two-person conversations within logs of many speakers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.chat import BEGIN, block
from parley.functions.text import clean_context, clean_response
from parley.operators.neighbours import with_neighbours, with_turn_segments


def untangle(turns: DataFrame, max_gap: int = 600, segment_seconds: int = 3600) -> DataFrame:
    """Give each turn between two people the conversation that it belongs to.

    ``turns`` needs dialogue_id, line_no, timestamp_epoch, speaker, addressee and message. Turns without
    a time or addressed to their own speaker are left out. A conversation is a run of turns between the
    same two people, in either direction, without a pause above ``max_gap`` seconds. It is named by its
    first turn in ``started`` (time, line). Time segments keep a log of any length out of a single task:
    only each segment's last start is carried on to the next.
    """
    between = turns.where("timestamp_epoch IS NOT NULL AND speaker <> addressee").select(
        "*", F.least("speaker", "addressee").alias("one"), F.greatest("speaker", "addressee").alias("other"))
    by = ["dialogue_id", "one", "other"]
    here = F.struct(F.col("timestamp_epoch").alias("epoch"), F.col("line_no").alias("line"))
    near = with_neighbours(with_turn_segments(between, segment_seconds), by, [F.col("timestamp_epoch"), F.col("line_no")],
                           None, ["timestamp_epoch"], next_name=None, keep_segment=True)
    pause = F.col("timestamp_epoch") - F.col("_prev.timestamp_epoch")
    marked = near.withColumn("_start", F.when(F.col("_prev").isNull() | (pause > max_gap), here)).drop("_prev")
    so_far = Window.partitionBy(*by, "_seg").orderBy("timestamp_epoch", "line_no").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(*by, "_seg").agg(F.max("_start").alias("_last")).select(
        *by, "_seg", F.max("_last").over(earlier).alias("_carried"))
    return (marked.withColumn("_own", F.max("_start").over(so_far)).join(carried, [*by, "_seg"])
            .withColumn("started", F.coalesce("_own", "_carried")).drop("_start", "_own", "_carried", "_seg"))


def render_conversations(turns: DataFrame, system_prompt: str) -> DataFrame:
    """One chat transcript for each untangled conversation in which both people speak.

    The first speaker asks and has the user's role. What one person says in a row is one block.
    """
    by = ["dialogue_id", "one", "other", "started"]
    order = [F.col("timestamp_epoch"), F.col("line_no")]
    inside = Window.partitionBy(*by).orderBy(*order)
    turn = F.struct(*order, F.col("message"))
    blocks = (turns.withColumn("_new", F.coalesce((F.lag("speaker").over(inside) != F.col("speaker")).cast("int"), F.lit(0)))
              .withColumn("_block", F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*by, "_block", "speaker").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
              .withColumn("text", F.array_join("turns.message", "\n")))
    # blocks alternate between the two people, and the asker has the first
    role = F.when(F.col("_block") % 2 == 0, block("user", clean_context("text"))).otherwise(
        block("assistant", clean_response("text")))
    whole = blocks.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("_block", role.alias("text")))).alias("blocks"),
        F.sum(F.size("turns")).alias("n_turns"), F.min_by("speaker", "_block").alias("asker")).where(F.size("blocks") > 1)
    return whole.select(
        "dialogue_id", F.col("started.line").alias("first_line_no"), "asker",
        F.when(F.col("asker") == F.col("one"), F.col("other")).otherwise(F.col("one")).alias("helper"), "n_turns",
        F.concat(F.lit(BEGIN), block("system", F.lit(system_prompt)), F.array_join("blocks.text", "")).alias("full_text"))
