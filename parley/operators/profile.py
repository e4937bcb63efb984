"""Corpus profiles and audits: every report is one aggregate pass, returned as a small DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import epoch_seconds, is_blank
from parley.operators.clean import non_blank, not_filler, not_system


def pct(part, whole):
    return F.coalesce(F.try_divide(100.0 * part, whole), F.lit(0.0))


def profile_blanks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: blank count (NULL or space-only) and its share of all rows."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(is_blank(c)).alias(c) for c in columns])
    long = counts.unpivot("_n", list(columns), "column", "n_blank")
    return long.select("column", F.col("n_blank").cast("long"), pct(F.col("n_blank"), F.col("_n")).alias("pct"))


def profile_corpus(turns: DataFrame) -> DataFrame:
    """Rows, unparsable timestamps and distinct dialogues (a NULL id counts as one value)."""
    bad = F.count_if(epoch_seconds("timestamp").isNull())
    return turns.agg(
        F.count(F.lit(1)).alias("n_rows"),
        bad.alias("n_bad_ts"),
        F.count_distinct(F.struct("dialogue_id")).alias("n_dialogues"),
    ).select("n_rows", "n_bad_ts", pct(F.col("n_bad_ts"), F.col("n_rows")).alias("pct_bad_ts"), "n_dialogues")


def audit_speakers(turns: DataFrame) -> DataFrame:
    """Speakers still blank, and labelled 'unknown', after imputation."""
    return turns.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_blank("speaker")).alias("n_blank"),
        F.count_if(F.col("speaker") == "unknown").alias("n_unknown"),
    )


TURN_STAGES = ("loaded", "non_blank", "no_system", "no_filler")


def turn_stage_counts(turns: DataFrame) -> DataFrame:
    """Rows surviving each cumulative turn-level cleaning stage, in one aggregate."""
    nb = non_blank()
    ns = nb & not_system()
    nf = ns & not_filler()
    return turns.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(nb).alias("non_blank"),
        F.count_if(ns).alias("no_system"),
        F.count_if(nf).alias("no_filler"),
    )


def funnel_rows(counts: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of stage counts into (stage_no, stage, n_rows, n_removed, pct)."""
    rows = [F.struct(
        F.lit(i + 1).alias("stage_no"),
        F.lit(s).alias("stage"),
        F.col(s).cast("long").alias("n_rows"),
        (F.col(stages[i - 1]) - F.col(s) if i else F.lit(0)).cast("long").alias("n_removed"),
        pct(F.col(s), F.col(stages[0])).alias("pct"),
    ) for i, s in enumerate(stages)]
    return counts.select(F.inline(F.array(*rows)))


def turn_report(turns: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Blank counts per column, bad timestamps, distinct dialogues and stage counts in one pass.

    Returns one row; ``blank_report``, ``corpus_report`` and ``funnel_rows`` reshape it.
    """
    nb = non_blank()
    ns = nb & not_system()
    nf = ns & not_filler()
    return turns.agg(
        F.count(F.lit(1)).alias("loaded"),
        *[F.count_if(is_blank(c)).alias(f"blank_{c}") for c in columns],
        F.count_if(epoch_seconds("timestamp").isNull()).alias("n_bad_ts"),
        F.count_distinct(F.struct("dialogue_id")).alias("n_dialogues"),
        F.count_if(nb).alias("non_blank"),
        F.count_if(ns).alias("no_system"),
        F.count_if(nf).alias("no_filler"),
    )


def blank_report(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = report.select("loaded", *[F.col(f"blank_{c}").alias(c) for c in columns]).unpivot(
        "loaded", list(columns), "column", "n_blank")
    return long.select("column", F.col("n_blank").cast("long"), pct(F.col("n_blank"), F.col("loaded")).alias("pct"))


def corpus_report(report: DataFrame) -> DataFrame:
    return report.select(F.col("loaded").alias("n_rows"), "n_bad_ts",
                         pct(F.col("n_bad_ts"), F.col("loaded")).alias("pct_bad_ts"), "n_dialogues")
