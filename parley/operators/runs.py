"""Trainer state snapshots: keep the latest state per run and flatten its log history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_FIELDS = ("step", "loss", "eval_loss")


def flatten_log(states: DataFrame, keep: tuple[str, ...] = ("run_id", "checkpoint_step", "saved_at")) -> DataFrame:
    """One row per log entry of every state, with the state's identifying columns."""
    entries = states.select(*keep, F.posexplode("log_history").alias("entry_no", "e"))
    return entries.select(*keep, *[F.col(f"e.{f}").alias(f) for f in ENTRY_FIELDS])


def latest_states(states: DataFrame) -> DataFrame:
    """Per run, the state with the highest checkpoint_step, then the latest saved_at.

    ``max_by`` is a partial aggregate, so the many saved states of a run fold map-side.
    """
    order = F.struct("checkpoint_step", "saved_at")
    latest = states.groupBy("run_id").agg(F.max_by(F.struct("checkpoint_step", "saved_at", "log_history"), order)
                                          .alias("_s"))
    return latest.select("run_id", "_s.*")


def is_train(loss="loss", eval_loss="eval_loss"):
    return F.col(loss).isNotNull() & F.col(eval_loss).isNull()


def is_eval(eval_loss="eval_loss"):
    return F.col(eval_loss).isNotNull()


def loss_curves(entries: DataFrame) -> DataFrame:
    """Train-loss and eval-loss series from flattened entries; other entries give nothing."""
    series = F.when(is_eval(), F.lit("eval")).when(is_train(), F.lit("train"))
    value = F.when(is_eval(), F.col("eval_loss")).otherwise(F.col("loss"))
    return entries.select("run_id", series.alias("series"), "step", value.alias("loss")).where(
        F.col("series").isNotNull())


def run_summary(entries: DataFrame, at_step: int = 800) -> DataFrame:
    """Per run: last step, entry counts, best eval loss and its step, eval loss at ``at_step``."""
    best = F.min(F.when(is_eval(), F.struct("eval_loss", "step")))
    return entries.groupBy("run_id").agg(
        F.max("step").alias("last_step"),
        F.count_if(is_train()).alias("n_train"),
        F.count_if(is_eval()).alias("n_eval"),
        best.alias("_best"),
        F.max(F.when(is_eval() & (F.col("step") == at_step), F.col("eval_loss"))).alias("eval_loss_at_step"),
    ).select("run_id", "last_step", "n_train", "n_eval", F.col("_best.step").alias("best_step"),
             F.col("_best.eval_loss").alias("best_eval_loss"), "eval_loss_at_step")
