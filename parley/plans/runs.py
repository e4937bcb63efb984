"""Jobs over saved trainer states: flatten logs, pick each run's latest state, summarise training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import runs
from parley.sources.tables import read_train_logs


def read_training_log(spark: SparkSession, root: str) -> DataFrame:
    """Every logged entry of every saved state, repeats across states kept."""
    return runs.flatten_log(read_train_logs(spark, root)).drop("entry_no")


READ_TRAINING_LOG_SQL = """
SELECT run_id, checkpoint_step, saved_at, e.step AS step, e.loss AS loss, e.eval_loss AS eval_loss
FROM (SELECT run_id, checkpoint_step, saved_at, unnest(log_history) AS e FROM train_logs)
"""


def latest_run_states(spark: SparkSession, root: str) -> DataFrame:
    """Per run, only the state saved last, with its entry count and whether the run finished."""
    latest = runs.latest_states(read_train_logs(spark, root))
    last = F.try_element_at("log_history", F.lit(-1))
    finished = F.coalesce(last["loss"].isNull() & last["eval_loss"].isNull(), F.lit(False))
    return latest.select("run_id", "checkpoint_step", "saved_at", F.size("log_history").cast("int").alias("n_entries"),
                         finished.alias("finished"))


_LATEST_CTE = """
latest AS (
  SELECT run_id, arg_max(log_history, (checkpoint_step, saved_at)) AS log_history,
         max((checkpoint_step, saved_at)) AS k
  FROM train_logs GROUP BY run_id
)"""

LATEST_RUN_STATES_SQL = f"""WITH {_LATEST_CTE}
SELECT run_id, k[1] AS checkpoint_step, k[2] AS saved_at, CAST(len(log_history) AS INTEGER) AS n_entries,
       coalesce(log_history[-1].loss IS NULL AND log_history[-1].eval_loss IS NULL, false) AS finished
FROM latest"""


def _latest_entries(spark: SparkSession, root: str) -> DataFrame:
    return runs.flatten_log(runs.latest_states(read_train_logs(spark, root)), keep=("run_id",))


_ENTRIES_CTE = f"""{_LATEST_CTE},
entries AS (SELECT run_id, e.step AS step, e.loss AS loss, e.eval_loss AS eval_loss
            FROM (SELECT run_id, unnest(log_history) AS e FROM latest))"""


def loss_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per run's latest log: a train-loss and an eval-loss series."""
    return runs.loss_curves(_latest_entries(spark, root))


LOSS_CURVES_SQL = f"""WITH {_ENTRIES_CTE}
SELECT run_id, CASE WHEN eval_loss IS NOT NULL THEN 'eval' ELSE 'train' END AS series, step,
       CASE WHEN eval_loss IS NOT NULL THEN eval_loss ELSE loss END AS loss
FROM entries WHERE eval_loss IS NOT NULL OR loss IS NOT NULL"""


def best_checkpoint(spark: SparkSession, root: str, step: int = 800) -> DataFrame:
    """Per run with eval entries: the step of the lowest eval loss and the eval loss at ``step``."""
    s = runs.run_summary(_latest_entries(spark, root), step)
    return s.where(F.col("n_eval") > 0).select("run_id", "best_step", "best_eval_loss", "eval_loss_at_step")


_SUMMARY_CTE = f"""{_ENTRIES_CTE},
summary AS (
  SELECT run_id, max(step) AS last_step,
         count(*) FILTER (WHERE loss IS NOT NULL AND eval_loss IS NULL) AS n_train,
         count(*) FILTER (WHERE eval_loss IS NOT NULL) AS n_eval,
         arg_min(step, (eval_loss, step)) FILTER (WHERE eval_loss IS NOT NULL) AS best_step,
         min(eval_loss) FILTER (WHERE eval_loss IS NOT NULL) AS best_eval_loss,
         max(eval_loss) FILTER (WHERE eval_loss IS NOT NULL AND step = 800) AS eval_loss_at_step
  FROM entries GROUP BY run_id
)"""

BEST_CHECKPOINT_SQL = f"WITH {_SUMMARY_CTE} SELECT run_id, best_step, best_eval_loss, eval_loss_at_step FROM summary WHERE n_eval > 0"


def training_run_report(spark: SparkSession, root: str, step: int = 800) -> DataFrame:
    """Per run's latest log: last step, train and eval entry counts, best eval loss and its step."""
    return runs.run_summary(_latest_entries(spark, root), step)


TRAINING_RUN_REPORT_SQL = f"WITH {_SUMMARY_CTE} SELECT * FROM summary"
