"""Trainer state files: JSON documents whose ``log_history`` array lists the logged steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import plain_path

TRAINER_STATE_SCHEMA = (
    "global_step bigint, log_history array<struct<step:bigint, epoch:double, loss:double, eval_loss:double, "
    "learning_rate:double, grad_norm:double>>"
)


def read_trainer_states(spark: SparkSession, path: str) -> DataFrame:
    """Trainer state JSON files under ``path`` (a folder or glob) as rows shaped like the log table.

    run_id is the file's parent folder name and checkpoint_step its ``global_step``; saved_at is the
    file's modification time. Each file is one multi-line JSON document read with a fixed schema.
    """
    states = spark.read.schema(TRAINER_STATE_SCHEMA).option("multiLine", True).json(path)
    file_path = plain_path(F.col("_metadata.file_path"))
    parts = F.split(file_path, "/")
    return states.select(
        F.element_at(parts, -2).alias("run_id"),
        F.col("global_step").alias("checkpoint_step"),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        "log_history",
    )
