"""Stored Parquet tables of the corpus, one ``<name>.parquet`` per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.session import table_path

TURN_COLUMNS = ("dialogue_id", "line_no", "timestamp", "speaker", "addressee", "message")
RAW_TURN_COLUMNS = ("dialogue_id", "timestamp", "speaker", "addressee", "message")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; projections and filters applied later are pushed into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_turns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_turns")


def read_split_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "split_pairs")


def read_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_transcripts")


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_answers")


def read_train_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "train_logs")
