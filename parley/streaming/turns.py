"""Streaming turn cleaning and a running cleaning funnel over turn files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.operators import clean, profile
from parley.streaming.common import overwrite_each_batch, start_with_state_partitions, trigger_args

TURN_SCHEMA = "dialogue_id string, line_no bigint, timestamp string, speaker string, addressee string, message string"


def read_turn_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TURN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_clean_turns(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                      available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Clean turns as they land and append survivors to a Parquet table.

    The file sink records committed files in its own log and the source records processed files in
    the checkpoint, so every landed row is reflected once across stops and restarts.
    """
    cleaned = clean.clean_turns(read_turn_stream(spark, landing))
    return (cleaned.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**trigger_args(available_now, interval))
            .start(sink))


def start_cleaning_funnel(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                          available_now: bool = True, interval: str | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Keep running counts of turns loaded and left after each turn-level cleaning stage.

    The counts are streaming state; each micro-batch replaces the stored counts with the new totals.
    """
    counts = profile.turn_stage_counts(read_turn_stream(spark, landing))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(sink))
              .option("checkpointLocation", checkpoint).trigger(**trigger_args(available_now, interval)))
    return start_with_state_partitions(spark, state_partitions, writer.start)


def funnel_report(spark: SparkSession, sink: str) -> DataFrame:
    """The stored running counts as funnel rows (stage_no, stage, n_rows, n_removed, pct)."""
    return profile.funnel_rows(spark.read.parquet(sink), profile.TURN_STAGES)


def cleaned_table(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(
        "dialogue_id", "line_no", "timestamp", "speaker", "addressee", "message", F.col("timestamp_epoch"))
