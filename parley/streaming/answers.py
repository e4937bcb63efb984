"""Running per-model answer and relevance counts over answer files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.operators.evaluate import relevance_flag
from parley.streaming.common import overwrite_each_batch, start_with_state_partitions, trigger_args

ANSWER_SCHEMA = "sample_id string, model string, prediction string"


def start_answer_relevance(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                           available_now: bool = True, interval: str | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Per model, running counts of answers and of answers flagged relevant (state in the checkpoint)."""
    answers = spark.readStream.schema(ANSWER_SCHEMA).parquet(landing)
    counts = answers.groupBy("model").agg(F.count(F.lit(1)).alias("n_answers"),
                                          F.sum(relevance_flag("prediction")).cast("long").alias("n_relevant"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(sink))
              .option("checkpointLocation", checkpoint).trigger(**trigger_args(available_now, interval)))
    return start_with_state_partitions(spark, state_partitions, writer.start)


def relevance_report(spark: SparkSession, sink: str) -> DataFrame:
    c = spark.read.parquet(sink)
    return c.select("model", "n_answers", "n_relevant",
                    F.coalesce(F.try_divide(100.0 * F.col("n_relevant"), F.col("n_answers")), F.lit(0.0))
                    .alias("relevance_pct"))
