"""Incremental ingest of dialogue files as they land in a folder tree.

Every trigger lists the folders that have changed and takes the files whose paths no earlier batch has taken, whatever
their modification times. A batch first stores its list of files beside the checkpoint and then
parses exactly those files into its own folder of the turns table. A batch that is replayed after a
stop finds its list and replaces its folder, so no file is missed or parsed into the table twice.

A file that can't be read adds no rows and is tried again by every later batch, until it can;
``unread_files`` lists such files. Otherwise a path counts once: files should be moved into the tree when complete, and what is appended to a
file after its batch is not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.session import checkpoint_root, ship_package
from parley.sources import dialog_files
from parley.sources.split_folders import exists, remove_own
from parley.streaming.common import overwrite_each_batch, start_with_state_partitions, trigger_args


_UNREAD = "rel string, batch long"
_STATES = "path string, modified string, batch long"
_TAKEN = f"{dialog_files.LISTING_SCHEMA}, batch long"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _take_new_files(spark: SparkSession, tree: str, folder: str, batch_id: int) -> DataFrame:
    """The stored list of the batch's files, new ones and those unread so far; written now unless an
    earlier attempt completed it.

    Only folders that changed since they were last listed, or that hold unread files, are listed.
    """
    own = f"{folder}/files/batch={batch_id}"
    if not exists(spark, f"{own}/_SUCCESS"):
        unread = _stored(spark, f"{folder}/unread", _UNREAD)
        lists = _stored(spark, f"{folder}/files", _TAKEN).where(F.col("batch") < batch_id)
        taken = lists.join(unread, ["rel", "batch"], "left_anti").select("rel")
        missing = lists.join(taken, "rel", "left_anti").select(F.regexp_replace("path", "/[^/]*$", "").alias("path")).distinct()
        states = _stored(spark, f"{folder}/folders", _STATES).where(F.col("batch") < batch_id).groupBy("path").agg(
            F.max_by("modified", "batch").alias("modified"))
        seen = states.join(missing.withColumn("again", F.lit(True)), "path", "left").select(
            "path", F.when(F.col("again").isNull(), F.col("modified")).alias("modified"))
        found = dialog_files.walk(spark, tree, seen)
        found.where("kind = 'state'").select("path", "modified").write.mode("overwrite").parquet(
            f"{folder}/folders/batch={batch_id}")
        files = found.where("kind = 'file'").join(taken, "rel", "left_anti")
        files.select("path", "rel", "size").write.mode("overwrite").parquet(own)
    return spark.read.schema(dialog_files.LISTING_SCHEMA).parquet(own)


def _note_unread(spark: SparkSession, tree: str, files: DataFrame, turns: DataFrame, unread: str, batch_id: int,
                 chunk_bytes: int) -> None:
    """Store which ``files`` of a batch have no row among its ``turns`` although they aren't empty.

    Only files without rows are looked at again. One that now gives rows was unreadable a moment ago.
    """
    own = f"{unread}/batch={batch_id}"
    silent = files.where("size > 0").join(turns.select(F.col("dialogue_id").alias("rel")).distinct(), "rel", "left_anti")
    silent = silent.select("path", "rel", "size").checkpoint()
    if silent.isEmpty():
        return
    chunks = dialog_files.read_chunks(spark, tree, chunk_bytes, listing=silent).select(*dialog_files.CHUNK_COLUMNS)
    failed = chunks.where("failed").select("rel")
    late = dialog_files.parse_turn_lines(chunks).select(F.col("dialogue_id").alias("rel"))
    failed.union(late).distinct().write.mode("overwrite").parquet(own)


def start_ingest(spark: SparkSession, tree: str, sink: str, checkpoint: str, available_now: bool = True,
                 interval: str | None = None, chunk_bytes: int = dialog_files.CHUNK_BYTES) -> StreamingQuery:
    """Parse newly landed dialogue files into the Parquet turns table at ``sink``.

    The stream itself is a clock that gives one numbered batch per trigger (one in all with
    ``available_now``); listing and reading are Spark jobs of that batch.
    """
    ship_package(spark)
    checkpoint_root(spark)
    folder = checkpoint.rstrip("/")

    def ingest(tick: DataFrame, batch_id: int) -> None:
        session = tick.sparkSession
        files = _take_new_files(session, tree, folder, batch_id)
        if files.isEmpty():
            remove_own(session, f"{folder}/files/batch={batch_id}")
            return
        chunks = dialog_files.read_chunks(session, tree, chunk_bytes, listing=files)
        own = f"{sink.rstrip('/')}/batch={batch_id}"
        dialog_files.parse_turn_lines(chunks).write.mode("overwrite").parquet(own)
        _note_unread(session, tree, files, session.read.parquet(own), f"{folder}/unread", batch_id, chunk_bytes)

    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    return (clock.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{folder}/clock")
            .trigger(**trigger_args(available_now, interval)).start())


def unread_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The ledger of files that some batch could not read, from a stream's checkpoint; see ``failure_ledger``."""
    lists, unread = (f"{checkpoint.rstrip('/')}/{name}" for name in ("files", "unread"))
    failed = _stored(spark, unread, _UNREAD).withColumn("failed", F.lit(True))
    tried = _stored(spark, lists, _TAKEN).join(failed, ["rel", "batch"], "left")
    return failure_ledger(tried.select(F.col("rel").alias("file_path"), F.col("batch").alias("version"),
                                       F.coalesce("failed", F.lit(False)).alias("failed")))


def failure_ledger(reads: DataFrame) -> DataFrame:
    """Files with failed reads, from rows (file_path, version, failed) for each attempt.

    Gives the number of failures, the last version that failed, the last that was read, and whether
    the file is still missing: never read, or not since it last failed.
    """
    failed = F.col("failed")
    return reads.groupBy("file_path").agg(
        F.count_if(failed).alias("n_failed"), F.max(F.when(failed, F.col("version"))).alias("last_failed"),
        F.max(F.when(~failed, F.col("version"))).alias("last_read"),
    ).where("n_failed > 0").withColumn("still_missing", F.expr("last_read IS NULL OR last_read < last_failed"))


def start_read_failures(spark: SparkSession, landing: str, sink: str, checkpoint: str, available_now: bool = True,
                        interval: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the failure ledger of delivered file versions current at ``sink``.

    ``landing`` gets Parquet files with file_path, version and body; a null body is a failed read.
    Counts are streaming state, so order, batches and restarts don't matter.
    """
    versions = spark.readStream.schema("file_path string, version long, body binary").parquet(landing)
    ledger = failure_ledger(versions.select("file_path", "version", F.col("body").isNull().alias("failed")))
    writer = (ledger.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(sink))
              .option("checkpointLocation", checkpoint).trigger(**trigger_args(available_now, interval)))
    return start_with_state_partitions(spark, state_partitions, writer.start)


def ingested_table(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch")
