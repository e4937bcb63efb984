"""Split training pairs kept up to date while turns stream in, in any order.

A new turn changes only the pairs around it: usable pairs span at most ``max_gap`` seconds, so each
batch looks at the stored turns that lie so close to its own, finds the turn before each with and without
the new ones, and stores the pairs where the two differ. A late turn thereby takes back the pair that it parts.

The store holds three logs. ``turns`` has the cleaned turns, ``changes`` the pairs gained (n > 0) and
lost (n < 0) with the dialogue that holds them, and ``pairs`` the row that now stands for a pair of
texts, or none, where that has changed. A batch reads only what earlier ones have stored and replaces its own part, so
one that is repeated after a stop leaves the same rows. The parts are merged as batches add up: changes
that cancel out go, and so do rows that a later one has replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.functions.text import char_length
from parley.operators import clean, pairs, splits
from parley.operators.neighbours import with_neighbours, with_turn_segments
from parley.streaming import runs
from parley.streaming.common import trigger_args
from parley.streaming.turns import read_turn_stream

#: Stored turns lie in one folder per period of so many seconds; a batch reads only the periods around its turns.
PERIOD = 30 * 86_400
#: Turns are linked in segments of a day; busy ones are cut further. Fewer borders mean fewer texts to look up across them.
SEGMENT_SECONDS = 86_400
#: Cells to which dialogues and time spans are dealt, to find the stored turns near new ones. They are broadcast.
CELLS = 1 << 18

_TURNS = "dialogue_id string, line_no bigint, message string, timestamp_epoch bigint, period bigint"
_MEMBER = ("context", "response", "dialogue_id", "line_no", "time_gap_seconds")
_PAIRS = "context string, response string, dialogue_id string, line_no bigint, time_gap_seconds bigint, batch bigint"
_CHANGES = "context string, response string, dialogue_id string, line_no bigint, time_gap_seconds bigint, n bigint"


def _net(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_MEMBER).agg(F.sum("n").alias("n")).where("n != 0")


def _latest(rows: DataFrame) -> DataFrame:
    """The row that the last batch has stored for each pair of texts."""
    return rows.groupBy("context", "response").agg(
        F.max(F.struct("batch", "dialogue_id", "line_no", "time_gap_seconds")).alias("row")).select(
        "context", "response", "row.*")


def _by_period(turns: DataFrame) -> DataFrame:
    """Rows of a period together, so that few files arise; a period with many rows takes several tasks."""
    return turns.hint("rebalance", "period")


def pair_changes(new: DataFrame, stored: DataFrame, max_gap: int = 600, max_chars: int = 7500) -> DataFrame:
    """Pairs that the cleaned turns ``new`` add to (n = 1) or take from (n = -1) those of ``stored``.

    Only stored turns in the same or an adjoining span of ``max_gap`` seconds need take part. Others may
    lie between two of these, but then the turn before is the same with and without the new turns. All
    turns are shuffled once. A pair may be taken and added again where turns repeat.
    """
    span = F.floor(F.col("timestamp_epoch") / (max_gap + 1))

    def cell(at):
        return F.pmod(F.xxhash64("dialogue_id", at), F.lit(CELLS)).alias("_cell")

    near = new.select("dialogue_id", F.explode(F.array(span - 1, span, span + 1)).alias("_span")).select(cell("_span")).distinct()
    close = stored.select("*", cell(span)).join(F.broadcast(near), "_cell", "left_semi").select(*new.columns)
    turns = close.withColumn("_stored", F.lit(True)).unionByName(new.withColumn("_stored", F.lit(False)))
    linked = with_neighbours(with_turn_segments(turns, SEGMENT_SECONDS), ["dialogue_id"], ["timestamp_epoch", "line_no"], None,
                             ["message", "timestamp_epoch"], prev_name="_after", next_name=None, prev_of=("_stored", "_before"))
    linked = linked.withColumn("_before", F.when(F.col("_stored"), F.col("_before")))
    sides = F.array(F.struct(F.col("_after").alias("prev"), F.lit(1).alias("n")),
                    F.struct(F.col("_before").alias("prev"), F.lit(-1).alias("n")))
    built = linked.where(~F.col("_after").eqNullSafe(F.col("_before"))).select("*", F.inline(sides)).where(
        F.col("prev").isNotNull()).select(
        "dialogue_id", "line_no", F.col("prev.message").alias("context"), F.col("message").alias("response"),
        F.col("prev.timestamp_epoch").alias("context_ts_epoch"), F.col("timestamp_epoch").alias("response_ts_epoch"), "n")
    return pairs.filter_by_length(pairs.filter_by_gap(built, max_gap), max_chars).select(*_MEMBER, "n")


def _with_key(rows: DataFrame) -> DataFrame:
    """Add ``key``, 128 bits of the SHA-256 of both texts: rows are matched by it, so that few texts are shuffled."""
    texts = F.concat(F.length("context").cast("string"), F.lit(":"), "context", "response")
    return rows.withColumn("key", F.unhex(F.substring(F.sha2(texts, 256), 1, 32)))


def standing_pairs(earlier: DataFrame, changed: DataFrame) -> DataFrame:
    """Each (context, response) whose first member is another after ``changed`` than after the ``earlier`` changes.

    Returns that member, or nulls if none is left.
    """
    texts = _with_key(changed).groupBy("key").agg(F.first(F.struct("context", "response")).alias("texts"))
    member = ("dialogue_id", "line_no", "time_gap_seconds")
    every = earlier.withColumn("old", F.col("n")).unionByName(changed.withColumn("old", F.lit(0).cast("long")))
    counts = (_with_key(every).select("key", *member, "n", "old").join(texts.select("key"), "key", "left_semi")
              .groupBy("key", *member).agg(F.sum("n").alias("n"), F.sum("old").alias("old")))
    first = [F.min(F.when(F.col(n) > 0, F.struct(*member))).alias(name) for n, name in (("n", "now"), ("old", "before"))]
    moved = counts.groupBy("key").agg(*first).where(~F.col("now").eqNullSafe(F.col("before")))
    return texts.join(moved, "key").select("texts.*", "now.*")


def start_split_pairs(spark: SparkSession, landing: str, store: str, checkpoint: str, available_now: bool = True,
                      interval: str | None = None, max_files_per_trigger: int | None = None, max_gap: int = 600,
                      max_chars: int = 7500) -> StreamingQuery:
    """Follow the turn files in ``landing`` and keep the pairs under ``store`` current after every batch."""
    store = store.rstrip("/")

    def update(batch: DataFrame, batch_id: int) -> None:
        session, own, earlier = batch.sparkSession, (batch_id, batch_id + 1), runs.covering(batch_id)
        turns, changes, standing = (f"{store}/{name}" for name in ("turns", "changes", "pairs"))
        runs.merge(session, turns, _TURNS, batch_id, _by_period, ("period",))
        runs.merge(session, changes, _CHANGES, batch_id, _net)
        runs.merge(session, standing, _PAIRS, batch_id, _latest)
        # a turn without a time is in no usable pair and sorts before all others
        new = clean.clean_turns(batch).where("timestamp_epoch IS NOT NULL").select(
            "dialogue_id", "line_no", "message", "timestamp_epoch", F.floor(F.col("timestamp_epoch") / PERIOD).alias("period"))
        _by_period(new).write.mode("overwrite").partitionBy("period").parquet(runs.folder(turns, *own))
        new = runs.read(session, turns, _TURNS, [own])
        reach = F.array(*[F.floor((F.col("timestamp_epoch") + d) / PERIOD) for d in (-2 * max_gap - 2, 0, 2 * max_gap + 2)])
        periods = [p for p, in new.select(F.explode(reach)).distinct().collect()]
        stored = runs.read(session, turns, _TURNS, earlier).where(F.col("period").isin(periods))
        pair_changes(new.drop("period"), stored, max_gap, max_chars).write.mode("overwrite").parquet(
            runs.folder(changes, *own))
        changed = runs.read(session, changes, _CHANGES, [own])
        standing_pairs(runs.read(session, changes, _CHANGES, earlier), changed).withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            runs.folder(standing, *own))

    return (read_turn_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(update)
            .option("checkpointLocation", checkpoint).trigger(**trigger_args(available_now, interval)).start())


def current_pairs(spark: SparkSession, store: str, seed: int = 42) -> DataFrame:
    """The distinct pairs as they now stand, with prompt text and split: what the split job gives for all turns so far."""
    log = f"{store.rstrip('/')}/pairs"
    latest = _latest(runs.read(spark, log, _PAIRS, runs.stored(spark, log))).drop("batch").where("dialogue_id IS NOT NULL")
    length = (char_length("context") + char_length("response")).cast("int")
    full = pairs.format_pair_prompt(latest).withColumn("combined_length", length)
    return splits.assign_splits(full, seed=seed).select(
        "dialogue_id", "line_no", "context", "response", "text", "combined_length", "time_gap_seconds", "split")
