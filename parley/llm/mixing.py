"""Mixing sources to target weights by weighted fair queueing over virtual finish times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.common import WORD, store

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Blocks that the shuffled documents of one source, and ranges that the whole queue, are cut into.
BLOCKS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Words that each source should give: adds ``target`` to (source, source_size), one row per source.

    Sources in code-point order, null last, get ``weights`` in turn and share ``share`` times all
    words by weight. No target exceeds ``repeats`` times its source; the excess is shared out again
    among the others by weight. With r the ratio of limit to weight, the limited sources are
    those of smallest r, so one sorted pass finds the level at which the rest share what remains.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    weighed = (sizes.withColumn("_weight", weight).withColumn("_limit", repeats * F.col("source_size").cast("double"))
               .withColumn("_ratio", F.col("_limit") / F.col("_weight")))
    by_ratio = everything.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    budget = share * F.sum("source_size").over(everything)
    level = (budget - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(
        by_ratio.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("_level", level).withColumn("_fits", F.col("_level") <= F.col("_ratio"))
    found = F.max(F.when(F.col("_fits"), F.struct(-F.col("_ratio"), "_level"))).over(everything)["_level"]
    return levelled.withColumn("target", F.least("_limit", F.coalesce(found * F.col("_weight"), "_limit"))).select(
        "source", "source_size", "target")


def mix(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, repeats: int = 2, seed: int = 1) -> DataFrame:
    """How much of every document the mix takes: doc_id, size, source_size, target and taken.

    Sizes are words. The documents of a source are shuffled by a seeded hash of their id and passed
    up to ``repeats`` times. A document's virtual finish time is the words of its source up to its
    end, divided by the source's target. Sorted by that time, sources advance in proportion to their
    targets, and the queue is cut where the total reaches the budget. Documents are taken whole, so
    ``taken`` is a multiple of ``size``; the one at the cut is taken if at least half of it fits.

    Running sums go over blocks and then within each, so that no source or queue lies in one task.
    Null texts have size 0, null sources form a source of their own, and repeated ids a row each.
    An empty table gives an empty result. ``docs`` needs doc_id, text and source.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("turn"))
                  .withColumn("block", F.shiftrightunsigned("turn", 64 - (BLOCKS.bit_length() - 1))), "mix-sizes")
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("_words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, repeats)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    placed = (placed.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source"))
              .select(F.col("p.source").alias("_source"), F.col("p.block").alias("_block"), "_before",
                      "source_size", "target"))
    within = Window.partitionBy("source", "block").orderBy("turn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    summed = sized.withColumn("_end", F.sum("size").over(within))
    rows = summed.join(placed, summed["source"].eqNullSafe(placed["_source"]) & (summed["block"] == placed["_block"]))
    end = F.col("_before") + F.col("_end")
    queue = store(rows.select(
        "doc_id", "source", "size", "turn", "source_size", "target", end.alias("end"),
        F.array(*[F.try_divide(end + i * F.col("source_size"), "target") for i in range(repeats)]).alias("finish")),
        "mix-queue")

    budget = F.broadcast(targets.agg(F.sum("target").alias("budget")))
    passes = (queue.where("size > 0").select("size", "source", "turn", "doc_id", "end", F.explode("finish").alias("time"))
              .withColumn("range", F.least(F.floor(F.col("time") * BLOCKS), F.lit(8 * BLOCKS)).cast("long")))
    ahead = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = passes.groupBy("range").agg(F.sum("size").alias("_words")).withColumn(
        "_ahead", F.coalesce(F.sum("_words").over(ahead), F.lit(0)))
    last = F.broadcast(ranges.crossJoin(budget).where("_ahead < budget").orderBy(F.desc("range")).limit(1)
                       .select("range", "_ahead", "budget"))
    place = F.struct("time", "source", "turn", "doc_id", "end")
    in_range = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    cut = (passes.join(last, "range").withColumn("place", place)
           .withColumn("_total", F.col("_ahead") + F.sum("size").over(in_range))
           .groupBy().agg(F.max(F.when(F.expr("_total - size / 2 <= budget"), F.col("place"))).alias("cut"),
                          F.min("place").alias("first")))

    def passed(i: int) -> Column:
        own = F.struct(F.col("finish")[i].alias("time"), "source", "turn", "doc_id", "end")
        return F.when(own <= F.col("cut"), 1).when(F.col("cut").isNull() & (own < F.col("first")), 1).otherwise(0)

    taken = sum((passed(i) for i in range(repeats)), F.lit(0))
    return queue.crossJoin(F.broadcast(cut)).select(
        "doc_id", "size", "source_size", "target", (taken * F.col("size")).cast("long").alias("taken"))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each document repeated as often as it is taken, or left out.

    Documents without words carry nothing to mix and are left out. Rows that share an id are taken
    as often as the one taken most. Columns are kept as they are.
    """
    times = mix(docs, **options).where("taken > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.expr("taken div size")).cast("int").alias("_times"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return (docs.select(row.alias("row")).join(times, F.col("row.doc_id").eqNullSafe(F.col("_id")))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select("row.*"))
