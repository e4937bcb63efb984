"""Turn lookups where one hour of one dialogue holds most rows. Turns are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parley.operators import impute, neighbours, pairs


@pytest.fixture
def turns(spark):
    rng = random.Random(5)
    burst = [("busy", i, rng.choice([7200 + rng.randrange(20), 7300, None]), rng.choice(["", "x", " "]), f"m{i}") for i in range(400)]
    calm = [(d, i, rng.choice([3600 * i, None]), rng.choice(["", "y"]), f"{d}{i}") for d in ("busy", "calm") for i in range(500, 520)]
    return spark.createDataFrame(burst + calm, "dialogue_id string, line_no long, timestamp_epoch long, speaker string, message string")


def test_a_dense_hour_is_cut_into_small_ordered_segments(turns):
    cut = neighbours.with_turn_segments(turns, 3600, dense_turns=50, segment_lines=30)
    sizes = {r._seg: r["count"] for r in cut.where("dialogue_id = 'busy'").groupBy("_seg").count().collect()}
    assert max(sizes.values()) <= 30
    order = Window.partitionBy("dialogue_id").orderBy(F.col("timestamp_epoch").asc_nulls_first(), "line_no")
    assert cut.withColumn("before", F.lag("_seg").over(order)).where("before > _seg").count() == 0
    assert cut.where("dialogue_id = 'calm' AND timestamp_epoch IS NOT NULL").groupBy("_seg").count().count() == \
        turns.where("dialogue_id = 'calm' AND timestamp_epoch IS NOT NULL").count()


def test_pairs_and_speakers_equal_those_of_a_plain_window(turns):
    order = Window.partitionBy("dialogue_id").orderBy(F.col("timestamp_epoch").asc_nulls_first(), "line_no")
    plain = turns.withColumn("context", F.lag("message").over(order)).where("context IS NOT NULL")
    want = sorted(map(tuple, plain.select("dialogue_id", "line_no", "context").collect()))
    built = pairs.build_pairs(turns, dense_turns=50)
    assert sorted(map(tuple, built.select("dialogue_id", "line_no", "context").collect())) == want
    filled = [impute.impute_speakers(turns, dense_turns=n).select("dialogue_id", "line_no", "speaker") for n in (50, 10_000)]
    assert sorted(filled[0].collect()) == sorted(filled[1].collect())
