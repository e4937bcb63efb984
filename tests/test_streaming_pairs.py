"""Pairs kept current on a stream equal those of one pass over all turns. Turns are made up."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from parley.streaming import pairs, runs
from parley.streaming.common import run_until_caught_up
from parley.streaming.turns import TURN_SCHEMA


def _turn(dialogue: str, line: int, second: int | None, message: str) -> tuple:
    time = "no time" if second is None else f"2024-01-{1 + second // 86400:02d}T{second // 3600 % 24:02d}:{second // 60 % 60:02d}:{second % 60:02d}.000Z"
    return (dialogue, line, time, "a", "b", message)


@pytest.fixture
def stream(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, store, checkpoint = (os.path.join(base, x) for x in ("landing", "store", "checkpoint"))

    def land(rows, **options):
        if rows:
            spark.createDataFrame(rows, TURN_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_until_caught_up(pairs.start_split_pairs(spark, landing, store, checkpoint, **options))
        return sorted(map(tuple, pairs.current_pairs(spark, store).collect()))
    return land


def test_a_late_turn_parts_a_pair_and_its_repeat_returns(stream):
    repeat = [_turn("b", 5, 100, "which kernel"), _turn("b", 6, 130, "the newest one")]
    first = [_turn("a", 1, 100, "which kernel"), _turn("a", 3, 200, "the newest one")]
    assert [(r[0], r[1], r[6]) for r in stream(first + repeat)] == [("a", 3, 100)]
    assert [(r[0], r[1], r[3]) for r in stream([_turn("a", 2, 150, "on a laptop")])] == [
        ("a", 2, "on a laptop"), ("a", 3, "the newest one"), ("b", 6, "the newest one")]


def test_a_late_turn_parts_a_pair_across_midnight(stream):
    assert len(stream([_turn("a", 1, 86_300, "which kernel"), _turn("a", 3, 86_500, "the newest one")])) == 1
    assert [(r[1], r[2], r[3]) for r in stream([_turn("a", 2, 86_399, "on a laptop")])] == [
        (2, "which kernel", "on a laptop"), (3, "on a laptop", "the newest one")]


def test_a_repeat_that_changes_nothing_is_not_stored_again(spark):
    schema = "context string, response string, dialogue_id string, line_no long, time_gap_seconds long, n long"
    earlier = spark.createDataFrame([("which kernel", "the newest", "b", 2, 9, 1), ("ab", "c", "b", 3, 9, 1)], schema)
    changed = spark.createDataFrame([("which kernel", "the newest", "c", 2, 9, 1), ("a", "bc", "c", 3, 9, 1),
                                     ("ab", "c", "b", 3, 9, -1)], schema)
    assert sorted(map(tuple, pairs.standing_pairs(earlier, changed).collect())) == [
        ("a", "bc", "c", 3, 9), ("ab", "c", None, None, None)]


def test_runs_cover_every_batch_once():
    for end in (0, 1, 15, 16, 17, 4095, 4096, 70_000):
        found = runs.covering(end)
        assert [a for a, _ in found] + [end] == [0] + [b for _, b in found]
        assert len(found) <= 15 * 5 and all((b - a) in (1, 16, 256, 4096, 65_536) and a % (b - a) == 0 for a, b in found)
