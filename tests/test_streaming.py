"""Streaming jobs over landing folders: restarts neither lose nor repeat rows. Rows are made up."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parley.operators import clean
from parley.streaming import answers, files, turns
from parley.streaming.common import run_until_caught_up

TURNS = [("d", i, f"2024-01-01T00:00:{i:02d}.000Z", "a", "", m)
         for i, m in enumerate(["hello there", "ok", "-!- joined", "", "sudo apt works", " Thanks ", "ls -la"])]
SCHEMA = "dialogue_id string, line_no bigint, timestamp string, speaker string, addressee string, message string"


def _dirs():
    base = tempfile.mkdtemp(prefix="stream-")
    return (os.path.join(base, x) for x in ("landing", "sink", "checkpoint"))


def test_clean_turns_stream_survives_restarts(spark):
    landing, sink, ckpt = _dirs()
    for part in (TURNS[:3], TURNS[3:5], TURNS[5:]):
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(landing)
        run_until_caught_up(turns.start_clean_turns(spark, landing, sink, ckpt))
    run_until_caught_up(turns.start_clean_turns(spark, landing, sink, ckpt))
    got = sorted(r.line_no for r in turns.cleaned_table(spark, sink).collect())
    want = sorted(r.line_no for r in clean.clean_turns(spark.createDataFrame(TURNS, SCHEMA)).collect())
    assert got == want == [0, 4, 6]


def test_funnel_stream_keeps_running_counts(spark):
    landing, sink, ckpt = _dirs()
    for part in (TURNS[:4], TURNS[4:]):
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(landing)
        run_until_caught_up(turns.start_cleaning_funnel(spark, landing, sink, ckpt))
    rows = {r.stage: (r.n_rows, r.n_removed) for r in turns.funnel_report(spark, sink).collect()}
    assert rows == {"loaded": (7, 0), "non_blank": (6, 1), "no_system": (5, 1), "no_filler": (3, 2)}


def test_answer_relevance_stream(spark):
    landing, sink, ckpt = _dirs()
    rows = [("s1", "base", "open a terminal"), ("s2", "base", "no idea"), ("s1", "tuned", None), ("s1", "base", "reboot")]
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, answers.ANSWER_SCHEMA).write.mode("append").parquet(landing)
        run_until_caught_up(answers.start_answer_relevance(spark, landing, sink, ckpt))
    got = {r.model: (r.n_answers, r.n_relevant) for r in answers.relevance_report(spark, sink).collect()}
    assert got == {"base": (3, 2), "tuned": (1, 0)}


def test_tree_ingest_stream_takes_each_file_once(spark):
    tree, sink, ckpt = _dirs()
    os.makedirs(os.path.join(tree, "a"))
    bodies = {"a/one.tsv": b"t\ts\ta\tfirst\n", "a/_two.tsv": b"t\ts\ta\tsecond\n\nt\ts\ta\tthird\n", ".three": b"x\n"}
    for i, (rel, body) in enumerate(bodies.items()):
        with open(os.path.join(tree, rel), "wb") as fh:
            fh.write(body)
        run_until_caught_up(files.start_ingest(spark, tree, sink, ckpt))
    run_until_caught_up(files.start_ingest(spark, tree, sink, ckpt))
    got = sorted((r.dialogue_id, r.line_no, r.message) for r in files.ingested_table(spark, sink).collect())
    assert got == [(".three", 1, ""), ("a/_two.tsv", 1, "second"), ("a/_two.tsv", 3, "third"), ("a/one.tsv", 1, "first")]
    assert files.ingested_table(spark, sink).where(F.col("dialogue_id") == "a/one.tsv").count() == 1


def _put(tree: str, rel: str, body: bytes, age: int = 0) -> None:
    path = os.path.join(tree, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "ab") as fh:
        fh.write(body)
    os.utime(path, (1_700_000_000 - age,) * 2)


def _lines(spark, sink: str) -> list[tuple[str, int, str]]:
    return sorted((r.dialogue_id, r.line_no, r.message) for r in files.ingested_table(spark, sink).collect())


def test_tree_ingest_takes_late_files_and_ignores_appended_lines(spark):
    tree, sink, ckpt = _dirs()
    _put(tree, "a/new.tsv", b"t\ts\ta\tfirst\n")
    run_until_caught_up(files.start_ingest(spark, tree, sink, ckpt))
    _put(tree, "a/late.tsv", b"t\ts\ta\told\n", age=1000)
    _put(tree, "a/new.tsv", b"t\ts\ta\tmore\n", age=-1000)
    run_until_caught_up(files.start_ingest(spark, tree, sink, ckpt))
    assert _lines(spark, sink) == [("a/late.tsv", 1, "old"), ("a/new.tsv", 1, "first")]


def test_tree_ingest_stopped_within_a_batch_resumes_with_the_same_files(spark, monkeypatch):
    tree, sink, ckpt = _dirs()
    _put(tree, "one.tsv", b"t\ts\ta\tfirst\n")
    run_until_caught_up(files.start_ingest(spark, tree, sink, ckpt))
    _put(tree, "two.tsv", b"t\ts\ta\tsecond\n")

    def stop(chunks):
        raise RuntimeError("stopped after the batch's list of files was stored")

    with monkeypatch.context() as patch:
        patch.setattr(files.dialog_files, "parse_turn_lines", stop)
        with pytest.raises(Exception, match="stopped after"):
            run_until_caught_up(files.start_ingest(spark, tree, sink, ckpt))
    _put(tree, "three.tsv", b"t\ts\ta\tthird\n")
    for _ in range(2):
        run_until_caught_up(files.start_ingest(spark, tree, sink, ckpt))
    assert _lines(spark, sink) == [("one.tsv", 1, "first"), ("three.tsv", 1, "third"), ("two.tsv", 1, "second")]
    batches = {r.dialogue_id: r.batch for r in spark.read.parquet(sink).collect()}
    assert batches["one.tsv"] < batches["two.tsv"] < batches["three.tsv"]


def test_a_file_that_cannot_be_read_is_tried_again(spark, monkeypatch):
    tree, sink, ckpt = _dirs()
    _put(tree, "a/good.tsv", b"t\ts\ta\tfirst\n")
    _put(tree, "a/empty.tsv", b"\n")
    _put(tree, "a/broken.tsv", b"t\ts\ta\tsecond\nt\ts\ta\tthird\n")
    walk = files.dialog_files.walk

    def too_long(*args):
        """As if the file had lost its end between listing and reading."""
        return walk(*args).withColumn("size", F.when(F.col("rel") == "a/broken.tsv", 1000).otherwise(F.col("size")))

    with monkeypatch.context() as patch:
        patch.setattr(files.dialog_files, "walk", too_long)
        for _ in range(2):
            run_until_caught_up(files.start_ingest(spark, tree, sink, ckpt))
    assert _lines(spark, sink) == [("a/good.tsv", 1, "first")]
    first = files.unread_files(spark, ckpt).collect()
    assert [(r.file_path, r.n_failed, r.last_read, r.still_missing) for r in first] == [("a/broken.tsv", 2, None, True)]
    for _ in range(2):
        run_until_caught_up(files.start_ingest(spark, tree, sink, ckpt))
    assert _lines(spark, sink) == [("a/broken.tsv", 1, "second"), ("a/broken.tsv", 2, "third"), ("a/good.tsv", 1, "first")]
    assert [(r.file_path, r.n_failed, r.still_missing) for r in files.unread_files(spark, ckpt).collect()] == [
        ("a/broken.tsv", 2, False)]


def test_read_failures_stream(spark):
    landing, sink, ckpt = _dirs()
    rows = [("a", 2, None), ("b", 1, b""), ("c", 1, None), ("a", 1, b"x"), ("a", 3, None), ("c", 2, b""), ("d", 4, b"x"), ("d", 2, None)]
    for part in (rows[:3], rows[3:6], rows[6:]):
        spark.createDataFrame(part, "file_path string, version long, body binary").write.mode("append").parquet(landing)
        run_until_caught_up(files.start_read_failures(spark, landing, sink, ckpt))
    assert sorted(map(tuple, spark.read.parquet(sink).collect())) == [
        ("a", 2, 3, 1, True), ("c", 1, 1, 2, False), ("d", 1, 2, 4, False)]
