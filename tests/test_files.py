"""File layouts: raw dialogue trees, split folders and training CSV. All file contents are made up."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parley.plans import files
from parley.sources import dialog_files, training_csv

BODIES = {
    "a/one.tsv": b"\xef\xbb\xbft1\tsp\tad\tmsg one\r\n\n  t2\tsp2\n\tlead\tx\ty\tz\tw\n",
    "a/_hidden.tsv": b"h1\ta\tb\tc\n",
    "a/b/.dot": b"d1\ta\tb\tbad \xff\xfe byte \xe2\x82 end\n",
    "a/b/noext": b"",
    "top.txt": b"x\ty\tz\tm1\tm2\nlast line without newline",
}


def write_tree(root):
    for rel, body in BODIES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(body)


def python_parse():
    rows = []
    for rel, body in BODIES.items():
        for i, line in enumerate(body.decode("utf-8", "replace").split("\n"), 1):
            s = line.strip()
            if s:
                parts = s.split("\t", 3)
                rows.append((rel, i, *(parts + [""] * (4 - len(parts)))))
    return sorted(rows)


def test_ingest_matches_python_parse_at_any_chunk_size(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    write_tree(root)
    for chunk in (7, 64, 1 << 20):
        got = dialog_files.parse_turn_lines(dialog_files.read_chunks(spark, root, chunk))
        assert sorted(tuple(r) for r in got.collect()) == python_parse()
    report = files.ingest_report(spark, root).first()
    assert (report.n_files, report.n_lines, report.n_failed) == (5, len(python_parse()), 0)


def test_ingest_stores_turns(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    write_tree(root)
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "turns")
    stored = files.ingest_dialogue_files(spark, root, out)
    assert stored.count() == len(python_parse())
    assert set(stored.columns) == {"dialogue_id", "line_no", "timestamp", "speaker", "addressee", "message"}


def test_csv_round_trip_keeps_every_text(spark):
    texts = ['a,b "q" \\ back\n\nline3 ', "", None, "  lead", "x\r\ny", "null", '""']
    df = spark.createDataFrame([("train", i, t) for i, t in enumerate(texts)],
                               "split string, sample_rank long, full_text string")
    root = tempfile.mkdtemp(prefix="csv-")
    training_csv.write_training_csv(df, root, ["train"])
    back = {r.sample_rank: r.full_text for r in training_csv.read_training_csv(spark, root, ["train"]).collect()}
    assert back == dict(enumerate(texts))
    v = training_csv.verify_export(spark, root, ["train"]).first()
    assert (v.n, v.n_null) == (len(texts), 2)


def test_file_gone_before_reading_is_reported_not_fatal(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    write_tree(root)
    listing = dialog_files.list_files(spark, root).unionByName(
        spark.createDataFrame([(os.path.join(root, "gone.tsv"), "gone.tsv", 10)], dialog_files.LISTING_SCHEMA))
    chunks = dialog_files.read_chunks(spark, root, listing=listing)
    report = dialog_files.ingest_report(chunks).first()
    assert (report.n_files, report.n_lines, report.n_failed) == (6, len(python_parse()), 1)
    assert dialog_files.parse_turn_lines(chunks).where("dialogue_id = 'gone.tsv'").count() == 0


def test_one_unreadable_range_fails_the_whole_file(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    for name in ("whole.tsv", "cut.tsv"):
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(b"t\ts\ta\tline\n" * 20)
    # The listing says that cut.tsv was longer, as if it had lost its end since.
    listing = dialog_files.list_files(spark, root).withColumn(
        "size", F.when(F.col("rel") == "cut.tsv", F.col("size") + 50).otherwise(F.col("size")))
    chunks = dialog_files.read_chunks(spark, root, 64, listing=listing)
    assert tuple(dialog_files.ingest_report(chunks).first()) == (2, 20, 1)
    assert {r.dialogue_id for r in dialog_files.parse_turn_lines(chunks).collect()} == {"whole.tsv"}


def test_ranges_of_one_file_are_read_by_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    with open(os.path.join(root, "large.tsv"), "wb") as fh:
        fh.write(b"t\ts\ta\tline\n" * 2000)
    chunks = dialog_files.read_chunks(spark, root, 512)
    per_task = chunks.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 8 and max(r["count"] for r in per_task) < 8


def test_only_changed_folders_are_listed_again(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    for rel in ("a/one.tsv", "a/deep/two.tsv", "b/three.tsv"):
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        open(f"{root}/{rel}", "w").close()
    for folder in (root, f"{root}/a", f"{root}/a/deep", f"{root}/b"):
        os.utime(folder, (1_700_000_000,) * 2)
    seen = dialog_files.walk(spark, root).where("kind = 'state'")
    assert seen.where("modified IS NOT NULL").count() == 4
    assert dialog_files.walk(spark, root, seen).count() == 0
    os.makedirs(f"{root}/a/deep/new")
    open(f"{root}/a/deep/new/four.tsv", "w").close()
    again = dialog_files.walk(spark, root, seen).collect()
    assert {r.path for r in again if r.kind == "state"} == {f"{root}/a/deep", f"{root}/a/deep/new"}
    assert {r.rel for r in again if r.kind == "file"} == {"a/deep/two.tsv", "a/deep/new/four.tsv"}


def test_each_split_gets_eight_files(spark, data_dir):
    out = tempfile.mkdtemp(prefix="pairs-")
    files.prepare_split_pairs(spark, f"{data_dir}/sf0.01", out)
    for split in ("train", "val", "test"):
        assert len([f for f in os.listdir(f"{out}/pairs/split={split}") if f.endswith(".parquet")]) == 8


PIECES = [b"a", b"b c", b"\t", b"\n", b"\r\n", b"\r", b" ", b"\xef\xbb\xbf", b"\xff", b"\xe2\x82", b"\xc3\xa9", b"-!-", b"ok"]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=40).map(b"".join), min_size=1, max_size=4),
       st.sampled_from([1, 3, 8, 1 << 20]))
def test_chunked_reader_equals_python_parse(spark, bodies, chunk):
    root = tempfile.mkdtemp(prefix="tree-")
    expected = []
    for i, body in enumerate(bodies):
        rel = f"d{i}/f.tsv"
        os.makedirs(os.path.join(root, f"d{i}"))
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(body)
        for n, line in enumerate(body.decode("utf-8", "replace").split("\n"), 1):
            stripped = line.strip()
            if stripped:
                parts = stripped.split("\t", 3)
                expected.append((rel, n, *(parts + [""] * (4 - len(parts)))))
    got = dialog_files.parse_turn_lines(dialog_files.read_chunks(spark, root, chunk))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
