"""CSV files read in byte ranges equal those read whole. Texts are made up."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from parley.sources import training_csv
from parley.sources.csv_ranges import read_records, record_ends


def test_every_record_belongs_to_one_range():
    rng = random.Random(6)
    for _ in range(200):
        data = "".join(rng.choice(['a', '"b\n"', '""', '"x""y"', '\n', '\r\n', ',', '"\n\n"']) for _ in range(rng.randint(0, 30))).encode()
        ends, _ = record_ends(data, False)
        edges = [0, *ends.tolist()] + ([len(data)] if not len(ends) or ends[-1] < len(data) else [])
        want = [data[a:b].removesuffix(b"\n").removesuffix(b"\r") for a, b in zip(edges, edges[1:])]
        for size in (1, 3, 7, 100):
            got = []
            for start in range(0, len(data), size):
                got += read_records(io.BytesIO(data), len(data), start, min(start + size, len(data)),
                                    data[:start].count(b'"') % 2 == 1)
            assert got == [w for w in want if data]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_a_long_file_is_read_by_several_tasks(spark, line_end):
    rng = random.Random(7)
    words = ["plain", 'say "hi"', "a,b", "two\nlines", "\r\n", "é", "\\", "  ", '"', "\n\n"]
    texts = ["".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(500)]
    root = tempfile.mkdtemp(prefix="csv-")
    os.makedirs(f"{root}/train")
    with open(f"{root}/train/export.csv", "w", newline="", encoding="utf-8") as file:
        rows = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL)
        rows.writerows([("full_text", "sample_rank"), *((t, i) for i, t in enumerate(texts))])
    back = training_csv.read_training_csv(spark, root, ["train"], chunk_bytes=512)
    assert {r.sample_rank: r.full_text for r in back.collect()} == dict(enumerate(texts))
    assert back.groupBy(F.spark_partition_id()).count().count() > 4


def test_own_export_reads_the_same_both_ways(spark):
    texts = ['a,b "q" \\ back\n\nline3 ', "", None, "  lead", "x\r\ny", "null", '""']
    root = tempfile.mkdtemp(prefix="csv-") + "/a+b c"
    training_csv.write_training_csv(spark.createDataFrame([("train", i, t) for i, t in enumerate(texts)],
                                                          "split string, sample_rank long, full_text string"), root, ["train"])
    whole, ranged = (sorted(training_csv.read_training_csv(spark, root, ["train"], n).collect()) for n in (None, 8))
    assert ranged == whole and len(whole) == len(texts)
