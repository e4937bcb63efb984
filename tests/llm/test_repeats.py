import random
import re

import numpy as np
import pytest

from parley.llm.numbers import pack_numbers, unpack_numbers
from parley.llm.repeats import remove_repeats


def plain_removal(rows, window):
    """Words that stay of each (doc_id, text), by looking up every window in a dictionary."""
    words = [re.findall("[^\x20\x09-\x0d]+", t or "") for _, t in rows]
    least = {}
    for (i, _), w in zip(rows, words):
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            least[key] = min(least.get(key, i), i)
    found = []
    for (i, _), w in zip(rows, words):
        gone = {k + j for k in range(len(w) - window + 1) if least[tuple(w[k:k + window])] < i for j in range(window)}
        found.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(found)


def test_numbers_survive_packing():
    values = np.array([5, 6, 1 << 62, -(1 << 63), (1 << 63) - 1, 0])
    assert unpack_numbers(pack_numbers(values), len(values)).tolist() == values.tolist()


@pytest.mark.parametrize("window, chunk, held", [(13, 4 << 20, 4_000_000), (13, 1, 500), (4, 1, 500), (2, 1, 4_000_000)])
def test_removal_matches_a_dictionary_of_windows(spark, monkeypatch, window, chunk, held):
    monkeypatch.setattr("parley.llm.repeats.CHUNK", chunk)
    monkeypatch.setattr("parley.llm.repeats.HELD", held)
    rng = random.Random(window)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "."]
    passages = [rng.choices(vocabulary, k=rng.randint(2, 60)) for _ in range(12)]
    rows = []
    for i in range(60):
        parts = [rng.choice(passages)[rng.randint(0, 5):] if rng.random() < .5 else rng.choices(vocabulary, k=rng.randint(0, 30))
                 for _ in range(rng.randint(0, 6))]
        rows.append((i // 2 if i < 10 else i, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    rows += [(100, None), (101, ""), (102, rows[20][1]), (103, rows[20][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, chunk string, n_removed int")
    got = remove_repeats(docs.repartition(5), window).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == plain_removal(rows, window)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got)


def test_odd_tables(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text + " end")], "doc_id int, text string")
    assert sorted((r.doc_id is None, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()) == [
        (False, 20, "end"), (True, 0, text), (True, 0, text)]
    assert remove_repeats(docs.limit(0)).count() == 0
    assert remove_repeats(docs.selectExpr("doc_id", "cast(null AS string) AS text")).count() == 3
