import re
from collections import defaultdict

import pytest

from parley.llm.mixing import apply_mix, mix, source_targets


def plain_targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 30, None: 5, "Z": 700}, {"a": 3}, {"a": 0, "b": 0}, {"x": 1, "y": 10**9, "z": 0, "é": 77}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(plain_targets(sizes))


def test_mix_of_stored_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = mix(docs).collect()
    assert sorted(rows) == sorted(mix(docs.repartition(7)).collect())
    texts = {r.doc_id: r for r in docs.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        doc = texts[r.doc_id]
        assert r.size == len(re.findall("[^\x20\x09-\x0D]+", doc.text or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        taken[doc.source] += r.taken
        target[doc.source] = r.target
        largest[doc.source] = max(largest[doc.source], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert abs(sum(taken.values()) - sum(target.values())) <= max(largest.values())


def test_odd_rows(make_docs):
    docs = make_docs(["a b", None, "", "c", "c d e f", "a b"], sources=["x", "x", None, None, "y", "y"])
    docs = docs.selectExpr("*", "1 AS target", "2 AS _times", "3 AS turn")
    rows = {r.doc_id: r for r in mix(docs).collect()}
    assert len(rows) == 6 and rows[1].size == rows[1].taken == 0
    mixed = apply_mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows.values())
    assert mix(docs.limit(0)).count() == 0 and mix(docs.where("text IS NULL")).first().taken == 0
