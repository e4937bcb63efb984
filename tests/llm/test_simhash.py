import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from parley.llm.components import components
from parley.llm.simhash import drop_near_duplicates, fingerprint, index_keys, link_codes, near_duplicates, runs_of_cells


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 40)] + [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)] + [(5, 5), (-3, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == plain_components(nodes, [x for x in links if x[0] != x[1]])


def test_fingerprint_counts_bits_of_shingles():
    text = "The cat\tsat  on the\nmat É a b c"
    words = "the cat sat on the mat É a b c".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(text, 4) == want
    assert fingerprint("A b", 4) == xxhash.xxh64_intdigest(b"a b", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_index_finds_every_guaranteed_match():
    for shared in range(1, 9):
        keys = [set(k) for k in index_keys(shared)]
        assert all(any(k <= set(s) for k in keys) for s in combinations(range(8), shared))


@pytest.mark.parametrize("part", [3, 4096])
def test_links_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr("parley.llm.simhash.PART", part)
    rng = random.Random(2)
    codes = {rng.getrandbits(64) for _ in range(30)}
    for c in list(codes):
        for _ in range(rng.choice([1, 3, 20])):
            codes.add(c ^ sum(1 << k for k in rng.sample(range(64), rng.randint(1, 6))))
    signed = {c: c - (1 << 64) if c >> 63 else c for c in codes}
    links = link_codes(spark.createDataFrame([(c,) for c in signed.values()], "code long"), 4)
    near = [(signed[a], signed[b]) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= 4]
    assert plain_components(signed.values(), [(r.a, r.b) for r in links.collect()]) == \
        plain_components(signed.values(), near)


def test_documents(make_docs):
    base = [f"w{i}" for i in range(300)]
    near = base[:299] + ["other"]
    docs = make_docs([" ".join(base), None, "short text", " ".join(near), "", " ".join(base).upper()])
    docs = docs.selectExpr("*", "1 AS code", "2 AS _code")
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [rows[i].component_id for i in range(6)] == [0, 1, 2, 0, 1, 0]
    assert rows[1].fingerprint == "0" * 16
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [0, 1, 2]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id(make_docs):
    base = " ".join(f"w{i}" for i in range(300))
    docs = make_docs([base, base + " ", "another text", "a third text", "a  third text"])
    docs = docs.selectExpr("CASE doc_id WHEN 2 THEN 1 WHEN 3 THEN 1 ELSE doc_id END AS doc_id", "text")
    assert sorted(r.text for r in drop_near_duplicates(docs).collect()) == sorted([base, "another text", "a third text"])


def test_lists_are_read_a_few_at_a_time_and_never_cut():
    key = np.repeat(np.arange(40), np.arange(40) % 7 + 1)
    table = pa.table({"key": key, "a": key * 0, "b": key * 0, "code": np.arange(len(key))})
    parts = list(runs_of_cells(iter(table.to_batches(max_chunksize=3)), 10))
    assert pa.concat_tables(parts).equals(table) and 5 < len(parts)
    keys = [set(p["key"].to_pylist()) for p in parts]
    assert all(a.isdisjoint(b) for a, b in zip(keys, keys[1:])) and list(runs_of_cells(iter([]), 10)) == []
