import re
import zlib
from collections import Counter
from glob import glob
from itertools import product
from math import log10

import numpy as np
import pytest
from pyarrow.parquet import ParquetFile

from parley.llm import queries
from parley.llm.attention import CLASSES, GROUPS, MEMBERS, SPAN, Rows, Weights, gradients, log_probabilities, train, windows
from parley.llm.language_model import END_ID, class_pairs, classify, score_documents, word_probabilities
from parley.llm.vocabulary import tokenizer_file
from parley.session import checkpoint_root


IDS = 50_257


def made_model(rng, counts=None, opens=None):
    places = classify(rng.integers(1, 9, IDS).astype(float) if counts is None else counts,
                      rng.random(IDS) < 0.6 if opens is None else opens)
    start = Weights.start(places)
    w = start.filled(start.flat() + rng.normal(0, 0.2, start.flat().size))
    w.own[IDS] = 0
    return places, w


def softmax(logits):
    shares = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def test_windows_score_each_id_once_from_what_precedes_it():
    rng = np.random.default_rng(0)
    opens = rng.random(IDS) < 0.6
    (places, w), sizes = made_model(rng, opens=opens), np.array([1, 3 * SPAN + 5, SPAN, 2])
    ids = rng.integers(0, IDS, sizes.sum())
    ids[::3] = np.flatnonzero(places.leaf < 0)[:len(ids[::3])]
    seen, targets, place = windows(ids, sizes, end=0, pad=IDS)
    got, opening = (x.ravel()[place] for x in log_probabilities(w, places, seen, targets))
    query, key, value = (x[places.of] + own for x, own in zip((w.query, w.key, w.value), np.split(w.own, 3, axis=1)))
    rare, begin = places.leaf >= 0, 0
    for size in sizes:
        text = ids[begin:begin + size]
        inputs = np.concatenate(([0], text[:-1]))
        for t in range(size):
            near = np.arange(max(0, (t // SPAN - 1) * SPAN), t + 1)
            head = softmax(key[inputs[near]] @ query[inputs[t]] + w.distance[t - near]) @ value[inputs[near]]
            last = places.of[inputs[t]]
            groups = softmax(w.last_group[last] + head @ w.out_group)
            members = softmax((w.last[last] + head @ w.out).reshape(GROUPS, MEMBERS))
            every = (groups[:, None] * members).ravel()
            assert every.sum() == pytest.approx(1, abs=1e-4)
            branches, leaves = (softmax(np.einsum("w,nwf->nf", np.append(head, 1), x)) for x in (w.branch, w.leaf))
            share = np.ones(IDS)
            share[rare] = (branches.ravel()[:, None] * leaves).ravel()[places.leaf[rare]]
            every = every[places.of[:-1]] * share
            assert every.sum() == pytest.approx(1, abs=1e-3)
            assert got[begin + t] == pytest.approx(np.log(every[text[t]]), abs=1e-3)
            assert opening[begin + t] == pytest.approx(np.log(every[opens].sum()), abs=1e-3)
        begin += size


def test_every_id_of_the_context_and_every_target_counts():
    rng = np.random.default_rng(2)
    places = classify(np.where(np.arange(IDS) < 900, 1000.0, 1.0), np.arange(IDS) % 2 == 0)
    a, b, x, y = np.flatnonzero(places.of[:-1] == places.of[40_000])[:4]
    texts = np.where(rng.random(4000) < 0.5, 0, 1)[:, None] * [b - a, y - x] + [a, x]
    seen, targets, _ = windows(texts.ravel(), np.full(4000, 2), end=0, pad=IDS)
    w, _ = train(Weights.start(places), places, [(seen, targets)] * 3)
    seen, targets, place = windows(np.array([a, x, b, x, a, y, b, y]), np.full(4, 2), end=0, pad=IDS)
    ax, bx, ay, by = log_probabilities(w, places, seen, targets)[0].ravel()[place][1::2]
    assert ax > bx + 1 and by > ay + 1


@pytest.mark.parametrize("before", [[], [7, 9, 9, 8]])
def test_probabilities_of_all_next_words_sum_to_one(before):
    """Of all ids only four and the end occur: 7 and 8 begin words, 9 and 10 go on."""
    counts, opens = np.zeros(IDS), np.zeros(IDS, bool)
    counts[[7, 8, 9, 10, END_ID]] = 1e12, 2e12, 1e11, 2e11, 1e12
    opens[[7, 8, END_ID, *range(100, 30_000)]] = True
    places, w = made_model(np.random.default_rng(5), counts, opens)
    words = [[first, *rest] for n in range(7) for first in (7, 8) for rest in product((9, 10), repeat=n)]
    texts = [before + word + [END_ID] for word in words] + [before + [END_ID]]
    found = word_probabilities(w, places, np.concatenate(texts), np.array(list(map(len, texts))))
    skip = sum(i in (7, 8) for i in before)
    next_words = found[:len(words) * (skip + 2)].reshape(len(words), -1)[:, skip]
    assert np.exp(next_words).sum() + np.exp(found[-1]) == pytest.approx(1, abs=1e-3)


def test_start_knows_which_id_follows_another():
    rng = np.random.default_rng(3)
    places = classify(np.where(np.arange(IDS) < 300, 1000.0, 0.0), rng.random(IDS) < 0.6)
    ids, sizes = np.tile([5, 80, 5, 81, 5, 80, 5, 80, END_ID], 1000), np.full(1000, 9)
    pairs = np.bincount(class_pairs(ids, sizes, places), minlength=(CLASSES + 1) * CLASSES).reshape(-1, CLASSES)
    seen, targets, place = windows(ids, sizes, END_ID, IDS)
    found = np.exp(log_probabilities(Weights.start(places, pairs), places, seen, targets)[0].ravel()[place][:9])
    assert found == pytest.approx([1, 0.75, 2 / 3, 0.25, 1, 0.75, 2 / 3, 0.75, 1 / 3], abs=0.03)


def test_gradients():
    rng = np.random.default_rng(1)
    places, w = made_model(rng)
    seen, targets, _ = windows(rng.integers(0, IDS, 90), np.array([50, 40]), end=0, pad=IDS)
    for k, g in enumerate(gradients(w, places, seen, targets)):
        if isinstance(g, Rows):
            whole = np.zeros(w[k].shape, np.float32)
            whole[g.at] = g.values
            g = whole
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        loss = []
        for step in (0.02, -0.02):
            moved = [x.copy() for x in w]
            moved[k][at] += step
            loss.append(-log_probabilities(Weights(*moved), places, seen, targets)[0].sum(dtype=np.float64) / 90)
        assert g[at] == pytest.approx((loss[0] - loss[1]) / 0.04, rel=0.05, abs=1e-4)


def test_scores_of_stored_documents(spark, tables):
    rows = queries.language_model(spark, tables).toPandas()
    texts = {r.doc_id: re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [None]
             for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    c = Counter(w for i, words in texts.items() if not held[i] for w in words)
    n, v = sum(c.values()), len(c)
    assert sorted(rows.doc_id) == sorted(texts)
    for r in rows.itertuples():
        words = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), n)
        assert r.n_known == sum(c[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
    new = rows[rows.held_out]
    assert new.score.sum() > new.base_score.sum() and (new.score < 0).all()


def test_odd_rows(make_docs):
    docs = make_docs([None, "", "a b c", "x" * 3000, "a\x85b é \U0001f600", "a b c"]).selectExpr("*", "1 AS block")
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = {r.doc_id: r for r in score_documents(docs, path).collect()}
    assert [rows[i].n_tokens for i in range(6)] == [1, 1, 4, 2, 4, 4]
    assert all(np.isfinite(r.score) for r in rows.values()) and rows[2].score == pytest.approx(rows[5].score)
    assert score_documents(docs.limit(0), path).count() == 0


def test_stored_ids_are_packed_tightly(spark, make_docs):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(glob(f"{root}/parley/blocks-*"))
    score_documents(make_docs(["a b c"] * 3), tokenizer_file("byte_bpe_50k.tiktoken"))
    (folder,) = set(glob(f"{root}/parley/blocks-*")) - before
    stored = [ParquetFile(path).metadata for path in glob(f"{folder}/*.parquet")]
    assert {m.row_group(0).column(2).compression for m in stored if m.num_row_groups} == {"ZSTD"}


def test_learns_from_the_last_documents_of_a_large_partition(spark):
    docs = spark.range(0, 1200, 1, 1).selectExpr(
        "id AS doc_id", "repeat(if(id < 1000, 'one two ', 'red sun low tide '), if(id < 1000, 300, 150)) AS text")
    rows = score_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).where("held_out AND doc_id >= 1000").toPandas()
    assert len(rows) and (rows.score / rows.n_tokens > -0.6).all()
