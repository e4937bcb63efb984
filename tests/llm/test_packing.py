from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parley.llm.packing import hilbert_keys, pack
from parley.llm.vocabulary import WordEncoder, tokenizer_file

FILE = tokenizer_file("word_bpe_49k.json")
PLAIN = Tokenizer.from_file(FILE)
with open(FILE, encoding="utf-8") as _file:
    ENCODER = WordEncoder(_file.read())


def ids(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aAeÉßñΣσİ '’.,!19\t\n\x85\xa0\x1ć<|>sStT"), st.characters(codec="utf-8"))))
def test_encoder_equals_tokenizer(text):
    assert ENCODER.encode(text).tolist() == ids(text)


def test_encoder_on_documents(spark, tables):
    for r in spark.read.parquet(f"{tables}/documents.parquet").limit(150).collect():
        assert ENCODER.encode(r.text).tolist() == ids(r.text)


def test_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_round_trip(make_docs):
    texts = ["a b c d e f g " * 9, None, "", "hello, world", "x " * 100, "hello, world"]
    docs = make_docs(texts).selectExpr("*", "1 AS ids", "2 AS start")
    rows = pack(docs, FILE, length=16).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        got = np.frombuffer(r.ids, "<u4").tolist()
        assert len(got) == r.length
        pieces[r.doc_id].append((r.start, got, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want, at = ids(text) + [2], 0
        for start, got, total in sorted(pieces[i]):
            assert start == at and total == len(want) and got == want[at:at + len(got)]
            at += len(got)
        assert at == len(want)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 16 and at & (at - 1) == 0
    assert pack(docs.limit(0), FILE).count() == 0
    assert sum(r.length for r in pack(docs.union(docs), FILE, length=16).collect()) == 2 * sum(r.length for r in rows)
