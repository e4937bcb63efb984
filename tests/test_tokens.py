"""Tokenising in bounded steps. The texts are made up."""

from __future__ import annotations

import pyarrow as pa
import pytest

from parley.operators import tokens


@pytest.fixture
def tokenizer():
    """A tokenizer with one id per letter that notes how many bytes it is given at once."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers
    inner = Tokenizer(models.WordLevel({c: i for i, c in enumerate("?ab")}, unk_token="?"))
    inner.pre_tokenizer = pre_tokenizers.Split(Regex("."), "isolated")

    class Noting:
        given: list[int] = []

        def encode_batch_fast(self, texts, **options):
            self.given.append(sum(len(t.encode()) for t in texts))
            return inner.encode_batch_fast(texts, **options)

    return Noting()


def test_a_large_batch_is_encoded_in_small_steps(tokenizer):
    texts = ["ab", None, "", "b" * 50, "é"] * 200
    parts = list(tokens.encode_texts(tokenizer, iter([pa.array(texts), pa.array([], pa.string())]), size=20))
    rows = [row for part in parts for row in part.to_pylist()]
    assert rows == [{"token_ids": None if t is None else ["?ab".find(c) if c in "ab" else 0 for c in t],
                     "n_tokens": None if t is None else len(t)} for t in texts]
    assert max(n for n in tokenizer.given if n != 50) <= 20
    assert max(len(part) for part in parts) < 20
