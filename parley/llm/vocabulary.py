"""Encoding texts with a public tokenizer file inside tasks."""

from __future__ import annotations

import os
from unicodedata import is_normalized

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Words that a worker remembers before it starts anew (about 30 MB).
REMEMBERED = 250_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file of the driver's machine to the executors (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordEncoder(dict):
    """Ids of words under a tokenizer that splits at white space and drops it.

    Maps a word (bytes without ASCII white space) to the bytes of its ids, as ``dtype``. Such a
    tokenizer treats words one by one, so each distinct word is encoded once and a text is a join
    of remembered pieces. Plain words go to the BPE model directly, all others through the whole
    tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = word.decode("utf-8", "replace")
        plain = text.lower()
        if word[-1:] in (b".", b",") and text[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif plain.isalpha() and "Σ" not in text and is_normalized("NFC", text):
            if not text.isascii():
                plain = self.alphabet.pre_tokenize_str(plain)[0][0]
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(plain)], self.dtype).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), self.dtype)


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(definition: Broadcast) -> WordEncoder:
    """The encoder of this Python worker; it lives as long as the worker."""
    text = definition.value
    if text not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[text] = WordEncoder(text)
    return _ENCODERS[text]
