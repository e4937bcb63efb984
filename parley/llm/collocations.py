"""Phrases whose words occur together more often than apart, from counts of all short phrases.

Each task counts phrases in a trie over word ids. Its containers are hash tables that each cover a
range of prefixes; one that grows too large bursts into two, between first words or, below a single
first word, between second words. When the trie is full, its largest subtrees leave as sorted runs,
and other tasks merge the runs of one share of the prefixes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.common import SALTS, store
from parley.llm.numbers import pack_numbers, unpack_numbers
from parley.llm.words import LOWER, SPACE, slices, split_words
from parley.session import ship_package

#: Phrases in a container before it bursts, and in all containers of a task before some are spilled.
BURST, FULL = 1 << 16, 1 << 20
#: Characters of text whose phrases one task merges, about.
MERGED = 8 << 20
#: A phrase is a number of three word ids of so many bits each; id 0 stands for no word.
BITS = 21
_ID = (1 << BITS) - 1
#: Words counted at a time; ids are given anew before so many more might not fit.
STEP = 1 << 19

#: Lower-cases A-Z and turns every mark that ends a piece into a line feed.
_MARKS = LOWER.copy()
_MARKS[list(b".,;:!?\x0b\x0c\x0d")] = 0x0A

_RUNS = "lang string, part int, words array<binary>, size long, keys binary, counts binary"


def pieces_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` and the number of the piece that each lies in."""
    texts = pa.compute.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    marked = pa.py_buffer(_MARKS[np.frombuffer(data or b"", np.uint8)])
    words = split_words(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, marked], offset=texts.offset))
    ends = np.append(0, np.cumsum(words.end - words.start))
    letters = words.data[~SPACE[words.data]]
    piece = np.cumsum(words.data == 0x0A)[words.start] + words.doc if len(words.start) else words.doc
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)]), piece


class PhraseTrie:
    """Counts of phrases of up to three words. Container i covers the phrases from border i to the next."""

    def __init__(self, burst: int) -> None:
        self.burst = burst
        self.ids: dict[bytes, int] = {b"": 0}
        self.borders, self.containers = [0], [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, words: pa.Array, piece: np.ndarray, step: int) -> None:
        """Count the phrases that start in the first ``step`` words and stay within a piece."""
        coded = words.dictionary_encode()
        known = np.array([self.ids.setdefault(w, len(self.ids)) for w in coded.dictionary.to_pylist()], np.int64)
        one = known[coded.indices.to_numpy()]
        two = one[:-1] << BITS | one[1:]
        three = two[:-1] << BITS | one[2:]
        keys = np.concatenate([one[:step] << 2 * BITS, two[:step][(piece[1:] == piece[:-1])[:step]] << BITS,
                               three[:step][(piece[2:] == piece[:-2])[:step]]])
        home = np.searchsorted(self.borders, keys, "right") - 1
        parts = np.split(keys[np.argsort(home, kind="stable")], np.cumsum(np.bincount(home, minlength=len(self.borders)))[:-1])
        for i in range(len(parts) - 1, -1, -1):
            self.containers[i].update(parts[i].tolist())
            self._burst(i)

    def _burst(self, i: int) -> None:
        """Split a large container near its middle, where the first word changes or, if it has only one, the second."""
        if len(self.containers[i]) <= self.burst:
            return
        keys = np.sort(np.fromiter(self.containers[i], np.int64))
        for level in (2 * BITS, BITS):
            changes = np.flatnonzero(np.diff(keys >> level)) + 1
            if len(changes):
                border = int(keys[changes[np.abs(changes - len(keys) // 2).argmin()]]) >> level << level
                old = self.containers[i]
                self.containers[i:i + 1] = [Counter({k: n for k, n in old.items() if k < border}),
                                            Counter({k: n for k, n in old.items() if k >= border})]
                self.borders.insert(i + 1, border)
                return

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until ``keep`` phrases are left: sorted phrases and their counts."""
        left, taken = len(self), []
        for i in sorted(range(len(self.containers)), key=lambda i: -len(self.containers[i])):
            if left <= keep:
                break
            left -= len(self.containers[i])
            taken.append(i)
        keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i in sorted(taken):
            held, self.containers[i] = self.containers[i], Counter()
            found, times = np.fromiter(held, np.int64), np.fromiter(held.values(), np.int64)
            order = np.argsort(found)
            keys.append(found[order])
            counts.append(times[order])
        return np.concatenate(keys), np.concatenate(counts)


def _ids(keys: np.ndarray) -> np.ndarray:
    return np.stack([keys >> 2 * BITS, keys >> BITS & _ID, keys & _ID])


def _runs(lang: str, trie: PhraseTrie, keep: int, ranges: int) -> pa.RecordBatch:
    """Spilled phrases as one sorted run for each share of the prefixes, with the words that occur in it."""
    keys, counts = trie.spill(keep)
    words = np.array(list(trie.ids), object)
    code = np.array([crc32(w) for w in trie.ids], np.uint64)
    first, second, _ = _ids(keys)
    part = ((code[first] * np.uint64(0x9E3779B1) + code[second]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(ranges)
    order = np.argsort(part, kind="stable")
    rows = []
    for run in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
        ids = _ids(keys[run])
        used = np.union1d(ids, [0])
        a, b, c = np.searchsorted(used, ids)
        rows.append((lang, int(part[run[0]]), words[used[1:]].tolist(), len(run),
                     pack_numbers(a << 2 * BITS | b << BITS | c), pack_numbers(counts[run])))
    kinds = (pa.string(), pa.int32(), pa.list_(pa.binary()), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, kinds)],
                                      ["lang", "part", "words", "size", "keys", "counts"])


def _merge(runs: pa.Table, least: int) -> pa.Table:
    """Add up the runs of one language and share: phrases with ``least`` occurrences, and all words as a null phrase."""
    lists = runs.column("words").combine_chunks()
    coded = lists.flatten().dictionary_encode()
    known, at = coded.indices.to_numpy() + 1, 0
    ids, counts = [], []
    for size, words, keys, times in zip(runs.column("size").to_pylist(), lists.value_lengths().to_pylist(),
                                        runs.column("keys"), runs.column("counts")):
        ids.append(np.append(0, known[at:at + words])[_ids(unpack_numbers(keys.as_py(), size))])
        counts.append(unpack_numbers(times.as_py(), size))
        at += words
    ids, counts = np.concatenate(ids, axis=1), np.concatenate(counts)
    order = np.lexsort(ids[::-1])
    ids = ids[:, order]
    new = np.flatnonzero(np.append(True, (ids[:, 1:] != ids[:, :-1]).any(0)))
    ids, counts = ids[:, new], np.add.reduceat(counts[order], new)
    total = int(counts[ids[1] == 0].sum())
    often = np.flatnonzero(counts >= least)
    names = [b"", *coded.dictionary.to_pylist()]
    phrases = [b" ".join(names[w] for w in p if w) for p in ids[:, often].T.tolist()]
    lang = runs.column("lang")[0]
    return pa.table({"lang": pa.repeat(lang, len(often) + 1), "size": np.append((ids[:, often] > 0).sum(0), 0).astype(np.int32),
                     "phrase": pa.array([*phrases, None], pa.binary()).cast(pa.string()), "n": np.append(counts[often], total)})


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Phrases of one to three words with at least ``least`` occurrences: lang, size, phrase, n.

    Rows of size 0 have a null phrase; their n adds up to all words of the language.
    """
    ship_package(docs.sparkSession)
    ranges = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // MERGED

    burst, full, step = BURST, FULL, STEP

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        for batch in batches:
            for rows in slices(batch, 1):
                for lang in rows.column(0).unique().to_pylist():
                    words, piece = pieces_of(rows.filter(pa.compute.equal(rows.column(0), lang)).column(1))
                    for at in range(0, len(words), step):
                        trie = tries.setdefault(lang, PhraseTrie(burst))
                        trie.add(words.slice(at, step + 2), piece[at:at + step + 2], step)
                        if len(trie.ids) + step + 2 > _ID:
                            yield _runs(lang, tries.pop(lang), 0, ranges)
                while sum(map(len, tries.values())) > full:
                    lang = max(tries, key=lambda x: len(tries[x]))
                    yield _runs(lang, tries[lang], len(tries[lang]) // 2, ranges)
        for lang, trie in tries.items():
            yield _runs(lang, trie, 0, ranges)

    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(count, _RUNS)
            .groupBy("lang", "part").applyInArrow(lambda runs: _merge(runs, least), "lang string, size int, phrase string, n long"))


def _slice(words: str, start: str, size: str) -> str:
    return f"array_join(slice({words}, {start}, {size}), ' ')"


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words attract each other most.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; phrases don't cross a cut. A
    phrase with a occurrences, at least ``least``, is cut into two parts with l and r occurrences; its
    score is a * a / (l * r) in millionths, rounded down, at the cut where that is lowest (the first
    on ties). Phrases that occur inside a longer one at least half of the time are left out.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score, ranked by score, a and
    phrase. Null texts have no words, a null language is ``und``, and a language without such
    phrases has no rows. ``docs`` needs text and lang; other columns are ignored.
    """
    counts = store(count_phrases(docs, least), "phrase-counts")
    phrases = counts.where("size > 0").select("lang", "phrase", "n")
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    longer = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size",
                                             F.split("phrase", " ").alias("words"))
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", F.expr(_slice("words", "1", "cut")).alias("head"),
        F.expr(_slice("words", "cut + 1", "size - cut")).alias("tail"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    exact = "cast({} AS decimal(19, 0))"
    score = F.expr(f"1000000 * {exact.format('a')} * {exact.format('a')} div ({exact.format('l')} * {exact.format('r')})")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))
    inner = longer.where("size > 2").select("lang", "a", F.explode(F.expr(
        f"flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> {_slice('words', 'i', 'k')})))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    own = scored.join(inner, ["lang", "phrase"], "left").where("around IS NULL OR 100 * around < 50 * a")
    best = [F.desc("least.score"), F.desc("a"), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    first = F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    leading = own.withColumn("share", share).withColumn("first", first).where(F.col("first") <= top)
    return (leading.withColumn("rank", rank).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "least.l", "least.r", "n", "least.score"))
