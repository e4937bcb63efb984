"""Language-model scores of documents: attention over subword ids, blended with word frequencies of the corpus."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.attention import (
    CLASSES,
    DENSE,
    FORK,
    MEMBERS,
    PAD,
    SHARED,
    TABLES,
    Places,
    Weights,
    log_probabilities,
    train,
    windows,
)
from parley.llm.common import id_remainder, store
from parley.llm.vocabulary import REMEMBERED, ship_tokenizer
from parley.llm.words import LOWER, Words, hashes, slices
from parley.session import ship_package

#: How the rank file's tokenizer splits text; fixed by its vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids of the rank file, and the free id that ends a text.
END_ID = 50_256
#: Input where there is no id.
NO_ID = END_ID + 1
#: Weights that are averaged together.
CHUNK = 8192
#: Documents, and bytes of their texts, whose words are counted and looked up together.
BLOCK_ROWS, BLOCK_BYTES = 2048, 1 << 24
#: Tasks whose weights are added up first; these sums are then added up in turn.
FAN_IN = 64
#: Subword ids that a task holds and shuffles at a time while it trains on all of its documents.
HELD_IDS = 400_000
#: Share of the word frequencies in the blend.
BLEND = 0.1


class SubwordEncoder(dict):
    """Ids (bytes, 16 bits each) of words, encoded with a leading space."""

    def __init__(self, ranks: str):
        import tiktoken

        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = np.array(self.encoding.encode_ordinary(" " + word.decode("utf-8", "replace")), "<u2").tobytes()
        return ids


_ENCODERS: dict[str, SubwordEncoder] = {}


def subword_encoder(ranks: Broadcast) -> SubwordEncoder:
    text = ranks.value
    if text not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[text] = SubwordEncoder(text)
    return _ENCODERS[text]


def encoded(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """The subword ids of each text of ``docs`` (doc_id, held_out, text) with END_ID after them, and its block.

    The ids stand for the text from here on: equal words have equal ids and the first id of a word
    tells where it begins.

    A block is a run of documents of one task, at most BLOCK_ROWS of them, that ends once its texts
    have BLOCK_BYTES.
    """
    end = np.array([END_ID], "<u2").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, rows, size = subword_encoder(ranks), TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            for part in slices(batch, 2):
                ids, blocks = [], []
                for text in part.column(2):
                    raw = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(LOWER.tobytes())
                    ids.append(b"".join(map(encoder.__getitem__, raw.split())) + end)
                    blocks.append(block)
                    rows, size = rows + 1, size + len(raw)
                    if rows == BLOCK_ROWS or size >= BLOCK_BYTES:
                        block, rows, size = block + 1, 0, 0
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(ids, pa.binary()), pa.array(blocks)],
                                                 ["doc_id", "held_out", "ids", "block"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, held_out boolean, ids binary, block long")


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a column and their number in each."""
    found = [ids.as_py() for ids in column]
    return np.frombuffer(b"".join(found), "<u2"), np.fromiter(map(len, found), np.int64, len(found)) // 2


def held(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and sizes of the texts of all batches, in runs of about HELD_IDS ids."""
    run, size = [], 0
    for batch in batches:
        for part in slices(batch, 0):
            run.append(joined(part.column(0)))
            size += len(run[-1][0])
            if size >= HELD_IDS:
                yield tuple(map(np.concatenate, zip(*run)))
                run, size = [], 0
    if run:
        yield tuple(map(np.concatenate, zip(*run)))


def classify(counts: np.ndarray, opens: np.ndarray) -> Places:
    """The commonest ids are classes of their own; the rest share classes.

    Ids that begin a word or end a text (``opens``) fill the first groups of classes and all others the
    rest, so that the groups alone tell how likely a word is to end. A shared class has its part of
    the occurrences and of the ids, so none has more than about twice the mean.
    """
    order = np.argsort(-counts, kind="stable")
    order = np.concatenate(([END_ID], order[order != END_ID]))
    of, leaf, single = np.full(len(counts) + 1, PAD), np.full(len(counts), -1), CLASSES - SHARED
    of[order[:single]] = np.arange(single)
    smooth, rest, first = counts + 1.0, order[single:], single
    own_openers = int(opens[order[:single]].sum())
    fitting = np.arange(MEMBERS - own_openers % MEMBERS, SHARED, MEMBERS)
    share = opens[rest].mean()
    n_opening = int(fitting[np.maximum(share / fitting, (1 - share) / (SHARED - fitting)).argmin()])
    for own, n in ((rest[opens[rest]], n_opening), (rest[~opens[rest]], SHARED - n_opening)):
        part = smooth[own] / smooth[own].sum() + 1 / max(len(own), 1)
        k = np.minimum((np.cumsum(part) - part) * n / 2, n - 1).astype(np.int64)
        of[own] = first + k
        leaf[own] = (first - single + k) * FORK**2 + np.arange(len(own)) - np.searchsorted(k, k)
        first += n
    opening = np.concatenate((opens[order[:single]], np.arange(SHARED) < n_opening))
    number = np.empty(CLASSES + 1, np.int64)
    number[np.argsort(~opening, kind="stable")] = np.arange(CLASSES)
    number[PAD] = PAD
    return Places(number[of], leaf, smooth / smooth.sum(), (own_openers + n_opening) // MEMBERS)


def counts(docs: DataFrame, size: int, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each of ``size`` keys occurs in the training documents; ``keys`` finds them in ids and sizes of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for ids, sizes in held(batches):
            total += np.bincount(keys(ids, sizes), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["key", "n"])

    found = (docs.where("NOT held_out").select("ids").mapInArrow(count, "key long, n long")
             .groupBy("key").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(size)
    total[found["key"].to_numpy(np.int64)] = found["n"]
    return total


def class_pairs(ids: np.ndarray, sizes: np.ndarray, places: Places) -> np.ndarray:
    """Class of the id before each id (END_ID before a text), times CLASSES, and its own class."""
    before = np.concatenate(([END_ID], ids[:-1]))
    before[np.cumsum(sizes) - sizes] = END_ID
    return places.of.take(before) * CLASSES + places.of.take(ids)


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of ``moved`` and ``times`` over consecutive rows of equal place and part, one row held at a time."""
    names, key, sums = ["place", "part", "moved", "times"], None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([k], pa.int64()) for k in key), *(
            pa.array([x.astype(np.float32).tobytes()], pa.binary()) for x in sums)], names)

    for batch in batches:
        for *now, moved, times in zip(*(column.to_pylist() for column in batch.columns)):
            values = np.array([np.frombuffer(x, np.float32) for x in (moved, times)], np.float64)
            if now == key:
                sums += values
            else:
                if key:
                    yield row()
                key, sums = now, values
    if key:
        yield row()


def train_everywhere(docs: DataFrame, places: Places) -> Weights:
    """Every task trains the same start on all documents of its own, and the weights are averaged.

    Rows of single ids and branches count as often as a task has trained them. What an id tells about the
    next one is counted over all documents first, so that training is left with the wider context.
    """
    pairs = counts(docs, (CLASSES + 1) * CLASSES, lambda ids, sizes: class_pairs(ids, sizes, places))
    start = Weights.start(places, pairs.reshape(-1, CLASSES))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0

        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal n
            for ids, sizes in held(batches):
                n += len(ids)
                yield windows(ids, sizes, END_ID, NO_ID)[:2]

        weights, touched = train(start, places, parts())
        if n:
            times = [np.full(w.size, n, np.float32) for w in weights[:DENSE]]
            times += [np.repeat(t, w[0].size) for t, w in zip(touched, weights[DENSE:])]
            times += [np.zeros(w.size, np.float32) for w in weights[DENSE + TABLES:]]
            times = np.concatenate(times)
            moved = (weights.flat() - start.flat()) * times
            part = TaskContext.get().partitionId() // FAN_IN
            for at in range(0, len(times), CHUNK):
                if times[at:at + CHUNK].any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([at]), pa.array([part]), *(pa.array([x[at:at + CHUNK].tobytes()], pa.binary())
                                                             for x in (moved, times))],
                        ["place", "part", "moved", "times"])

    columns = "place long, part long, moved binary, times binary"
    sums = docs.where("NOT held_out").select("ids").mapInArrow(learn, columns)
    for part in (F.col("part"), F.lit(0).cast("long")):
        sums = (sums.withColumn("part", part).repartition("place", "part").sortWithinPartitions("place", "part")
                .mapInArrow(add_up, columns))
    weights = start.flat()
    for row in sums.toLocalIterator():
        moved, times = (np.frombuffer(x, np.float32) for x in (row.moved, row.times))
        weights[row.place:row.place + CHUNK] += moved / np.maximum(times, 1)
    return start.filled(weights)


def split_ids(ids: np.ndarray, places: Places) -> tuple[np.ndarray, np.ndarray]:
    """Where each word and each end of a text begins among the ids, and a hash of its ids."""
    first = np.flatnonzero(places.of[ids] < places.openers * MEMBERS)
    after = np.append(first[1:], len(ids))
    return first, hashes(Words(ids.view(np.uint8), 2 * first, 2 * after, first, len(first)))[0]


def words_by_block(docs: DataFrame, places: Places) -> DataFrame:
    """(block, word, n): every distinct word hash of a block with its occurrences in training documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:]):
                found, known = [np.empty(0, np.uint64)], [np.empty(0)]
                for part in slices(batch.slice(a, b - a), 2):
                    ids, sizes = joined(part.column(2))
                    first, word = split_ids(ids, places)
                    learn = 1.0 - part.column(1).to_numpy(zero_copy_only=False)
                    found.append(word)
                    known.append(np.repeat(learn, sizes)[first])
                word, at = np.unique(np.concatenate(found), return_inverse=True)
                n = np.bincount(at, np.concatenate(known), len(word)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(word), block[a] if b > a else 0)),
                                                  pa.array(word.view(np.int64)), pa.array(n)], ["block", "word", "n"])

    return docs.select("block", "held_out", "ids").mapInArrow(count, "block long, word long, n long")


def word_probabilities(weights: Weights, places: Places, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log probability of every word and every end of a text given all before it.

    A word is its ids and then any id that begins another word or ends the text. That one of
    these comes is counted with the word before, so the next word is given it.
    """
    seen, targets, place = windows(ids, sizes, END_ID, NO_ID)
    logs, opening = (x.ravel()[place].astype(np.float64) for x in log_probabilities(weights, places, seen, targets))
    first, _ = split_ids(ids, places)
    after = np.where(ids[first] == END_ID, 0, np.append(opening[first[1:]], 0))
    return np.add.reduceat(logs, first) - opening[first] + after


def score_documents(docs: DataFrame, ranks_file: str, mod: int = 10, remainder: int = 0) -> DataFrame:
    """Log10 probability of every document under the language model, beside that of a word-frequency baseline.

    Texts are lower-cased (A-Z) and read as words, runs of characters other than space and
    U+0009-U+000D, and one end. Documents whose crc32(doc_id as text) mod ``mod`` is ``remainder``
    are held out; all others are learned from, each word of them counted. ``ranks_file`` is a
    byte-level rank file of 50,256 tokens.

    The probability of a word is a blend of its share in the training words and of what the attention
    model gives its subword ids and the end of the word after them, each id given the 16 to 31 before
    it; the probabilities of all words and the end of the text add up to at most 1 at every place. Returns doc_id, held_out, n_tokens,
    n_known (tokens with training count c > 0), train_tokens (N), base_score (sum of
    log10((c + 0.1) / (N + 0.1 (V + 1))), V distinct training tokens) and score. Words are counted by
    64-bit hashes. Null and empty texts are an end alone; repeated rows are scored alike; an empty
    table gives an empty result. ``docs`` needs doc_id and text.
    """
    ship_package(docs.sparkSession)
    ranks = ship_tokenizer(docs.sparkSession, ranks_file)
    own_rows = docs.select("doc_id", (id_remainder(F.col("doc_id"), mod) == remainder).alias("held_out"), "text")
    blocks = store(encoded(own_rows, ranks), "blocks", compression="zstd")
    opens = np.zeros(END_ID + 1, bool)
    with open(ranks_file, encoding="utf-8") as file:
        for token, rank in map(str.split, filter(str.strip, file)):
            opens[int(rank)] = base64.b64decode(token).startswith(b" ")
    opens[END_ID] = True
    places = classify(counts(blocks, END_ID + 1, lambda ids, _: ids), opens)
    weights = train_everywhere(blocks, places)

    counted = words_by_block(blocks, places)
    words = store(counted.groupBy("word").agg(F.sum("n").alias("total")), "word-counts")
    n, v = words.where("total > 0").agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    known = counted.select("block", "word").join(words.where("total > 0"), "word")

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        word = totals["word"].to_numpy().view(np.uint64)
        order = np.argsort(word)
        word = np.concatenate([word[order], [np.uint64(2**64 - 1)]])
        total = np.concatenate([totals["total"].to_numpy()[order], [0]]).astype(np.float64)

        def count(hashed: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(word, hashed), len(word) - 1)
            return np.where(word[at] == hashed, total[at], 0)

        columns: list[list[np.ndarray]] = [[], [], [], []]
        for batch in texts.select(["ids"]).combine_chunks().to_batches():
            for part in slices(batch, 0):
                ids, sizes = joined(part.column(0))
                first, hashed = split_ids(ids, places)
                doc, c = np.repeat(np.arange(len(sizes)), sizes)[first], count(hashed)
                with np.errstate(divide="ignore"):
                    own = np.logaddexp(np.log(BLEND * c / max(n, 1)),
                                       np.log(1 - BLEND) + word_probabilities(weights, places, ids, sizes)) / np.log(10)
                base = np.log10((c + 0.1) / (n + 0.1 * (v + 1)))
                for column, values in zip(columns, (np.ones(len(c)), c > 0, base, own)):
                    column.append(np.bincount(doc, values, len(sizes)))
        tokens, in_training, base_score, own_score = (np.concatenate(x) for x in columns)
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"],
                         "n_tokens": tokens.astype(np.int64), "n_known": in_training.astype(np.int64),
                         "train_tokens": np.full(len(texts), n, np.int64), "base_score": base_score, "score": own_score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
