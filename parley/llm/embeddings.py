"""Embedding near-duplicates from a forest of random-projection trees whose splits overlap."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erfc, exp, log, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import split_large_groups, store, with_group_totals
from parley.llm.components import components
from parley.llm.links import forest
from parley.session import ship_package

#: Vectors aimed at per leaf, and half the width of the overlap at a split in standard deviations.
LEAF, OVERLAP = 1000, 0.12
#: Share of pairs at the threshold that no leaf may hold together; trees are added until fewer are missed.
MISSED = 0.03
#: Vectors that the split points are estimated from; every vector is indexed.
SAMPLE = 10_000
#: Levels whose nodes have a split point of their own, if the sample has enough vectors there.
OWN_LEVELS, OWN_ROWS = 10, 32


class Tree(NamedTuple):
    """Level k splits by direction k at ``cuts[k]`` (per node, or one for all), give or take ``margin[k]``."""
    directions: np.ndarray
    cuts: list[np.ndarray]
    margin: np.ndarray

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf of every vector; rows near a split go down both sides."""
        seen, row, node = x @ self.directions, np.arange(len(x)), np.zeros(len(x), np.int64)
        for level, cut in enumerate(self.cuts):
            gap = seen[row, level] - cut[node if len(cut) > 1 else np.zeros_like(node)]
            left, right = gap <= self.margin[level], gap >= -self.margin[level]
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return row, node


def levels(total: int) -> int:
    """Splits from the root to a leaf in a tree of ``total`` vectors."""
    return max(0, int(np.ceil(np.log2(max(total, 1) / LEAF))))


def trees_needed(depth: int, threshold: float) -> int:
    """Trees of ``depth`` levels in which all but MISSED of the pairs at cosine ``threshold`` meet.

    Along a random direction the two vectors of such a pair lie about g standard deviations apart, g
    normal with variance 2 - 2 * threshold. A median split parts them if they lie on either side of its overlap.
    """
    apart = sqrt(max(2 - 2 * threshold, 1e-12))
    z = 2 * OVERLAP / apart
    beyond = 2 * apart * (exp(-z * z / 2) / sqrt(2 * pi) - z * erfc(z / sqrt(2)) / 2)
    alone = 1 - max(1 - beyond / sqrt(2 * pi), 0.5) ** depth
    return max(2, ceil(log(MISSED) / log(alone))) if alone > 1e-9 else 1


def grow(sample: np.ndarray, total: int, seed: int) -> Tree:
    """A tree of random directions with median splits, deep enough for ``total`` vectors."""
    depth = levels(total)
    directions = np.random.default_rng(seed).normal(size=(sample.shape[1], depth))
    directions /= np.maximum(np.linalg.norm(directions, axis=0), 1e-12)
    seen, node, cuts = sample @ directions, np.zeros(len(sample), np.int64), []
    for level in range(depth):
        middle = np.median(seen[:, level])
        cut = np.full(1 << level if level <= OWN_LEVELS else 1, middle)
        if len(cut) > 1:
            order = np.argsort(node, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
                if len(rows) >= OWN_ROWS:
                    cut[node[rows[0]]] = np.median(seen[rows, level])
        cuts.append(cut)
        node = 2 * node + (seen[:, level] > cut[node if len(cut) > 1 else np.zeros_like(node)])
    return Tree(directions, cuts, OVERLAP * seen.std(axis=0))


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of a list column in double precision and unit length; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    x = np.zeros((len(column), width))
    x[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _first_shared(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest leaf that both rows of each pair are in."""
    shared = (keys[a][:, :, None] == keys[b][:, None, :]).any(axis=2)
    return np.where(shared, keys[a], np.iinfo(np.int64).max).min(axis=1)


def compare_leaf(x: np.ndarray, keys: np.ndarray, part: np.ndarray, key: int, crossing: bool,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with cosine >= threshold that no earlier leaf shares.

    A product in single precision proposes pairs, double precision decides. With ``crossing`` only
    pairs of different parts count.
    """
    single, found = x.astype(np.float32), []
    for at in range(0, len(x), 512):
        a, b = np.nonzero(single[at:at + 512] @ single.T >= threshold - 1e-4)
        a += at
        keep = (a < b) & ((part[a] != part[b]) | (not crossing))
        a, b = a[keep], b[keep]
        for k in range(0, len(a), 20_000):
            i, j = a[k:k + 20_000], b[k:k + 20_000]
            near = np.einsum("ij,ij->i", x[i], x[j]) >= threshold
            i, j = i[near], j[near]
            new = _first_shared(keys, i, j) == key
            found.append((i[new], j[new]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64), np.empty(0, np.int64))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with equal key, cell_a and cell_b (the first three columns), one table for each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        names = np.stack([batch.column(i).to_numpy() for i in range(3)], 1)
        edges = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1).tolist(), len(batch)]
        if held and tuple(names[0]) != tuple(held[-1].column(i)[0].as_py() for i in range(3)):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(edges, edges[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def link_vectors(vectors: DataFrame, threshold: float, trees: int | None = None) -> DataFrame:
    """Links among distinct vectors (id, copies, embedding): rows (id, n_links, root), to be summed by id.

    Vectors meet in the leaves of ``trees`` trees, by default as many as their number calls for. A pair is counted in the first leaf that it
    shares, with the number of copies of the other vector; ``root`` ties the vector to the others
    linked in that leaf. Large leaves are cut into parts that meet pairwise in different tasks.
    """
    ship_package(vectors.sparkSession)
    total, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toArrow().column(0)
    sample = unit_rows(drawn.combine_chunks(), width or 1)
    grown = [grow(sample, total, seed) for seed in range(trees or trees_needed(levels(total), threshold))] if total else []

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unit_rows(batch.column(2), width)
            row, leaf = map(np.concatenate, zip(*(
                (r, n + (t << 48)) for t, (r, n) in enumerate(tree.leaves(x) for tree in grown))))
            order = np.lexsort((leaf, row))
            row, leaf = row[order], leaf[order]
            each = np.split(leaf, np.flatnonzero(np.diff(row)) + 1)
            keys = pa.array([k.tobytes() for k in each], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), *(batch.column(i).take(pa.array(row)) for i in range(3)), keys.take(pa.array(row))],
                ["key", "id", "copies", "embedding", "leaves"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.select("id", "copies", "embedding").mapInArrow(
        index, f"key long, id long, copies long, embedding {kind}, leaves binary")
    cells = split_large_groups(placed, "key", "id", 2 * LEAF)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _cells(batches):
            rows = rows.combine_chunks()
            key, cell_a, cell_b = (rows.column(i)[0].as_py() for i in range(3))
            part, ids, copies = (rows.column(i).to_numpy() for i in (3, 4, 5))
            x = unit_rows(rows.column(6).chunk(0), width)
            own = [np.frombuffer(k.as_py(), np.int64) for k in rows.column(7)]
            keys = -1 - np.arange(len(x))[:, None] * np.ones(max(map(len, own)), np.int64)
            for i, k in enumerate(own):
                keys[i, :len(k)] = k
            a, b = compare_leaf(x, keys, part, key, cell_a != cell_b, threshold)
            links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
            root = ids.copy()
            order = np.argsort(ids)
            rank = np.argsort(order)
            node, least = forest(rank[a], rank[b])
            root[order[node]] = ids[order[least]]
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked].astype(np.int64)),
                                              pa.array(root[linked])], ["id", "n_links", "root"])

    return (cells.select("key", "cell_a", "cell_b", "part", "id", "copies", "embedding", "leaves")
            .repartition("key", "cell_a", "cell_b").sortWithinPartitions("key", "cell_a", "cell_b")
            .mapInArrow(compare, "id long, n_links long, root long"))


def near_vectors(embeddings: DataFrame, threshold: float = 0.95, trees: int | None = None) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Two vectors are linked when the index finds them and their cosine in double precision is at
    least ``threshold``. n_links counts the other vectors linked directly, component_id is the
    smallest vec_id that links reach, itself included, and kept marks the vector with that id.
    Equal vectors are always linked and indexed once, under a hash of the vector, so ids may repeat or
    be null. Vectors that are null, empty, zero or hold null or non-finite components link with nothing; shorter vectors count as padded with zeros. An empty
    table gives an empty result. ``embeddings`` needs vec_id (bigint) and embedding (array of float
    or double); other columns are ignored.
    """
    usable = F.expr("coalesce(size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
                    "AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0), false)")
    rows = embeddings.select("vec_id", "embedding", usable.alias("usable"))
    grouped = store(with_group_totals(rows.where("usable"), "embedding", "vec_id", {
        "first_id": (F.min("vec_id"), F.min), "copies": (F.count(F.lit(1)), F.sum)}).withColumn("id", F.xxhash64("embedding")), "vectors")
    distinct = store(grouped.where("vec_id <=> first_id").dropDuplicates(["id"]).select(
        "id", "copies", "embedding", "first_id"), "distinct-vectors")
    links = store(link_vectors(distinct, threshold, trees), "vector-links")
    roots = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = links.groupBy("id").agg(F.sum("n_links").alias("near")).join(roots, F.col("id") == F.col("node")).join(
        distinct.select("id", "first_id"), "id").select("id", "near", "root", "first_id")
    named = store(with_group_totals(named, "root", "id", {"least": (F.min("first_id"), F.min)}).select(
        F.col("id").alias("_id"), "near", "least"), "vector-groups")
    linked = grouped.join(named, F.col("id") == F.col("_id"), "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.coalesce("least", "first_id").alias("component_id"))
    alone = rows.where(~F.col("usable")).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
