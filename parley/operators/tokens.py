"""Tokenising transcripts and packing them into fixed-length training sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.session import ship_package

#: Bytes of text encoded at once. The tokenizer needs about a hundred times as much while it works.
ENCODED_BYTES = 1 << 18


def default_vocabulary() -> str | None:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names, if it is set."""
    folder = os.environ.get("TOKENIZER_DIR")
    return os.path.join(folder, "byte_bpe_50k.json") if folder else None


@lru_cache(maxsize=1)
def _load(definition: str):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


def _slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Runs of ``texts`` with at most ``size`` bytes in all; a longer text is a run of its own."""
    start = held = 0
    for at, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if at > start and held + n > size:
            yield texts.slice(start, at - start)
            start = at
            held = 0
        held += n
    yield texts.slice(start)


def encode_texts(tokenizer, batches: Iterator[pa.Array], size: int = ENCODED_BYTES) -> Iterator[pa.StructArray]:
    """(token_ids, n_tokens) of every text, nulls for a null one, handed on after every ``size`` bytes of text."""
    for batch in batches:
        for part in _slices(batch, size):
            texts = part.to_pylist()
            found = iter(tokenizer.encode_batch_fast([t for t in texts if t is not None], add_special_tokens=False))
            ids = pa.array([None if t is None else np.array(next(found).ids, np.int32) for t in texts], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([ids, pc.list_value_length(ids)], ["token_ids", "n_tokens"])


def tokenize(df: DataFrame, vocabulary: str, text: str = "full_text") -> DataFrame:
    """Add token_ids (array<int>) and n_tokens from a tokenizer JSON file of the driver's machine.

    The file (a few MB) is broadcast and loads once per Python worker, which encodes a few texts at a
    time: its memory depends on the longest text, not on the number of rows.
    """
    ship_package(df.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    out_type = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                             T.StructField("n_tokens", T.IntegerType())])

    @F.arrow_udf(out_type)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_texts(_load(definition.value), batches)

    return df.withColumn("_t", encode(F.col(text))).select("*", "_t.token_ids", "_t.n_tokens").drop("_t")


def pack_sequences(docs: DataFrame, length: int = 2048, group: str = "split",
                   order: tuple[str, ...] = ("sample_rank", "sample_id"), doc: str = "sample_id",
                   block_size: int = 4096, carry: tuple[str, ...] = ()) -> DataFrame:
    """Lay documents end to end per group in ``order`` and cut the stream every ``length`` tokens.

    Input needs ``n_tokens``. Returns one row per (document, sequence) overlap: group, seq_no, doc,
    start (offset inside the document), n and the columns of ``carry``, which may name input columns
    and ``position``, where the document starts in its group's stream. The running sum is two-level: documents fall into
    rank blocks sized per group so that a group has about count / ``block_size`` blocks whatever
    the spacing of its ranks; totals per block (one small row each) give block offsets, and a
    window per (group, block) finishes the sum, so no group ever has to fit in one task.
    """
    rank = order[0]
    ext = docs.groupBy(group).agg(F.min(rank).alias("_r0"), F.max(rank).alias("_r1"), F.count(F.lit(1)).alias("_n"))
    width = F.greatest(F.lit(1), F.ceil((F.col("_r1") - F.col("_r0") + 1) * block_size / F.col("_n")))
    with_block = (docs.join(ext, group, "inner")
                  .withColumn("_block", F.floor((F.col(rank) - F.col("_r0")) / width).cast("long"))
                  .drop("_r0", "_r1", "_n"))
    totals = with_block.groupBy(group, "_block").agg(F.sum("n_tokens").alias("_bt"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_block", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_boff"))
    inner = Window.partitionBy(group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = (with_block.withColumn("_ioff", F.coalesce(F.sum("n_tokens").over(inner), F.lit(0)))
              .join(offsets, [group, "_block"], "inner")
              .withColumn("position", F.col("_boff") + F.col("_ioff"))
              .withColumn("_e", F.col("position") + F.col("n_tokens")))
    seqs = placed.where(F.col("n_tokens") > 0).withColumn(
        "seq_no", F.explode(F.sequence(F.floor(F.col("position") / length), F.floor((F.col("_e") - 1) / length))))
    lo = F.greatest(F.col("seq_no") * length, F.col("position"))
    hi = F.least((F.col("seq_no") + 1) * length, F.col("_e"))
    return seqs.select(group, F.col("seq_no").cast("long"), doc, (lo - F.col("position")).cast("long").alias("start"),
                       (hi - lo).cast("long").alias("n"), *carry)


def join_sequences(pieces: DataFrame, group: str = "split", rank: str = "sample_rank") -> DataFrame:
    """One row per sequence of ``pack_sequences``: its token ids and the ranks of its documents.

    ``pieces`` carries ``position``, ``token_ids`` and the rank. A sequence holds a bounded number of
    ids, so no group of rows grows with the corpus.
    """
    part = F.struct("position", F.col(rank).alias("rank"),
                    F.slice("token_ids", (F.col("start") + 1).cast("int"), F.col("n").cast("int")).alias("ids"))
    return (pieces.groupBy(group, "seq_no").agg(F.array_sort(F.collect_list(part)).alias("_parts"))
            .select(group, "seq_no", F.flatten("_parts.ids").alias("token_ids"), F.col("_parts.rank").alias("sample_ranks"))
            .select(group, "seq_no", "token_ids", F.size("token_ids").alias("n_tokens"), "sample_ranks"))
