"""Exact deduplication: a Bloom filter in two passes finds the rows that may repeat, and only those shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.common import lower_ascii, store, with_group_totals

#: Positions of the first pass. They are only ever counted in groups, so they may be as many as hashes allow.
WIDE_BITS = 1 << 48
#: Words of 64 bits in the filter of the second pass. It is broadcast as at most so many rows of 16 bytes (64 MB).
FILTER_WORDS = 1 << 22
#: Bits that a repeated position sets in its word.
SET_BITS = 3


def _position(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(WIDE_BITS))


def _word_and_mask(words: int) -> tuple[Column, Column]:
    """Word of the filter that the column ``position`` falls in, and its bits there."""
    spread = F.xxhash64("position", F.lit(1))
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(position, 2), {6 * i}) & 63 AS int))")
            for i in range(SET_BITS)]
    return F.pmod(spread, F.lit(words)), reduce(Column.bitwiseOR, bits)


def repeat_filter(rows: DataFrame, key: str, words: int = FILTER_WORDS) -> DataFrame:
    """First pass: the filter of the positions that two or more rows set, as (word, mask) without empty words.

    Only repeated keys take room in it, however many rows there are: with FILTER_WORDS about one
    unique row in fifty looks repeated at 16 million repeated keys, and one in eight at 32 million.
    """
    word, mask = _word_and_mask(words)
    repeated = rows.groupBy(_position(key).alias("position")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeated.select(word.alias("word"), mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("mask"))


def mark_possible_repeats(rows: DataFrame, key: str, repeats: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """Second pass: add ``may_repeat``, false only for rows whose key no other row has."""
    word, mask = _word_and_mask(words)
    known = F.broadcast(repeats.select(F.col("word").alias("_word"), F.col("mask").alias("_known")))
    placed = rows.withColumn("position", _position(key)).withColumn("_mask", mask).withColumn("_at", word)
    return (placed.join(known, F.col("_at") == F.col("_word"), "left")
            .withColumn("may_repeat", F.coalesce(F.col("_known").bitwiseAND(F.col("_mask")) == F.col("_mask"), F.lit(False)))
            .drop("position", "_mask", "_at", "_word", "_known"))


def copy_groups(docs: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty.
    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept and text_sha256 of
    the normalised text. Rows that share an id with the one that stays are all kept; a null id is
    below every other. An empty table gives an empty result. ``docs`` needs doc_id and text; other
    columns are ignored.
    """
    hashed = store(docs.select("doc_id", F.unhex(F.sha2(lower_ascii(F.col("text")), 256)).alias("digest")), "digests")
    marked = mark_possible_repeats(hashed, "digest", repeat_filter(hashed, "digest", words), words)
    alone = marked.where(~F.col("may_repeat")).select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    grouped = with_group_totals(marked.where("may_repeat"), "digest", "doc_id", {
        "keep_id": (F.max("doc_id"), F.max), "group_size": (F.count(F.lit(1)), F.sum)})
    return alone.unionByName(grouped.select(alone.columns)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the largest doc_id.

    All columns are kept, whatever their names. Rows that can't repeat pass straight through; the
    others are folded to one row per text before and after the shuffle, so that a text repeated in
    any share of the rows stays cheap. Of rows that share id and text exactly one remains.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(row.alias("row"), F.unhex(F.sha2(lower_ascii(F.col("text")), 256)).alias("digest"))
    marked = mark_possible_repeats(keyed, "digest", repeat_filter(keyed, "digest", words), words)
    folded = marked.where("may_repeat").groupBy("digest").agg(
        F.max_by("row", F.struct("row.doc_id", "row.text")).alias("row"))
    return marked.where(~F.col("may_repeat")).select("row.*").unionByName(folded.select("row.*"))
