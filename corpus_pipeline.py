"""From raw documents to training sequences: filter by quality, deduplicate, mix sources and pack.

Each stage is a function of (spark, docs, folder of tables) that returns a DataFrame; all but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.llm.common import store
from parley.llm.exact_dedup import drop_copies
from parley.llm.mixing import apply_mix
from parley.llm.packing import pack
from parley.llm.quality import drop_low_quality
from parley.llm.simhash import drop_near_duplicates
from parley.llm.vocabulary import tokenizer_file
from parley.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, read_table(spark, root, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with equal text."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are at most four bits apart."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 token ids."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), f"pipeline-{name}")
    return docs
