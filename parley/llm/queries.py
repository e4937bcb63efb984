"""The document jobs over a folder of stored tables: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import exact_dedup as exact
from parley.llm.collocations import collocations
from parley.llm.embeddings import near_vectors
from parley.llm.language import identify_languages
from parley.llm.language_model import score_documents
from parley.llm.mixing import mix
from parley.llm.packing import pack
from parley.llm.quality import score_quality
from parley.llm.repeats import remove_repeats
from parley.llm.simhash import near_duplicates
from parley.llm.toxicity import score_toxicity
from parley.llm.vocabulary import tokenizer_file
from parley.llm.whitening import whiten
from parley.sources.tables import read_table


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal text and the one of each group that stays."""
    return exact.copy_groups(_documents(spark, root))


EXACT_DEDUP_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM texts WINDOW w AS (PARTITION BY t)"""


def simhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that at most four differing bits connect."""
    return near_duplicates(_documents(spark, root), shingle=4, distance=4)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of weighted sources takes from every document."""
    return mix(_documents(spark, root))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut into training sequences of 4096 token ids, with a checksum of each piece."""
    pieces = pack(_documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return score_toxicity(_documents(spark, root), read_table(spark, root, "labels"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(_documents(spark, root), read_table(spark, root, "labels"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(_documents(spark, root))


def embedding_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.95 and the one of each group that stays."""
    return near_vectors(read_table(spark, root, "embeddings"), threshold=0.95)


def language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a language model learned from the others."""
    return score_documents(_documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of all vectors on the 32 components of largest variance, scaled to variance 1.

    ``deviation`` is null where it doesn't fit into 64 bits.
    """
    white = whiten(read_table(spark, root, "embeddings"), components=32)
    return white.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document loses because 13 or more in a row occur in an earlier one, with a digest of the rest."""
    return remove_repeats(_documents(spark, root), window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations(_documents(spark, root), least=10, top=2000)
