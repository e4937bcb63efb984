"""What the document jobs share: text rules, written intermediate tables and work split by group size."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.session import new_work_dir

WORD = "[^\\x20\\x09-\\x0D]+"
#: Tasks over which the rows of one key are spread when they need a total of their group.
SALTS = 256


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character kept; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def id_remainder(doc_id: Column, mod: int) -> Column:
    """crc32 of the id written as text, modulo ``mod``: a fixed way to hold documents out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % mod


def store(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor costs no
    earlier step, and an expensive column is computed once however often it is used. ``options`` are those
    of Spark's Parquet writer.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group_totals(rows: DataFrame, key: str, member: str, totals: dict) -> DataFrame:
    """Add totals of each row's group without bringing a large group into one task.

    ``totals`` maps a new column to (aggregate over rows, aggregate over partial results). Rows are
    first totalled per (key, salt of ``member``); the at most SALTS partial results of a key are
    combined, and each salted part gets the total back.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(member), F.lit(SALTS)))
    parts = salted.groupBy(key, "_salt").agg(*[first.alias(name) for name, (first, _) in totals.items()])
    whole = Window.partitionBy(key)
    combined = parts.select(F.col(key).alias("_key"), F.col("_salt").alias("_part"),
                            *[again(name).over(whole).alias(name) for name, (_, again) in totals.items()])
    same = salted[key].eqNullSafe(combined["_key"]) & (salted["_salt"] == combined["_part"])
    return salted.join(combined, same).drop("_salt", "_key", "_part")


def split_large_groups(rows: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Deal the rows of each ``key`` to cells of at most about 2 * ``size`` rows in which all pairs meet.

    Groups of one row are dropped. A group of n rows is cut into c = ceil(n / size) parts by a hash
    of ``member``; the cell (a, b) holds the parts a and b, so that every pair of rows shares a
    cell. Adds ``part``, ``cell_a`` and ``cell_b``.
    """
    sized = with_group_totals(rows, key, member, {"_n": (F.count(F.lit(1)), F.sum)}).where("_n > 1")
    parts = F.ceil(F.col("_n") / size).cast("long")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    return (sized.withColumn("_parts", parts)
            .withColumn("part", F.pmod(F.xxhash64(member, F.lit(1)), F.col("_parts")))
            .withColumn("_other", other)
            .withColumn("cell_a", F.least("part", "_other")).withColumn("cell_b", F.greatest("part", "_other"))
            .drop("_n", "_parts", "_other"))
