"""Training CSV files: one folder per split, a header, texts that may span lines.

Values are quoted and escaped so commas, quotes, backslashes and newlines survive, leading and
trailing whitespace is kept, and empty texts are written quoted so they read back as "" while
NULLs read back as NULL. The rank column travels with the text so order survives re-reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.sampling import first_per_group
from parley.sources.csv_ranges import read_csv_records
from parley.sources.split_folders import run_concurrently

CSV_SCHEMA = "full_text string, sample_rank bigint"
_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# A field equal to this string reads back as NULL; it is chosen so no real text collides with it.
NULL_SENTINEL = "\u0000\u0001null\u0001\u0000"
_READ = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
         "ignoreTrailingWhiteSpace": False, "nullValue": NULL_SENTINEL}


def write_training_csv(transcripts: DataFrame, root: str, names, rows_per_file: int = 20_000,
                       text: str = "full_text", rank: str = "sample_rank", split: str = "split") -> None:
    """Write each split's (full_text, sample_rank) to ``root/<name>`` as CSV with a header.

    The tasks that compute the transcripts write them. Records that span lines can't be split across
    read tasks, so a file ends after ``rows_per_file`` rows.
    """
    def write(name: str):
        part = transcripts.where(F.col(split) == name).select(F.col(text).alias("full_text"),
                                                               F.col(rank).alias("sample_rank"))
        return lambda: part.write.mode("overwrite").options(**_WRITE, maxRecordsPerFile=rows_per_file).csv(
            f"{root.rstrip('/')}/{name}")

    run_concurrently([write(name) for name in names])


def read_training_csv(spark: SparkSession, root: str, names, chunk_bytes: int | None = None) -> DataFrame:
    """Read the CSV split folders back as (split, sample_rank, full_text).

    Spark reads a file whose values may span lines in one task. That suits the files written here;
    for long files of other tools set ``chunk_bytes``, and several tasks read ranges of that size.
    """
    out = None
    for name in names:
        folder = f"{root.rstrip('/')}/{name}"
        if chunk_bytes:
            parsed = F.from_csv("record", CSV_SCHEMA, {k: str(v) for k, v in {**_READ, "header": False}.items()})
            df = read_csv_records(spark, folder, chunk_bytes).select(parsed.alias("row")).select("row.*")
        else:
            df = spark.read.schema(CSV_SCHEMA).options(**_READ).csv(folder)
        df = df.select(F.lit(name).alias("split"), "sample_rank", "full_text")
        out = df if out is None else out.unionByName(df)
    return out


def read_capped(spark: SparkSession, root: str, caps: dict, chunk_bytes: int | None = None) -> DataFrame:
    """Per split, the rows with the lowest sample_rank up to its cap (None keeps all); full_text -> text."""
    rows = read_training_csv(spark, root, list(caps), chunk_bytes)
    picked = first_per_group(rows, caps, [F.col("sample_rank"), F.col("full_text")])
    return picked.select("split", "sample_rank", F.col("full_text").alias("text"))


def verify_export(spark: SparkSession, root: str, names) -> DataFrame:
    """Records read back per split and how many have a NULL or empty text."""
    rows = read_training_csv(spark, root, names)
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("full_text").isNull() | (F.col("full_text") == "")).alias("n_null"))
