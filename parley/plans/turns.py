"""Jobs over the ingested turns table: parsing, cleaning, profiles, speaker repair and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.text import is_blank, word_count
from parley.operators import clean, impute, profile
from parley.plans.sqlparts import CLEAN_TURNS_CTE, EPOCH, NON_BLANK, NOT_FILLER, NOT_SYSTEM
from parley.sources.tables import RAW_TURN_COLUMNS, TURN_COLUMNS, read_turns


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every turn with the whole UTC epoch seconds of its timestamp (NULL when unparsable)."""
    turns = read_turns(spark, root).select("dialogue_id", "line_no", "timestamp")
    return clean.parse_timestamps(turns)


PARSE_TIMESTAMPS_SQL = f"""
SELECT dialogue_id, line_no, "timestamp", {EPOCH.format(c='"timestamp"')} AS timestamp_epoch FROM chat_turns
"""


def drop_blank_messages(spark: SparkSession, root: str) -> DataFrame:
    """Turns whose message has text after trimming spaces."""
    return clean.drop_blank_messages(read_turns(spark, root).select(*TURN_COLUMNS))


DROP_BLANK_MESSAGES_SQL = f"SELECT dialogue_id, line_no, \"timestamp\", speaker, addressee, message FROM chat_turns WHERE {NON_BLANK}"


def drop_system_messages(spark: SparkSession, root: str) -> DataFrame:
    """Turns that are not chat-server notices ('-!-' prefix, untrimmed)."""
    return clean.drop_system_messages(read_turns(spark, root).select(*TURN_COLUMNS))


DROP_SYSTEM_MESSAGES_SQL = f"SELECT dialogue_id, line_no, \"timestamp\", speaker, addressee, message FROM chat_turns WHERE {NOT_SYSTEM}"


def drop_filler_messages(spark: SparkSession, root: str) -> DataFrame:
    """Turns that are not a lone stop word or chat filler such as ' Thanks ' or 'ok'."""
    return clean.drop_filler_messages(read_turns(spark, root).select(*TURN_COLUMNS))


DROP_FILLER_MESSAGES_SQL = f"SELECT dialogue_id, line_no, \"timestamp\", speaker, addressee, message FROM chat_turns WHERE {NOT_FILLER}"


def clean_turns(spark: SparkSession, root: str) -> DataFrame:
    """Parsed timestamps plus all three message drops in one pass."""
    return clean.clean_turns(read_turns(spark, root).select(*TURN_COLUMNS))


CLEAN_TURNS_SQL = f"WITH {CLEAN_TURNS_CTE} SELECT * FROM clean"


def profile_blanks(spark: SparkSession, root: str) -> DataFrame:
    """Blank count and share for each of the five raw turn columns."""
    return profile.profile_blanks(read_turns(spark, root), RAW_TURN_COLUMNS)


PROFILE_BLANKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') = '') AS n_blank, "
    f"coalesce(100.0 * count(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') = '') / nullif(count(*), 0), 0.0) AS pct "
    f"FROM chat_turns"
    for c in ("dialogue_id", '"timestamp"', "speaker", "addressee", "message")
).replace("'\"timestamp\"'", "'timestamp'")


def profile_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Rows, unparsable timestamps and their share, and distinct dialogues."""
    return profile.profile_corpus(read_turns(spark, root).select("dialogue_id", "timestamp"))


PROFILE_CORPUS_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE ({EPOCH.format(c='"timestamp"')}) IS NULL) AS n_bad_ts,
       coalesce(100.0 * count(*) FILTER (WHERE ({EPOCH.format(c='"timestamp"')}) IS NULL) / nullif(count(*), 0), 0.0) AS pct_bad_ts,
       count(DISTINCT coalesce(dialogue_id, chr(0) || 'null')) AS n_dialogues
FROM chat_turns
"""


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_turns(read_turns(spark, root).select(*TURN_COLUMNS))


def impute_speakers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned turns with blank speakers filled from the next, else the previous, turn."""
    return impute.impute_speakers(_cleaned(spark, root)).select(
        "dialogue_id", "line_no", "timestamp_epoch", "speaker", "message")


_IMPUTE_SPEAKERS_CTE = CLEAN_TURNS_CTE + """,
nb AS (
  SELECT *, lead(speaker) OVER w AS next_speaker, lag(speaker) OVER w AS prev_speaker
  FROM clean
  WINDOW w AS (PARTITION BY dialogue_id ORDER BY timestamp_epoch ASC NULLS FIRST, line_no)
),
imputed AS (
  SELECT dialogue_id, line_no, timestamp_epoch, addressee, message,
         CASE WHEN speaker IS NULL OR trim(speaker, ' ') = ''
              THEN coalesce(nullif(next_speaker, ''), nullif(prev_speaker, ''), 'unknown')
              ELSE speaker END AS speaker
  FROM nb
)"""

IMPUTE_SPEAKERS_SQL = f"WITH {_IMPUTE_SPEAKERS_CTE} SELECT dialogue_id, line_no, timestamp_epoch, speaker, message FROM imputed"


def impute_addressees(spark: SparkSession, root: str) -> DataFrame:
    """Speaker-imputed turns with blank addressees filled by the previous turn's speaker."""
    both = impute.impute_speakers_and_addressees(_cleaned(spark, root))
    return both.select("dialogue_id", "line_no", "speaker", "addressee")


IMPUTE_ADDRESSEES_SQL = f"""
WITH {_IMPUTE_SPEAKERS_CTE}
SELECT dialogue_id, line_no, speaker,
       CASE WHEN addressee IS NULL OR trim(addressee, ' ') = ''
            THEN coalesce(lag(speaker) OVER (PARTITION BY dialogue_id ORDER BY timestamp_epoch ASC NULLS FIRST, line_no), 'unknown')
            ELSE addressee END AS addressee
FROM imputed
"""


def audit_speakers(spark: SparkSession, root: str) -> DataFrame:
    """After speaker imputation: rows, speakers still blank, speakers labelled 'unknown'."""
    return profile.audit_speakers(impute.impute_speakers(_cleaned(spark, root)))


AUDIT_SPEAKERS_SQL = f"""
WITH {_IMPUTE_SPEAKERS_CTE}
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE speaker IS NULL OR trim(speaker, ' ') = '') AS n_blank,
       count(*) FILTER (WHERE speaker = 'unknown') AS n_unknown
FROM imputed
"""


def preview_turns(spark: SparkSession, root: str, n: int = 10, width: int = 80) -> DataFrame:
    """The first n turns by (dialogue_id, line_no), messages cut to ``width`` characters."""
    top = (read_turns(spark, root).select(*TURN_COLUMNS)
           .orderBy("dialogue_id", "line_no").limit(n))
    # The window runs over the n rows left after the top-n, never over the table.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("dialogue_id", "line_no")).cast("int"))
    return ranked.select("rank", "dialogue_id", "line_no", "timestamp", "speaker", "addressee",
                         F.substring("message", 1, width).alias("message"))


PREVIEW_TURNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY dialogue_id, line_no) AS INTEGER) AS rank,
       dialogue_id, line_no, "timestamp", speaker, addressee, substr(message, 1, 80) AS message
FROM chat_turns ORDER BY dialogue_id, line_no LIMIT 10
"""


def turn_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace-separated word count of every turn message."""
    return read_turns(spark, root).select("dialogue_id", "line_no", word_count("message").alias("n_words"))


TURN_WORD_COUNTS_SQL = """
SELECT dialogue_id, line_no,
       CAST(CASE WHEN message IS NULL THEN NULL
                 ELSE len(regexp_extract_all(message, '[^\\t-\\r\\x{1c}-\\x{20}\\x{85}\\pZ]+')) END AS INTEGER) AS n_words
FROM chat_turns
"""


def approx_distinct_dialogues(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Rows, plus HyperLogLog++ estimates of distinct dialogues and non-blank speakers."""
    turns = read_turns(spark, root).select("dialogue_id", "speaker")
    speaker = F.when(~is_blank("speaker"), F.col("speaker"))
    return turns.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("dialogue_id", rsd).alias("approx_dialogues"),
        F.approx_count_distinct(speaker, rsd).alias("approx_speakers"),
    )



def speaker_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per speaker (after imputation) of the cleaned turns: turns, dialogues, share of turns, mean words.

    Bots and very active helpers show up at the top; they can dominate the pairs a corpus yields.
    Both counts are two-stage aggregates, so one speaker holding most turns still folds map-side.
    """
    sp = impute.impute_speakers(_cleaned(spark, root)).select(
        "speaker", "dialogue_id", word_count("message").alias("_w"))
    per_dialogue = sp.groupBy("speaker", "dialogue_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("_w").alias("_w"))
    per_speaker = per_dialogue.groupBy("speaker").agg(
        F.sum("_n").alias("n_turns"), F.count(F.lit(1)).alias("n_dialogues"), F.sum("_w").alias("_w"))
    total = _cleaned(spark, root).agg(F.count(F.lit(1)).alias("_total"))
    return per_speaker.crossJoin(total).select("speaker", "n_turns", "n_dialogues",
                              (100.0 * F.col("n_turns") / F.col("_total")).alias("pct_turns"),
                              (F.col("_w") / F.col("n_turns")).alias("mean_words"))


SPEAKER_ACTIVITY_SQL = f"""WITH {_IMPUTE_SPEAKERS_CTE}
SELECT speaker, count(*) AS n_turns, count(DISTINCT dialogue_id) AS n_dialogues,
       100.0 * count(*) / sum(count(*)) OVER () AS pct_turns,
       avg(len(regexp_extract_all(message, '[^\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\pZ]+'))) AS mean_words
FROM imputed GROUP BY speaker
"""


def repeated_turn_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dialogues holding more rows than distinct line numbers: files ingested more than once.

    Repeated rows become separate turns and so produce duplicate pairs downstream; this report
    finds them before pairing. Both counts come from partial aggregates on (dialogue, line).
    """
    per_line = read_turns(spark, root).groupBy("dialogue_id", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    return (per_line.groupBy("dialogue_id")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("_n") > 1).alias("n_repeated_lines"))
            .where(F.col("n_repeated_lines") > 0))


REPEATED_TURN_ROWS_SQL = """
WITH per_line AS (SELECT dialogue_id, line_no, count(*) AS n FROM chat_turns GROUP BY dialogue_id, line_no)
SELECT dialogue_id, sum(n)::BIGINT AS n_rows, count(*) AS n_lines, count(*) FILTER (WHERE n > 1) AS n_repeated_lines
FROM per_line GROUP BY dialogue_id HAVING count(*) FILTER (WHERE n > 1) > 0
"""


def segment_load(spark: SparkSession, root: str, segment_seconds: int = 3600, k: int = 100) -> DataFrame:
    """The k busiest (dialogue, time segment) units of work among the cleaned turns, with their share.

    Turn-neighbour lookups run one task per segment, so the top of this list shows whether
    ``segment_seconds`` should be lowered for a corpus. Counts are partial aggregates; the top-k
    keeps k rows per task before one bounded merge.
    """
    from parley.operators.neighbours import time_segment
    seg = time_segment("timestamp_epoch", "line_no", segment_seconds)
    counts = _cleaned(spark, root).select("dialogue_id", seg.alias("segment")).groupBy("dialogue_id", "segment").agg(
        F.count(F.lit(1)).alias("n_turns"))
    top = counts.orderBy(F.col("n_turns").desc(), "dialogue_id", "segment").limit(k)
    total = _cleaned(spark, root).agg(F.count(F.lit(1)).alias("_t"))
    return (top.withColumn("_k", F.lit(0)).join(total.withColumn("_k", F.lit(0)), "_k")
            .select("dialogue_id", "segment", "n_turns", (100.0 * F.col("n_turns") / F.col("_t")).alias("pct_turns")))


SEGMENT_LOAD_SQL = f"""WITH {CLEAN_TURNS_CTE},
seg AS (
  SELECT dialogue_id,
         CASE WHEN timestamp_epoch IS NULL THEN -4611686018427387904 + CAST(floor(line_no / 4096) AS BIGINT)
              ELSE CAST(floor(timestamp_epoch / 3600) AS BIGINT) END AS segment
  FROM clean
)
SELECT dialogue_id, segment, count(*) AS n_turns, 100.0 * count(*) / (SELECT count(*) FROM clean) AS pct_turns
FROM seg GROUP BY dialogue_id, segment ORDER BY n_turns DESC, dialogue_id, segment LIMIT 100
"""
