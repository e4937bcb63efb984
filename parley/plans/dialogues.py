"""Jobs that fold split pairs into capped, cleaned, rendered dialogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.functions.chat import ASSISTANT_HEADER, BEGIN, END_OF_TURN, USER_HEADER, header
from parley.lexicons import DEFAULT_SYSTEM_PROMPT
from parley.operators import clean, conversations, dialogues, impute
from parley.plans.sqlparts import CLEAN_CONTEXT, CLEAN_RESPONSE, kept_pairs_sql
from parley.session import new_work_dir
from parley.sources.tables import TURN_COLUMNS, read_split_pairs, read_turns


def keep_last_turns(spark: SparkSession, root: str, max_turns: int = 5) -> DataFrame:
    """Per (split, dialogue), the five pairs with the slowest replies, with their position."""
    sp = read_split_pairs(spark, root).select("split", "dialogue_id", "line_no", "time_gap_seconds")
    return dialogues.keep_last_turns(sp, max_turns, order="gap")


KEEP_LAST_TURNS_SQL = f"WITH {kept_pairs_sql()} SELECT split, dialogue_id, line_no, time_gap_seconds, pos FROM kept"


def keep_last_turns_by_time(spark: SparkSession, root: str, max_turns: int = 5) -> DataFrame:
    """Per (split, dialogue), the last five pairs in time order: the conversation's actual end."""
    sp = read_split_pairs(spark, root).select("split", "dialogue_id", "line_no", "response_ts_epoch")
    return dialogues.keep_last_turns(sp, max_turns, order="time")


KEEP_LAST_TURNS_BY_TIME_SQL = (f"WITH {kept_pairs_sql('response_ts_epoch')} "
                               "SELECT split, dialogue_id, line_no, response_ts_epoch, pos FROM kept")


def strip_corpus_markers(spark: SparkSession, root: str) -> DataFrame:
    """Pair texts with end-of-utterance and end-of-turn markers removed."""
    sp = read_split_pairs(spark, root).select("dialogue_id", "line_no", "context", "response")
    return dialogues.strip_corpus_markers(sp).select("dialogue_id", "line_no", "clean_context", "clean_response")


STRIP_CORPUS_MARKERS_SQL = (f"SELECT dialogue_id, line_no, {CLEAN_CONTEXT.format(c='context')} AS clean_context, "
                            f"{CLEAN_RESPONSE.format(c='response')} AS clean_response FROM split_pairs")


def _assembled(spark: SparkSession, root: str) -> DataFrame:
    sp = read_split_pairs(spark, root).select(
        "split", "dialogue_id", "line_no", "context", "response", "time_gap_seconds")
    return dialogues.assemble_dialogues(sp)


def assemble_dialogues(spark: SparkSession, root: str) -> DataFrame:
    """Per (split, dialogue), the capped cleaned exchanges in order and their count."""
    return _assembled(spark, root)


_ASSEMBLED_CTE = f"""{kept_pairs_sql()},
assembled AS (
  SELECT split, dialogue_id,
         list(struct_pack(context := {CLEAN_CONTEXT.format(c='context')},
                          response := {CLEAN_RESPONSE.format(c='response')}) ORDER BY pos) AS exchanges,
         CAST(count(*) AS INTEGER) AS num_turns
  FROM kept GROUP BY split, dialogue_id
)"""

ASSEMBLE_DIALOGUES_SQL = f"WITH {_ASSEMBLED_CTE} SELECT * FROM assembled"


def render_chat(spark: SparkSession, root: str, system_prompt: str = DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Per (split, dialogue), the rendered chat transcript."""
    return dialogues.render_chat(_assembled(spark, root), system_prompt).select(
        "split", "dialogue_id", "full_text", "num_turns")


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_NL2 = "chr(10) || chr(10)"
RENDER_CHAT_SQL = f"""WITH {kept_pairs_sql()}
SELECT split, dialogue_id,
       {_sql_str(BEGIN + header('system'))} || {_NL2} || {_sql_str(DEFAULT_SYSTEM_PROMPT + END_OF_TURN)} ||
       string_agg({_sql_str(USER_HEADER)} || {_NL2} || {CLEAN_CONTEXT.format(c='context')} || {_sql_str(END_OF_TURN)} ||
                  {_sql_str(ASSISTANT_HEADER)} || {_NL2} || {CLEAN_RESPONSE.format(c='response')} || {_sql_str(END_OF_TURN)},
                  '' ORDER BY pos) AS full_text,
       CAST(count(*) AS INTEGER) AS num_turns
FROM kept GROUP BY split, dialogue_id
"""


def filter_by_turns(spark: SparkSession, root: str, lo: int = 2, hi: int = 15) -> DataFrame:
    """Assembled dialogues holding lo to hi pairs after the cap."""
    return dialogues.filter_by_turns(_assembled(spark, root), lo, hi).select("split", "dialogue_id", "num_turns")


FILTER_BY_TURNS_SQL = f"WITH {_ASSEMBLED_CTE} SELECT split, dialogue_id, num_turns FROM assembled WHERE num_turns BETWEEN 2 AND 15"


def untangle_conversations(spark: SparkSession, root: str, system_prompt: str = "Answer questions about computers.",
                           max_gap: int = 600) -> DataFrame:
    """Transcripts of the two-person conversations in the stored turns; no turn is in two of them.

    The turns with their repaired names are stored once under ``spark.checkpoint.dir``, as several steps read them.
    """
    turns = read_turns(spark, root).select(*TURN_COLUMNS).dropDuplicates(["dialogue_id", "line_no"])
    staged = new_work_dir(spark, "named-turns")
    impute.impute_speakers_and_addressees(clean.clean_turns(turns)).write.parquet(staged)
    return conversations.render_conversations(conversations.untangle(spark.read.parquet(staged), max_gap), system_prompt)
