"""Turn-level cleaning: timestamp parsing and the blank, server-notice and one-word filler drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.text import epoch_seconds, is_one_word
from parley.lexicons import STOP_WORDS

SYSTEM_PREFIX = "-!-"


def parse_timestamps(turns: DataFrame, column: str = "timestamp", out: str = "timestamp_epoch") -> DataFrame:
    """Add whole UTC epoch seconds of the timestamp string; unparsable values give NULL, rows stay."""
    return turns.withColumn(out, epoch_seconds(column))


def non_blank(message: str = "message") -> Column:
    """Message present and not empty after trimming spaces."""
    return F.trim(F.col(message)) != ""


def not_system(message: str = "message", prefix: str = SYSTEM_PREFIX) -> Column:
    """Message does not start with the chat-server prefix (tested untrimmed; NULL fails)."""
    return ~F.col(message).startswith(prefix)


def not_filler(message: str = "message", stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """False only for one-word messages whose trimmed lower-case form is a stop word; NULL passes."""
    m = F.col(message)
    filler = is_one_word(m) & F.lower(F.trim(m)).isin(*stop_words)
    return ~F.coalesce(filler, F.lit(False))


def drop_blank_messages(turns: DataFrame, message: str = "message") -> DataFrame:
    return turns.where(non_blank(message))


def drop_system_messages(turns: DataFrame, message: str = "message", prefix: str = SYSTEM_PREFIX) -> DataFrame:
    return turns.where(not_system(message, prefix))


def drop_filler_messages(turns: DataFrame, message: str = "message",
                         stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    return turns.where(not_filler(message, stop_words))


def clean_turns(turns: DataFrame, stop_words: Sequence[str] = STOP_WORDS,
                prefix: str = SYSTEM_PREFIX) -> DataFrame:
    """Parse timestamps and apply all three message drops as one filter (pushed into the scan stage)."""
    keep = non_blank() & not_system(prefix=prefix) & not_filler(stop_words=stop_words)
    return parse_timestamps(turns).where(keep)
