"""Text expressions: whitespace rules, word counts, marker cleanup and timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: the whitespace of "strip" and "split" in the chat tools.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regex character class.
WHITESPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Turn timestamps are ISO-8601 UTC with milliseconds and a literal Z.
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip``)."""
    return F.btrim(col_(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: str | Column) -> Column:
    """NULL, or empty after trimming U+0020 spaces only."""
    c = col_(c)
    return c.isNull() | (F.trim(c) == "")


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-whitespace characters; NULL stays NULL."""
    return F.regexp_count(col_(c), F.lit(f"[^{WHITESPACE_CLASS[1:-1]}]+")).cast("int")


def is_one_word(c: str | Column) -> Column:
    """After trimming spaces, holds none of space, tab, newline, CR, form feed or vertical tab."""
    return ~F.trim(col_(c)).rlike(r"[ \t\n\x0B\f\r]")


def epoch_seconds(c: str | Column) -> Column:
    """Whole UTC seconds of an ISO ``yyyy-MM-ddTHH:mm:ss.SSSZ`` string; NULL when it does not match.

    The pattern reads the trailing Z as the UTC offset, so the result does not depend on the session
    time zone; strings with any other offset are rejected by the ``endswith`` guard.
    """
    c = col_(c)
    parsed = F.try_to_timestamp(c, F.lit(TIMESTAMP_PATTERN))
    return F.when(c.endswith("Z"), F.unix_seconds(parsed))


def plain_path(c: str | Column) -> Column:
    """A path as Spark's file metadata gives it, with its percent codes decoded; a plus stays a plus."""
    return F.url_decode(F.replace(col_(c), F.lit("+"), F.lit("%2B")))


def clean_context(c: str | Column) -> Column:
    """Context text with end-of-utterance marks as spaces and end-of-turn marks as a spaced bar."""
    c = col_(c)
    return strip_ws(F.replace(F.replace(c, F.lit("__eou__"), F.lit(" ")), F.lit("__eot__"), F.lit(" | ")))


def clean_response(c: str | Column) -> Column:
    """Response text with both corpus markers turned into spaces."""
    c = col_(c)
    return strip_ws(F.replace(F.replace(c, F.lit("__eou__"), F.lit(" ")), F.lit("__eot__"), F.lit(" ")))


def char_length(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col_(c))
