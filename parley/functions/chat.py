"""The header/end-mark chat template: rendering transcripts and cutting them back into parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parley.functions.text import WHITESPACE_CLASS, col_, strip_ws

BEGIN = "<|begin_of_text|>"
END_OF_TURN = "<|eot_id|>"
HEADER_OPEN = "<|start_header_id|>"
HEADER_CLOSE = "<|end_header_id|>"


def header(role: str) -> str:
    return f"{HEADER_OPEN}{role}{HEADER_CLOSE}"


USER_HEADER = header("user")
ASSISTANT_HEADER = header("assistant")

# Marks and role words blanked out of an evaluation context for display, in this order.
DISPLAY_REMOVALS = (BEGIN, HEADER_OPEN, HEADER_CLOSE, END_OF_TURN, "system", "user", "assistant")


def block(role: str, text: Column) -> Column:
    return F.concat(F.lit(header(role) + "\n\n"), text, F.lit(END_OF_TURN))


def render_chat(exchanges: str | Column, system_prompt: str) -> Column:
    """BEGIN + system block + a user and an assistant block for every (context, response) exchange."""
    turns = F.transform(
        col_(exchanges),
        lambda e: F.concat(block("user", e["context"]), block("assistant", e["response"])),
    )
    return F.concat(F.lit(BEGIN), block("system", F.lit(system_prompt)), F.array_join(turns, ""))


def count_occurrences(c: str | Column, needle: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of a literal string."""
    c = col_(c)
    return ((F.char_length(c) - F.char_length(F.replace(c, F.lit(needle), F.lit("")))) / len(needle)).cast("int")


def last_answer_parts(full_text: str | Column) -> tuple[Column, Column]:
    """(context, reference): the transcript cut at its last assistant header.

    The reference is the text after that header up to the first end mark, stripped; the context is
    everything before the header, stripped. Without the header the context is "" and the reference is
    the text up to its first end mark.
    """
    t = col_(full_text)
    last = F.substring_index(t, ASSISTANT_HEADER, -1)
    reference = strip_ws(F.substring_index(last, END_OF_TURN, 1))
    before_len = F.char_length(t) - F.char_length(last) - F.lit(len(ASSISTANT_HEADER))
    context = (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(F.instr(t, ASSISTANT_HEADER) > 0, strip_ws(F.substring(t, F.lit(1), before_len)))
        .otherwise(F.lit(""))
    )
    return context, reference


def display_text(context: str | Column, clean: bool = False) -> Column:
    """Readable context: marks and role words (even inside words) blanked, whitespace collapsed.

    ``clean=True`` instead removes the system block and whole role headers only, so words such as
    'users' survive and the system prompt is left out.
    """
    c = col_(context)
    if clean:
        c = F.regexp_replace(c, _regex_literal(header("system")) + "(?s:.*?)" + _regex_literal(END_OF_TURN), "")
        for token in (BEGIN, header("user"), header("assistant"), END_OF_TURN):
            c = F.replace(c, F.lit(token), F.lit(" "))
        return strip_ws(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))
    for token in DISPLAY_REMOVALS:
        c = F.replace(c, F.lit(token), F.lit(" "))
    return strip_ws(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))


def generation_prompt(context: str | Column) -> Column:
    """The context followed by an open assistant header, ready for a model to continue."""
    return F.concat(col_(context), F.lit(ASSISTANT_HEADER + "\n\n"))


def assistant_replies(full_text: str | Column) -> Column:
    """Array of assistant replies: text after each assistant header up to the next end mark, stripped."""
    t = col_(full_text)
    pieces = F.split(t, _regex_literal(ASSISTANT_HEADER), -1)
    after = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.transform(after, lambda p: strip_ws(F.substring_index(p, END_OF_TURN, 1)))


def _regex_literal(s: str) -> str:
    return "\\Q" + s + "\\E"


NON_WS_RUN = f"[^{WHITESPACE_CLASS[1:-1]}]+"
