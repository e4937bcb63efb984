"""Lexicon matching and the parts of the dialogue quality score.

Matching is by substring of the lower-cased text: each list entry counts once if it occurs anywhere.
Each test is a plain ``contains``, so the whole score compiles into one generated projection.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from parley.functions.chat import NON_WS_RUN, USER_HEADER, assistant_replies, count_occurrences
from parley.functions.numeric import let, round_half_even
from parley.functions.text import col_


def lexicon_profile(text: str | Column, lexicons: dict[str, Sequence[str]], match: str = "substring") -> Column:
    """Struct of hit counts, one field per named lexicon, over the lower-cased text.

    ``match="substring"`` counts a term found anywhere ('man' in 'manager'); ``match="word"`` only
    where it is not glued to other letters or digits. The text is lower-cased once per row.
    """
    t = col_(text)
    return let(F.lower(t), lambda low: F.when(low.isNotNull(), F.struct(
        *[_sum_hits(low, terms, match).alias(name) for name, terms in lexicons.items()]
    )))


def _word_pattern(term: str) -> str:
    return "(?<![a-z0-9])" + re.escape(term) + "(?![a-z0-9])"


def _sum_hits(low: Column, terms: Sequence[str], match: str = "substring") -> Column:
    total = None
    for term in dict.fromkeys(terms):
        found = low.contains(term) if match == "substring" else low.rlike(_word_pattern(term))
        h = F.when(found, 1).otherwise(0)
        total = h if total is None else total + h
    return total.cast("int")


def any_term(lowered: str | Column, terms: Sequence[str]) -> Column:
    """True when any term is a substring of an already lower-cased text (NULL counts as empty)."""
    c = F.coalesce(col_(lowered), F.lit(""))
    cond = F.lit(False)
    for t in dict.fromkeys(terms):
        cond = cond | c.contains(t)
    return cond


def tech_score(hits: Column) -> Column:
    return F.least(hits / 5.0, F.lit(1.0)) * 40.0


def resolution_score(hits: Column) -> Column:
    return F.least(hits / 2.0, F.lit(1.0)) * 20.0


def filler_penalty(hits: Column) -> Column:
    return F.least(hits * 2, F.lit(10))


def user_turns(full_text: str | Column) -> Column:
    return count_occurrences(full_text, USER_HEADER)


def turn_score(n_turns: Column) -> Column:
    return F.when(n_turns.isNull(), None).when(n_turns.between(3, 8), 15).when(n_turns > 8, 10).otherwise(5)


def reply_word_stats(full_text: str | Column) -> Column:
    """Struct (n_replies, mean_words): assistant replies and mean words per reply (NULL without any)."""
    def stats(replies: Column) -> Column:
        n = F.size(replies)
        words = F.regexp_count(F.array_join(replies, " "), F.lit(NON_WS_RUN))
        return F.struct(n.cast("int").alias("n_replies"), F.when(n > 0, words / n).alias("mean_words"))
    t = col_(full_text)
    return F.when(t.isNotNull(), let(assistant_replies(t), stats))


def substance_score(mean_words: Column) -> Column:
    return F.coalesce(F.least(mean_words / 20.0, F.lit(1.0)) * 15.0, F.lit(0.0))


def composite(tech: Column, res: Column, turns: Column, subst: Column, penalty: Column) -> Column:
    """Sum of the parts minus the penalty, clamped to 0..100 and rounded half-even (binary value) to 2 places."""
    raw = tech + res + turns + subst - penalty
    return round_half_even(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)), 2)
