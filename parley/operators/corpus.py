"""The turn-to-pair stage of the corpus job, as one composable transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parley.operators import clean, pairs
from parley.operators.neighbours import SEGMENT_SECONDS


def usable_pairs(turns: DataFrame, max_gap: int = 600, max_chars: int = 7500,
                 segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Cleaned turns -> adjacent pairs -> gap and length filters -> prompt text -> distinct pairs.

    Returns one row per distinct (context, response) with the kept member's dialogue_id, line_no,
    time_gap_seconds and combined_length, the rendered text and n_copies.
    """
    cleaned = clean.clean_turns(turns)
    built = pairs.build_pairs(cleaned, segment_seconds)
    kept = pairs.filter_by_length(pairs.filter_by_gap(built, max_gap), max_chars)
    distinct = pairs.dedupe_pairs(kept, keep=("time_gap_seconds", "combined_length", "response_ts_epoch"))
    return pairs.format_pair_prompt(distinct)
