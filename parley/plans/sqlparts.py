"""Shared fragments of the DuckDB SQL that restates the cleaning rules, used to check the jobs."""

from parley.lexicons import STOP_WORDS


def sql_list(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


# Whole UTC seconds of an exact yyyy-MM-ddTHH:mm:ss.SSSZ string, else NULL.
EPOCH = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z') "
    "THEN epoch_ms(try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ')) // 1000 END"
)

NON_BLANK = "(trim(message, ' ') <> '')"
NOT_SYSTEM = "(NOT starts_with(message, '-!-'))"
NOT_FILLER = (
    "(NOT coalesce(NOT regexp_matches(trim(message, ' '), '[ \\t\\n\\v\\f\\r]') "
    f"AND lower(trim(message, ' ')) IN ({sql_list(STOP_WORDS)}), false))"
)
KEEP_TURN = f"({NON_BLANK} AND {NOT_SYSTEM} AND {NOT_FILLER})"

CLEAN_TURNS_CTE = f"""
clean AS (
  SELECT dialogue_id, line_no, "timestamp", speaker, addressee, message,
         {EPOCH.format(c='"timestamp"')} AS timestamp_epoch
  FROM chat_turns
  WHERE {KEEP_TURN}
)"""

# Adjacent cleaned turns; identical repeated rows are adjacent and count separately.
PAIRS_CTE = CLEAN_TURNS_CTE + """,
ordered AS (
  SELECT *, lag(message) OVER w AS context, lag(timestamp_epoch) OVER w AS context_ts_epoch,
         row_number() OVER w AS rn
  FROM clean
  WINDOW w AS (PARTITION BY dialogue_id ORDER BY timestamp_epoch ASC NULLS FIRST, line_no)
),
raw_pairs AS (
  SELECT dialogue_id, line_no, context, message AS response, context_ts_epoch,
         timestamp_epoch AS response_ts_epoch
  FROM ordered WHERE rn > 1
),
gap_pairs AS (
  SELECT *, response_ts_epoch - context_ts_epoch AS time_gap_seconds FROM raw_pairs
  WHERE response_ts_epoch - context_ts_epoch BETWEEN 0 AND 600
),
len_pairs AS (
  SELECT *, CAST(length(context) + length(response) AS INTEGER) AS combined_length FROM gap_pairs
  WHERE length(context) + length(response) <= 7500
),
distinct_pairs AS (
  SELECT context, response,
         min_by(dialogue_id, (dialogue_id, line_no)) AS dialogue_id,
         min_by(line_no, (dialogue_id, line_no)) AS line_no,
         min_by(time_gap_seconds, (dialogue_id, line_no)) AS time_gap_seconds,
         min_by(combined_length, (dialogue_id, line_no)) AS combined_length,
         count(*) AS n_copies
  FROM len_pairs GROUP BY context, response
)"""

# Hash bucket of a key: first 8 hex digits of md5(seed ':' key) mod 10,000 -> train/val/test.
SPLIT_OF = (
    "CASE WHEN ('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT % 10000 < 8000 THEN 'train' "
    "WHEN ('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT % 10000 < 9000 THEN 'val' ELSE 'test' END"
)


def hits_sql(text: str, terms) -> str:
    """Number of distinct terms that are substrings of an already lower-cased SQL text."""
    return "(" + " + ".join(f"CASE WHEN contains({text}, '{t}') THEN 1 ELSE 0 END" for t in dict.fromkeys(terms)) + ")"


def _ws_literal() -> str:
    from parley.functions.text import WHITESPACE_CHARS
    return "'" + WHITESPACE_CHARS + "'"


WS = _ws_literal()
NON_WS_RE = "'[^\\t-\\r\\x{1c}-\\x{20}\\x{85}\\pZ]+'"

CLEAN_CONTEXT = "trim(replace(replace({c}, '__eou__', ' '), '__eot__', ' | '), " + WS + ")"
CLEAN_RESPONSE = "trim(replace(replace({c}, '__eou__', ' '), '__eot__', ' '), " + WS + ")"


def kept_pairs_sql(order_col: str = "time_gap_seconds", max_turns: int = 5) -> str:
    """Pairs capped to the last ``max_turns`` per (split, dialogue) with their 1-based ``pos``."""
    return f"""
capped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY split, dialogue_id ORDER BY {order_col} DESC, line_no DESC) AS rn
    FROM split_pairs) WHERE rn <= {max_turns}
),
kept AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY split, dialogue_id ORDER BY {order_col}, line_no) AS INTEGER) AS pos
  FROM capped
)"""
