"""Jobs over context/response pairs: building, filtering, dedup, split assignment and pair statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import char_length
from parley.operators import clean, corpus, pairs, profile, splits, stats
from parley.plans.sqlparts import PAIRS_CTE, SPLIT_OF
from parley.sources.tables import TURN_COLUMNS, read_split_pairs, read_turns


def _built(spark: SparkSession, root: str) -> DataFrame:
    return pairs.build_pairs(clean.clean_turns(read_turns(spark, root).select(*TURN_COLUMNS)))


def build_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned turn paired with the previous surviving turn of its dialogue."""
    return _built(spark, root)


BUILD_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT * FROM raw_pairs"


def filter_by_gap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose reply came 0 to 600 seconds after the context."""
    return pairs.filter_by_gap(_built(spark, root)).select(
        "dialogue_id", "line_no", "context", "response", "time_gap_seconds")


FILTER_BY_GAP_SQL = f"WITH {PAIRS_CTE} SELECT dialogue_id, line_no, context, response, time_gap_seconds FROM gap_pairs"


def dedupe_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct (context, response) after the gap and length filters, with its copy count."""
    kept = pairs.filter_by_length(pairs.filter_by_gap(_built(spark, root)))
    return pairs.dedupe_pairs(kept).select(
        "context", "response", "dialogue_id", "line_no", "time_gap_seconds", "n_copies")


DEDUPE_PAIRS_SQL = f"""WITH {PAIRS_CTE}
SELECT context, response, dialogue_id, line_no, time_gap_seconds, n_copies FROM distinct_pairs"""


def cleaning_funnel(spark: SparkSession, root: str, max_gap: int = 600, max_chars: int = 7500) -> DataFrame:
    """Rows left and removed at each stage from raw turns to distinct pairs.

    The pairs are built once: one grouping by (context, response), pre-aggregated map-side, yields
    the pair, gap, length and distinct counts together.
    """
    turns = read_turns(spark, root).select(*TURN_COLUMNS)
    turn_counts = profile.turn_stage_counts(turns)
    built = pairs.build_pairs(clean.clean_turns(turns))
    gap = F.col("response_ts_epoch") - F.col("context_ts_epoch")
    length = char_length("context") + char_length("response")
    gap_ok = gap.between(0, max_gap)
    per_text = built.groupBy("context", "response").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(gap_ok).alias("_g"),
        F.count_if(gap_ok & (length <= max_chars)).alias("_l"),
    )
    pair_counts = per_text.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(stage)
          for c, stage in (("_n", "pairs"), ("_g", "gap_ok"), ("_l", "length_ok"))],
        F.count_if(F.col("_l") > 0).alias("distinct"),
    )
    counts = turn_counts.withColumn("_k", F.lit(0)).join(pair_counts.withColumn("_k", F.lit(0)), "_k")
    stages = ("loaded", "non_blank", "no_system", "no_filler", "pairs", "gap_ok", "length_ok", "distinct")
    return profile.funnel_rows(counts, stages)


CLEANING_FUNNEL_SQL = f"""WITH {PAIRS_CTE},
counts AS (
  SELECT 1 AS stage_no, 'loaded' AS stage, (SELECT count(*) FROM chat_turns) AS n_rows
  UNION ALL SELECT 2, 'non_blank', (SELECT count(*) FROM chat_turns WHERE trim(message, ' ') <> '')
  UNION ALL SELECT 3, 'no_system', (SELECT count(*) FROM chat_turns WHERE trim(message, ' ') <> '' AND NOT starts_with(message, '-!-'))
  UNION ALL SELECT 4, 'no_filler', (SELECT count(*) FROM clean)
  UNION ALL SELECT 5, 'pairs', (SELECT count(*) FROM raw_pairs)
  UNION ALL SELECT 6, 'gap_ok', (SELECT count(*) FROM gap_pairs)
  UNION ALL SELECT 7, 'length_ok', (SELECT count(*) FROM len_pairs)
  UNION ALL SELECT 8, 'distinct', (SELECT count(*) FROM distinct_pairs)
)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, n_rows,
       coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_removed,
       coalesce(100.0 * n_rows / nullif(first_value(n_rows) OVER (ORDER BY stage_no), 0), 0.0) AS pct
FROM counts
"""


def usable_pairs_per_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Distinct usable pairs per split when whole dialogues are assigned to splits."""
    distinct = corpus.usable_pairs(read_turns(spark, root).select(*TURN_COLUMNS))
    by_split = splits.assign_splits(distinct, by="dialogue", seed=seed).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_pairs"))
    return stats.shares(by_split, "n_pairs", "pct")


USABLE_PAIRS_PER_SPLIT_SQL = f"""WITH {PAIRS_CTE},
s AS (SELECT {SPLIT_OF.format(seed=42, key='dialogue_id')} AS split FROM distinct_pairs)
SELECT split, count(*) AS n_pairs, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM s GROUP BY split
"""


def resplit_by_dialogue(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """New split per pair so that every dialogue falls wholly into one split."""
    sp = read_split_pairs(spark, root).select("dialogue_id", "line_no", F.col("split").alias("old_split"))
    return splits.assign_splits(sp, by="dialogue", seed=seed, out="new_split")


RESPLIT_BY_DIALOGUE_SQL = f"""
SELECT dialogue_id, line_no, split AS old_split, {SPLIT_OF.format(seed=42, key='dialogue_id')} AS new_split
FROM split_pairs
"""


def filter_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Stored pairs whose context and response together hold at most 7,500 characters."""
    sp = read_split_pairs(spark, root).select("dialogue_id", "line_no", "split", "context", "response")
    return pairs.filter_by_length(sp).select("dialogue_id", "line_no", "split", "combined_length")


FILTER_BY_LENGTH_SQL = """
SELECT dialogue_id, line_no, split, CAST(length(context) + length(response) AS INTEGER) AS combined_length
FROM split_pairs WHERE length(context) + length(response) <= 7500
"""


def format_pair_prompt(spark: SparkSession, root: str) -> DataFrame:
    """Each stored pair rendered as a Human/Assistant prompt."""
    sp = read_split_pairs(spark, root).select("dialogue_id", "line_no", "context", "response")
    return pairs.format_pair_prompt(sp).select("dialogue_id", "line_no", "text")


FORMAT_PAIR_PROMPT_SQL = """
SELECT dialogue_id, line_no, '### Human:' || chr(10) || context || chr(10) || '### Assistant:' || chr(10) || response AS text
FROM split_pairs
"""


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per split and each split's share."""
    counts = read_split_pairs(spark, root).groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return stats.shares(counts, "n", "pct")


SPLIT_SUMMARY_SQL = "SELECT split, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM split_pairs GROUP BY split"


def pairs_per_dialogue(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per (split, dialogue)."""
    return (read_split_pairs(spark, root).groupBy("split", "dialogue_id")
            .agg(F.count(F.lit(1)).alias("n_pairs")))


PAIRS_PER_DIALOGUE_SQL = "SELECT split, dialogue_id, count(*) AS n_pairs FROM split_pairs GROUP BY split, dialogue_id"


def pairs_per_dialogue_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per split: dialogues, mean and median pairs per dialogue."""
    per = pairs_per_dialogue(spark, root)
    return per.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_dialogues"),
        F.avg("n_pairs").alias("mean_pairs"),
        F.percentile("n_pairs", 0.5).alias("median_pairs"),
    )


PAIRS_PER_DIALOGUE_STATS_SQL = """
WITH per AS (SELECT split, dialogue_id, count(*) AS n FROM split_pairs GROUP BY split, dialogue_id)
SELECT split, count(*) AS n_dialogues, avg(n) AS mean_pairs, quantile_cont(n, 0.5) AS median_pairs FROM per GROUP BY split
"""


def _pair_tokens():
    return (char_length("context") + char_length("response")) / 4.0


def pair_token_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per split: rows, mean, median and 95th percentile of approximate pair tokens (chars / 4)."""
    t = read_split_pairs(spark, root).select("split", _pair_tokens().alias("tokens"))
    return t.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("tokens").alias("mean_tokens"),
        F.percentile("tokens", 0.5).alias("median_tokens"),
        F.percentile("tokens", 0.95).alias("p95_tokens"),
    )


PAIR_TOKEN_STATS_SQL = """
WITH t AS (SELECT split, (length(context) + length(response)) / 4.0 AS tokens FROM split_pairs)
SELECT split, count(*) AS n, avg(tokens) AS mean_tokens, quantile_cont(tokens, 0.5) AS median_tokens,
       quantile_cont(tokens, 0.95) AS p95_tokens FROM t GROUP BY split
"""


def approx_pair_token_stats(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per split: exact count and mean; median and p95 from a mergeable quantile sketch."""
    t = read_split_pairs(spark, root).select("split", _pair_tokens().alias("tokens"))
    q = F.percentile_approx("tokens", [0.5, 0.95], accuracy)
    return t.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg("tokens").alias("mean_tokens"),
                                  q.alias("_q")).select(
        "split", "n", "mean_tokens", F.col("_q")[0].alias("median_tokens"), F.col("_q")[1].alias("p95_tokens"))


def approx_gap_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per split: exact count and sketch quartiles and 99th percentile of the reply delay."""
    q = F.percentile_approx("time_gap_seconds", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (read_split_pairs(spark, root).groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("split", "n", *[F.col("_q")[i].cast("long").alias(n)
                                    for i, n in enumerate(("q25", "q50", "q75", "q99"))]))


def cross_split_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Messages that occur, as context or response, in rows of two or more splits."""
    sp = read_split_pairs(spark, root).select("split", "context", "response")
    sides = sp.select("split", F.explode(F.array("context", "response")).alias("message"))
    # A set of split names stays small, so each text is shuffled once, folded map-side.
    return (sides.groupBy("message")
            .agg(F.size(F.collect_set("split")).alias("n_splits"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_splits") >= 2))


CROSS_SPLIT_LEAKS_SQL = """
WITH sides AS (SELECT split, context AS message FROM split_pairs UNION ALL SELECT split, response FROM split_pairs)
SELECT message, CAST(count(DISTINCT split) AS INTEGER) AS n_splits, count(*) AS n_rows
FROM sides GROUP BY message HAVING count(DISTINCT split) >= 2
"""


def pair_token_histogram(spark: SparkSession, root: str, bins: int = 80) -> DataFrame:
    """Per split, 80 equal-width bins of approximate pair tokens."""
    sp = read_split_pairs(spark, root).select("split", _pair_tokens().alias("tokens"))
    return stats.histogram(sp, "tokens", bins, by=["split"])


def _histogram_sql(value_sql: str, table: str, bins: int, group: str = "split") -> str:
    return f"""
WITH v AS (SELECT {group} AS g, CAST({value_sql} AS DOUBLE) AS x FROM {table}),
e AS (SELECT g, min(x) AS lo0, max(x) AS hi0 FROM v WHERE x IS NOT NULL GROUP BY g),
k AS (SELECT v.g, x, lo0, hi0, (hi0 - lo0) / {bins} AS w,
             CASE WHEN hi0 > lo0 THEN floor((x - lo0) / ((hi0 - lo0) / {bins})) + 1 END AS k
      FROM v JOIN e USING (g) WHERE x IS NOT NULL),
b AS (SELECT g, CASE WHEN hi0 = lo0 THEN 1 ELSE least({bins}, k + CASE WHEN x >= lo0 + k * w THEN 1
                  WHEN x < lo0 + (k - 1) * w THEN -1 ELSE 0 END) END AS bin FROM k),
c AS (SELECT g, bin, count(*) AS n FROM b GROUP BY g, bin),
f AS (SELECT g, lo0, hi0, unnest(range(1, {bins} + 1)) AS bin FROM e)
SELECT f.g AS {group}, CAST(f.bin AS INTEGER) AS bin,
       CASE WHEN hi0 = lo0 THEN lo0 ELSE lo0 + (f.bin - 1) * ((hi0 - lo0) / {bins}) END AS lo,
       CASE WHEN hi0 = lo0 THEN lo0 ELSE lo0 + f.bin * ((hi0 - lo0) / {bins}) END AS hi,
       coalesce(c.n, 0) AS n
FROM f LEFT JOIN c ON f.g = c.g AND f.bin = c.bin
"""


PAIR_TOKEN_HISTOGRAM_SQL = _histogram_sql("(length(context) + length(response)) / 4.0", "split_pairs", 80)


def gap_distribution(spark: SparkSession, root: str, bins: int = 80) -> DataFrame:
    """Per split, 80 equal-width bins of the reply delay in minutes."""
    sp = read_split_pairs(spark, root).select("split", (F.col("time_gap_seconds") / 60.0).alias("minutes"))
    return stats.histogram(sp, "minutes", bins, by=["split"])


GAP_DISTRIBUTION_SQL = _histogram_sql("time_gap_seconds / 60.0", "split_pairs", 80)




def dialogues_across_splits(spark: SparkSession, root: str) -> DataFrame:
    """Dialogues whose stored pairs fall into more than one split, with their pair count per split.

    Such dialogues leak context between training and evaluation; assigning splits per dialogue
    (resplit_by_dialogue) removes them. Counting runs as two partial aggregates.
    """
    per = (read_split_pairs(spark, root).groupBy("dialogue_id", "split").agg(F.count(F.lit(1)).alias("_n")))
    return (per.groupBy("dialogue_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_splits"), F.sum("_n").alias("n_pairs"),
                 F.sum(F.when(F.col("split") == "train", F.col("_n")).otherwise(0)).alias("n_train"),
                 F.sum(F.when(F.col("split") == "val", F.col("_n")).otherwise(0)).alias("n_val"),
                 F.sum(F.when(F.col("split") == "test", F.col("_n")).otherwise(0)).alias("n_test"))
            .where(F.col("n_splits") >= 2))


DIALOGUES_ACROSS_SPLITS_SQL = """
SELECT dialogue_id, CAST(count(DISTINCT split) AS INTEGER) AS n_splits, count(*) AS n_pairs,
       count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'val') AS n_val,
       count(*) FILTER (WHERE split = 'test') AS n_test
FROM split_pairs GROUP BY dialogue_id HAVING count(DISTINCT split) >= 2
"""


def pairs_per_dialogue_histogram(spark: SparkSession, root: str, bins: int = 60) -> DataFrame:
    """Per split, 60 equal-width bins of the number of pairs per dialogue."""
    return stats.histogram(pairs_per_dialogue(spark, root), "n_pairs", bins, by=["split"])


PAIRS_PER_DIALOGUE_HISTOGRAM_SQL = _histogram_sql("n_pairs", f"({PAIRS_PER_DIALOGUE_SQL})", 60)
