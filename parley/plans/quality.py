"""Jobs that score rendered transcripts, filter them by quality and describe the score distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import scoring
from parley.functions.numeric import round_half_even
from parley.functions.chat import ASSISTANT_HEADER, END_OF_TURN, USER_HEADER
from parley.lexicons import LINUX_COMMANDS, LOW_QUALITY_SIGNALS, RESOLUTION_SIGNALS
from parley.operators import dialogues, quality, sampling, stats
from parley.operators.common import with_computed_once
from parley.plans.dialogues import _ASSEMBLED_CTE
from parley.plans.pairs import _histogram_sql
from parley.plans.sqlparts import NON_WS_RE, WS, hits_sql
from parley.sources.tables import read_split_pairs, read_transcripts

TRAINING_CAPS = {"train": 30_000, "validation": 3_000, "test": 500}


def _scored(spark: SparkSession, root: str) -> DataFrame:
    t = read_transcripts(spark, root).select("sample_id", "split", "full_text")
    return quality.score_transcripts(t)


def _hits(spark: SparkSession, root: str, name: str) -> DataFrame:
    """sample_id and the hits of one word list, looked up once per transcript."""
    hits = scoring.lexicon_profile("full_text", {name: quality.LEXICONS[name]})[name]
    return with_computed_once(read_transcripts(spark, root).select("sample_id", "full_text"), hits, name)


def tech_score(spark: SparkSession, root: str) -> DataFrame:
    """Distinct command names in each transcript, scaled to 0..40."""
    hits = F.col("tech_hits")
    return _hits(spark, root, "tech_hits").select(
        "sample_id", hits, F.when(hits.isNotNull(), scoring.tech_score(hits)).alias("tech_score"))


def resolution_score(spark: SparkSession, root: str) -> DataFrame:
    """Distinct success phrases in each transcript, scaled to 0..20."""
    hits = F.col("res_hits")
    return _hits(spark, root, "res_hits").select(
        "sample_id", hits, F.when(hits.isNotNull(), scoring.resolution_score(hits)).alias("resolution_score"))


def turn_score(spark: SparkSession, root: str) -> DataFrame:
    """User headers per transcript and the turn-balance score (15, 10 or 5)."""
    t = read_transcripts(spark, root).select("sample_id", scoring.user_turns("full_text").alias("num_turns"))
    return t.select("sample_id", "num_turns", scoring.turn_score(F.col("num_turns")).cast("int").alias("turn_score"))


def substance_score(spark: SparkSession, root: str) -> DataFrame:
    """Assistant replies, mean words per reply and the substance score 0..15."""
    t = read_transcripts(spark, root).select("sample_id", "full_text")
    words = with_computed_once(t, scoring.reply_word_stats("full_text"), "_words")
    score = F.when(F.col("_words").isNotNull(), scoring.substance_score(F.col("_words.mean_words")))
    return words.select("sample_id", "_words.n_replies", "_words.mean_words", score.alias("substance_score"))


def filler_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Distinct chatter words per transcript and the penalty (2 each, at most 10)."""
    hits = F.col("chatter_hits")
    return _hits(spark, root, "chatter_hits").select(
        "sample_id", hits, F.when(hits.isNotNull(), scoring.filler_penalty(hits)).cast("int").alias("penalty"))


def score_dialogues(spark: SparkSession, root: str) -> DataFrame:
    """Every part of the composite quality score of each transcript."""
    s = _scored(spark, root)
    return s.select(
        "sample_id", "split",
        round_half_even(F.col("tech_score"), 2).alias("tech_score"),
        round_half_even(F.col("resolution_score"), 2).alias("resolution_score"),
        F.col("turn_score").cast("double").alias("turn_score"),
        round_half_even(F.col("substance_score"), 2).alias("substance_score"),
        F.col("penalty").cast("double").alias("penalty"),
        "composite_score", "tech_hits", "num_turns",
    )


_T = "lower(full_text)"
_SCORED_CTE = f"""
base AS (
  SELECT sample_id, split, full_text, sample_rank,
         CAST({hits_sql(_T, LINUX_COMMANDS)} AS INTEGER) AS tech_hits,
         CAST({hits_sql(_T, RESOLUTION_SIGNALS)} AS INTEGER) AS res_hits,
         CAST({hits_sql(_T, LOW_QUALITY_SIGNALS)} AS INTEGER) AS chatter_hits,
         CAST((length(full_text) - length(replace(full_text, '{USER_HEADER}', ''))) // {len(USER_HEADER)} AS INTEGER) AS num_turns,
         list_transform(string_split(full_text, '{ASSISTANT_HEADER}')[2:],
                        lambda p: trim(split_part(p, '{END_OF_TURN}', 1), {WS})) AS replies
  FROM chat_transcripts
),
parts AS (
  SELECT *, CAST(len(replies) AS INTEGER) AS n_replies,
         CASE WHEN len(replies) > 0 THEN
           list_sum(list_transform(replies, lambda r: len(regexp_extract_all(r, {NON_WS_RE})))) / len(replies) END AS mean_words
  FROM base
),
scored AS (
  SELECT *,
         40.0 * least(tech_hits / 5.0, 1.0) AS tech_score,
         20.0 * least(res_hits / 2.0, 1.0) AS resolution_score,
         CASE WHEN num_turns BETWEEN 3 AND 8 THEN 15 WHEN num_turns > 8 THEN 10 ELSE 5 END AS turn_score,
         coalesce(15.0 * least(mean_words / 20.0, 1.0), 0.0) AS substance_score,
         least(2 * chatter_hits, 10) AS penalty
  FROM parts WHERE full_text IS NOT NULL
),
final AS (
  SELECT *, round_even(least(greatest(tech_score + resolution_score + turn_score + substance_score - penalty, 0.0), 100.0), 2)
            AS composite_score
  FROM scored
)"""

TECH_SCORE_SQL = f"""WITH {_SCORED_CTE}
SELECT sample_id, tech_hits, tech_score FROM final
UNION ALL SELECT sample_id, NULL, NULL FROM chat_transcripts WHERE full_text IS NULL"""

RESOLUTION_SCORE_SQL = f"""WITH {_SCORED_CTE}
SELECT sample_id, res_hits, resolution_score FROM final
UNION ALL SELECT sample_id, NULL, NULL FROM chat_transcripts WHERE full_text IS NULL"""

TURN_SCORE_SQL = f"""WITH {_SCORED_CTE}
SELECT sample_id, num_turns, CAST(turn_score AS INTEGER) AS turn_score FROM final
UNION ALL SELECT sample_id, NULL, NULL FROM chat_transcripts WHERE full_text IS NULL"""

SUBSTANCE_SCORE_SQL = f"""WITH {_SCORED_CTE}
SELECT sample_id, n_replies, mean_words, substance_score FROM final
UNION ALL SELECT sample_id, NULL, NULL, NULL FROM chat_transcripts WHERE full_text IS NULL"""

FILLER_PENALTY_SQL = f"""WITH {_SCORED_CTE}
SELECT sample_id, chatter_hits, CAST(penalty AS INTEGER) AS penalty FROM final
UNION ALL SELECT sample_id, NULL, NULL FROM chat_transcripts WHERE full_text IS NULL"""

SCORE_DIALOGUES_SQL = f"""WITH {_SCORED_CTE}
SELECT sample_id, split, round_even(tech_score, 2) AS tech_score, round_even(resolution_score, 2) AS resolution_score,
       CAST(turn_score AS DOUBLE) AS turn_score, round_even(substance_score, 2) AS substance_score,
       CAST(penalty AS DOUBLE) AS penalty, composite_score, tech_hits, num_turns FROM final
UNION ALL SELECT sample_id, split, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM chat_transcripts WHERE full_text IS NULL"""


def filter_by_quality(spark: SparkSession, root: str, threshold: float = 40.0) -> DataFrame:
    """Transcripts whose rounded composite score reaches the threshold."""
    return quality.filter_by_quality(_scored(spark, root), threshold).select("sample_id", "split", "composite_score")


FILTER_BY_QUALITY_SQL = f"WITH {_SCORED_CTE} SELECT sample_id, split, composite_score FROM final WHERE composite_score >= 40"


def curation_summary(spark: SparkSession, root: str, threshold: float = 40.0) -> DataFrame:
    """Per split: transcripts scored, fewest and most user turns, number and share passing."""
    s = _scored(spark, root).where(F.col("full_text").isNotNull())
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_dialogues"),
        F.min("num_turns").alias("min_turns"),
        F.max("num_turns").alias("max_turns"),
        F.count_if(F.col("composite_score") >= threshold).alias("n_kept"),
    ).withColumn("pct_kept", F.coalesce(F.try_divide(100.0 * F.col("n_kept"), F.col("n_dialogues")), F.lit(0.0)))


CURATION_SUMMARY_SQL = f"""WITH {_SCORED_CTE}
SELECT split, count(*) AS n_dialogues, min(num_turns) AS min_turns, max(num_turns) AS max_turns,
       count(*) FILTER (WHERE composite_score >= 40) AS n_kept,
       100.0 * count(*) FILTER (WHERE composite_score >= 40) / count(*) AS pct_kept
FROM final GROUP BY split"""

SCORE_BINS = (("composite_score", 40), ("tech_hits", 30), ("num_turns", 20))


def score_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Histograms before the quality filter: composite (40 bins), tech hits (30), user turns (20)."""
    s = _scored(spark, root).where(F.col("full_text").isNotNull())
    long = s.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(b).alias("bins"))
        for m, b in SCORE_BINS])))
    return stats.histogram(long, "value", "bins", by=["metric"])


SCORE_DISTRIBUTIONS_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + _histogram_sql(m, f"(WITH {_SCORED_CTE} SELECT '{m}' AS metric, * FROM final)", b,
                                         group="metric") + ")"
    for m, b in SCORE_BINS)


def score_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per split: scored transcripts and the Pearson r of tech hits and composite score."""
    s = _scored(spark, root).where(F.col("full_text").isNotNull())
    x, y = F.col("tech_hits").cast("double"), F.col("composite_score")
    agg = s.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_c"),
                                 F.stddev_pop(x).alias("_sx"), F.stddev_pop(y).alias("_sy"))
    r = F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
               F.col("_c") / (F.col("_sx") * F.col("_sy")))
    return agg.select("split", "n", r.alias("r"))


SCORE_CORRELATION_SQL = f"""WITH {_SCORED_CTE}
SELECT split, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(tech_hits) > 0 AND stddev_pop(composite_score) > 0
            THEN covar_pop(tech_hits, composite_score) / (stddev_pop(tech_hits) * stddev_pop(composite_score)) END AS r
FROM final GROUP BY split"""


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    t = read_transcripts(spark, root).where(F.col("full_text").isNotNull())
    return t.select("split", F.floor(F.char_length("full_text") / 4).cast("long").alias("tokens"))


def dialogue_token_stats(spark: SparkSession, root: str, limit: int = 2048) -> DataFrame:
    """Per split: approximate token length statistics and the share within the context window."""
    t = _tokens(spark, root)
    return t.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("tokens").alias("min_tokens"),
        F.percentile("tokens", 0.5).cast("long").alias("median_tokens"),
        F.avg("tokens").alias("mean_tokens"),
        F.percentile("tokens", 0.95).cast("long").alias("p95_tokens"),
        F.percentile("tokens", 0.99).cast("long").alias("p99_tokens"),
        F.max("tokens").alias("max_tokens"),
        (100.0 * F.count_if(F.col("tokens") <= limit) / F.count(F.lit(1))).alias("pct_within"),
    )


DIALOGUE_TOKEN_STATS_SQL = """
WITH t AS (SELECT split, CAST(floor(length(full_text) / 4) AS BIGINT) AS tokens FROM chat_transcripts WHERE full_text IS NOT NULL)
SELECT split, count(*) AS n, min(tokens) AS min_tokens, CAST(trunc(quantile_cont(tokens, 0.5)) AS BIGINT) AS median_tokens,
       avg(tokens) AS mean_tokens, CAST(trunc(quantile_cont(tokens, 0.95)) AS BIGINT) AS p95_tokens,
       CAST(trunc(quantile_cont(tokens, 0.99)) AS BIGINT) AS p99_tokens, max(tokens) AS max_tokens,
       100.0 * count(*) FILTER (WHERE tokens <= 2048) / count(*) AS pct_within
FROM t GROUP BY split"""


def dialogue_token_histogram(spark: SparkSession, root: str, bins: int = 40) -> DataFrame:
    """Per split, 40 equal-width bins of approximate transcript tokens (whole characters / 4)."""
    return stats.histogram(_tokens(spark, root), "tokens", bins, by=["split"])


DIALOGUE_TOKEN_HISTOGRAM_SQL = _histogram_sql("floor(length(full_text) / 4)", "chat_transcripts", 40)


def approx_dialogue_token_stats(spark: SparkSession, root: str, limit: int = 2048,
                                accuracy: int = 10_000) -> DataFrame:
    """Per split: exact count, extremes and share within the window; sketch percentiles."""
    t = _tokens(spark, root)
    q = F.percentile_approx("tokens", [0.5, 0.95, 0.99], accuracy)
    return t.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.min("tokens").alias("min_tokens"), F.max("tokens").alias("max_tokens"),
        (100.0 * F.count_if(F.col("tokens") <= limit) / F.count(F.lit(1))).alias("pct_within"), q.alias("_q"),
    ).select("split", "n", "min_tokens", "max_tokens", "pct_within",
             *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50_tokens", "p95_tokens", "p99_tokens"))])


def sample_capped(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Per split, a seeded shuffled sample of min(cap, n) transcripts: 30,000 / 3,000 / 500."""
    t = read_transcripts(spark, root).select("split", "sample_id")
    return sampling.sample_capped(t, TRAINING_CAPS, seed=seed).select("split", "sample_id", "sample_no")


def score_dialogues_content(spark: SparkSession, root: str) -> DataFrame:
    """Composite score of each assembled dialogue over message content only."""
    sp = read_split_pairs(spark, root).select(
        "split", "dialogue_id", "line_no", "context", "response", "time_gap_seconds")
    scored = quality.score_content(dialogues.assemble_dialogues(sp))
    return scored.select("split", "dialogue_id", "tech_hits", "num_turns", "composite_score")


_C = "lower(content)"
SCORE_DIALOGUES_CONTENT_SQL = f"""WITH {_ASSEMBLED_CTE},
c AS (
  SELECT split, dialogue_id, num_turns, exchanges,
         array_to_string(list_transform(exchanges, lambda e: e.context || chr(10) || e.response), chr(10)) AS content
  FROM assembled
),
h AS (
  SELECT split, dialogue_id, num_turns,
         CAST({hits_sql(_C, LINUX_COMMANDS)} AS INTEGER) AS tech_hits,
         {hits_sql(_C, RESOLUTION_SIGNALS)} AS res_hits,
         {hits_sql(_C, LOW_QUALITY_SIGNALS)} AS chatter_hits,
         list_sum(list_transform(exchanges, lambda e: len(regexp_extract_all(e.response, {NON_WS_RE})))) / len(exchanges) AS mean_words
  FROM c
)
SELECT split, dialogue_id, tech_hits, num_turns,
       round_even(least(greatest(40.0 * least(tech_hits / 5.0, 1.0) + 20.0 * least(res_hits / 2.0, 1.0)
         + (CASE WHEN num_turns BETWEEN 3 AND 8 THEN 15 WHEN num_turns > 8 THEN 10 ELSE 5 END)
         + coalesce(15.0 * least(mean_words / 20.0, 1.0), 0.0) - least(2 * chatter_hits, 10), 0.0), 100.0), 2) AS composite_score
FROM h"""


def score_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Per split, the number of transcripts at each (tech hits, composite score) point: the scatter
    behind score_correlation, small enough to plot however large the corpus."""
    s = _scored(spark, root).where(F.col("full_text").isNotNull())
    return s.groupBy("split", "tech_hits", "composite_score").agg(F.count(F.lit(1)).alias("n"))


SCORE_SCATTER_SQL = f"""WITH {_SCORED_CTE}
SELECT split, tech_hits, composite_score, count(*) AS n FROM final GROUP BY split, tech_hits, composite_score"""
