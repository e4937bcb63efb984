"""Held-out evaluation: parse transcripts, pick evaluable samples, line up answers, score them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.chat import display_text, generation_prompt, last_answer_parts
from parley.functions.scoring import any_term
from parley.functions.text import strip_ws, word_count
from parley.lexicons import BARE_ACKNOWLEDGEMENTS, RELEVANCE_KEYWORDS


def split_last_answer(transcripts: DataFrame, text: str = "full_text") -> DataFrame:
    """Add context and reference: the transcript cut at its last assistant header."""
    context, reference = last_answer_parts(text)
    return transcripts.withColumn("context", context).withColumn("reference", reference)


def with_display(df: DataFrame, context: str = "context", clean: bool = False) -> DataFrame:
    return df.withColumn("display", display_text(context, clean))


def with_prompt(df: DataFrame, context: str = "context") -> DataFrame:
    return df.withColumn("prompt", generation_prompt(context))


def evaluable(min_words: int = 3):
    """Parsable sample whose reference has at least ``min_words`` words."""
    return F.col("context").isNotNull() & F.coalesce(word_count("reference") >= min_words, F.lit(False))


def filter_evaluable(samples: DataFrame, min_words: int = 3) -> DataFrame:
    return samples.where(evaluable(min_words))


def filter_good_references(samples: DataFrame, min_words: int = 5,
                           acknowledgements: Sequence[str] = BARE_ACKNOWLEDGEMENTS) -> DataFrame:
    """References that read as answers: enough words, not a question, no link, not a bare acknowledgement."""
    ref = F.col("reference")
    stripped = strip_ws(ref)
    good = (ref.isNotNull() & (word_count(ref) >= min_words) & ~stripped.endswith("?")
            & ~F.lower(ref).contains("http") & ~stripped.isin(*acknowledgements))
    return samples.where(good)


def relevance_flag(text: str = "prediction", keywords: Sequence[str] = RELEVANCE_KEYWORDS):
    """1 when any keyword is a substring of the lower-cased text, else 0 (NULL counts as empty)."""
    return any_term(F.lower(F.col(text)), keywords).cast("int")


def select_eval_samples(samples: DataFrame, n: int = 100, min_words: int = 3,
                        order: Sequence[str] = ("sample_rank", "sample_id")) -> DataFrame:
    """The first n evaluable samples in ``order``, numbered 1..n, with the running count of rejects.

    A reject counts only when it comes before the n-th taken sample. The taken set is a top-n
    (bounded by n); rejects after it are dropped before the rest are looked up in its n intervals.
    """
    key = F.struct(*order)
    ok = evaluable(min_words)
    flagged = samples.withColumn("_ok", ok)
    top = flagged.where(F.col("_ok")).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    taken = (top.withColumn("eval_no", F.row_number().over(w).cast("int"))
             .withColumn("_key", key)
             .withColumn("_prev_key", F.lag("_key").over(w)))
    bounds = taken.select("eval_no", "_key", "_prev_key")
    rejects = (flagged.where(~F.col("_ok")).select(key.alias("_rkey"))
               .crossJoin(taken.agg(F.max("_key").alias("_last"))).where(F.col("_rkey") < F.col("_last")))
    inside = (F.col("_rkey") < F.col("_key")) & (F.col("_prev_key").isNull() | (F.col("_rkey") > F.col("_prev_key")))
    per_slot = rejects.join(bounds, inside, "inner").groupBy("eval_no").agg(F.count(F.lit(1)).alias("_n"))
    run = Window.orderBy("eval_no").rowsBetween(Window.unboundedPreceding, 0)
    return (taken.join(per_slot, "eval_no", "left")
            .withColumn("n_skipped", F.sum(F.coalesce("_n", F.lit(0))).over(run).cast("int"))
            .drop("_ok", "_key", "_prev_key", "_n"))


def attach_predictions(selected: DataFrame, answers: DataFrame) -> DataFrame:
    """Every distinct (model, prediction) answered for each selected sample; exact copies count once.

    Only answers to selected samples reach the shuffle of the distinct step.
    """
    keys = selected.select("sample_id")
    matched = answers.select("sample_id", "model", "prediction").join(keys, "sample_id", "left_semi").distinct()
    return matched.join(selected, "sample_id", "inner")


def classification_report(rows: DataFrame, truth: str = "truth", guess: str = "guess",
                          by: str = "model") -> DataFrame:
    """Accuracy and per-class, macro and weighted precision, recall and F1 (0/0 gives 0)."""
    t, g = F.col(truth), F.col(guess)
    c = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if((g == k) & (t == k)).alias(f"tp{k}") for k in (0, 1)],
        *[F.count_if(g == k).alias(f"pred{k}") for k in (0, 1)],
        *[F.count_if(t == k).alias(f"true{k}") for k in (0, 1)],
    )

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    p = {k: div(F.col(f"tp{k}"), F.col(f"pred{k}")) for k in (0, 1)}
    r = {k: div(F.col(f"tp{k}"), F.col(f"true{k}")) for k in (0, 1)}
    f = {k: div(2 * p[k] * r[k], p[k] + r[k]) for k in (0, 1)}
    n = F.col("n")
    rows_ = [
        F.struct(F.lit("0").alias("label"), p[0].alias("precision"), r[0].alias("recall"), f[0].alias("f1"),
                 F.col("true0").alias("support")),
        F.struct(F.lit("1").alias("label"), p[1].alias("precision"), r[1].alias("recall"), f[1].alias("f1"),
                 F.col("true1").alias("support")),
        F.struct(F.lit("macro").alias("label"), ((p[0] + p[1]) / 2).alias("precision"),
                 ((r[0] + r[1]) / 2).alias("recall"), ((f[0] + f[1]) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted").alias("label"),
                 div(p[0] * F.col("true0") + p[1] * F.col("true1"), n).alias("precision"),
                 div(r[0] * F.col("true0") + r[1] * F.col("true1"), n).alias("recall"),
                 div(f[0] * F.col("true0") + f[1] * F.col("true1"), n).alias("f1"), n.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), div(F.col("tp0") + F.col("tp1"), n).alias("f1"),
                 n.alias("support")),
    ]
    return c.select(by, F.inline(F.array(*rows_)))


def running_mean(rows: DataFrame, value: str, order: Sequence, every: int = 10, by: str = "model") -> DataFrame:
    """Mean of ``value`` over the first k rows of each group, for k = every, 2*every, ..."""
    w = Window.partitionBy(by).orderBy(*order)
    cum = Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = rows.select(by, F.row_number().over(w).alias("n"), F.avg(value).over(cum).alias("mean"))
    return ranked.where(F.col("n") % every == 0).select(by, F.col("n").cast("int").alias("n"),
                                                       F.col("mean").alias(f"mean_{value}"))


def first_k(rows: DataFrame, order: Sequence, k: int = 3, by: str = "model") -> DataFrame:
    """The first k rows of each group in ``order`` (a per-group limit Spark applies map-side)."""
    w = Window.partitionBy(by).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
