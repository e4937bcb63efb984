"""Jobs that evaluate model answers to held-out transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.chat import ASSISTANT_HEADER, DISPLAY_REMOVALS, END_OF_TURN
from parley.lexicons import RELEVANCE_KEYWORDS
from parley.operators import evaluate, rouge
from parley.operators.resampling import mean_interval
from parley.plans.sqlparts import NON_WS_RE, WS, hits_sql
from parley.sources.tables import read_answers, read_transcripts

EVAL_SAMPLES = 100


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    t = read_transcripts(spark, root).select("sample_id", "split", "sample_rank", "full_text")
    return evaluate.split_last_answer(t)


def _test(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root).where(F.col("split") == "test")


def split_last_answer(spark: SparkSession, root: str) -> DataFrame:
    """Each transcript cut into the context before its last assistant turn and that turn's text."""
    return _parsed(spark, root).select("sample_id", "split", "context", "reference")


_PARSED_CTE = f"""
lastpiece AS (SELECT *, string_split(full_text, '{ASSISTANT_HEADER}')[-1] AS last FROM chat_transcripts),
parsed AS (
  SELECT sample_id, split, sample_rank, full_text,
         CASE WHEN full_text IS NULL THEN NULL
              WHEN contains(full_text, '{ASSISTANT_HEADER}')
              THEN trim(left(full_text, length(full_text) - length(last) - {len(ASSISTANT_HEADER)}), {WS})
              ELSE '' END AS context,
         trim(split_part(last, '{END_OF_TURN}', 1), {WS}) AS reference
  FROM lastpiece
)"""

SPLIT_LAST_ANSWER_SQL = f"WITH {_PARSED_CTE} SELECT sample_id, split, context, reference FROM parsed"


def display_text(spark: SparkSession, root: str) -> DataFrame:
    """Readable form of each evaluation context."""
    return evaluate.with_display(_parsed(spark, root)).select("sample_id", "display")


def _display_sql(c: str) -> str:
    for tok in DISPLAY_REMOVALS:
        c = f"replace({c}, '{tok}', ' ')"
    return f"trim(regexp_replace({c}, '[\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\pZ]+', ' ', 'g'), {WS})"


DISPLAY_TEXT_SQL = f"WITH {_PARSED_CTE} SELECT sample_id, {_display_sql('context')} AS display FROM parsed"


def generation_prompt(spark: SparkSession, root: str) -> DataFrame:
    """The prompt a model continues: context plus an open assistant header."""
    return evaluate.with_prompt(_parsed(spark, root)).select("sample_id", "prompt")


GENERATION_PROMPT_SQL = (f"WITH {_PARSED_CTE} SELECT sample_id, context || '{ASSISTANT_HEADER}' || chr(10) || chr(10) "
                         "AS prompt FROM parsed")


def filter_evaluable(spark: SparkSession, root: str) -> DataFrame:
    """Test samples that parse and whose reference has at least three words."""
    return evaluate.filter_evaluable(_test(spark, root)).select("sample_id", "sample_rank", "context", "reference")


_OK = f"(context IS NOT NULL AND coalesce(len(regexp_extract_all(reference, {NON_WS_RE})), 0) >= 3)"
FILTER_EVALUABLE_SQL = (f"WITH {_PARSED_CTE} SELECT sample_id, sample_rank, context, reference FROM parsed "
                        f"WHERE split = 'test' AND {_OK}")


def _selected(spark: SparkSession, root: str, n: int = EVAL_SAMPLES) -> DataFrame:
    return evaluate.select_eval_samples(_test(spark, root), n=n)


def select_eval_samples(spark: SparkSession, root: str, n: int = EVAL_SAMPLES) -> DataFrame:
    """The first n evaluable test samples in rank order, with rejects met before each."""
    return _selected(spark, root, n).select("sample_id", "eval_no", "context", "reference", "n_skipped")


_SELECTED_CTE = f"""{_PARSED_CTE},
walk AS (
  SELECT *, {_OK} AS ok FROM parsed WHERE split = 'test'
),
counted AS (
  SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER w AS n_ok, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER w AS n_bad
  FROM walk WINDOW w AS (ORDER BY sample_rank, sample_id ROWS UNBOUNDED PRECEDING)
),
selected AS (
  SELECT sample_id, CAST(n_ok AS INTEGER) AS eval_no, context, reference, CAST(n_bad AS INTEGER) AS n_skipped
  FROM counted WHERE ok AND n_ok <= {EVAL_SAMPLES}
)"""

SELECT_EVAL_SAMPLES_SQL = f"WITH {_SELECTED_CTE} SELECT * FROM selected"


def filter_good_references(spark: SparkSession, root: str) -> DataFrame:
    """Test samples whose reference reads as an answer."""
    return evaluate.filter_good_references(_test(spark, root)).select("sample_id", "reference")


FILTER_GOOD_REFERENCES_SQL = f"""WITH {_PARSED_CTE}
SELECT sample_id, reference FROM parsed
WHERE split = 'test' AND reference IS NOT NULL AND len(regexp_extract_all(reference, {NON_WS_RE})) >= 5
  AND NOT ends_with(trim(reference, {WS}), '?') AND NOT contains(lower(reference), 'http')
  AND trim(reference, {WS}) NOT IN ('ok', 'okay', 'sure', 'yeah', 'lol', 'k')"""


def flag_relevant(spark: SparkSession, root: str) -> DataFrame:
    """Each model answer flagged 1 when it mentions any technical keyword."""
    a = read_answers(spark, root).select("sample_id", "model", "prediction")
    return a.select("sample_id", "model", evaluate.relevance_flag("prediction").alias("relevant"))


def _flag_sql(c: str) -> str:
    return f"CAST(({hits_sql(f'lower(coalesce({c}, {chr(39)}{chr(39)}))', RELEVANCE_KEYWORDS)}) > 0 AS INTEGER)"


FLAG_RELEVANT_SQL = f"SELECT sample_id, model, {_flag_sql('prediction')} AS relevant FROM model_answers"


def _attached(spark: SparkSession, root: str) -> DataFrame:
    sel = _selected(spark, root).select("sample_id", "eval_no", "context", "reference", "n_skipped")
    return evaluate.attach_predictions(sel, read_answers(spark, root))


def attach_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each selected sample lined up with every distinct answer a model gave to it."""
    return _attached(spark, root).select("sample_id", "eval_no", "model", "reference", "prediction")


_ATTACHED_CTE = f"""{_SELECTED_CTE},
answers AS (SELECT DISTINCT sample_id, model, prediction FROM model_answers),
attached AS (
  SELECT s.sample_id, s.eval_no, a.model, s.reference, a.prediction, s.context, s.n_skipped
  FROM selected s JOIN answers a ON a.sample_id = s.sample_id
)"""

ATTACH_PREDICTIONS_SQL = f"WITH {_ATTACHED_CTE} SELECT sample_id, eval_no, model, reference, prediction FROM attached"


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return rouge.rouge_l(_attached(spark, root))


def rouge_l(spark: SparkSession, root: str) -> DataFrame:
    """Stemmed ROUGE-L precision, recall and F1 of every attached answer."""
    return _scored(spark, root).select("sample_id", "model", "prediction", "precision", "recall", "f1")


def eval_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model: answers evaluated, mean ROUGE-L F1, share relevant, samples skipped in selection."""
    skipped = _selected(spark, root).agg(F.max("n_skipped").alias("n_skipped"))
    return _scored(spark, root).groupBy("model").agg(
        F.count(F.lit(1)).alias("n_evaluated"),
        F.avg("f1").alias("mean_rouge_l"),
        (100.0 * F.avg(evaluate.relevance_flag("prediction"))).alias("relevance_pct"),
    ).crossJoin(skipped)


def _truth_guess(df: DataFrame) -> DataFrame:
    return df.withColumn("truth", evaluate.relevance_flag("reference")).withColumn(
        "guess", evaluate.relevance_flag("prediction"))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model: the reference's relevance flag as truth, the answer's as the guess."""
    return evaluate.classification_report(_truth_guess(_attached(spark, root)))


CLASSIFICATION_REPORT_SQL = f"""WITH {_ATTACHED_CTE},
tg AS (SELECT model, {_flag_sql('reference')} AS truth, {_flag_sql('prediction')} AS guess FROM attached),
c AS (
  SELECT model, count(*) AS n,
         count(*) FILTER (WHERE guess = 0 AND truth = 0) AS tp0, count(*) FILTER (WHERE guess = 1 AND truth = 1) AS tp1,
         count(*) FILTER (WHERE guess = 0) AS pred0, count(*) FILTER (WHERE guess = 1) AS pred1,
         count(*) FILTER (WHERE truth = 0) AS true0, count(*) FILTER (WHERE truth = 1) AS true1
  FROM tg GROUP BY model
),
m AS (
  SELECT *, coalesce(tp0 / nullif(pred0, 0), 0.0) AS p0, coalesce(tp1 / nullif(pred1, 0), 0.0) AS p1,
         coalesce(tp0 / nullif(true0, 0), 0.0) AS r0, coalesce(tp1 / nullif(true1, 0), 0.0) AS r1 FROM c
),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1 FROM m)
SELECT model, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, true0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, true1 FROM f
UNION ALL SELECT model, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, 'weighted', (p0 * true0 + p1 * true1) / n, (r0 * true0 + r1 * true1) / n, (f0 * true0 + f1 * true1) / n, n FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, (tp0 + tp1) / n, n FROM f"""

COMPARED_METRICS = ("rouge_l", "relevance_pct", "accuracy", "n_evaluated")


def compare_models(spark: SparkSession, root: str, base: str = "base", tuned: str = "tuned") -> DataFrame:
    """Base and tuned metrics side by side with their difference."""
    summary = eval_summary(spark, root)
    acc = classification_report(spark, root).where(F.col("label") == "accuracy").select(
        "model", F.col("f1").alias("accuracy"))
    wide = summary.join(acc, "model", "left").select(
        "model", F.col("mean_rouge_l").alias("rouge_l"), "relevance_pct", "accuracy",
        F.col("n_evaluated").cast("double").alias("n_evaluated"))
    long = wide.unpivot("model", list(COMPARED_METRICS), "metric", "value")
    pivoted = long.groupBy("metric").pivot("model", [base, tuned]).agg(F.first("value"))
    metrics = spark.createDataFrame([(m, i) for i, m in enumerate(COMPARED_METRICS)], "metric string, _i int")
    return (metrics.join(pivoted, "metric", "left").orderBy("_i")
            .select("metric", F.col(f"`{base}`").alias("base"), F.col(f"`{tuned}`").alias("tuned"),
                    (F.col(f"`{tuned}`") - F.col(f"`{base}`")).alias("delta")))


def running_rouge(spark: SparkSession, root: str, every: int = 10) -> DataFrame:
    """Per model, mean ROUGE-L F1 after every 10th evaluated answer."""
    order = [F.col("eval_no"), F.col("prediction").asc_nulls_first()]
    return evaluate.running_mean(_scored(spark, root), "f1", order, every).withColumnRenamed(
        "mean_f1", "mean_rouge_l")


def eval_examples(spark: SparkSession, root: str, k: int = 3, width: int = 250) -> DataFrame:
    """First three evaluated answers of each model, texts cut to 250 characters."""
    order = [F.col("eval_no"), F.col("prediction").asc_nulls_first()]
    top = evaluate.first_k(_attached(spark, root), order, k)
    return top.select("model", "eval_no", *[F.substring(c, 1, width).alias(c)
                                            for c in ("context", "reference", "prediction")])


EVAL_EXAMPLES_SQL = f"""WITH {_ATTACHED_CTE}
SELECT model, eval_no, substr(context, 1, 250) AS context, substr(reference, 1, 250) AS reference,
       substr(prediction, 1, 250) AS prediction
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY eval_no, prediction NULLS FIRST) AS rn FROM attached)
WHERE rn <= 3"""


def _all_answers(samples: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """ROUGE-L of every distinct answer to the samples; a missing prediction is an empty one."""
    answers = read_answers(spark, root).withColumn("prediction", F.coalesce("prediction", F.lit("")))
    return rouge.rouge_l(evaluate.attach_predictions(samples.select("sample_id", "reference"), answers))


def evaluate_good_references(spark: SparkSession, root: str) -> DataFrame:
    """Per model, metrics over all test samples whose reference reads as an answer.

    Questions, links and bare acknowledgements make poor references and would blur the scores.
    Precision, recall and F1 are those of technical relevance, by keywords; 0/0 gives 0.
    """
    rows = _all_answers(evaluate.filter_good_references(_test(spark, root)), spark, root).select(
        "model", "f1", evaluate.relevance_flag("reference").alias("truth"), evaluate.relevance_flag().alias("guess"))
    both = F.sum(F.col("truth") * F.col("guess"))

    def share(part, whole):
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_evaluated"), F.avg("f1").alias("mean_rouge_l"),
        (100.0 * F.avg("guess")).alias("relevance_pct"),
        F.avg((F.col("truth") == F.col("guess")).cast("int")).alias("accuracy"),
        share(both, F.sum("guess")).alias("precision"), share(both, F.sum("truth")).alias("recall"),
        share(2 * both, F.sum("guess") + F.sum("truth")).alias("f1"))


def answer_changes(spark: SparkSession, root: str, base: str = "base", tuned: str = "tuned") -> DataFrame:
    """Per test sample that both models answered, what the tuned model gained or lost in ROUGE-L.

    A model's score is the mean over its distinct answers to the sample.
    """
    rows = _all_answers(evaluate.filter_evaluable(_test(spark, root)), spark, root)

    def mean_of(model: str):
        return F.avg(F.when(F.col("model") == model, F.col("f1")))

    scores = rows.groupBy("sample_id").agg(F.first("reference").alias("reference"), mean_of(base).alias("base_rouge_l"),
                                           mean_of(tuned).alias("tuned_rouge_l"))
    return (scores.where(F.col("base_rouge_l").isNotNull() & F.col("tuned_rouge_l").isNotNull())
            .withColumn("delta", F.round(F.col("tuned_rouge_l") - F.col("base_rouge_l"), 6)))


def tuning_gain_interval(spark: SparkSession, root: str, base: str = "base", tuned: str = "tuned") -> DataFrame:
    """Mean gain of the tuned model over the base model with a 95% interval, for ROUGE-L and relevance.

    The samples are all that both models answered; a model's value for one is the mean over its
    distinct answers. An interval that holds 0 means that the gain may be chance.
    """
    rows = _all_answers(evaluate.filter_evaluable(_test(spark, root)), spark, root).withColumn(
        "relevance", evaluate.relevance_flag())
    gains = []
    for metric, value in (("rouge_l", "f1"), ("relevance", "relevance")):
        of_base, of_tuned = (F.avg(F.when(F.col("model") == model, F.col(value))) for model in (base, tuned))
        gains.append(F.struct(F.lit(metric).alias("metric"), (of_tuned - of_base).alias("delta")))
    deltas = rows.groupBy("sample_id").agg(F.array(*gains).alias("gains")).select("sample_id", F.inline("gains"))
    return mean_interval(deltas, "metric", "delta").select(
        "metric", F.col("n").alias("n_samples"), F.round("mean", 6).alias("mean_delta"),
        F.col("low").alias("ci_low"), F.col("high").alias("ci_high"))
