"""Jobs that read or write file layouts: raw dialogue trees, split folders and training CSV files.

Output folders default to a fresh folder under the shared ``spark.checkpoint.dir``; pass ``out`` to
write elsewhere. Every job returns its result as read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import char_length
from parley.lexicons import DEFAULT_SYSTEM_PROMPT
from parley.operators import clean, dialogues, evaluate, pairs, profile, quality, rouge, sampling, splits, tokens
from parley.operators.neighbours import SEGMENT_SECONDS
from parley.plans import evaluation
from parley.plans.sqlparts import PAIRS_CTE, SPLIT_OF
from parley.session import new_work_dir
from parley.sources import dialog_files, split_folders, training_csv
from parley.sources.tables import (RAW_TURN_COLUMNS, TURN_COLUMNS, read_answers, read_split_pairs, read_transcripts,
                                   read_turns)

log = logging.getLogger(__name__)

SPLIT_COLUMNS = ("dialogue_id", "line_no", "context", "response", "text", "combined_length", "time_gap_seconds",
                 "response_ts_epoch")
SPLIT_SCHEMA = ("dialogue_id string, line_no long, context string, response string, text string, combined_length int, "
                "time_gap_seconds long, response_ts_epoch long, split string")
EXPORT_CAPS = {"train": 10_000, "val": 2_000, "validation": 2_000, "test": None}


# ---- raw dialogue trees ------------------------------------------------------------------------

def parse_dialogue_tree(spark: SparkSession, tree: str, chunk_bytes: int = dialog_files.CHUNK_BYTES) -> DataFrame:
    """Turns parsed from every file under ``tree`` (not stored)."""
    return dialog_files.parse_turn_lines(dialog_files.read_chunks(spark, tree, chunk_bytes))


def ingest_dialogue_files(spark: SparkSession, tree: str, out: str | None = None,
                          chunk_bytes: int = dialog_files.CHUNK_BYTES) -> DataFrame:
    """Parse every dialogue file under ``tree`` into one turns table, store it as Parquet, return it.

    The ingest report (files, lines, unreadable files) is observed during the single write pass,
    logged, and stored beside the table.
    """
    out = (out or new_work_dir(spark, "turns")).rstrip("/")
    seen = Observation("ingest")
    first = F.col("chunk_no") == 0
    chunks = dialog_files.read_chunks(spark, tree, chunk_bytes).observe(
        seen, F.count_if(first).alias("n_files"), F.count_if(first & F.col("failed")).alias("n_failed"))
    dialog_files.parse_turn_lines(chunks).write.mode("overwrite").parquet(f"{out}/turns")
    stored = spark.read.parquet(f"{out}/turns")
    counts = seen.get
    report = spark.createDataFrame([(counts["n_files"], stored.count(), counts["n_failed"])],
                                   "n_files long, n_lines long, n_failed long")
    report.write.mode("overwrite").parquet(f"{out}/_reports/ingest")
    log.info("ingest report: files %s, lines %s, unreadable %s", *report.first())
    return stored


def ingest_report(spark: SparkSession, tree: str, chunk_bytes: int = dialog_files.CHUNK_BYTES) -> DataFrame:
    """Files under ``tree``, turn lines parsed from them and files that could not be read."""
    return dialog_files.ingest_report(dialog_files.read_chunks(spark, tree, chunk_bytes))


# ---- split pairs -------------------------------------------------------------------------------

def prepare_split_pairs(spark: SparkSession, root: str, out: str | None = None, **settings) -> DataFrame:
    """Stored raw turns -> cleaned, deduplicated pairs in train/val/test; see ``write_split_pairs``."""
    return write_split_pairs(read_turns(spark, root), out or new_work_dir(spark, "split-pairs"), **settings)


def write_split_pairs(turns: DataFrame, out: str, seed: int = 42, by: str = "pair", files_per_split: int | None = 8,
                      compression: str = "none", names=splits.SPLIT_NAMES, max_gap: int = 600, max_chars: int = 7500,
                      segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Raw turns -> cleaned, deduplicated pairs, written as one folder per split under ``out/pairs``.

    Steps: profile blanks, bad timestamps and dialogues; store all pairs once (cutting lineage, so a
    lost executor recomputes from storage) and count the stages over them; replace ``out/pairs`` as
    a whole by the distinct, usable pairs; re-read and verify counts. The stage funnel, profiles and
    verification are stored under ``out/_reports``. Each split gets ``files_per_split`` files; None lets them
    follow Spark's partitions, as very large corpora need. Returns the pairs read back.
    """
    spark = turns.sparkSession
    out = out.rstrip("/")
    scratch = new_work_dir(spark, "split-pairs-staging")
    turns = turns.select(*TURN_COLUMNS)
    try:
        profile.turn_report(turns, RAW_TURN_COLUMNS).write.parquet(f"{scratch}/report")
        report = spark.read.parquet(f"{scratch}/report")
        profile.blank_report(report, RAW_TURN_COLUMNS).write.mode("overwrite").parquet(f"{out}/_reports/profile_blanks")
        profile.corpus_report(report).write.mode("overwrite").parquet(f"{out}/_reports/profile_corpus")
        first_row = report.first()

        built = pairs.build_pairs(clean.clean_turns(turns), segment_seconds)
        built.withColumn("chars", char_length("context") + char_length("response")).write.parquet(f"{scratch}/pairs")
        built = spark.read.parquet(f"{scratch}/pairs")
        gap_ok = (F.col("response_ts_epoch") - F.col("context_ts_epoch")).between(0, max_gap)
        pair_counts = built.agg(F.count(F.lit(1)).alias("pairs"), F.count_if(gap_ok).alias("gap_ok"),
                                F.count_if(gap_ok & (F.col("chars") <= max_chars)).alias("length_ok")).first()

        kept = pairs.filter_by_length(pairs.filter_by_gap(built, max_gap), max_chars)
        distinct = pairs.format_pair_prompt(pairs.dedupe_pairs(kept, keep=("time_gap_seconds", "combined_length",
                                                                           "response_ts_epoch")))
        with_split = splits.assign_splits(distinct, by=by, seed=seed, names=names).select(*SPLIT_COLUMNS, "split")
        written = split_folders.write_splits(with_split, f"{out}/pairs", names, files_per_split, compression)
    finally:
        split_folders.remove_own(spark, scratch)

    counts = {**{k: first_row[k] for k in profile.TURN_STAGES}, **pair_counts.asDict(), "distinct": sum(written.values())}
    profile.funnel_rows(spark.createDataFrame([counts]), tuple(counts)).write.mode("overwrite").parquet(
        f"{out}/_reports/funnel")
    expected = spark.createDataFrame(list(written.items()), "split string, n long")
    _store_check(split_folders.verify_splits(spark, f"{out}/pairs", expected), f"{out}/_reports/verify")
    return load_pairs(spark, out)


def _store_check(verified: DataFrame, path: str) -> None:
    """Store and log the read-back count of each split, OK or MISMATCH."""
    verified.write.mode("overwrite").parquet(path)
    for row in verified.sparkSession.read.parquet(path).collect():
        (log.warning if row.status != "OK" else log.info)("split %s: %d rows, expected %d: %s",
                                                          row.split, row.n, row.expected, row.status)


def _stored_pairs(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SPLIT_SCHEMA).parquet(f"{out.rstrip('/')}/pairs")


def load_pairs(spark: SparkSession, out: str) -> DataFrame:
    """The pairs that the split job stored under ``out``, with their split."""
    return _stored_pairs(spark, out).select("dialogue_id", "line_no", "context", "response", "text", "combined_length",
                                            "time_gap_seconds", "split")


PREPARE_SPLIT_PAIRS_SQL = f"""WITH {PAIRS_CTE}
SELECT dialogue_id, line_no, context, response,
       '### Human:' || chr(10) || context || chr(10) || '### Assistant:' || chr(10) || response AS text,
       combined_length, time_gap_seconds,
       {SPLIT_OF.format(seed=42, key="dialogue_id || ':' || line_no")} AS split
FROM distinct_pairs"""


def load_split_folders(spark: SparkSession, folder_root: str) -> DataFrame:
    """All part files of each split folder as one pairs table, split from the folder name."""
    return split_folders.read_splits(spark, folder_root,
                                     columns=("dialogue_id", "context", "response", "time_gap_seconds"))


def verify_splits(spark: SparkSession, folder_root: str, expected: DataFrame) -> DataFrame:
    """Rows read back per split folder against expected counts (split, n): OK or MISMATCH."""
    return split_folders.verify_splits(spark, folder_root, expected)


# ---- training CSV ------------------------------------------------------------------------------

def _split_names(df: DataFrame) -> list[str]:
    # Split names only: a handful of values, never table rows.
    return sorted(r[0] for r in df.select("split").distinct().collect() if r[0] is not None)


def export_training_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each split's transcripts as CSV (header, multi-line values) and return them read back."""
    out = out or new_work_dir(spark, "training-csv")
    t = read_transcripts(spark, root).select("split", "sample_rank", "full_text")
    names = _split_names(t)
    training_csv.write_training_csv(t, out, names)
    return training_csv.read_training_csv(spark, out, names)


def read_training_csv(spark: SparkSession, csv_root: str, caps: dict | None = None,
                      chunk_bytes: int | None = None) -> DataFrame:
    """Exported CSV splits with per-split caps (10,000 train, 2,000 validation, all test).

    All splits found are read; one without a cap raises. Set ``chunk_bytes`` to spread long files over tasks.
    """
    caps = caps or EXPORT_CAPS
    return training_csv.read_capped(spark, csv_root, {n: caps[n] for n in split_folders.folder_names(spark, csv_root)},
                                    chunk_bytes)


def verify_export(spark: SparkSession, csv_root: str, names=None) -> DataFrame:
    """Records and NULL-or-empty texts read back per exported split, by default every one found."""
    return training_csv.verify_export(spark, csv_root, names or split_folders.folder_names(spark, csv_root))


# ---- end-to-end jobs ---------------------------------------------------------------------------

CURATION_CAPS = {"train": 30_000, "val": 3_000, "validation": 3_000, "test": 500}


def curate_training_sets(spark: SparkSession, root: str, out: str | None = None,
                         system_prompt: str = DEFAULT_SYSTEM_PROMPT, max_turns: int = 5, order: str = "gap",
                         min_turns: int = 2, max_pairs: int = 15, threshold: float = 40.0,
                         caps: dict | None = None, seed: int = 42) -> DataFrame:
    """Split pairs -> capped dialogues -> transcripts -> quality filter -> seeded sample -> CSV files.

    Each split's curation summary (scored, turn range, kept and share) is stored under
    ``out/_reports``. Returns the exported rows read back: split, sample_rank, full_text.
    """
    out = (out or new_work_dir(spark, "training-sets")).rstrip("/")
    caps = caps or CURATION_CAPS
    sp = read_split_pairs(spark, root).select("split", "dialogue_id", "line_no", "context", "response",
                                              "time_gap_seconds", "response_ts_epoch")
    assembled = dialogues.filter_by_turns(dialogues.assemble_dialogues(sp, max_turns, order), min_turns, max_pairs)
    rendered = dialogues.render_chat(assembled, system_prompt)
    scored = quality.score_transcripts(rendered.select("split", "dialogue_id", "full_text"))
    staging = new_work_dir(spark, "training-sets-staging")
    try:
        scored.select("split", "dialogue_id", "full_text", "num_turns", "composite_score").write.parquet(staging)
        stored = spark.read.parquet(staging)
        _curation_summary(stored, threshold).write.mode("overwrite").parquet(f"{out}/_reports/curation_summary")
        names = _split_names(stored)
        kept = quality.filter_by_quality(stored, threshold)
        sampled = sampling.sample_capped(kept, caps, seed=seed, key="dialogue_id", out="sample_rank")
        training_csv.write_training_csv(sampled.withColumn("sample_rank", F.col("sample_rank").cast("long")), out, names)
    finally:
        split_folders.remove_own(spark, staging)
    return training_csv.read_training_csv(spark, out, names)


def _curation_summary(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_dialogues"), F.min("num_turns").alias("min_turns"),
        F.max("num_turns").alias("max_turns"),
        F.count_if(F.col("composite_score") >= threshold).alias("n_kept"))


def build_training_sets(spark: SparkSession, tree: str, out: str | None = None,
                        system_prompt: str = DEFAULT_SYSTEM_PROMPT, threshold: float = 40.0, seed: int = 42) -> DataFrame:
    """A tree of raw dialogue files -> scored, quality-filtered transcripts, whole dialogues per split.

    Runs ingest, the split-pairs job and scoring, each with its reports, under ``out``: ``turns``,
    ``pairs`` (one folder per split), ``transcripts`` and ``csv`` (one folder per split, ranked in a
    seeded shuffled order). Every dialogue that passes is kept. Returns the stored transcripts.
    """
    out = (out or new_work_dir(spark, "training-sets")).rstrip("/")
    write_split_pairs(ingest_dialogue_files(spark, tree, out), out, seed=seed, by="dialogue")
    assembled = dialogues.filter_by_turns(dialogues.assemble_dialogues(_stored_pairs(spark, out)))
    rendered = dialogues.render_chat(assembled, system_prompt).withColumnRenamed("num_turns", "n_pairs")
    scored = quality.score_transcripts(rendered.select("split", "dialogue_id", "n_pairs", "full_text"))
    scratch = new_work_dir(spark, "training-sets-staging")
    try:
        scored.select("dialogue_id", "split", F.col("n_pairs").alias("num_turns"), "composite_score",
                      "full_text").write.parquet(scratch)
        stored = spark.read.parquet(scratch)
        _curation_summary(stored, threshold).write.mode("overwrite").parquet(f"{out}/_reports/curation_summary")
        quality.filter_by_quality(stored, threshold).write.mode("overwrite").parquet(f"{out}/transcripts")
    finally:
        split_folders.remove_own(spark, scratch)
    kept = spark.read.parquet(f"{out}/transcripts")
    names = _split_names(kept)
    # 48 bits leave room for arithmetic on ranks.
    ranked = kept.withColumn("sample_rank", F.shiftrightunsigned(sampling.shuffle_key("dialogue_id", seed), 16))
    training_csv.write_training_csv(ranked, f"{out}/csv", names)
    if names:
        back = training_csv.verify_export(spark, f"{out}/csv", names).select("split", "n")
        expected = kept.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
        _store_check(split_folders.compare_counts(back, expected), f"{out}/_reports/verify_csv")
    return kept


def build_training_sequences(spark: SparkSession, csv_root: str, vocabulary: str, end_token: int,
                             out: str | None = None, length: int = 2048, skip=("test",)) -> DataFrame:
    """Exported training transcripts -> fixed-length token sequences, written one folder per split.

    Per split, in rank order (ties by a hash of the text), each transcript gives the tokenizer's ids for its whole
    text and one ``end_token``; the stream is cut every ``length`` tokens. Reads the folders that
    ``export_training_csv``, ``curate_training_sets`` and ``build_training_sets`` write.
    """
    out = out or new_work_dir(spark, "training-sequences")
    names = [n for n in split_folders.folder_names(spark, csv_root) if n not in skip]
    if not names:
        raise ValueError(f"no training split under {csv_root}")
    texts = training_csv.read_training_csv(spark, csv_root, names).where(F.col("full_text").isNotNull())
    ended = F.concat("token_ids", F.array(F.lit(end_token)))
    staging = new_work_dir(spark, "training-sequences-staging")
    try:
        (tokens.tokenize(texts, vocabulary).withColumn("token_ids", ended).withColumn("n_tokens", F.size("token_ids"))
         .withColumn("text_key", F.sha2("full_text", 256)).drop("full_text").write.parquet(staging))
        pieces = tokens.pack_sequences(spark.read.parquet(staging), length, order=("sample_rank", "text_key"),
                                       doc="sample_rank", carry=("position", "token_ids"))
        tokens.join_sequences(pieces).write.mode("overwrite").partitionBy("split").parquet(out)
    finally:
        split_folders.remove_own(spark, staging)
    return spark.read.schema(SEQUENCE_SCHEMA).parquet(out).select("split", "seq_no", "token_ids", "n_tokens", "sample_ranks")


SEQUENCE_SCHEMA = "seq_no long, token_ids array<int>, n_tokens int, sample_ranks array<long>, split string"


def evaluate_model_answers(spark: SparkSession, root: str, n: int = evaluation.EVAL_SAMPLES) -> DataFrame:
    """Per model: answers evaluated, mean ROUGE-L F1, relevance share, keyword-flag accuracy and
    macro F1, and samples skipped while selecting the first n evaluable test transcripts."""
    t = read_transcripts(spark, root).where(F.col("split") == "test").select(
        "sample_id", "split", "sample_rank", "full_text")
    selected = evaluate.select_eval_samples(evaluate.split_last_answer(t), n=n).select(
        "sample_id", "eval_no", "reference", "n_skipped")

    rows = rouge.rouge_l(evaluate.attach_predictions(selected, read_answers(spark, root)))
    rows = rows.withColumn("truth", evaluate.relevance_flag("reference")).withColumn(
        "guess", evaluate.relevance_flag("prediction"))
    g, t_ = F.col("guess"), F.col("truth")
    skipped = selected.agg(F.max("n_skipped").alias("n_skipped"))
    agg = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_evaluated"), F.avg("f1").alias("mean_rouge_l"),
        (100.0 * F.avg("guess")).alias("relevance_pct"),
        *[F.count_if((g == k) & (t_ == k)).alias(f"tp{k}") for k in (0, 1)],
        *[F.count_if(g == k).alias(f"pred{k}") for k in (0, 1)],
        *[F.count_if(t_ == k).alias(f"true{k}") for k in (0, 1)])

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    f1 = []
    for k in (0, 1):
        p, r = div(F.col(f"tp{k}"), F.col(f"pred{k}")), div(F.col(f"tp{k}"), F.col(f"true{k}"))
        f1.append(div(2 * p * r, p + r))
    return agg.crossJoin(skipped).select("model", "n_evaluated", "mean_rouge_l", "relevance_pct",
                      div(F.col("tp0") + F.col("tp1"), F.col("n_evaluated")).alias("accuracy"),
                      ((f1[0] + f1[1]) / 2).alias("macro_f1"), "n_skipped")


EXPORT_TRAINING_CSV_SQL = "SELECT split, sample_rank, full_text FROM chat_transcripts"
