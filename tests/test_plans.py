"""Physical plan checks: pushdown, pruning, per-group limits, and no Python in native stages."""

from __future__ import annotations

from parley.plans import dialogues, pairs, turns


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_filters_reach_the_scan(spark, data_dir):
    p = plan(turns.drop_system_messages(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(message), Not(StringStartsWith(message,-!-))]" in p


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(pairs.split_summary(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<split:string>" in p


def test_keep_last_turns_limits_each_group_before_the_shuffle(spark, data_dir):
    p = plan(dialogues.keep_last_turns(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in p


def test_pairing_runs_without_python(spark, data_dir):
    p = plan(pairs.build_pairs(spark, f"{data_dir}/sf0.01"))
    assert "Python" not in p and "ArrowEval" not in p


def test_speaker_repair_reduces_segment_summaries_map_side(spark, data_dir):
    p = plan(turns.impute_addressees(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in p and "partial_min" in p and "Python" not in p


def test_dedup_folds_map_side(spark, data_dir):
    p = plan(pairs.dedupe_pairs(spark, f"{data_dir}/sf0.01"))
    assert "partial_min" in p and "partial_count" in p
