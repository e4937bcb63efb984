"""Hand-computed values of reports at their borders: bins, empty stages, missing answers and split names."""

from __future__ import annotations

import time

from parley.operators.porter import _is_consonant
from parley.operators.stats import histogram
from parley.plans.evaluation import eval_summary
from parley.plans.pairs import cleaning_funnel


def test_values_on_a_border_belong_to_the_upper_bin(spark):
    gaps = spark.createDataFrame([(float(v),) for v in (0, 21, 42, 84, 560)], "v double")
    rows = histogram(gaps, "v", 80).where("n > 0").collect()
    assert [(r.bin, r.n) for r in sorted(rows)] == [(1, 1), (4, 1), (7, 1), (13, 1), (80, 1)]
    assert all(r.lo <= v < r.hi for r, v in zip(sorted(rows), (0, 21, 42, 84)))


def test_funnel_of_turns_without_pairs(spark, tmp_path):
    spark.createDataFrame([("a", 1, "2024-01-01T00:00:00.000Z", "x", "", "hello there")],
                          "dialogue_id string, line_no long, timestamp string, speaker string, addressee string, "
                          "message string").write.parquet(str(tmp_path / "chat_turns.parquet"))
    rows = {r.stage: r.n_rows for r in cleaning_funnel(spark, str(tmp_path)).collect()}
    assert rows["no_filler"] == 1 and [rows[s] for s in ("pairs", "gap_ok", "length_ok")] == [0, 0, 0]


def test_skipped_samples_are_the_same_for_every_model(spark, tmp_path):
    def chat(answer):
        head = "<|begin_of_text|><|start_header_id|>{}<|end_header_id|>\n\n{}<|eot_id|>"
        return head.format("user", "how do I list files") + head.format("assistant", answer)[len("<|begin_of_text|>"):]
    answers = ["run the ls command", "ok", "use ls with a flag"]
    spark.createDataFrame([(str(i), "test", i, chat(a)) for i, a in enumerate(answers)],
                          "sample_id string, split string, sample_rank long, full_text string"
                          ).write.parquet(str(tmp_path / "chat_transcripts.parquet"))
    spark.createDataFrame([("0", "base", "ls"), ("0", "tuned", "ls"), ("2", "base", "ls")],
                          "sample_id string, model string, prediction string"
                          ).write.parquet(str(tmp_path / "model_answers.parquet"))
    assert {r.model: r.n_skipped for r in eval_summary(spark, str(tmp_path)).collect()} == {"base": 1, "tuned": 1}


def test_long_run_of_y():
    start = time.monotonic()
    assert [_is_consonant("y" * 3000, i) for i in (0, 1, 2, 2999)] == [True, False, True, False]
    assert _is_consonant("ay", 1) and not _is_consonant("by", 1) and time.monotonic() - start < 5
