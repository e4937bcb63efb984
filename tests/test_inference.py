"""Batches of prompts for a text generator. Prompts are made up."""

from __future__ import annotations

from parley.operators.inference import length_batches, predict_batch


def test_a_long_prompt_does_not_enlarge_other_batches():
    prompts = ["x" * 40] * 30 + ["x" * 8000] + ["x" * 44] * 30 + ["x" * 100_000]
    batches = list(length_batches(prompts, 10, 1000))
    assert sorted(i for b in batches for i in b) == list(range(62))
    assert [b for b in batches if 30 in b or 61 in b] == [[30], [61]]
    assert all(len(b) * (max(len(prompts[i]) for i in b) // 4 + 11) <= 1000 for b in batches if len(b) > 1)
    assert len(batches) == 4


def test_every_row_gets_its_own_answer(spark):
    def echo():
        return lambda prompts, limit: [f" {p} in {len(prompts)} \n" if p else None for p in prompts]

    rows = [("a", "one", 1), ("a", "other", 2), (None, "x" * 900, 3), ("b", None, 4)]
    prompts = spark.createDataFrame(rows, "sample_id string, prompt string, n int").coalesce(1)
    got = {r.n: r.prediction for r in predict_batch(prompts, echo, max_new_tokens=1, batch_tokens=50).collect()}
    assert got == {1: "one in 3", 2: "other in 3", 3: "x" * 900 + " in 1", 4: None}
    assert predict_batch(prompts.drop("n"), echo).columns == ["sample_id", "prediction"]
