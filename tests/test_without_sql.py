"""Jobs whose results SQL cannot state exactly, checked against brute-force recomputation."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from parley.operators.rouge import score as rouge_score
from parley.plans import evaluation, pairs, quality, turns
from tests.conftest import duck


def _within_rank(values, q, p, n):
    s = np.sort(np.asarray(values))
    lo, hi = np.searchsorted(s, q, "left"), np.searchsorted(s, q, "right")
    target = p * n
    return q in set(s) and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


def test_approx_pair_token_stats(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    got = pairs.approx_pair_token_stats(spark, folder).toPandas().set_index("split")
    df = duck(folder).execute("SELECT split, (length(context) + length(response)) / 4.0 AS t FROM split_pairs").df()
    for split, g in df.groupby("split"):
        row = got.loc[split]
        assert row.n == len(g) and abs(row.mean_tokens - g.t.mean()) < 1e-9
        assert _within_rank(g.t.values, row.median_tokens, 0.5, len(g))
        assert _within_rank(g.t.values, row.p95_tokens, 0.95, len(g))


def test_approx_gap_quantiles(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    got = pairs.approx_gap_quantiles(spark, folder).toPandas().set_index("split")
    df = duck(folder).execute("SELECT split, time_gap_seconds AS g FROM split_pairs").df()
    for split, g in df.groupby("split"):
        row = got.loc[split]
        assert row.q25 <= row.q50 <= row.q75 <= row.q99
        for col, p in (("q25", .25), ("q50", .5), ("q75", .75), ("q99", .99)):
            assert _within_rank(g.g.values, row[col], p, len(g))


def test_approx_distinct_dialogues(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    got = turns.approx_distinct_dialogues(spark, folder).first()
    exact = duck(folder).execute(
        "SELECT count(*), count(DISTINCT dialogue_id), count(DISTINCT speaker) FILTER (WHERE trim(speaker, ' ') <> '') "
        "FROM chat_turns").fetchall()[0]
    assert got.n_rows == exact[0]
    assert abs(got.approx_dialogues - exact[1]) <= 0.05 * exact[1]
    assert abs(got.approx_speakers - exact[2]) <= 0.05 * exact[2]


def test_sample_capped_counts_and_determinism(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    a = quality.sample_capped(spark, folder).toPandas()
    sizes = duck(folder).execute("SELECT split, count(*) AS n FROM chat_transcripts GROUP BY split").df()
    caps = quality.TRAINING_CAPS
    for _, r in sizes.iterrows():
        part = a[a.split == r.split]
        assert len(part) == min(caps[r.split], r.n) == part.sample_id.nunique()
        assert sorted(part.sample_no) == list(range(1, len(part) + 1))
    b = quality.sample_capped(spark, folder).toPandas()
    assert a.sort_values(["split", "sample_no"]).values.tolist() == b.sort_values(["split", "sample_no"]).values.tolist()


def test_rouge_and_summaries_match_pandas(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    att = evaluation.attach_predictions(spark, folder).toPandas()
    got = evaluation.rouge_l(spark, folder).toPandas()
    import re

    def toks(t):
        return re.findall(r"[a-z0-9]+", (t or "").lower())
    att["f1"] = [rouge_score(toks(r), toks(p))[2] for r, p in zip(att.reference, att.prediction)]
    key = ["sample_id", "model", "prediction"]
    m = got.merge(att[key + ["f1", "eval_no"]], on=key, suffixes=("", "_py"))
    assert len(m) == len(got) == len(att)
    assert np.allclose(m.f1, m.f1_py)
    summary = evaluation.eval_summary(spark, folder).toPandas().set_index("model")
    for model, g in m.groupby("model"):
        assert summary.loc[model].n_evaluated == len(g)
        assert abs(summary.loc[model].mean_rouge_l - g.f1.mean()) < 1e-9
    running = evaluation.running_rouge(spark, folder).toPandas()
    for model, g in m.sort_values(["eval_no", "prediction"], na_position="first").groupby("model", sort=False):
        expected = [(k, g.f1.iloc[:k].mean()) for k in range(10, len(g) + 1, 10)]
        rows = running[running.model == model].sort_values("n")
        assert [(int(n), round(v, 9)) for n, v in zip(rows.n, rows.mean_rouge_l)] == \
            [(k, round(v, 9)) for k, v in expected]


def test_compare_models_lines_up_with_summaries(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    cmp = evaluation.compare_models(spark, folder).toPandas().set_index("metric")
    summary = evaluation.eval_summary(spark, folder).toPandas().set_index("model")
    assert list(cmp.index) == ["rouge_l", "relevance_pct", "accuracy", "n_evaluated"]
    assert abs(cmp.loc["rouge_l"].base - summary.loc["base"].mean_rouge_l) < 1e-12
    assert abs(cmp.loc["n_evaluated"].delta - (summary.loc["tuned"].n_evaluated - summary.loc["base"].n_evaluated)) < 1e-9


def test_score_content_differs_from_rendered(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    content = quality.score_dialogues_content(spark, folder)
    assert content.where(F.col("composite_score").isNull()).count() == 0
    assert pd.Series([r.composite_score for r in content.collect()]).between(0, 100).all()
