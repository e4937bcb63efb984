"""Optional behaviours: whole-word lexicon matching, clean display text, trainer-state JSON files.
All texts and logs here are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from parley.functions.chat import ASSISTANT_HEADER, BEGIN, END_OF_TURN, USER_HEADER, display_text, header
from parley.functions.scoring import lexicon_profile
from parley.operators import runs
from parley.sources.train_logs import read_trainer_states


def test_word_matching_ignores_parts_of_words(spark):
    df = spark.createDataFrame([("the manager said ok, look at apt-get",)], "t string")
    lex = {"a": ["man", "ok", "apt", "apt-get", "look"]}
    sub = df.select(lexicon_profile("t", lex)["a"].alias("n")).first().n
    word = df.select(lexicon_profile("t", lex, match="word")["a"].alias("n")).first().n
    assert (sub, word) == (5, 4)


def test_clean_display_drops_system_block_and_keeps_words(spark):
    text = (BEGIN + header("system") + "\n\nbe helpful" + END_OF_TURN + USER_HEADER + "\n\nusers  cannot log in"
            + END_OF_TURN + ASSISTANT_HEADER + "\n\nreset it" + END_OF_TURN + USER_HEADER + "\n\nthanks" + END_OF_TURN)
    df = spark.createDataFrame([(text,)], "c string")
    r = df.select(display_text("c").alias("raw"), display_text("c", clean=True).alias("clean")).first()
    assert r.clean == "users cannot log in reset it thanks"
    assert "be helpful" in r.raw and "users" not in r.raw


def test_trainer_state_files_flatten(spark):
    root = tempfile.mkdtemp(prefix="states-")
    for run, steps in (("run-a", 30), ("run-b", 20)):
        os.makedirs(os.path.join(root, run))
        history = [{"step": s, "loss": 1.0 / s} for s in range(10, steps + 1, 10)] + [{"step": steps, "eval_loss": 0.5}]
        with open(os.path.join(root, run, "trainer_state.json"), "w") as fh:
            json.dump({"global_step": steps, "log_history": history}, fh, indent=2)
    states = read_trainer_states(spark, f"{root}/*/trainer_state.json")
    flat = runs.flatten_log(runs.latest_states(states), keep=("run_id",))
    got = {r.run_id: r.n for r in flat.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"run-a": 4, "run-b": 3}
    summary = {r.run_id: (r.n_train, r.n_eval, r.best_step) for r in runs.run_summary(flat).collect()}
    assert summary == {"run-a": (3, 1, 30), "run-b": (2, 1, 20)}
