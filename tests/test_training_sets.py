"""From dialogue files to training sequences, and reports on model answers. All chats are made up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from parley.operators import tokens
from parley.operators.sampling import sample_capped, shuffle_key
from parley.plans import evaluation, files
from parley.sources import training_csv


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """A tokenizer with one id for each printable ASCII character and the newline, from 1 on."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers
    characters = ["\n", *map(chr, range(32, 127))]
    tokenizer = Tokenizer(models.WordLevel({c: i for i, c in enumerate(["?unknown", *characters])}, unk_token="?unknown"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"[\s\S]"), "isolated")
    path = str(tmp_path_factory.mktemp("vocabulary") / "characters.json")
    tokenizer.save(path)
    assert json.load(open(path))["model"]["vocab"]["\n"] == 1
    return path


def test_sequences_hold_every_token_once_in_rank_order(spark, vocabulary, tmp_path):
    texts = {"train": {3: "abcdefghij", 5: "k", 9: "", 12: None, 20: "lmnop" * 5}, "val": {1: "xyz"}, "test": {1: "no"}}
    rows = [(s, r, t) for s, ranks in texts.items() for r, t in ranks.items()]
    table = spark.createDataFrame(rows, "split string, sample_rank long, full_text string")
    training_csv.write_training_csv(table, str(tmp_path / "csv"), list(texts))
    got = files.build_training_sequences(spark, str(tmp_path / "csv"), vocabulary, 0, length=8).orderBy("split", "seq_no").collect()
    for split in ("train", "val"):
        stream = [i for _, t in sorted(texts[split].items()) if t is not None for i in [ord(c) - 30 for c in t] + [0]]
        mine = [r for r in got if r.split == split]
        assert [r.token_ids for r in mine] == [stream[i:i + 8] for i in range(0, len(stream), 8)]
        assert [r.seq_no for r in mine] == list(range(len(mine))) and all(r.n_tokens == len(r.token_ids) for r in mine)
    assert [r.sample_ranks for r in got if r.split == "train"][:2] == [[3], [3, 5, 9, 20]]
    assert {r.split for r in got} == {"train", "val"}


def test_a_text_longer_than_an_encoding_step_stays_whole(spark, vocabulary, tmp_path):
    text = "abcdefg" * (tokens.ENCODED_BYTES // 5)
    table = spark.createDataFrame([("train", i, t) for i, t in enumerate(["x", text, "y"])],
                                  "split string, sample_rank long, full_text string")
    training_csv.write_training_csv(table, str(tmp_path / "csv"), ["train"])
    got = files.build_training_sequences(spark, str(tmp_path / "csv"), vocabulary, 0).orderBy("seq_no").collect()
    assert [i for r in got for i in r.token_ids] == [i for t in ("x", text, "y") for i in [*(ord(c) - 30 for c in t), 0]]


def _dialogue(number: int) -> bytes:
    said = ["my disk is full what should I do", "run sudo apt clean then df and grep the log, use ls and cat too",
            "thanks that fixed it, it works now", "great, check systemctl and journalctl with sudo once a week please"]
    return "".join(f"2024-01-01T00:00:{10 * i:02d}.000Z\tuser{i % 2}\t\t{text} {number}\n"
                   for i, text in enumerate(said)).encode()


def test_tree_to_training_sequences(spark, vocabulary, tmp_path):
    tree, out = tmp_path / "tree", str(tmp_path / "out")
    tree.mkdir()
    for i in range(40):
        (tree / f"{i}.tsv").write_bytes(_dialogue(i))
    (tree / "short.tsv").write_bytes(b"2024-01-01T00:00:00.000Z\ta\t\thello there\n")
    got = files.build_training_sets(spark, str(tree), out, system_prompt="Be brief.")
    rows = got.collect()
    assert {r.dialogue_id for r in rows} == {f"{i}.tsv" for i in range(40)} and len(rows) == 40
    assert all(r.num_turns == 3 and r.composite_score >= 40 for r in rows)
    assert {r.status for r in spark.read.parquet(f"{out}/_reports/verify", f"{out}/_reports/verify_csv").collect()} == {"OK"}
    assert tuple(spark.read.parquet(f"{out}/_reports/ingest").first()) == (41, 161, 0)
    sequences = files.build_training_sequences(spark, f"{out}/csv", vocabulary, 0)
    expected = got.where("split <> 'test'").agg(F.sum(F.length("full_text") + 1)).first()[0]
    assert sequences.agg(F.sum("n_tokens")).first()[0] == expected


def test_curated_sets_read_back_with_default_settings(spark, vocabulary, tmp_path, data_dir):
    out = str(tmp_path / "sets")
    curated = files.curate_training_sets(spark, os.path.join(data_dir, "sf0.01"), out)
    counts = {r.split: r["count"] for r in curated.groupBy("split").count().collect()}
    assert set(counts) == {"train", "val", "test"}
    assert {r.split: r["count"] for r in files.read_training_csv(spark, out).groupBy("split").count().collect()} == counts
    assert {r.split for r in files.build_training_sequences(spark, out, vocabulary, 0).select("split").collect()} == {"train", "val"}


def test_rows_of_a_split_without_a_cap_raise(spark):
    rows = spark.createDataFrame([("train", "a"), ("extra", "b")], "split string, sample_id string")
    with pytest.raises(ValueError, match="extra"):
        sample_capped(rows, {"train": 1})


def _chat(answer: str) -> str:
    def block(role: str, text: str) -> str:
        return f"<|start_header_id|>{role}<|end_header_id|>\n\n{text}<|eot_id|>"
    return "<|begin_of_text|>" + block("user", "how do I list files") + block("assistant", answer)


@pytest.fixture
def answered(spark, tmp_path):
    references = {"0": "run ls in the terminal", "1": "what do you mean by that?", "2": "you may buy some new one"}
    spark.createDataFrame([(k, "test", int(k), _chat(v)) for k, v in references.items()],
                          "sample_id string, split string, sample_rank long, full_text string"
                          ).write.parquet(str(tmp_path / "chat_transcripts.parquet"))
    answers = [("0", "base", "run ls in the terminal"), ("0", "base", "run ls in the terminal"), ("0", "base", None),
               ("0", "tuned", "run ls in the terminal"), ("1", "base", "what"), ("2", "base", "open a terminal")]
    spark.createDataFrame(answers, "sample_id string, model string, prediction string"
                          ).write.parquet(str(tmp_path / "model_answers.parquet"))
    return str(tmp_path)


def test_metrics_over_good_references_only(spark, answered):
    rows = {r.model: r for r in evaluation.evaluate_good_references(spark, answered).collect()}
    base, tuned = rows["base"], rows["tuned"]
    assert (tuned.n_evaluated, tuned.mean_rouge_l, tuned.accuracy, tuned.f1) == (1, 1.0, 1.0, 1.0)
    assert base.n_evaluated == 3 and base.mean_rouge_l == pytest.approx(1 / 3)
    assert (base.precision, base.recall, base.f1) == (0.5, 0.5, 0.5)
    assert base.accuracy == pytest.approx(1 / 3) and base.relevance_pct == pytest.approx(200 / 3)


def test_answer_changes_average_retries_and_mirror(spark, answered):
    (row,) = evaluation.answer_changes(spark, answered).collect()
    assert tuple(row) == ("0", "run ls in the terminal", 0.5, 1.0, 0.5)
    (back,) = evaluation.answer_changes(spark, answered, base="tuned", tuned="base").collect()
    assert tuple(back)[2:] == (1.0, 0.5, -0.5)


def test_capped_sample_takes_the_lowest_shuffle_keys(spark):
    rows = spark.createDataFrame([("abc"[i % 7 % 3], f"s{i % 900}") for i in range(1000)], "split string, sample_id string")
    caps = {"a": 50, "b": 0, "c": 5000, "none": 3}
    got = sample_capped(rows, caps, seed=9).collect()
    order = {r.sample_id: r.h for r in rows.select("sample_id", shuffle_key("sample_id", 9).alias("h")).distinct().collect()}
    held = sorted((r.split, order[r.sample_id], r.sample_id) for r in rows.collect())
    for split, cap in caps.items():
        want = [k for s, _, k in held if s == split][:cap]
        assert [r.sample_id for r in sorted((r for r in got if r.split == split), key=lambda r: r.sample_no)] == want
