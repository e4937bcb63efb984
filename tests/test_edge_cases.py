"""Hand-made inputs for the corner cases of each rule. All rows here are made up for the tests."""

from __future__ import annotations

import pytest

from parley.functions.chat import ASSISTANT_HEADER, END_OF_TURN
from parley.operators import clean, dialogues, evaluate, impute, pairs, rouge
from parley.operators.evaluate import classification_report

TURN_SCHEMA = "dialogue_id string, line_no long, timestamp string, speaker string, addressee string, message string"


def turns(spark, rows):
    return spark.createDataFrame(rows, TURN_SCHEMA)


def ts(sec: int) -> str:
    return f"2024-01-01T00:{sec // 60:02d}:{sec % 60:02d}.000Z"


def test_system_prefix_is_tested_untrimmed(spark):
    df = turns(spark, [("d", 1, ts(0), "a", "", "-!- x"), ("d", 2, ts(1), "a", "", " -!- x"), ("d", 3, ts(2), "a", "", None)])
    assert [r.line_no for r in clean.drop_system_messages(df).collect()] == [2]


def test_filler_rule(spark):
    msgs = [" OK ", "ok.", "ok ok", "sudo", "", None, "Thanks", "ok\tok"]
    df = turns(spark, [("d", i, ts(i), "a", "", m) for i, m in enumerate(msgs)])
    kept = sorted(r.line_no for r in clean.drop_filler_messages(df).collect())
    assert kept == [1, 2, 3, 4, 5, 7]


def test_blank_rule_counts_only_spaces(spark):
    msgs = ["   ", "", None, "\t", " ", "x"]
    df = turns(spark, [("d", i, ts(i), "a", "", m) for i, m in enumerate(msgs)])
    assert sorted(r.line_no for r in clean.drop_blank_messages(df).collect()) == [3, 4, 5]


@pytest.mark.parametrize("value,expected", [
    ("2024-01-01T00:01:00.000Z", 1704067260), ("2024-01-01T00:01:00.999Z", 1704067260),
    ("2024-01-01T00:01:00Z", None), ("2024-01-01 00:01:00.000Z", None), ("2024-01-01T00:01:00.000+01:00", None),
    ("not-a-time", None), ("", None), (None, None),
])
def test_timestamp_parsing(spark, value, expected):
    df = turns(spark, [("d", 1, value, "a", "", "m")])
    assert clean.parse_timestamps(df).first().timestamp_epoch == expected


def _speakers(spark, speakers, addressees=None):
    rows = [("d", i + 1, ts(i), s, (addressees[i] if addressees else "x"), "m") for i, s in enumerate(speakers)]
    return clean.parse_timestamps(turns(spark, rows))


def test_impute_speakers_next_then_previous(spark):
    out = impute.impute_speakers(_speakers(spark, ["a", "", "b"])).orderBy("line_no").collect()
    assert [r.speaker for r in out] == ["a", "b", "b"]
    out = impute.impute_speakers(_speakers(spark, ["a", "", "", "", "b"])).orderBy("line_no").collect()
    assert [r.speaker for r in out] == ["a", "a", "unknown", "b", "b"]


def test_impute_speakers_copies_space_only_neighbour(spark):
    out = impute.impute_speakers(_speakers(spark, ["", "  "])).orderBy("line_no").collect()
    assert [r.speaker for r in out] == ["  ", "unknown"]


def test_impute_addressees_uses_previous_imputed_speaker(spark):
    sp = impute.impute_speakers(_speakers(spark, ["a", "b"], ["", ""]))
    out = impute.impute_addressees(sp).orderBy("line_no").collect()
    assert [r.addressee for r in out] == ["unknown", "a"]


def test_pairs_skip_dropped_turns(spark):
    df = turns(spark, [("d", 1, ts(0), "a", "", "q"), ("d", 2, ts(10), "b", "", "ok"), ("d", 3, ts(20), "a", "", "r"),
                       ("e", 1, ts(0), "a", "", "alone")])
    out = pairs.build_pairs(clean.clean_turns(df)).collect()
    assert [(r.context, r.response) for r in out] == [("q", "r")]


def test_pairs_cross_time_segments(spark):
    rows = [("d", i + 1, ts(i * 7), "a", "", f"m{i}") for i in range(40)] + [("d", 99, None, "a", "", "first")]
    df = clean.parse_timestamps(turns(spark, rows))
    out = {r.line_no: r.context for r in pairs.build_pairs(df, segment_seconds=30).collect()}
    assert out[1] == "first" and all(out[i + 1] == f"m{i - 1}" for i in range(1, 40)) and 99 not in out


def test_gap_and_length_bounds(spark):
    df = spark.createDataFrame([("d", i, "a" * ctx, "b", 0, g) for i, (g, ctx) in enumerate(
        [(0, 1), (600, 1), (601, 1), (None, 1), (5, 7500), (5, 7499)])],
        "dialogue_id string, line_no long, context string, response string, context_ts_epoch long, response_ts_epoch long")
    kept = pairs.filter_by_length(pairs.filter_by_gap(df))
    assert sorted(r.line_no for r in kept.collect()) == [0, 1, 5]


def test_keep_last_turns_by_gap(spark):
    gaps = [60, 10, 50, 20, 40, 30]
    df = spark.createDataFrame([("train", "d", i + 1, g) for i, g in enumerate(gaps)],
                               "split string, dialogue_id string, line_no long, time_gap_seconds long")
    out = dialogues.keep_last_turns(df).orderBy("pos").collect()
    assert [r.time_gap_seconds for r in out] == [20, 30, 40, 50, 60]
    assert [r.pos for r in out] == [1, 2, 3, 4, 5]


def test_marker_cleanup(spark):
    df = spark.createDataFrame([("a__eot__b__eou__", "a__eot__b__eou__")], "context string, response string")
    r = dialogues.strip_corpus_markers(df).first()
    assert r.clean_context == "a | b" and r.clean_response == "a b"


def _dialogue(spark, replies):
    ex = [(f"zzz {i}", r) for i, r in enumerate(replies)]
    df = spark.createDataFrame([("train", "d", [{"context": c, "response": r} for c, r in ex], len(ex))],
                               "split string, dialogue_id string, exchanges array<struct<context:string,response:string>>, num_turns int")
    return dialogues.render_chat(df)


def test_split_last_answer_without_header_and_null(spark):
    df = spark.createDataFrame([("a", "plain text" + END_OF_TURN + "tail"), ("b", None),
                                ("c", "ctx " + ASSISTANT_HEADER + "\n\n answer " + END_OF_TURN)], "sample_id string, full_text string")
    got = {r.sample_id: (r.context, r.reference) for r in evaluate.split_last_answer(df).collect()}
    assert got == {"a": ("", "plain text"), "b": (None, None), "c": ("ctx", "answer")}


def test_evaluable_and_good_references(spark):
    df = spark.createDataFrame([("a", "c", "two words"), ("b", "c", "three words here"),
                                ("c", "c", "is this a real question?"), ("d", "c", "see HTTP link for more info"),
                                ("e", "c", "this one is a fine answer")], "sample_id string, context string, reference string")
    assert sorted(r.sample_id for r in evaluate.filter_evaluable(df).collect()) == ["b", "c", "d", "e"]
    assert [r.sample_id for r in evaluate.filter_good_references(df).collect()] == ["e"]


def test_relevance_substring(spark):
    df = spark.createDataFrame([("important",), ("zzz",), (None,)], "prediction string")
    assert [r.f for r in df.select(evaluate.relevance_flag().alias("f")).collect()] == [1, 0, 0]


def test_rouge_example(spark):
    df = spark.createDataFrame([("a b c d e", "a c x e"), ("a b", None), ("", "a")], "reference string, prediction string")
    out = rouge.rouge_l(df).collect()
    assert (out[0].precision, out[0].recall) == (0.75, 0.6) and abs(out[0].f1 - 2 / 3) < 1e-12
    assert (out[1].f1, out[2].f1) == (0.0, 0.0)


def test_classification_without_positive_guesses(spark):
    df = spark.createDataFrame([("m", 1, 0), ("m", 0, 0)], "model string, truth int, guess int")
    got = {r.label: r for r in classification_report(df).collect()}
    assert (got["1"].precision, got["1"].recall, got["1"].f1) == (0.0, 0.0, 0.0)
    assert got["accuracy"].f1 == 0.5 and got["accuracy"].precision is None


def test_select_eval_samples_counts_rejects_before_last(spark):
    rows = [("s%d" % i, i, "ctx", ref) for i, ref in enumerate(
        ["one two three", "no", "one two three", "bad", "bad", "one two three", "bad"])]
    df = spark.createDataFrame(rows, "sample_id string, sample_rank long, context string, reference string")
    out = evaluate.select_eval_samples(df, n=2).orderBy("eval_no").collect()
    assert [(r.sample_id, r.eval_no, r.n_skipped) for r in out] == [("s0", 1, 0), ("s2", 2, 1)]
    out = evaluate.select_eval_samples(df, n=10).orderBy("eval_no").collect()
    assert [r.n_skipped for r in out] == [0, 1, 3]


def test_dedupe_keeps_lowest_id_then_line(spark):
    df = spark.createDataFrame([("b", 1, "c", "r", 5), ("a", 9, "c", "r", 7), ("a", 3, "c", "r", 9), ("a", 1, "C", "r", 1)],
                               "dialogue_id string, line_no long, context string, response string, time_gap_seconds long")
    got = {(r.context, r.dialogue_id, r.line_no, r.time_gap_seconds, r.n_copies) for r in pairs.dedupe_pairs(df).collect()}
    assert got == {("c", "a", 3, 9, 3), ("C", "a", 1, 1, 1)}
