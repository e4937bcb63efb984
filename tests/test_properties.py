"""Properties checked on generated inputs: exact helpers against brute force, and laws of the jobs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from parley.operators import neighbours, pairs, stats, tokens
from parley.operators.rouge import lcs_length


def lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("abcde"), max_size=40), st.lists(st.sampled_from("abcde"), max_size=40))
def test_bit_parallel_lcs_equals_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_dp(a, b)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 200)), st.integers(1, 60)),
                min_size=1, max_size=60))
def test_segmented_neighbours_equal_plain_window(spark, rows):
    data = [(f"d{d}", ln, e, f"v{i}") for i, (d, e, ln) in enumerate(rows)]
    df = spark.createDataFrame(data, "dialogue_id string, line_no long, timestamp_epoch long, message string")
    df = df.dropDuplicates(["dialogue_id", "line_no"])
    order = [F.coalesce(F.col("timestamp_epoch").isNotNull().cast("int"), F.lit(0)),
             F.coalesce("timestamp_epoch", F.lit(0)), F.col("line_no")]
    seg = neighbours.time_segment("timestamp_epoch", "line_no", 17, 5)
    got = neighbours.with_neighbours(df, ["dialogue_id"], order, seg, ["message"])
    w = Window.partitionBy("dialogue_id").orderBy(F.col("timestamp_epoch").asc_nulls_first(), "line_no")
    want = df.select("dialogue_id", "line_no", F.lag("message").over(w).alias("p"), F.lead("message").over(w).alias("n"))
    a = sorted((r.dialogue_id, r.line_no, r._prev.message if r._prev else None, r._next.message if r._next else None)
               for r in got.collect())
    b = sorted((r.dialogue_id, r.line_no, r.p, r.n) for r in want.collect())
    assert a == b


def test_dedupe_is_idempotent(spark, data_dir):
    sp = spark.read.parquet(f"{data_dir}/sf0.01/split_pairs.parquet").select(
        "dialogue_id", "line_no", "context", "response", "time_gap_seconds")
    once = pairs.dedupe_pairs(sp).drop("n_copies")
    twice = pairs.dedupe_pairs(once).drop("n_copies")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert pairs.dedupe_pairs(sp).agg(F.sum("n_copies")).first()[0] == sp.count()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["train", "test"]), st.integers(0, 5000), st.integers(0, 9000)),
                min_size=1, max_size=80, unique_by=lambda t: (t[0], t[1])))
def test_packing_conserves_tokens(spark, docs):
    df = spark.createDataFrame([(s, f"id{r}", r, n) for s, r, n in docs],
                               "split string, sample_id string, sample_rank long, n_tokens long")
    packed = tokens.pack_sequences(df, length=512, block_size=64)
    per_doc = {r.sample_id + r.split: r.t for r in packed.groupBy("split", "sample_id").agg(F.sum("n").alias("t")).collect()}
    for s, r, n in docs:
        assert per_doc.get(f"id{r}{s}", 0) == n
    assert packed.groupBy("split", "seq_no").agg(F.sum("n").alias("t")).where("t > 512").count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=50), st.integers(1, 12))
def test_histogram_counts_sum_to_rows(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    h = stats.histogram(df, "v", bins).collect()
    assert len(h) == bins and sum(r.n for r in h) == len(values)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 120)), st.integers(1, 40),
                          st.sampled_from(["", " ", "a", "b", None]), st.sampled_from(["", "x", None])),
                min_size=1, max_size=50))
def test_single_pass_repair_equals_two_passes(spark, rows):
    from parley.operators import impute
    data = [(f"d{d}", ln, e, sp, ad) for d, e, ln, sp, ad in rows]
    df = spark.createDataFrame(data, "dialogue_id string, line_no long, timestamp_epoch long, speaker string, addressee string")
    df = df.dropDuplicates(["dialogue_id", "line_no"])
    one = impute.impute_speakers_and_addressees(df, segment_seconds=7)
    two = impute.impute_addressees(impute.impute_speakers(df, segment_seconds=7), segment_seconds=7)
    cols = ["dialogue_id", "line_no", "speaker", "addressee"]
    assert sorted(tuple(r) for r in one.select(*cols).collect()) == sorted(tuple(r) for r in two.select(*cols).collect())
    order = [F.coalesce(F.col("timestamp_epoch").isNotNull().cast("int"), F.lit(0)),
             F.coalesce("timestamp_epoch", F.lit(0)), F.col("line_no")]
    got = neighbours.with_neighbours(df, ["dialogue_id"], order, neighbours.time_segment("timestamp_epoch", "line_no", 7, 3),
                                     ["speaker"], prev2_name="_p2")
    w = Window.partitionBy("dialogue_id").orderBy(F.col("timestamp_epoch").asc_nulls_first(), "line_no")
    want = df.select("dialogue_id", "line_no", F.lag(F.struct("speaker"), 2).over(w).alias("p2"))
    a = sorted((r.dialogue_id, r.line_no, None if r._p2 is None else (r._p2.speaker,)) for r in got.collect())
    b = sorted((r.dialogue_id, r.line_no, None if r.p2 is None else (r.p2.speaker,)) for r in want.collect())
    assert a == b
