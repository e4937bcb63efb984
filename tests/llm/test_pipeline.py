from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from parley.llm.common import store


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(store(stage(spark, kept[-1], tables), "test"))
    assert all(k.columns == docs.columns for k in kept[:-1])
    good, single, distinct, mixed = ([r.doc_id for r in k.select("doc_id").collect()] for k in kept[1:-1])
    assert docs.count() > len(good) > len(single) > len(distinct) > 0.5 * docs.count()
    assert len(set(distinct)) == len(distinct) and set(mixed) <= set(distinct)
    times = Counter(mixed)
    assert max(times.values()) == 2
    pieces = kept[-1].where("start = 0").groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in pieces} == times
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in kept[-1].limit(50).collect())


def test_run_is_the_stages_in_turn(spark, tables):
    assert corpus_pipeline.run(spark, tables).columns == [
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


def test_odd_documents_pass_all_stages(spark, tables, make_docs):
    """Made-up rows: no text, no source, a repeated row; then no rows at all."""
    good = spark.read.parquet(f"{tables}/documents.parquet").select(*make_docs([]).columns).limit(20)
    odd = make_docs([None, "", "short"], sources=[None, "a", None]).withColumn("doc_id", F.col("doc_id") + 10**9)
    for docs in (good.union(odd).union(odd), good.limit(0)):
        n = docs.count()
        for _, stage in corpus_pipeline.STAGES:
            docs = store(stage(spark, docs, tables), "test")
        assert (docs.count() > 0) == (n > 0)
