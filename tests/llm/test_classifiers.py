import zlib

import numpy as np
import pyarrow as pa
import pytest

from parley.llm import queries
from parley.llm.language import LEARNED, LEARNED_PIECES, PIECE
from parley.llm.language import fit as fit_languages
from parley.llm.language import identify_languages
from parley.llm.language import predict as name_languages
from parley.llm.quality import drop_low_quality, score_quality
from parley.llm.toxicity import fit as fit_toxicity
from parley.llm.toxicity import predict, score_toxicity
from parley.llm.words import LOWER, hashes, split_words


def test_words_of_a_column():
    texts = pa.array(["Ab c", None, "", "c\x0bab\n", " é x"]).slice(0, 5)
    words = split_words(texts, LOWER)
    assert [bytes(words.data[s:e]).decode() for s, e in zip(words.start, words.end)] == ["ab", "c", "c", "ab", "é", "x"]
    assert words.doc.tolist() == [0, 0, 3, 3, 4, 4] and split_words(texts.slice(3), LOWER).doc.tolist() == [0, 0, 1, 1]
    whole, cut = hashes(words, 1)
    assert whole[0] == whole[3] and whole[1] == whole[2] and len(set(whole.tolist())) == 4
    assert cut[1] == whole[1] and cut[0] != whole[0]


@pytest.mark.parametrize("name, label, least", [("toxicity", "toxic", 0.9), ("quality", "quality", 0.97)])
def test_held_out_accuracy(spark, tables, name, label, least):
    rows = getattr(queries, name)(spark, tables).toPandas()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert rows.score.between(0, 1).all() and ((rows.score >= 0.5) == (rows.predicted == 1)).all()
    truth = rows[rows.held_out].merge(spark.read.parquet(f"{tables}/labels.parquet").toPandas(), on="doc_id")
    assert (truth.predicted == truth[label]).mean() >= least


def test_most_toxic_documents_are_found(spark, data_dir):
    rows = queries.toxicity(spark, f"{data_dir}/sf0.1").where("held_out").toPandas()
    truth = rows.merge(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").toPandas(), on="doc_id")
    assert truth.predicted[truth.toxic == 1].mean() >= 0.86 and truth.predicted[truth.toxic == 0].mean() <= 0.01


def test_terms_that_matter_only_together():
    """Half of the toxic texts have both terms and half neither; every clean text has one of them."""
    rng, pair = np.random.default_rng(6), np.array([2**32 - 2, 2**32 - 1])
    label = np.repeat([1.0, 0.0], [100, 300])
    sets = [np.unique(np.concatenate([rng.choice(900, 40, replace=False), rng.integers(1000, 2**31, 30), own]))
            for own in [pair, pair[:0]] * 50 + [pair[:1], pair[1:]] * 150]
    model = fit_toxicity([s.astype(np.uint32) for s in sets], label)
    both, *alone = predict(model, np.stack([np.isin(model.terms, t) for t in (pair, pair[:1], pair[1:])]).astype(np.float32))
    assert set(pair) <= set(model.terms.tolist()) and both > 0.5 > max(alone)


def test_held_out_languages(spark, tables):
    rows = queries.languages(spark, tables).toPandas()
    truth = rows[rows.held_out].merge(spark.read.parquet(f"{tables}/documents.parquet").toPandas(), on="doc_id")
    assert (truth.lang_pred == truth.lang).mean() >= 0.97
    assert all(h == (zlib.crc32(str(i).encode()) % 3 == 1) for i, h in zip(rows.doc_id, rows.held_out))


def test_odd_rows(spark, make_docs):
    texts = [None, "", "12 34 !", "the cat sat", "der hund ist", "x" * 300_000, "the cat sat"] * 6
    docs = make_docs(texts, langs=["en", None, "en", "en", "de", "de", "en"] * 6).selectExpr("*", "1 AS label", "2 AS turn")
    labels = spark.createDataFrame([(i, i % 2, None if i % 3 else 1) for i in range(30)] + [(3, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for rows in (score_quality(docs, labels), score_toxicity(docs, labels), score_quality(docs, labels.limit(0))):
        assert np.isfinite(rows.toPandas().score).all() and rows.count() == len(texts)
    named = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert [named[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "de"]
    assert drop_low_quality(docs, labels).columns == docs.columns
    empty = docs.limit(0)
    assert score_quality(empty, labels).count() == score_toxicity(empty, labels).count() == 0
    assert identify_languages(empty).count() == 0
    assert identify_languages(docs.withColumn("lang", docs.lang.substr(9, 1)).where("lang = 'q'")).count() == 0


def test_languages_with_many_letters():
    rng = np.random.default_rng(3)
    signs = {"xa": np.arange(0x4E00, 0x5200), "xb": np.arange(0x5200, 0x5600), "xc": np.arange(0x20000, 0x20400)}

    def text(name):
        """Invented text: random letters of one range."""
        return "".join(map(chr, rng.choice(signs[name], 300)))

    names = [*signs] * 30
    model = fit_languages([text(n) for n in names], names)
    assert name_languages(model, [text(n) for n in names])[0] == names


def test_long_texts_to_learn_from_are_read_to_their_end(spark):
    text = "a" * 30_000 + "b" * 30_000 + "c" * 400
    got = spark.createDataFrame([(text,), ("short",), (None,)], "text string").selectExpr(LEARNED).collect()
    assert [r[0] for r in got[1:]] == ["short", None]
    assert got[0][0].endswith("c" * 400) and len(got[0][0]) == LEARNED_PIECES * (PIECE + 1) - 1 and "b" * 400 in got[0][0]


def test_near_copies_with_other_labels_are_learned_from():
    rng, insult = np.random.default_rng(4), 2**32 - 1
    clean = [np.unique(rng.integers(0, 2**31, 40)).astype(np.uint32) for _ in range(60)]
    toxic = [np.append(s, np.uint32(insult)) for s in clean]
    model = fit_toxicity(toxic + clean, np.repeat([1.0, 0.0], 60))
    assert model.terms.tolist() == [insult]
    assert predict(model, np.array([[1.0], [0.0]], np.float32)).round().tolist() == [1, 0]
