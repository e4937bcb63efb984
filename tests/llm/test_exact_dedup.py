from parley.llm import queries
from parley.llm.exact_dedup import copy_groups, drop_copies, mark_possible_repeats, repeat_filter
from tests.compare import assert_same


def test_matches_sql(spark, tables, document_sql):
    assert_same(queries.exact_dedup(spark, tables).toPandas(), document_sql.execute(queries.EXACT_DEDUP_SQL).df())


def test_groups(make_docs):
    rows = {r.doc_id: r for r in copy_groups(make_docs(["Ab", "aB", None, "", "É", "é", "c"])).collect()}
    assert [(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in range(7)] == [
        (1, 2, False), (1, 2, True), (3, 2, False), (3, 2, True), (4, 1, True), (5, 1, True), (6, 1, True)]


def test_small_filter_changes_nothing(make_docs):
    docs = make_docs([str(i % 40) for i in range(100)])
    assert sorted(copy_groups(docs, words=2).collect()) == sorted(copy_groups(docs).collect())
    assert drop_copies(docs, words=2).count() == 40


def test_only_repeated_keys_fill_the_filter(spark):
    rows = spark.range(200_000).selectExpr("id", "if(id < 1000, id div 2, id) AS key")
    marked = mark_possible_repeats(rows, "key", repeat_filter(rows, "key", 256), 256)
    assert marked.where("id < 1000 AND NOT may_repeat").count() == 0
    assert marked.where("may_repeat").count() < 10_000


def test_drop_keeps_one_row_and_all_columns(make_docs):
    docs = make_docs(["x", "X", "y", None, ""]).selectExpr("*", "1 AS digest", "'r' AS row", "2 AS may_repeat")
    docs = docs.union(docs)
    out = drop_copies(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [1, 2, 4]


def test_empty(make_docs):
    docs = make_docs(["x"]).limit(0)
    assert copy_groups(docs).count() == 0 and drop_copies(docs).count() == 0
