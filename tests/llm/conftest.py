"""Documents for the tests of the document jobs."""

from __future__ import annotations

import os

import duckdb
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Documents from texts, with ids from 0; invented for each test."""
    def build(texts, sources=None, langs=None):
        rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else "a", len(t or ""))
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return build


@pytest.fixture
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture
def document_sql(tables):
    con = duckdb.connect()
    for name in ("documents", "embeddings", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con
