"""Every job that has a DuckDB SQL statement of its result gives the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from parley.plans import dialogues, evaluation, files, pairs, quality, runs, training, turns
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (mod, name[:-4].lower())
    for mod in (turns, pairs, dialogues, quality, evaluation, runs, training)
    for name in dir(mod) if name.endswith("_SQL") and not name.startswith("_")
] + [(files, "prepare_split_pairs"), (files, "export_training_csv")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,query", CASES, ids=[q for _, q in CASES])
def test_matches_duckdb_sql(spark, data_dir, mod, query, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    got = getattr(mod, query)(spark, folder).toPandas()
    want = duck(folder).execute(getattr(mod, f"{query.upper()}_SQL")).df()
    assert_same(got, want)
