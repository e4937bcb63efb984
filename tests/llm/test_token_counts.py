import random

import numpy as np
import pytest

from parley.llm.token_counts import document_tokens


def plain(ids, separator):
    found, at = [], 0
    for i, value in enumerate(ids):
        if value == separator:
            found.append((len(found), at, i - at, True))
            at = i + 1
    return found + ([(len(found), at, len(ids) - at, False)] if at < len(ids) else [])


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_counts_across_blocks(spark, tmp_path, id_bytes):
    rng = random.Random(3)
    files = {"a": [rng.choice([9, 1, 2, 9]) for _ in range(200)], "b": [1] * 100, "c": [], "d": [9] * 20,
             "e": [1] * 37 + [9] + [2] * 50 + [9, 9], "f": [1] * 10 + [9]}
    for name, ids in files.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    paths = spark.createDataFrame([(str(tmp_path / n), 1) for n in [*files, "a"]] + [(None, 1)], "path string, block int")
    rows = document_tokens(paths, 9, id_bytes, block_ids=7).collect()
    for name, ids in files.items():
        got = sorted((r.ordinal, r.first_token, r.n_tokens, r.ended) for r in rows if r.path.endswith("/" + name))
        assert got == plain(ids, 9), name
    assert document_tokens(paths.limit(0), 9).count() == 0
