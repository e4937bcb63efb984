import random
import re
from collections import Counter

import pytest

from parley.llm.collocations import collocations


def plain_collocations(rows, least, top):
    """The ranked phrases by counting all of them in dictionaries."""
    found = []
    for lang in {lang or "und" for _, lang in rows}:
        counts, total = Counter(), 0
        for text, of in rows:
            lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
            for piece in re.split("[.,;:!?\x0a-\x0d]", lower if (of or "und") == lang else ""):
                words = re.findall("[^\x20\x09]+", piece)
                total += len(words)
                counts.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, total, -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("burst, full, step", [(1 << 16, 1 << 20, 1 << 19), (20, 200, 1 << 19), (5, 50, 7)])
def test_phrases_match_plain_counts(spark, monkeypatch, burst, full, step):
    for name, value in (("BURST", burst), ("FULL", full), ("STEP", step), ("MERGED", 1000)):
        monkeypatch.setattr(f"parley.llm.collocations.{name}", value)
    rng = random.Random(burst)
    vocabulary = ["New", "york", "city", "a", "É", "the", "new", " ", "x-y", "𝔸", "￮"] + [f"w{i}" for i in range(20)]
    rows = []
    for i in range(120):
        text = "".join(rng.choice(vocabulary[:8] if rng.random() < .6 else vocabulary) +
                       rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    rows += [(None, "en"), ("", None), ("one word", "fr")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string")
    got = collocations(docs.repartition(3), least=4, top=25).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 4, 25)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
