"""Two-person conversations and bootstrap intervals. All turns and values are made up."""

from __future__ import annotations

import random

import numpy as np

from parley.operators.conversations import render_conversations, untangle
from parley.operators.resampling import mean_interval

SCHEMA = "dialogue_id string, line_no long, timestamp_epoch long, speaker string, addressee string, message string"


def plain_conversations(rows):
    """Transcripts by going through the turns of each pair of people in order."""
    groups = {}
    for d, line, epoch, speaker, addressee, message in sorted(rows, key=lambda r: (r[0], r[2] or 0, r[1])):
        if epoch is None or speaker == addressee:
            continue
        talks = groups.setdefault((d, frozenset((speaker, addressee))), [])
        if not talks or epoch - talks[-1][-1][1] > 600:
            talks.append([])
        talks[-1].append((line, epoch, speaker, message))
    found = []
    for (d, people), talks in groups.items():
        for talk in talks:
            if len({t[2] for t in talk}) < 2:
                continue
            asker, blocks = talk[0][2], []
            for _, _, speaker, message in talk:
                if blocks and blocks[-1][0] == speaker:
                    blocks[-1][1].append(message)
                else:
                    blocks.append((speaker, [message]))
            text = "<|begin_of_text|><|start_header_id|>system<|end_header_id|>\n\nHelp.<|eot_id|>"
            for speaker, messages in blocks:
                role, mark = ("user", " | ") if speaker == asker else ("assistant", " ")
                said = "\n".join(messages).replace("__eou__", " ").replace("__eot__", mark).strip()
                text += f"<|start_header_id|>{role}<|end_header_id|>\n\n{said}<|eot_id|>"
            found.append((d, talk[0][0], asker, next(iter(people - {asker})), len(talk), text))
    return sorted(found)


def test_conversations_match_a_plain_pass(spark):
    rng = random.Random(8)
    rows = []
    for d in ("log", "short"):
        epoch = 0
        for line in range(400 if d == "log" else 8):
            epoch += rng.choice([0, 1, 30, 300, 600, 601])
            rows.append((d, line, None if rng.random() < .03 else epoch - rng.choice([0, 0, 40]), rng.choice("abc"), rng.choice("abc"),
                         rng.choice(["try this", " yes __eou__", "and __eot__ then", "no"])))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    for seconds in (3600, 500):
        got = render_conversations(untangle(turns, segment_seconds=seconds), "Help.").collect()
        assert sorted(map(tuple, got)) == plain_conversations(rows)


def test_interval_matches_direct_resampling(spark):
    rng = np.random.default_rng(9)
    values = {"flags": rng.choice([-1.0, 0, 0, 0, 1, 1], 60), "lengths": rng.exponential(size=500), "same": np.full(40, 2.5)}
    table = spark.createDataFrame([(k, float(x)) for k, v in values.items() for x in v] + [("flags", None)], "name string, x double")
    for row in mean_interval(table, "name", "x").collect():
        v = values[row.name]
        means = rng.choice(v, (20_000, len(v))).mean(1)
        low, high = np.quantile(means, [0.025, 0.975], method="inverted_cdf")
        assert row.n == len(v) and abs(row.mean - v.mean()) < 1e-9
        assert max(abs(row.low - low), abs(row.high - high)) <= 0.05 * (high - low) + 1e-9
