"""Resampling towards a target against a plain version of the whole draw."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm import resampling

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(feature.encode()) % 100 for feature in words + pairs]


def plain_draw(rows, targets, percent, least_words):
    found = [features(text) for _, text in rows]
    source, target = Counter(b for _, own in found for b in own), Counter(b for text in targets for b in features(text)[1])
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (source.total() + 100) / ((source[b] + 1) * (target.total() + 100)))) for b in source}
    result, long_enough = [], []
    for (doc_id, _), (n_words, own) in zip(rows, found):
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        result.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if n_words >= least_words:
            long_enough.append(result[-1])
    long_enough.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(long_enough[: percent * len(long_enough) // 100]):
        row[4] = rank + 1
    return sorted(map(tuple, result), key=str)


@pytest.mark.parametrize("block", [1_000_000, 10])
def test_draw_equals_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK", block)
    rng = random.Random(2)
    words = ["".join(rng.choices("abCDé9", k=rng.randint(1, 5))) for _ in range(80)]
    text = lambda: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 40)))
    rows = [(i, text()) for i in range(600)] + [(600, None), (601, ""), (602, "?!"), (603, "É" * 500), (None, "a b " * 20), (7, "c " * 30)]
    targets = [text() for _ in range(5)] + [None]
    docs = spark.createDataFrame([(*row, 0, 1) for row in rows], "doc_id long, text string, score int, segment int").repartition(5)
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    got = resampling.resample(docs, target, percent=30, least_words=10, buckets=100)
    assert sorted(map(tuple, got.collect()), key=str) == plain_draw(rows, targets, 30, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30), (2, "b " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(docs, docs.limit(0), percent=100).orderBy("rank").collect()] == [1, 2]
    assert resampling.resample(docs.limit(0), docs).count() == 0


def test_ranks_of_many_ties(spark, monkeypatch):
    # Few samples and very unequal scores: half of all rows share one score, some share the tie-breaking id too.
    monkeypatch.setattr(resampling, "SAMPLES", 3)
    rng = random.Random(4)
    rows = [(rng.choice([5, rng.randint(0, 9)]), rng.choice([None, *range(500)])) for _ in range(3000)]
    table = spark.createDataFrame(rows, "score long, id long").repartition(7)
    got = sorted(resampling.ranked(table, "score", "id", "place", segments=9).collect(), key=lambda r: r.place)
    assert [r.place for r in got] == list(range(1, 3001))
    assert [(r.score, r.id) for r in got] == sorted(rows, key=lambda row: (-row[0], row[1] is None, row[1] or 0))


def test_segments_keep_ties_with_a_splitter_in_order():
    cuts = np.array([(1, 5), (2, 3), (2, 3), (2, 8), (4, 0)])
    rows = [(a, b) for a in range(6) for b in range(10)]
    got = resampling.segments_of(*np.array(rows).T, cuts)
    assert got.tolist() == [sum(tuple(cut) < row for cut in cuts.tolist()) for row in rows]
