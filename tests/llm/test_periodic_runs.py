"""Periodic runs of words against a plain search for every period."""

import random

import pytest

from clickpulse.llm.periodic_runs import periodic_runs
from clickpulse.llm.queries import run_report


def plain_runs(words, copies=4, shortest=6):
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(shortest, copies * period) and not smaller:
                yield start, len(run), period
            start = end + 1


def plain_collapse(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


def made_up_texts():
    rng = random.Random(1)
    yield from (None, "", " \n ", "one", "la " * 5, "la " * 6, "la\tla\x0bla\nla  la\rla", "la la " * 9, "é è " * 60, "x" * 3000)
    for _ in range(1500):
        size, kinds = rng.randint(1, 60), rng.choice(["a", "ab", "abc", "abcde"])
        words = rng.choices(kinds, k=size)
        start = rng.randrange(size)
        period = rng.randint(1, (size - start) // 4 + 1)
        looped = [words[i if i < start else start + (i - start) % period] for i in range(size)]
        yield " ".join(rng.choice([words, looped]) + rng.choices(kinds, k=rng.randint(0, 9)))


@pytest.mark.parametrize("copies, shortest", [(4, 6), (3, 10)])
def test_runs_equal_plain_search(spark, copies, shortest):
    texts = list(enumerate(made_up_texts())) + [(None, "a b " * 4), (3, "one")]
    docs = spark.createDataFrame([(i, t, 1, "") for i, t in texts], "doc_id long, text string, runs int, collapsed string").repartition(3)
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs, copies, shortest).collect()]
    expected = []
    for i, text in texts:
        words = [word for word in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if word]
        runs = sorted(plain_runs(words, copies, shortest), key=lambda run: (run[0], run[2]))
        expected.append((i, len(words), runs, plain_collapse(words, runs)))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_shorter_repeats_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame([], "doc_id long, text string"), copies=2)


def test_report_takes_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "a"), (3, "x " * 6 + "a b " * 5)], "doc_id long, text string")
    rows = [tuple(r)[:6] for r in run_report(docs).orderBy("doc_id").collect()]
    assert rows == [(1, 2, 0, 6, 1, 6000), (2, 0, None, None, None, None), (3, 2, 6, 10, 2, 5000)]
    assert run_report(docs.limit(0)).count() == 0
