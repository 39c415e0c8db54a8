"""The corpus pipeline from end to end, and its stages on tables whose columns are named like its own."""

import random

import corpus_pipeline

ODD = ("name", "spans", "text_hash", "n_words", "original", "new_text", "kept_id", "kept_hash", "repeated", "row", "found", "kept", "others", "a.b")


def texts(count, words=80):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(count)]


def test_stages_keep_columns_of_any_name(spark):
    # Made up: document 2 copies document 1, document 3 holds a passage of it, document 4 an address.
    one, two, three = texts(3)
    passage = " ".join(one.split()[:40])
    rows = {1: one, 2: one, 3: f"{two} {passage}", 4: f"{three} write to a.b@c.org", 5: None, 6: ""}
    docs = spark.createDataFrame([(i, t, len(t or "") + 1000, *[i] * len(ODD)) for i, t in rows.items()],
                                 "doc_id int, text string, n_chars int, " + ", ".join(f"`{name}` int" for name in ODD))
    expected = [
        (corpus_pipeline.without_near_duplicates, {i: t for i, t in rows.items() if i != 2}),
        (corpus_pipeline.without_repeated_passages, {i: t for i, t in rows.items() if i != 2} | {3: f"{two} "}),
        (corpus_pipeline.with_personal_data_masked, rows | {4: f"{three} write to [email]"}),
    ]
    for stage, left in expected:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        got = {r.doc_id: r for r in found.collect()}
        assert {i: r.text for i, r in got.items()} == left, stage.__name__
        for i, r in got.items():
            assert r.n_chars == (len(rows[i] or "") + 1000 if r.text == rows[i] else len(r.text)) and set(r[3:]) == {i}


def test_run_packs_what_the_stages_leave(spark, scratch):
    # Made up: every eighth document calls names, and the last ones copy others.
    own = texts(160)
    own = [t if i % 8 else f"zonkhead {t} zonkface" for i, t in enumerate(own)]
    docs = [(i, t) for i, t in enumerate(own)] + [(1000 + i, own[i]) for i in range(1, 8)]
    folder = f"{scratch}/corpus"
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {i for i in range(160) if i % 8}
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())
