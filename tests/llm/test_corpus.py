"""Corpus operators on small made-up texts, odd rows among them, against brute force and round trips."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from clickpulse.llm import bpe, byte_repeats, neardup, packing, pii, quality, quality_rules, topk, toxicity, word_repeats
from clickpulse.llm.fm_index import least_holder as fm_least_holder
from clickpulse.llm.suffix_array import least_holder, suffix_array
from clickpulse.llm.tokenizers import SPLIT_PATTERN, ranks_of_rank_file, read_file

SCHEMA = "doc_id long, text string, lang string, spans int, name int, n_words int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120), text(40)
    near = base.split()
    near[60] = "changed"
    rows = [base, base, " ".join(near), base.upper().replace("É", "é"), f"{text(30)}\n{passage}\t{text(20)}", f"{passage}  {text(9)}",
            passage, "a <|endoftext|> b<|endoftext|>", None, "", " \n ", "one", "One", "la " * 200, text(5000), "日本語 テスト " * 20, "x" * 3000, f" {text(12)} {passage}"]
    return [(i, t) for i, t in enumerate(rows)] + [(0, base), (None, base), (None, None), (6, text(60) + passage)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", 1, 2, 3) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(values):
    return sorted(values, key=lambda row: [(x is not None, str(x)) for x in row])


def covered(rows, split, window):
    """Which symbols of every text a smaller document holds in a window of equal ones."""
    least = {}
    texts = [(i, split(t or "")) for i, t in rows]
    for i, s in texts:
        for j in range(len(s) - window + 1 if i is not None else 0):
            least[tuple(s[j : j + window])] = min(least.get(tuple(s[j : j + window]), i), i)
    for i, s in texts:
        gone = np.zeros(len(s), bool)
        for j in range(len(s) - window + 1 if i is not None else 0):
            if least[tuple(s[j : j + window])] < i:
                gone[j : j + window] = True
        yield i, s, gone


def test_packing_restores_every_document(docs, rows, nothing):
    pieces = packing.pack(docs, tokenizer("byte_bpe_50k.json"), length=64).toPandas().sort_values(["sequence_id", "offset"])
    place = (pieces.sequence_id * 64 + pieces.offset).to_numpy()
    assert place[0] == 0 and (place[1:] == (place + pieces.length.to_numpy())[:-1]).all()
    run = np.frombuffer(b"".join(pieces.ids), "<u4")
    known = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    starts = pieces[pieces.start == 0]
    got = [run[p : p + n].tolist() for p, n in zip(starts.sequence_id * 64 + starts.offset, starts.doc_tokens)]
    assert sorted(got) == sorted(known.encode(t or "", add_special_tokens=False).ids + [1] for _, t in rows)
    assert packing.pack(nothing, tokenizer("byte_bpe_50k.json")).count() == 0


def test_bpe_equals_library_and_decodes(docs, rows, nothing):
    file = tokenizer("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks_of_rank_file(read_file(file)), special_tokens={})
    encoded = bpe.encode_documents(docs, file)
    assert bag((r.doc_id, r.ids) for r in encoded.collect()) == bag((i, known.encode_ordinary(t or "")) for i, t in rows)
    assert bag(map(tuple, bpe.decode_documents(encoded, file).collect())) == bag((i, t or "") for i, t in rows)
    assert bpe.round_trip(nothing, file).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, nothing, size):
    sets, parent = {}, {i: i for i, _ in rows if i is not None}
    for i, t in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        own = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        if i is not None:
            sets.setdefault(i, []).append(own)

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in parent:
        for j in parent:
            if any(a and b and 100 * len(a & b) >= 80 * len(a | b) for a in sets[i] for b in sets[j]):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    found = neardup.near_duplicates(docs, shingle_words=size).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == root(r.doc_id) and r.kept == (r.component_id == r.doc_id) for r in found if r.doc_id is not None)
    assert all(r.n_shingles in map(len, sets[r.doc_id]) for r in found if r.doc_id is not None)
    assert size > 1 or neardup.near_duplicates(nothing).count() == 0


def test_pipeline_judges_each_text_of_a_doc_id(spark):
    rng = random.Random(9)
    a, b, c, d, e, f = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(6))
    stay = [(0, a), (1, b), (2, c), (2, d), (None, e), (None, f)]
    rows = [*stay, (1, a), (2, d), (None, a), (None, e)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int").repartition(3)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert bag((r.doc_id, r.text) for r in left.collect()) == bag(stay)


def test_repeated_words_equal_brute_force(docs, rows, nothing):
    found = word_repeats.without_repeated_words(docs)
    sha = lambda s, gone: hashlib.sha256(" ".join(w for w, out in zip(s, gone) if not out).encode()).hexdigest()
    expected = [(i, len(s), int(gone.sum()), sha(s, gone)) for i, s, gone in covered(rows, WORD.findall, 13)]
    got = found.select("doc_id", "n_words", "n_removed", "kept_sha256", "kept_text").collect()
    assert bag(tuple(r)[:4] for r in got) == bag(expected)
    assert all(hashlib.sha256(" ".join(WORD.findall(r.kept_text)).encode()).hexdigest() == r.kept_sha256 for r in got)
    assert word_repeats.without_repeated_words(nothing).count() == 0


def test_repeated_bytes_equal_brute_force(docs, rows, nothing):
    expected = []
    for i, s, gone in covered(rows, str.encode, 50):
        kept = np.frombuffer(s, np.uint8)[~gone].tobytes()
        expected.append((i, len(s), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    assert bag(tuple(r)[:5] for r in byte_repeats.without_repeated_bytes(docs).collect()) == bag(expected)
    assert byte_repeats.without_repeated_bytes(nothing).count() == 0


def test_shuffled_segments_are_gone_before_texts_get_their_spans(docs):
    plan = byte_repeats.without_repeated_bytes(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "FlatMapGroupsInArrow" not in plan


def test_indexes_equal_brute_force():
    rng = np.random.default_rng(1)
    for size, kinds in [(n, k) for n in range(3, 60) for k in (1, 2, 30)]:
        text, holders = rng.integers(1, kinds + 1, size), np.repeat(rng.integers(0, 9, size), 5)[:size]
        assert suffix_array(text).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())
        places = np.arange(size - 2)
        expected = [min(holders[j] for j in places if (text[j : j + 3] == text[i : i + 3]).all()) for i in places]
        assert least_holder(text, holders, 3)[places].tolist() == expected
        repeated = [sum((text[j : j + 3] == text[i : i + 3]).all() for j in places) > 1 for i in places]
        by_index = fm_least_holder(text, holders, places + 3, 3)
        assert all(a == b for a, b, again in zip(by_index, expected, repeated) if again)


def test_suffix_array_orders_only_the_places_and_symbols_that_a_search_needs():
    rng = np.random.default_rng(2)
    for size, unit, window in [(n, u, w) for n in (60, 3000) for u in (1, 7, 40, n) for w in (3, 20, 50)]:
        text = np.tile(rng.integers(1, 5, unit), size // unit + 1)[:size]
        text[rng.integers(0, size, size // 50)] = 9
        places, holders = np.flatnonzero(rng.random(size - window + 1) < 0.5), rng.integers(0, 99, size)
        starts = [text[i : i + window].tolist() for i in suffix_array(text, places, window)]
        assert starts == sorted(text[i : i + window].tolist() for i in places)
        least = {}
        for i in places:
            least[text[i : i + window].tobytes()] = min(holders[i], least.get(text[i : i + window].tobytes(), 99))
        assert least_holder(text, holders, window, places).tolist() == [least[text[i : i + window].tobytes()] for i in places]


def test_personal_data_is_found_confirmed_and_masked(spark, nothing):
    # Made-up people and numbers; the card and account numbers are well-known test values.
    text = "é mail a.b@c.org, 10.0.0.256 or 10.0.0.1; card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +44 20 7946 0958; iban GB82WEST12345698765432"
    found = pii.find_personal_data(spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "1 " * 30000, 0)], "doc_id long, text string, spans int"))
    first, empty, numbers = found.orderBy("doc_id").collect()
    assert [(s.kind, text[s.begin : s.end]) for s in first.spans] == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958"), ("iban", "GB82WEST12345698765432")]
    assert empty.spans == [] and numbers.spans == []
    masked = pii.masked(found).orderBy("doc_id").first().text
    assert masked.startswith("é mail [email], 10.0.0.256 or [ip]; card [card] not 4111") and masked.endswith("call [phone]; iban [iban]")
    assert pii.find_personal_data(nothing).count() == 0


def test_personal_data_equals_a_plain_search_in_texts_with_very_many_spans(spark):
    # Made-up addresses between gaps of all lengths, some of them telling what follows.
    rng = random.Random(3)
    gaps = [" ", " é ", " mail ", " contact: ", " server ", " login at ", " 日本 " * 9, " x" * 3000]
    parts = [rng.choice(gaps) + rng.choice(["a.b@c.org", "10.0.0.1", "999.1.1.1", "10.0.0.2@d.com"]) for _ in range(1500)]
    texts = {n: "".join(parts[:n]) + " end" for n in (1, 2, 127, 128, 129, 1500)}
    found = pii.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    masked = {row.doc_id: row.text for row in pii.masked(found).collect()}
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"}
    for row in found.collect():
        text, expected = texts[row.doc_id], []
        for kind, pattern in patterns.items():
            for match in re.finditer(pattern, text):
                told = re.search(pii.CONTEXT[kind], text[max(0, match.start() - 40) : match.start()].lower())
                if kind == "email" or not match.group().startswith("999"):
                    expected.append((kind, match.start(), match.end(), round(0.3 + 0.4 * (kind == "ip") + 0.3 * bool(told), 6)))
        assert [(s.kind, s.begin, s.end, round(s.score, 6)) for s in row.spans] == expected
        plain, at = [], 0
        for kind, begin, end, _ in sorted(expected, key=lambda s: (s[1], -s[2])):
            plain += [text[at:begin], f"[{kind}]"] if begin >= at else []
            at = max(at, end)
        assert masked[row.doc_id] == "".join(plain) + text[at:]


def test_rules_count_and_judge(docs, rows, nothing):
    def counts(text):
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        again = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again, len(words) < 50 or 2 * again > len(words)

    found = quality_rules.judge(docs).collect()
    assert bag(tuple(r)[:7] for r in found) == bag((i, *counts(t or "")) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in found)
    assert quality_rules.judge(nothing).count() == 0


def test_rules_keep_rare_languages(spark):
    # Made up for the test: nonsense of common words and others, in the manner of three languages.
    rng = random.Random(7)
    common = {"en": "the of and to is that it for with was", "de": "der die und das den von zu mit ist nicht", "fr": "le les des du une que est pour dans qui"}
    filler = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    text = lambda lang: " ".join(w for _ in range(60) for w in (rng.choice(common[lang].split()), rng.choice(filler)))
    rows = [(i, text("en"), "en") for i in range(4000)] + [(i, text("de"), "de") for i in range(5000, 5030)]
    rows += [(6000, text("fr"), "fr"), (7000, text("de"), "en"), (7001, text("fr"), "en"), (7002, text("de"), None)]
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(found) == len(rows)
    # The only French text has nothing to be held against; German under a wrong name is still German; French under a wrong name is like neither.
    assert found[6000].word_divergence is None and found[7000].word_divergence < 0.45
    assert [i for i, r in found.items() if not r.kept] == [7001]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 8)).astype(float).tolist()
    vectors[7] = vectors[3]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(200, None), (201, [None] * 8), (202, [float("nan")] * 8)]
    table = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = np.floor(256 * np.array(vectors)).astype(int)
    scores = whole @ whole.T
    expected = []
    for q in range(0, 200, 20):
        order = [int(j) for j in np.lexsort((np.arange(200), -scores[q])) if j != q][:5]
        expected += [(q, n + 1, j, int(scores[q, j])) for n, j in enumerate(order)]
    assert sorted(map(tuple, topk.top_k(table, table.where("vec_id % 20 = 0")).collect())) == expected
    few = table.where("vec_id < 3")
    assert topk.top_k(few, few).count() == 6 and topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_models_tell_unseen_documents_apart(spark, nothing):
    # Made up for the test: bad text shouts in circles, toxic text calls names.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = []
    for i in range(240):
        own = rng.choices(words, k=60)
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            own[10], own[40] = rng.choice(["zonkhead", "zonkbrain"]), "zonkface"
        text = " ".join(own[:30]) + "\n" + " ".join(own[30:])
        rows.append((i, text if good else text.replace(" ", "!! ").upper(), int(toxic), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    odd = spark.createDataFrame([(900, None), (901, ""), (None, "a")], "doc_id long, text string")
    for module, label in ((toxicity, "toxic"), (quality, "quality")):
        model = module.train(table, table.where("doc_id < 160").select("doc_id", label))
        scored = module.score_documents(table.where("doc_id >= 160"), model).join(table, "doc_id").collect()
        assert np.mean([(r.score >= 0.5) == r[label] for r in scored]) > 0.95
        assert all(0 <= r.score <= 1 for r in module.score_documents(odd, model).collect())
        assert module.score_documents(nothing, module.train(nothing, table.limit(0))).count() == 0
