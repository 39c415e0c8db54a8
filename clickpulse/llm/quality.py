"""Document quality by a linear-chain conditional random field over lines.

The field labels every line good or bad from what its bytes and words look like and from its neighbouring
lines. Labels say of whole documents whether they are good, so the lines of the training sample start with
their document's label; lines of bad documents that the field finds good are then relabelled, and it is
fitted again. A document's score comes from the marginals of its lines, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.crf import Chain, fit_chain, fit_logistic, logistic, marginals
from clickpulse.llm.labelled import labelled_sample
from clickpulse.llm.textarrays import Texts, Words, batches_of, span_hashes

#: Labelled documents that the scores are learned from, and of these, those for the field.
TRAINING_DOCUMENTS = 8_000
CHAIN_DOCUMENTS = 1_500

NEWLINE = np.arange(256) == 10
KINDS = np.stack(
    [
        np.array([chr(b).isupper() and b < 128 for b in range(256)]),
        np.array([chr(b).isdigit() and b < 128 for b in range(256)]),
        np.isin(np.arange(256), list(b"#*$%&|<>{}[]=_~^\\/@+")),
        np.isin(np.arange(256), list(b"!?")),
        np.isin(np.arange(256), list(b".,;:'\"()-")),
        np.arange(256) >= 128,
    ]
)
OWN = len(KINDS) + 6
FEATURES = 1 + 3 * OWN
PARTS = ["one", "good", "size", "worst"]


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that has a word, its length in bytes, and where each text's lines begin."""
    lines, words = Words.of(texts, NEWLINE), Words.of(texts)
    sums = texts.sums()
    hashes = span_hashes(sums, words.starts, words.ends)
    first_word = np.searchsorted(words.starts, np.r_[lines.starts, len(texts.data)])
    full = np.flatnonzero(np.diff(first_word))
    begins, ends = lines.starts[full], lines.ends[full]
    first = np.searchsorted(begins, texts.bounds)
    count = len(full)
    own = np.zeros((count, OWN))
    if not count:
        return np.zeros((0, FEATURES)), np.zeros(0), first
    size, n_words = (ends - begins).astype(float), np.diff(first_word)[full].astype(float)

    def per_line(flags: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return total[stops] - total[starts]

    for i, kind in enumerate(KINDS):
        own[:, i] = per_line(kind[texts.data], begins, ends) / size
    word_begin, word_end = first_word[full], first_word[full + 1]
    again = np.r_[False, hashes[1:] == hashes[:-1]][: len(hashes)]
    short = words.ends - words.starts == 1
    # A word that the same text holds further back within its last 64 words, as in text that runs in circles.
    order = np.argsort(hashes, kind="stable")
    near = np.zeros(len(hashes), bool)
    near[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (order[1:] - order[:-1] <= 64)
    long = words.ends - words.starts > 5
    k = len(KINDS)
    own[:, k] = per_line(again, word_begin, word_end) / n_words
    own[:, k + 1] = per_line(short, word_begin, word_end) / n_words
    own[:, k + 2] = per_line(near & long, word_begin, word_end) / n_words
    own[:, k + 3] = np.minimum(size / n_words, 20) / 20
    own[:, k + 4] = np.log1p(n_words) / 5
    line_hash = span_hashes(sums, begins, ends)
    text = np.searchsorted(first, np.arange(count), "right") - 1
    order = np.lexsort((line_hash, text))
    same = (line_hash[order[1:]] == line_hash[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    own[order[1:], k + 5] = same
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = text[1:] == text[:-1]
    before[1:][joined], after[:-1][joined] = own[:-1][joined], own[1:][joined]
    return np.concatenate([np.ones((count, 1)), own, before, after], axis=1), size, first


def document_features(good: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """1, the log odds of the length-weighted share of good lines, the log of the length, and the log odds of the worst line."""
    result = np.zeros((len(first) - 1, 4))
    result[:, 0] = 1
    full = np.flatnonzero(np.diff(first))
    if len(full):
        total = np.add.reduceat(size, first[full])
        share = np.clip(np.add.reduceat(good * size, first[full]) / total, 1e-3, 1 - 1e-3)
        result[full, 1], result[full, 2] = np.log(share / (1 - share)), np.log(total) / 10
        worst = np.clip(np.minimum.reduceat(good, first[full]), 1e-3, 1 - 1e-3)
        result[full, 3] = np.log(worst / (1 - worst))
    return result


@dataclass
class Model:
    """The field over lines, and the weights that turn its marginals into a score."""

    chain: Chain
    weights: np.ndarray

    def document_features(self, batch: pa.RecordBatch) -> np.ndarray:
        parts = []
        for piece in batches_of(batch, most=2_000_000):
            features, size, first = line_features(Texts.of(piece.column("text")))
            good = marginals(features @ self.chain.weights, self.chain.pairs, first)
            parts.append(document_features(good, size, first))
        return np.concatenate([np.zeros((0, 4)), *parts])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Model:
    """Learn from a bounded sample of the labelled documents (see TRAINING_DOCUMENTS)."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch):
                features, _, first = line_features(Texts.of(piece.column("text")))
                rows = [features[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([piece.column("label"), pa.array(rows, pa.binary())], ["label", "features"])

    few = labelled_sample(docs, labels, label, CHAIN_DOCUMENTS).mapInArrow(lines, "label int, features binary").toPandas()
    rows = [np.frombuffer(value, np.float32).reshape(-1, FEATURES) for value in few.features]
    features = np.concatenate([np.zeros((0, FEATURES), np.float32), *rows]).astype(np.float64)
    first = np.r_[0, np.cumsum([len(row) for row in rows])].astype(np.int64)
    given = np.repeat(few.label.to_numpy(np.int64), np.diff(first))
    chain = fit_chain(features, given, first)
    for _ in range(2):
        # Without the pull of the neighbours' labels, lest a bad document's label hold on to its good lines.
        alone = logistic(features @ chain.weights)
        chain = fit_chain(features, np.where(given == 1, 1, (alone > 0.6).astype(np.int64)), first)
    model = Model(chain, np.zeros(4))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.document_features(batch)
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, found.T)], ["label", *PARTS])

    scored = labelled_sample(docs, labels, label, TRAINING_DOCUMENTS).mapInArrow(summed, f"label int, {' double, '.join(PARTS)} double").toPandas()
    if scored.label.nunique() == 2:
        model.weights = fit_logistic(scored[PARTS].to_numpy(), scored.label.to_numpy())
    return model


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher for better text) of every document.

    Lines without a word do not count; NULL and empty texts have no lines and get one and the same score.
    Repeated rows get equal results; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = logistic(model.document_features(batch) @ model.weights)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, "doc_id long, score double")
