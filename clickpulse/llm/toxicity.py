"""Toxic spans and documents by a linear-chain conditional random field over words.

Labels say of whole documents whether they are toxic. Words and beginnings of words that toxic documents
of the training sample hold far more often than others make a lexicon; its hits in toxic documents are the
labelled tokens. The field learns from them how far a hit, its neighbours and the label before it decide.
A document's score comes from the marginals of all of its words.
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
from clickpulse.llm.textarrays import LOWER, NOT_LETTER, Texts, Words, batches_of, span_hashes

#: Lengths in bytes of the beginnings of words that the lexicon may hold.
BEGINNINGS = (4, 5, 6, 7, 8, 10)
#: Labelled documents that the lexicon and the scores are learned from, and of these, those for the field.
TRAINING_DOCUMENTS = 12_000
CHAIN_DOCUMENTS = 1_500
CHAIN_WORDS = 200


def word_keys(texts: Texts) -> tuple[Words, Iterator[np.ndarray]]:
    """Words without punctuation, and hashes of the words and then of their beginnings; 0 where a word is too short."""
    lowered = Texts(LOWER[texts.data], texts.bounds)
    words = Words.of(lowered, NOT_LETTER)
    sums = lowered.sums()

    def keys() -> Iterator[np.ndarray]:
        yield span_hashes(sums, words.starts, words.ends)
        for length in BEGINNINGS:
            result = np.zeros(len(words.starts), np.uint64)
            long = np.flatnonzero(words.ends - words.starts > length)
            result[long] = span_hashes(sums, words.starts[long], words.starts[long] + length) ^ np.uint64(1)
            yield result

    return words, keys()


def key_counts(sample: DataFrame) -> DataFrame:
    """key, toxic and clean: how many documents of either label hold a word or beginning."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch):
                words, keys = word_keys(Texts.of(piece.column("text")))
                doc = np.repeat(np.arange(piece.num_rows), np.diff(words.first))
                label = piece.column("label").to_numpy()
                for key in keys:
                    order = np.lexsort((doc, key))
                    k, d = key[order], doc[order]
                    once = np.r_[True, (k[1:] != k[:-1]) | (d[1:] != d[:-1])][: len(k)] & (k != 0)
                    k, toxic = k[once], label[d[once]]
                    if len(k):
                        starts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
                        bad = np.add.reduceat(toxic, starts).astype(np.int64)
                        all_docs = np.diff(np.r_[starts, len(k)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(k[starts].view(np.int64)), pa.array(bad), pa.array(all_docs - bad)], ["key", "toxic", "clean"]
                        )

    counted = sample.mapInArrow(rows, "key long, toxic long, clean long")
    return counted.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


@dataclass
class Lexicon:
    """Hashes of words and beginnings in order, and the evidence of each: the log of how much it raises the odds."""

    keys: np.ndarray
    evidence: np.ndarray

    def features(self, texts: Texts) -> tuple[Words, np.ndarray]:
        """For each word: 1, its own evidence, that of its beginnings, and the most that a neighbour has."""
        words, keys = word_keys(texts)
        found = np.zeros((len(words.starts), 4), np.float32)
        found[:, 0] = 1
        if len(self.keys) and len(found):
            for column, key in enumerate(keys):
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = np.flatnonzero(self.keys[at] == key)
                column = min(column, 1) + 1
                found[hit, column] = np.maximum(found[hit, column], self.evidence[at[hit]])
            own = found[:, 1:3].max(axis=1)
            near = np.maximum(np.r_[np.float32(0), own[:-1]], np.r_[own[1:], np.float32(0)])
            edges = words.first[:-1][np.diff(words.first) > 0]
            near[edges] = np.r_[own[1:], np.float32(0)][edges]
            last = np.r_[edges[1:], len(own)] - 1
            near[last] = np.where(np.isin(last, edges), 0, np.r_[np.float32(0), own[:-1]][last])
            found[:, 3] = near
        return words, found


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Words and beginnings whose share of toxic documents chance does not explain."""
    totals = sample.groupBy("label").count().collect()
    count = {row["label"]: row["count"] for row in totals}
    toxic, clean = count.get(1, 0), count.get(0, 0)
    if not toxic or not clean:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0, np.float32))
    counts = key_counts(sample).where("toxic >= 3 and toxic > clean")
    # Bounded by the sample: a key stands in three of its toxic documents at least.
    found = counts.toPandas()
    base, share = toxic / (toxic + clean), found.toxic / (found.toxic + found.clean)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = found.toxic * np.log(share / base) + np.where(found.clean > 0, found.clean * np.log((1 - share) / (1 - base)), 0)
    kept = found[gain > 1 + np.log(toxic + clean)]
    evidence = np.log((kept.toxic + 0.5) / (kept.clean + 0.5)) - np.log(toxic / clean)
    keys = kept.key.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Lexicon(keys[order], evidence.to_numpy(np.float32)[order])


@dataclass
class Model:
    """A lexicon, the field over its features, and the weights that turn marginals into a score."""

    lexicon: Lexicon
    chain: Chain
    weights: np.ndarray

    def tagged(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of all words of a batch: the chance to be toxic, begin and end in bytes of the text, and where texts begin."""
        scores, starts, ends, first = [], [], [], [np.zeros(1, np.int64)]
        for piece in batches_of(batch, most=2_000_000):
            texts = Texts.of(piece.column("text"))
            words, features = self.lexicon.features(texts)
            offset = np.repeat(texts.bounds[:-1], np.diff(words.first))
            scores.append(features @ self.chain.weights.astype(np.float32))
            starts.append((words.starts - offset).astype(np.int32))
            ends.append((words.ends - offset).astype(np.int32))
            first.append(words.first[1:] + first[-1][-1])
        if not scores:
            return np.zeros(0), np.zeros(0), np.zeros(0), first[0]
        bounds = np.concatenate(first)
        return marginals(np.concatenate(scores), self.chain.pairs, bounds), np.concatenate(starts), np.concatenate(ends), bounds


def document_features(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """1, the log odds that some word is toxic, and the log of how many are, for each document."""
    result = np.zeros((len(first) - 1, 3))
    result[:, 0], result[:, 1] = 1, -10
    full = np.flatnonzero(np.diff(first))
    if len(full):
        none = np.add.reduceat(np.log1p(-np.minimum(chance, 0.999999).astype(np.float64)), first[full])
        result[full, 1] = np.clip(np.log(-np.expm1(np.minimum(none, -1e-9))) - none, -10, 10)
        result[full, 2] = np.log1p(np.add.reduceat(chance.astype(np.float64), first[full]))
    return result


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Model:
    """Learn from a bounded sample of the labelled documents (see TRAINING_DOCUMENTS)."""
    sample = labelled_sample(docs, labels, label, TRAINING_DOCUMENTS)
    lexicon = learn_lexicon(sample)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch):
                words, features = lexicon.features(Texts.of(piece.column("text")))
                # The stretch around the strongest hit, so that a bounded sample holds enough of them.
                own, rows = features[:, 1:3].max(axis=1), []
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                    middle = a + int(own[a:b].argmax()) if b > a else a
                    begin = max(a, middle - CHAIN_WORDS // 2)
                    rows.append(features[begin : min(b, begin + CHAIN_WORDS)].tobytes())
                yield pa.RecordBatch.from_arrays([piece.column("label"), pa.array(rows, pa.binary())], ["label", "features"])

    few = labelled_sample(docs, labels, label, CHAIN_DOCUMENTS).mapInArrow(tokens, "label int, features binary").toPandas()
    rows = [np.frombuffer(value, np.float32).reshape(-1, 4) for value in few.features]
    features = np.concatenate([np.zeros((0, 4), np.float32), *rows]).astype(np.float64)
    first = np.r_[0, np.cumsum([len(row) for row in rows])].astype(np.int64)
    toxic = np.repeat(few.label.to_numpy(np.int64), np.diff(first))
    chain = fit_chain(features, toxic * (features[:, 1:3].max(axis=1) > 0), first)
    model = Model(lexicon, chain, np.zeros(3))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance, _, _, bounds = model.tagged(batch)
            found = document_features(chance, bounds)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found[:, 1]), pa.array(found[:, 2])], ["label", "any", "many"])

    scored = sample.mapInArrow(summed, "label int, any double, many double").toPandas()
    if scored.label.nunique() == 2:
        model.weights = fit_logistic(np.stack([np.ones(len(scored)), scored["any"], scored["many"]], axis=1), scored.label.to_numpy())
    return model


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1) and spans of every document.

    Spans are the words that are toxic rather than not, as begin and end in bytes of the UTF-8 text,
    neighbours joined. NULL and empty texts get the score of a text without toxic words. Repeated rows get
    equal results; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance, starts, ends, first = model.tagged(batch)
            score = logistic(document_features(chance, first) @ model.weights)
            hit = np.flatnonzero(chance > 0.5)
            doc = np.searchsorted(first, hit, "right") - 1
            new = np.r_[True, (hit[1:] != hit[:-1] + 1) | (doc[1:] != doc[:-1])][: len(hit)]
            begin = np.flatnonzero(new)
            end = np.r_[begin[1:], len(hit)][: len(begin)] - 1
            spans = pa.StructArray.from_arrays([pa.array(starts[hit[begin]].astype(np.int32)), pa.array(ends[hit[end]].astype(np.int32))], ["begin", "end"])
            offsets = np.searchsorted(doc[begin], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)], ["doc_id", "score", "spans"]
            )

    schema = "doc_id long, score double, spans array<struct<begin:int,end:int>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, schema)


def without_toxic(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of docs, with all columns, whose text has a score below `least`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance, _, _, first = model.tagged(batch)
            yield batch.filter(pa.array(logistic(document_features(chance, first) @ model.weights) < least))

    return docs.mapInArrow(rows, docs.schema)
