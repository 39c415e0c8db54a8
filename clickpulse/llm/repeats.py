"""Passages that documents share, found in shards that each hold every copy of a passage.

A passage is `window` symbols in a row, which are words or bytes. Its anchor is the short run of symbols
in it with the smallest hash, so equal passages have equal anchors wherever they stand. Neighbouring
passages mostly share their anchor and travel together as one segment.

1. Segments are listed by anchor only. Those whose anchor no other document has hold no shared passage.
2. The texts of the other segments go to the shard of their anchor. Equal segments of one batch go once,
   for the smallest document; the others are covered by it.
3. An index of each shard tells for every passage the smallest document that holds it.
4. Documents get back the spans that a smaller document holds as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored
from clickpulse.llm.textarrays import BYTE_VALUES, Texts, Words, batches_of, mixed, running_sums, span_hashes

#: Symbols that a shard's index holds, about.
SHARD_SYMBOLS = 400_000
#: An anchor with more segments than this, and than 1 / CROWDED_SHARE of all, has its segments cut into single passages.
CROWDED_ROWS = 20_000
CROWDED_SHARE = 10_000

#: Bits of an anchor's hash that are kept: fewer make smaller shuffles, and a chance match only a needless search.
ANCHOR_BITS = np.int64(-1 << 16)

#: (symbols, holders, places where a whole passage starts, window) -> least holder of an equal passage, for each of these places.
Index = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Passages:
    """What counts as a passage: `window` words or bytes; anchors are `gram` of them long."""

    words: bool
    window: int
    gram: int


@dataclass
class Symbols:
    """Words or bytes of many texts: hashes of each, where each text's begin, and their places in the data."""

    data: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, words: bool) -> Symbols:
        texts = Texts.of(column)
        if not words:
            places = np.arange(len(texts.data) + 1)
            return cls(texts.data, BYTE_VALUES[texts.data], texts.bounds, places[:-1], places[1:])
        found = Words.of(texts)
        hashes = span_hashes(texts.sums(), found.starts, found.ends)
        return cls(texts.data, hashes, found.first, found.starts, found.ends)

    def numbered(self, words: bool) -> np.ndarray:
        """A number from 0 on for each symbol, equal for equal ones, without gaps."""
        if words:
            return np.unique(self.hashes, return_inverse=True)[1]
        return (np.cumsum(np.bincount(self.data, minlength=256) > 0) - 1)[self.data]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def segments(symbols: Symbols, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, text, first symbol in that text, and number of passages of every segment."""
    count, window, gram = len(symbols.hashes), passages.window, passages.gram
    if count < window:
        return np.zeros(0, np.int64), *(np.zeros(0, np.int64) for _ in range(3))
    begin = np.arange(count - gram + 1)
    least = sliding_least(span_hashes(running_sums(symbols.hashes), begin, begin + gram), window - gram + 1)
    lengths = np.diff(symbols.first)
    text = np.repeat(np.arange(len(lengths)), lengths)[: len(least)]
    whole = np.flatnonzero(np.arange(len(least)) + window <= symbols.first[text + 1])
    least, text = least[whole], text[whole]
    cut = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])][: len(least)])
    return least[cut].view(np.int64), text[cut], whole[cut] - symbols.first[text[cut]], np.diff(np.r_[cut, len(least)])


def first_of_equal(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: whether another id has its key too, and whether its own id is the smallest that has it."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    sizes = np.diff(np.r_[starts, len(keys)])
    shared, first = np.empty(len(keys), bool), np.empty(len(keys), bool)
    shared[order] = np.repeat(ids[starts] != ids[starts + sizes - 1], sizes)
    first[order] = ids == np.repeat(ids[starts], sizes)
    return shared, first


def listed(docs: DataFrame, passages: Passages) -> DataFrame:
    """key, doc_id, name and at of every segment; a text as a whole is a row with start -1.

    at is start << 32 | passages << 2 | known, one number because these rows make the largest shuffle. known:
    0 alone with its key in its batch, 1 the first of several there, 2 not the first.

    Where documents of one batch share a key, only the first goes to the key's group, for the other batches;
    the others are known to be shared, and go to groups of their own. So no frequent key fills one task.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, names = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "name"))
            parts, done = [], 0
            for piece in batches_of(batch, most=1_000_000):
                symbols = Symbols.of(piece.column("text"), passages.words)
                key, text, start, count = segments(symbols, passages)
                key &= ANCHOR_BITS
                long = np.flatnonzero(np.diff(symbols.first) >= passages.window)
                whole = mixed(names[done + long].view(np.uint64) + np.uint64(1)).view(np.int64)
                parts.append((np.r_[key, whole], np.r_[text, long] + done, np.r_[start, np.full(len(long), -1)], np.r_[count, np.ones(len(long), np.int64)]))
                done += piece.num_rows
            if not parts:
                continue
            key, text, start, count = map(np.concatenate, zip(*parts))
            shared, first = first_of_equal(key, ids[text])
            apart = shared & ~first
            key[apart] = mixed(names[text[apart]].view(np.uint64) ^ mixed(start[apart].view(np.uint64))).view(np.int64)
            columns = [key, ids[text], names[text], start << 32 | count << 2 | (shared.astype(np.int64) + apart)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "doc_id", "name", "at"])

    return docs.where("doc_id is not null").mapInArrow(
        rows, "key long, doc_id long, name long, at long"
    )


def shared_segments(docs: DataFrame, passages: Passages) -> DataFrame:
    """doc_id, name, copied (a smaller document has the same text) and `at` (see listed) of the segments whose anchor is shared."""
    key = Window.partitionBy("key")
    whole, known = F.col("at") < 0, F.col("at").bitwiseAND(3)
    copied = whole & ((known == 2) | (F.min("doc_id").over(key) < F.col("doc_id")))
    shared = (known > 0) | (F.min("doc_id").over(key) < F.max("doc_id").over(key))
    kept = listed(docs, passages).withColumn("copied", copied).withColumn("shared", shared)
    return (
        kept.where(F.when(whole, F.col("copied")).otherwise(F.col("shared")))
        .groupBy("doc_id", "name")
        .agg(F.max("copied").alias("copied"), F.collect_list(F.when(~whole, F.col("at"))).alias("segments"))
    )


def contents(docs: DataFrame, passages: Passages) -> DataFrame:
    """key, doc_id, name, at (start << 32 | symbols) and content of the listed segments. Content is NULL where a smaller document has all of it."""
    window = passages.window

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch, most=4_000_000):
                symbols = Symbols.of(piece.column("text"), passages.words)
                ids, names = (piece.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "name"))
                packed = piece.column("segments")
                text = np.repeat(np.arange(len(ids)), pc.list_value_length(packed).to_numpy(zero_copy_only=False))
                packed = packed.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                start, count = packed >> 32, ((packed & 0xFFFFFFFF) >> 2) + window - 1
                begin = symbols.first[text] + start
                spelled = running_sums(symbols.hashes)
                shared, first = first_of_equal(span_hashes(spelled, begin, begin + count).view(np.int64), ids[text])
                # The anchor again: the least gram of the segment's first passage.
                grams = begin[:, None] + np.arange(window - passages.gram + 1)
                key = span_hashes(spelled, grams.reshape(-1), grams.reshape(-1) + passages.gram).reshape(grams.shape).min(axis=1).view(np.int64) & ANCHOR_BITS
                covered = shared & ~first
                data = symbols.data.tobytes()
                spans = zip(symbols.starts[begin].tolist(), symbols.ends[begin + count - 1].tolist(), covered.tolist())
                content = [None if out else data[a:b] for a, b, out in spans]
                key[covered] = mixed(begin[covered].view(np.uint64) + names[text[covered]].view(np.uint64)).view(np.int64)
                columns = [key, ids[text], names[text], start << 32 | count]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array(content, pa.binary())], ["key", "doc_id", "name", "at", "content"]
                )

    return docs.mapInArrow(rows, SEGMENT_SCHEMA)


SEGMENT_SCHEMA = "key long, doc_id long, name long, at long, content binary"


def single_passages(crowded: DataFrame, passages: Passages) -> DataFrame:
    """Segments of an anchor that very many documents share, cut into passages whose key is their own content."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = Symbols.of(batch.column("content"), passages.words)
            count = np.diff(symbols.first) - passages.window + 1
            row = np.repeat(np.arange(len(count)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = symbols.first[row] + nth
            key = span_hashes(running_sums(symbols.hashes), begin, begin + passages.window).view(np.int64)
            data = symbols.data.tobytes()
            content = [data[a:b] for a, b in zip(symbols.starts[begin].tolist(), symbols.ends[begin + passages.window - 1].tolist())]
            ids, names, at = (batch.column(c).to_numpy() for c in ("doc_id", "name", "at"))
            columns = [key, ids[row], names[row], ((at[row] >> 32) + nth) << 32 | passages.window]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(content, pa.binary())], batch.schema.names)

    return crowded.mapInArrow(rows, SEGMENT_SCHEMA)


def search_shard(passages: Passages, index: Index) -> Callable[[pa.Table], pa.Table]:
    """Spans of symbols that a smaller document holds too, from the segments of one shard."""
    window = passages.window

    def search(rows: pa.Table) -> pa.Table:
        ids, names, start = (rows.column(c).to_numpy() for c in ("doc_id", "name", "at"))
        start = start >> 32
        coded = rows.column("content").combine_chunks().dictionary_encode()
        of = coded.indices.to_numpy()
        least = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(least, of, ids)
        symbols = Symbols.of(coded.dictionary, passages.words)
        size = np.diff(symbols.first)
        text = np.repeat(np.arange(len(size)), size)
        # One place for each symbol and one, of symbol 1, behind each segment, so that no passage runs on into the next.
        place = np.arange(len(text)) + text
        coding = np.ones(len(text) + len(size), np.int64)
        coding[place] = symbols.numbered(passages.words) + 2
        holders = np.repeat(least, size + 1)
        begins = np.flatnonzero(np.arange(len(text)) + window <= symbols.first[text + 1])
        holder = np.full(len(text) + 1, np.iinfo(np.int64).max)
        holder[begins] = index(coding, holders, place[begins], window)
        # Every segment of every document again, passage by passage.
        count = size[of] - window + 1
        row = np.repeat(np.arange(len(of)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        hit = holder[symbols.first[of[row]] + nth] < ids[row]
        row, nth = row[hit], nth[hit]
        new = np.r_[True, (row[1:] != row[:-1]) | (nth[1:] != nth[:-1] + 1)][: len(row)]
        first = np.flatnonzero(new)
        length = np.diff(np.r_[first, len(row)]) + window - 1
        row, nth = row[first], nth[first]
        return pa.table({"doc_id": ids[row], "name": names[row], "at": (start[row] + nth) << 32 | length})

    return search


def named(docs: DataFrame) -> DataFrame:
    """docs with doc_id, text ('' for NULL) and name, a hash of the text that tells rows of one doc_id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": text, "name": F.xxhash64(text)})


def repeated_spans(docs: DataFrame, passages: Passages, index: Index) -> DataFrame:
    """docs (see named) with copied and spans: what a document of smaller doc_id holds too.

    copied tells that all of the text is repeated; spans (start << 32 | length, in symbols) may overlap and
    are NULL where nothing is. Passages are judged on the texts as given, and never cross documents.
    """
    # Stored before the texts are shuffled, so that the list of all segments has left the disk by then.
    shared = stored(shared_segments(docs.select("doc_id", "text", "name"), passages), "shared")
    marked = docs.join(shared, ["doc_id", "name"], "left")
    searched = F.coalesce(F.size("segments") > 0, F.lit(False)) & ~F.coalesce("copied", F.lit(False))
    marked = stored(marked.withColumn("searched", searched), "marked")
    found = stored(contents(marked.where("searched").select("doc_id", "name", "text", "segments"), passages), "segments")
    unsettled = found.where("content is not null")
    totals = found.agg(F.count("*"), F.sum(F.when(F.col("content").isNotNull(), F.col("at").bitwiseAND(0xFFFFFFFF)))).first()
    most = max(CROWDED_ROWS, totals[0] // CROWDED_SHARE)
    # At most CROWDED_SHARE keys can have that many rows, so every task can hold them.
    crowded = F.broadcast(unsettled.groupBy("key").count().where(F.col("count") > most).select("key"))
    parts = unsettled.join(crowded, "key", "left_anti").union(single_passages(unsettled.join(crowded, "key", "left_semi"), passages))
    shards = max(1, int(totals[1] or 0) // SHARD_SYMBOLS)
    spans = (
        parts.select(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"), "doc_id", "name", "at", "content")
        .groupBy("shard")
        .applyInArrow(search_shard(passages, index), "doc_id long, name long, at long")
        .union(found.where("content is null").select("doc_id", "name", "at"))
        .groupBy("doc_id", "name")
        .agg(F.collect_list("at").alias("spans"))
    )
    # The contents that were shuffled to the shards leave the disk before the texts are shuffled to their spans.
    spans = stored(spans, "spans")
    rest = marked.where("not searched").withColumn("spans", F.lit(None).cast("array<bigint>"))
    return marked.where("searched").join(spans, ["doc_id", "name"], "left").unionByName(rest).drop("segments", "searched", "name")


def removed_symbols(first: np.ndarray, copied: pa.Array, spans: pa.Array) -> np.ndarray:
    """Which symbols of texts (first: where each begins) the spans cover."""
    change = np.zeros(int(first[-1]) + 1, np.int64)
    text = np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
    packed = spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    np.add.at(change, first[text] + (packed >> 32), 1)
    np.add.at(change, first[text] + (packed >> 32) + (packed & 0xFFFFFFFF), -1)
    whole = np.flatnonzero(pc.fill_null(copied, False).to_numpy(zero_copy_only=False))
    np.add.at(change, first[whole], 1)
    np.add.at(change, first[whole + 1], -1)
    return np.cumsum(change[:-1]) > 0


def digest(parts: bytes) -> str:
    return sha256(parts).hexdigest()
