"""Documents drawn so that their words come to resemble a target collection.

Words and pairs of neighbouring words are counted in a fixed number of hashed buckets, over the documents
and over the target. A document weighs as much as its buckets are more frequent in the target, plus noise
that its id decides, so the highest sums are a draw without replacement in proportion to the weights.

The sums are ranked by sorting with regular samples. Each partition sorts its own rows and gives evenly spaced
ones of them; these, put in order, are cut into splitters; rows move to the segment between their splitters,
which sorts them; and the sizes of the segments before it turn places within a segment into ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

#: Letters from a to z, digits and all bytes beyond ASCII stay, capitals become small, anything else is a blank.
PLAIN = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
#: Bytes of a text that are split into words at once.
BLOCK = 1_000_000
#: Evenly spaced rows that each sorted partition gives, at least; at most twice as many.
SAMPLES = 256
SCORED_SCHEMA = "doc_id long, n_words long, n_features long, weight long"


def buckets_of(text: str | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each block of a text its number of words, and the bucket of each word and each pair of neighbours."""
    data, start, before = (text or "").encode().translate(PLAIN), 0, None
    while start < len(data):
        end = data.find(b" ", start + BLOCK)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        start = end
        if words:
            sums = list(map(crc32, words))
            firsts = sums[:-1] if before is None else [before, *sums[:-1]]
            # The checksum of a pair goes on from that of its first word.
            pairs = map(crc32, [b" " + word for word in words[len(words) - len(firsts) :]], firsts)
            before = sums[-1]
            yield len(words), np.array([*sums, *pairs], np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for _, found in buckets_of(text.as_py(), buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    # One row for each bucket, whatever the number of texts.
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target, one occurrence added to each."""
    above = (target + 1).astype(float) * float(source.sum() + len(source))
    below = (source + 1).astype(float) * float(target.sum() + len(target))
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Words, features and mean gain of each document, rounded down; 0 without features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(rows, batch.column("text")):
                for n_words, found in buckets_of(text.as_py(), len(gains)):
                    row += n_words, len(found), gains[found].sum()
                row[2] //= max(1, row[1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(weigh, SCORED_SCHEMA)


def noise(doc_id: str, seed: int) -> Column:
    """Thousandths of a Gumbel variable that only the id and the seed decide; a missing id counts as an empty one."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32))).cast("long")


def regular_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spaced rows of a sorted partition, each with the number of rows from the one before to it."""
    step, seen, kept = 1, 0, []
    for batch in batches:
        picked = np.arange(-(seen + 1) % step, batch.num_rows, step)
        kept += zip(*(batch.column(name).to_numpy()[picked].tolist() for name in ("falling", "tie")))
        seen += batch.num_rows
        while len(kept) > 2 * SAMPLES:
            kept, step = kept[1::2], 2 * step
    falling, tie = zip(*kept) if kept else ((), ())
    columns = [pa.array(falling, pa.int64()), pa.array(tie, pa.int64()), pa.array([step] * len(kept), pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, ["falling", "tie", "stands_for"])


def splitters(rows: DataFrame, segments: int) -> np.ndarray:
    """Rows (falling, tie) that part all rows into about equal segments."""
    samples = rows.sortWithinPartitions("falling", "tie").mapInArrow(regular_samples, "falling long, tie long, stands_for long")
    # At most 512 rows for each partition of narrow rows, so one task can put them in order.
    upto = F.sum("stands_for").over(Window.orderBy("falling", "tie").rowsBetween(Window.unboundedPreceding, 0))
    placed = samples.select("falling", "tie", "stands_for", upto.alias("upto"), F.sum("stands_for").over(Window.partitionBy()).alias("total"))
    segment = lambda place: F.floor(place * segments / F.col("total"))
    cuts = placed.where((segment(F.col("upto")) > segment(F.col("upto") - F.col("stands_for"))) & (F.col("upto") < F.col("total")))
    return np.array(sorted(map(tuple, cuts.select("falling", "tie").distinct().collect())), np.int64).reshape(-1, 2)


def segments_of(falling: np.ndarray, tie: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many splitters come before each row."""
    low, high = (np.searchsorted(cuts[:, 0], falling, side) for side in ("left", "right"))
    # Only rows that tie with a splitter are held against its second part.
    for row in np.flatnonzero(high > low):
        low[row] += np.searchsorted(cuts[low[row] : high[row], 1], tie[row])
    return low


def ranked(rows: DataFrame, score: str, tie: str, name: str, segments: int | None = None) -> DataFrame:
    """rows with their rank as column `name`, from 1 for the highest score on; ties go to the smaller `tie`, missing last."""
    spark = rows.sparkSession
    segments = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = F.coalesce(tie, F.lit(2**63 - 1))
    keyed = rows.select(
        F.struct(*rows.columns).alias("row"), (-F.col(score)).alias("falling"), last.alias("tie"), F.lit(0).alias("segment")
    )
    cuts = splitters(keyed.select("falling", "tie"), segments)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = segments_of(batch.column("falling").to_numpy(), batch.column("tie").to_numpy(), cuts)
            yield batch.set_column(3, "segment", pa.array(places, pa.int32()))

    placed = keyed.mapInArrow(assign, keyed.schema)
    # One row for each splitter.
    sizes = dict(placed.groupBy("segment").count().collect())
    before = np.r_[0, np.cumsum([sizes.get(segment, 0) for segment in range(len(cuts) + 1)])]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(len(before), np.int64)
        for batch in batches:
            own = batch.column("segment").to_numpy()
            # Rows of one segment stand together.
            ranks = before[own] + done[own] + np.arange(len(own)) - np.searchsorted(own, own) + 1
            done += np.bincount(own, minlength=len(done))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(ranks)], ["row", "rank"])

    merged = placed.repartitionById(len(cuts) + 1, "segment").sortWithinPartitions("segment", "falling", "tie")
    numbered = merged.mapInArrow(number, placed.select("row", F.col("tie").alias("rank")).schema)
    return numbered.select("row.*", F.col("rank").alias(name))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Draw `percent` of the documents that have `least_words` words, in likeness to the texts of `target`.

    Every document comes back with its number of features (words and pairs of neighbours; words are letters,
    digits and all characters beyond ASCII, capitals from A to Z made small), weight, score and, if drawn, rank
    from 1 for the highest score on; ties go to the smaller doc_id.

    A NULL or empty text has no features and weight 0, and is too short to be drawn. A missing doc_id counts
    as an empty one and comes last among ties; repeated rows are drawn one by one. With no target texts, all
    buckets are equally frequent there; no documents give no rows; other columns are ignored. A text is counted
    whole, a block at a time, however long.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = stored(weighed(docs, gains).withColumn("score", F.col("weight") + noise("doc_id", seed)), "weighed")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    in_order = ranked(scored.where(enough), "score", "doc_id", "rank")
    left = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return in_order.union(left).select("doc_id", "n_features", "weight", "score", rank)
