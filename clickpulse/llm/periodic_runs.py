"""Stretches of words that repeat with a period, such as looping phrases of a broken page or model.

For every power of two, the factors of that length (runs of so many words) get names, equal ones the same,
each put together from two names of half the length. A period belongs to the smallest power of two that is
not below it. In a stretch with that period each such factor occurs again exactly one period later, never
sooner, so its occurrences form an arithmetic progression. Neighbouring factors that agree on the distance
to their next occurrence therefore span the whole stretch, and no other length proposes it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.textarrays import batches_of

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def words_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and where those of each text begin; NULL has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(column, ""))
    words, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), np.r_[0, np.cumsum(filled.to_numpy(zero_copy_only=False))][bounds]


def named(keys: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of `size` places a name, the same for equal keys, and the distance to its next occurrence.

    The places come in ascending order. A key that occurs once gives -1 for its name, a last one 0 for its distance.
    """
    order = np.argsort(keys, kind="stable")
    again = np.diff(keys[order]) == 0
    names, distances = np.full(size, -1, np.int64), np.zeros(size, np.int64)
    distances[places[order[:-1]][again]] = np.diff(places[order])[again]
    recurs = np.r_[again, False] | np.r_[False, again]
    names[places[order]] = np.where(recurs, np.r_[0, np.cumsum(~again)], -1)
    return names, distances


def find_runs(symbols: np.ndarray, copies: int, shortest: int, longest_text: int) -> np.ndarray:
    """start, length and smallest period of every maximal run of at least `copies` periods and `shortest` symbols.

    Symbols are whole numbers from 0; those of different texts must differ.
    """
    size, width, found = len(symbols), 1, [np.empty((0, 3), np.int64)]
    names, distances = named(symbols, np.arange(size), size) if size else (symbols, symbols)
    while (names >= 0).any() and copies * (width // 2 + 1) <= longest_text:
        near = np.where((distances > width // 2) & (distances <= width), distances, 0)
        edges = np.flatnonzero(np.diff(near, prepend=0, append=0))
        starts, ends = edges[:-1], edges[1:]
        starts, ends = starts[near[starts] > 0], ends[near[starts] > 0]
        periods = near[starts]
        lengths = ends - starts + periods + width - 1
        long = lengths >= np.maximum(shortest, copies * periods)
        found.append(np.column_stack([starts, lengths, periods])[long])
        left = np.flatnonzero(names[: max(0, size - width)] >= 0)
        left = left[names[left + width] >= 0]
        if not len(left):
            break
        names, distances = named(names[left] * size + names[left + width], left, size)
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_batch(batch: pa.RecordBatch, copies: int, shortest: int) -> pa.RecordBatch:
    words, first = words_of(batch.column("text"))
    counts = np.diff(first)
    codes = words.dictionary_encode()
    symbols = np.repeat(np.arange(len(counts)), counts) * len(codes.dictionary) + codes.indices.to_numpy()
    runs = find_runs(symbols, copies, shortest, int(counts.max(initial=0)))
    starts, lengths, periods = runs.T
    # How many runs repeat each word: one more from the second period of a run on, one less behind the run.
    changes = np.bincount(starts + periods, minlength=len(words) + 1) - np.bincount(starts + lengths, minlength=len(words) + 1)
    kept = np.cumsum(changes)[: len(words)] == 0
    left = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept)][first], pa.int32()), words.filter(pa.array(kept)))
    texts = np.searchsorted(first, starts, "right") - 1
    fields = [pa.array(values, pa.int64()) for values in (starts - first[texts], lengths, periods)]
    bounds = pa.array(np.searchsorted(starts, first), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(counts, pa.int64()),
            pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, fields=list(RUN))),
            pc.binary_join(left, " "),
        ],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def periodic_runs(docs: DataFrame, copies: int = 4, shortest: int = 6) -> DataFrame:
    """Every run of each document, and its text with one period left of each run.

    Words are parted by blanks and the controls from tab to carriage return. A run is a stretch of words of
    which those one period apart are equal, with the smallest such period, that no neighbouring word extends;
    it counts from `copies` periods (3 or more, as shorter ones need not show) and `shortest` words on. `runs` holds start, length and
    period in words, by start and then period; `collapsed` holds the words that no run repeats, joined by blanks.

    A NULL or empty text has no words, no runs and an empty `collapsed`. Each row is judged alone, so repeated
    rows stay; an empty table gives no rows; other columns are ignored. A text is searched whole, however long,
    with about 100 bytes of memory for each of its words.
    """

    if copies < 3:
        raise ValueError(f"runs are found from 3 periods on, not {copies}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of(batch):
                yield runs_of_batch(part, copies, shortest)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, RUN_SCHEMA)
