"""Removal of byte strings that smaller documents hold too, by a suffix array for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickpulse.llm import suffix_array
from clickpulse.llm.repeats import Passages, digest, named, removed_symbols, repeated_spans
from clickpulse.llm.textarrays import Texts, batches_of


def least_holder(symbols: np.ndarray, holders: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    return suffix_array.least_holder(symbols, holders, window, places)


def without_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (binary): every byte goes that a repeated string covers.

    A string of `window` UTF-8 bytes counts as repeated if a document of smaller doc_id holds it too.
    n_spans is the number of runs of removed bytes. kept is what is left, which may end within a letter.
    NULL texts are empty. Rows without a doc_id, and rows of one doc_id among themselves, repeat nothing.
    Other columns are ignored.
    """
    passages = Passages(words=False, window=window, gram=max(1, window // 3))
    rows = repeated_spans(named(docs.select("doc_id", "text")), passages, least_holder)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch):
                texts = Texts.of(piece.column("text"))
                gone = removed_symbols(texts.bounds, piece.column("copied"), piece.column("spans"))
                results = []
                for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
                    out = gone[a:b]
                    kept = texts.data[a:b][~out].tobytes()
                    runs = int(np.count_nonzero(np.diff(np.r_[False, out].astype(np.int8)) == 1))
                    results.append((b - a, int(out.sum()), runs, digest(kept), kept))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*results), types)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                )

    return rows.select("doc_id", "text", "copied", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
