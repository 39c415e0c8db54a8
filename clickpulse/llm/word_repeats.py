"""Removal of word passages that smaller documents hold too, by an FM-index for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickpulse.llm import fm_index
from clickpulse.llm.repeats import Passages, Symbols, digest, named, removed_symbols, repeated_spans
from clickpulse.llm.textarrays import batches_of


def least_holder(symbols: np.ndarray, holders: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    return fm_index.least_holder(symbols, holders, places + window, window)


def without_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """docs with n_words, n_removed, kept_sha256 and kept_text: every word goes that a repeated passage covers.

    A passage is `window` words in a row (words are what blanks, tabs and line ends part, as they are
    written) and counts as repeated if a document of smaller doc_id holds it too. kept_text is the text
    less those words, with the white space around the others as it was; kept_sha256 is of the kept words
    joined by blanks. NULL texts have no words. Rows without a doc_id, and rows of one doc_id among
    themselves, repeat nothing. Other columns are kept, but for those named like the added ones.
    """
    added = {"n_words": "long", "n_removed": "long", "kept_sha256": "string", "kept_text": "string"}
    passages = Passages(words=True, window=window, gram=max(1, window // 3))
    rows = repeated_spans(named(docs.drop(*added, "name", "copied", "spans", "segments", "searched")), passages, least_holder)
    schema = rows.drop("copied", "spans").schema
    own = list(schema.names)
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch):
                symbols = Symbols.of(piece.column("text"), words=True)
                gone = removed_symbols(symbols.first, piece.column("copied"), piece.column("spans"))
                results = []
                for i, text in enumerate(piece.column("text")):
                    a, b = symbols.first[i], symbols.first[i + 1]
                    out = gone[a:b]
                    data = text.as_py().encode()
                    if out.any():
                        begin = symbols.starts[a] - len(data[: len(data) - len(data.lstrip(b" \t\n\v\f\r"))])
                        starts, ends = symbols.starts[a:b] - begin, symbols.ends[a:b] - begin
                        edges = np.flatnonzero(np.diff(np.r_[False, out, False]))
                        keep = np.ones(len(data), bool)
                        for x, y in edges.reshape(-1, 2).tolist():
                            keep[starts[x] : starts[y] if y < len(starts) else ends[y - 1]] = False
                        kept = np.frombuffer(data, np.uint8)[keep].tobytes()
                    else:
                        kept = data
                    results.append((int(b - a), int(out.sum()), digest(b" ".join(kept.split())), kept.decode()))
                columns = [piece.column(name) for name in own]
                types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
                columns += [pa.array(values, kind) for values, kind in zip(zip(*results), types)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.select(*own, "copied", "spans").mapInArrow(remove, schema)
