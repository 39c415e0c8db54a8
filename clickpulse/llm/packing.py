"""Packing of tokenized documents into sequences of equal length.

All documents form one long run of tokens, which is cut every `length` tokens, so that only the last
sequence needs padding. Where a document lies in the run follows from prefix sums in two passes: each
partition counts its own tokens, then the partitions' totals are summed in order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored
from clickpulse.llm.tokenizers import json_encoding, read_file

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id, partition, local_start (tokens before it in its partition), n_tokens, ids (uint32, little-endian)."""
    data = read_file(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, partition, done = json_encoding(data), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids = [
                encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4", copy=False).tobytes() + end
                for text in batch.column("text").to_pylist()
            ]
            counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            ends = done + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(ids), partition, np.int32)),
                    pa.array(ends - counts),
                    pa.array(counts),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "partition", "local_start", "n_tokens", "ids"],
            )
            done = int(ends[-1]) if len(ids) else done

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, partition int, local_start long, n_tokens long, ids binary"
    )


def cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row for each part of a document between two cuts, from documents with their global start."""
    for batch in batches:
        if not batch.num_rows:
            continue
        start, total = (batch.column(name).to_numpy() for name in ("global_start", "n_tokens"))
        sequence = start // length
        pieces = (start + total - 1) // length - sequence + 1
        doc = np.repeat(np.arange(len(start)), pieces)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.maximum(start[doc], (sequence[doc] + nth) * length)
        end = np.minimum(start[doc] + total[doc], (sequence[doc] + nth + 1) * length)
        texts = batch.column("ids")
        ids, last, view = [], -1, b""
        for d, a, b in zip(doc.tolist(), (4 * (begin - start[doc])).tolist(), (4 * (end - start[doc])).tolist()):
            if d != last:
                last, view = d, texts[d].as_py()
            ids.append(view[a:b])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(doc)),
                pa.array(begin - start[doc]),
                pa.array(end - begin),
                pa.array([zlib.crc32(piece) for piece in ids], pa.int64()),
                pa.array(total[doc]),
                pa.array(begin // length),
                pa.array(begin % length),
                pa.array(ids, pa.binary()),
            ],
            [field.split()[0] for field in PIECE_SCHEMA.split(", ")],
        )


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of `length` tokens; one row for each piece of a document.

    Each document is its tokens followed by end_id; a NULL or empty text is that token alone. Special tokens that
    a text spells out count as such, as they do for the tokenizers library. A piece
    says where it lies in its document (start) and in its sequence (sequence_id, offset), and holds its
    ids as little-endian uint32 with their CRC-32. Pieces fill every sequence but the last without gaps.
    Repeated rows are packed as often as they occur; an empty table gives no rows; other columns are ignored.
    """
    tokens = stored(tokenized(docs, tokenizer_file, end_id), "tokens")
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the input, so one task sums them and every task can hold them.
    bases = (
        tokens.groupBy("partition")
        .agg(F.sum("n_tokens").alias("total"))
        .select("partition", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    placed = tokens.join(F.broadcast(bases), "partition").select(
        "doc_id", (F.col("base") + F.col("local_start")).alias("global_start"), "n_tokens", "ids"
    )
    return placed.mapInArrow(lambda batches: cut(batches, length), PIECE_SCHEMA)
