"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that part words: blank and the controls from tab to carriage return.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes that part words where punctuation does not belong to them.
NOT_LETTER = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes with every bit spread over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def power_table(base: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and base ** (65536 * i) modulo 2 ** 64, for every i below 65536."""
    steps = (base, pow(base, 1 << 16, 2**64))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full((1 << 16) - 1, step, np.uint64)]) for step in steps)


#: Together these give the power of any place in a text of up to 4 GB.
UP, DOWN = power_table(int(BASE)), power_table(pow(int(BASE), -1, 2**64))


@dataclass
class Texts:
    """Texts one behind the other: text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """The texts of a string or binary column; NULL is empty."""
        if column.null_count:
            column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
        bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(data, bounds.astype(np.int64) - bounds[0])

    def sums(self) -> np.ndarray:
        """Running sums over the bytes, from which span_hashes reads the hash of any span."""
        return running_sums(BYTE_VALUES[self.data])


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each place, each value weighted by its place; see span_hashes."""
    low, high = UP
    sums = np.zeros(len(values) + 1, np.uint64)
    for part, factor in zip(range(0, len(values), len(low)), high):
        sums[part + 1 : part + len(low) + 1] = values[part : part + len(low)] * low[: len(values) - part] * factor
    return np.cumsum(sums, out=sums)


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans from starts to ends, equal for equal content wherever it stands."""
    low, high = DOWN
    return mixed((sums[ends] - sums[starts]) * low[starts & 0xFFFF] * high[starts >> 16] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of texts: word j covers data[starts[j]:ends[j]]; text i has the words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Texts, between: np.ndarray = SPACE) -> Words:
        """between tells for each byte whether it parts words."""
        inside = np.r_[False, ~between[texts.data], False]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        bounds = texts.bounds[1:-1]
        bounds = bounds[(bounds > 0) & (bounds < len(texts.data))]
        begins[bounds] = inside[1:-1][bounds]
        stops[bounds - 1] = inside[1:-1][bounds - 1]
        starts = np.flatnonzero(begins)
        return cls(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.bounds))


def batches_of(batch: pa.RecordBatch, column: str = "text", most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold about `most` bytes at most; a longer text comes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end
