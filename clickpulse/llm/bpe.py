"""Byte-level BPE encoding and decoding.

Each word (a match of the split pattern) is a row of byte positions. A segment tree over the positions
holds the smallest merge rank of all neighbouring pairs, the leftmost where ranks tie. A merge takes the
pair at the root and updates the leaves of its live neighbours on their way up, so a word of n bytes costs
O(n log n) however long it is. The trees of many words advance together as numpy arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tokenizers import SPLIT_PATTERN, ranks_of_rank_file, read_file

NONE = np.int64(2**62)
#: Words that a Python worker remembers, about 200 bytes each; beyond them it starts anew.
CACHED_WORDS = 600_000
CELLS = 1 << 17


class BytePairs:
    """Encoder and decoder for the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.names = pa.array(map(str, range(self.size)), pa.string())
        pairs = {
            ranks[token[:i]] * self.size + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.forget()

    def forget(self) -> None:
        """Start without known words. Word i has the ids word_ids[word_bounds[i]:word_bounds[i + 1]]."""
        self.known: dict[str, int] = {}
        self.word_ids = np.empty(0, np.int32)
        self.word_bounds = np.zeros(1, np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens forms, NONE where it forms none."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NONE)

    def merge_words(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of at most `width` bytes each, and how many each word has; width is a power of two."""
        count, shift = len(words), int(width).bit_length()
        lengths = np.fromiter(map(len, words), np.int64, count)
        cells = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8)
        ids = self.byte_ids[cells]
        place = np.tile(np.arange(width), count)
        alive = place < np.repeat(lengths, width)
        following = np.where(place + 1 < np.repeat(lengths, width), place + 1, width)
        previous = place - 1
        tree = np.full((count, 2 * width), NONE, np.int64)
        paired = np.flatnonzero(following < width)
        rank = self.pair_rank(ids[paired], ids[paired + 1])
        leaves = np.full(count * width, NONE, np.int64)
        leaves[paired] = np.where(rank < NONE, rank << shift | place[paired], NONE)
        tree[:, width:] = leaves.reshape(count, width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = tree[:, level : 2 * level].reshape(count, level // 2, 2).min(axis=2)
            level //= 2
        tree = tree.reshape(-1)
        live = np.arange(count)
        while True:
            best = tree[live * 2 * width + 1]
            live, best = live[best < NONE], best[best < NONE]
            if not len(live):
                break
            word, at = live * width, best & ((1 << shift) - 1)
            left = word + at
            right = word + following[left]
            after, before = following[right], previous[left]
            ids[left] = best >> shift
            alive[right] = False
            following[left] = after
            linked = after < width
            previous[(word + after)[linked]] = at[linked]
            new = np.full(len(live), NONE, np.int64)
            rank = self.pair_rank(ids[left[linked]], ids[(word + after)[linked]])
            new[linked] = np.where(rank < NONE, rank << shift | at[linked], NONE)
            behind = before >= 0
            rank = self.pair_rank(ids[(word + before)[behind]], ids[left[behind]])
            base = live * 2 * width
            node = np.concatenate([at, right - word, before[behind]]) + width
            root = np.concatenate([base, base, base[behind]])
            tree[root + node] = np.concatenate(
                [new, np.full(len(live), NONE), np.where(rank < NONE, rank << shift | before[behind], NONE)]
            )
            while node[0] > 1:
                node = node >> 1
                tree[root + node] = np.minimum(tree[root + 2 * node], tree[root + 2 * node + 1])
        return ids[alive], alive.reshape(count, width).sum(axis=1)

    def learn(self, words: set[str]) -> None:
        """Encode words that were not met before. A word that is itself a token stays whole."""
        by_width: dict[int, list[str]] = {}
        whole: dict[str, int] = {}
        for word in words:
            data = word.encode()
            if data in self.ranks:
                whole[word] = self.ranks[data]
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append(word)
        order, ids, counts = list(whole), [np.array(list(whole.values()), np.int64)], [np.ones(len(whole), np.int64)]
        for width, group in by_width.items():
            step = max(1, CELLS // width)
            for i in range(0, len(group), step):
                merged, sizes = self.merge_words([word.encode() for word in group[i : i + step]], width)
                ids.append(merged)
                counts.append(sizes)
            order += group
        self.known.update(zip(order, range(len(self.known), len(self.known) + len(order))))
        self.word_ids = np.concatenate([self.word_ids, *ids]).astype(np.int32)
        self.word_bounds = np.r_[self.word_bounds, self.word_bounds[-1] + np.cumsum(np.concatenate(counts))]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text."""
        split = [(SPLIT_ASCII if text.isascii() else SPLIT)(text) for text in texts]
        words = set(chain.from_iterable(split))
        if len(self.known) + len(words) > CACHED_WORDS:
            self.forget()
        self.learn(words.difference(self.known))
        parts = np.cumsum([0, *map(len, split)])
        word = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, parts[-1])
        starts = self.word_bounds[word]
        sizes = self.word_bounds[word + 1] - starts
        bounds = np.r_[0, np.cumsum(sizes)]
        ids = self.word_ids[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
        return pa.ListArray.from_arrays(pa.array(bounds[parts], pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> Iterator[memoryview]:
        """The bytes that each list of ids stands for; NULL is empty."""
        tokens = self.tokens.take(ids.flatten())
        ends = np.r_[0, np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False))]
        bounds = ends[np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]]
        data = memoryview(tokens.buffers()[2] or b"")
        return (data[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist()))

    def written(self, ids: pa.ListArray) -> list[str]:
        """Each list of ids as decimal numbers joined by commas."""
        names = pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values))
        return pc.binary_join(names, ",").to_pylist()


SPLIT = regex.compile(SPLIT_PATTERN).findall
#: The same for texts of ASCII characters alone, where the standard library's faster expressions can say it.
SPLIT_ASCII = re.compile(
    SPLIT_PATTERN.replace(r"\p{L}\p{N}]", "A-Za-z0-9]").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]"), re.ASCII
).findall


@lru_cache(maxsize=1)
def byte_pairs(data: bytes) -> BytePairs:
    """The encoder of a rank file; each Python worker builds it once."""
    return BytePairs(ranks_of_rank_file(data))


def text_groups(texts: list[str | None], most: int = 2_000_000) -> Iterator[list[str]]:
    """Texts in groups of about `most` characters at most, a longer text alone; NULL is empty."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > most:
            yield group
            group, size = [], 0
        group.append(text or "")
        size += len(text or "")
    if group:
        yield group


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ids (array<int>) of every text; NULL and empty texts have no ids.

    Repeated rows are encoded as often as they occur; other columns are ignored.
    """
    data = read_file(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(data)
        for batch in batches:
            done = 0
            for group in text_groups(batch.column("text").to_pylist()):
                ids = pairs.encode(group)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(group)), ids], ["doc_id", "ids"])
                done += len(group)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and text of every list of ids, the inverse of encode_documents for texts that were not NULL."""
    data = read_file(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(data)
        for batch in batches:
            texts = [str(text, "utf-8", "replace") for text in pairs.decode(batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text in one pass: doc_id, n_tokens, and SHA-256 of the ids and of the decoded bytes."""
    data = read_file(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(data)
        for batch in batches:
            counts, ids_sums, text_sums = [], [], []
            for group in text_groups(batch.column("text").to_pylist()):
                ids = pairs.encode(group)
                counts += pc.list_value_length(ids).to_pylist()
                ids_sums += [sha256(text.encode()).hexdigest() for text in pairs.written(ids)]
                text_sums += [sha256(text).hexdigest() for text in pairs.decode(ids)]
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sums, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(text_sums, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
