"""Near-duplicate documents by b-bit MinHash.

1. Each document is reduced to the minima of HASHES hash functions over its word shingles. Runs of minima
   form band keys; of each minimum two low bits are packed into a signature.
2. Documents with equal shingle sets form a class, of which one member goes on.
3. Within each band key, counts of equal signature bits estimate the similarity. Documents that are close
   enough to be linked are joined into neighbourhoods, with one link for each member instead of all pairs.
4. Each neighbourhood is then compared on its full shingle sets. Large neighbourhoods and keys are dealt
   out as pairs of blocks, so that no task holds them whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import components
from clickpulse.llm.storage import stored
from clickpulse.llm.textarrays import LOWER, Texts, Words, batches_of, mixed, span_hashes

BANDS, ROWS = 32, 6
HASHES = BANDS * ROWS
#: Standard deviations of the estimate by which it may fall short of the threshold.
MARGIN = 4.0
BLOCK = 2048
#: A slice of texts holds at most so many documents: their number in it takes the low bits of a shingle.
DOCS_BITS = 12
_RANDOM = np.random.default_rng(11)
MULTIPLIERS = _RANDOM.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)
OFFSETS = _RANDOM.integers(0, 2**32, HASHES, np.uint32)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts as sorted 52-bit hashes, and where each text's shingles begin."""
    texts = Texts.of(column)
    texts.data = LOWER[texts.data]
    words = Words.of(texts)
    hashes = span_hashes(texts.sums(), words.starts, words.ends)
    counts = np.diff(words.first)
    shingles = hashes[: max(0, len(hashes) - size + 1)].copy()
    for i in range(1, size):
        shingles = mixed(shingles * np.uint64(31) + hashes[i : i + len(shingles)])
    windows = np.maximum(counts - size + 1, 0)
    doc = np.repeat(np.arange(len(counts)), windows)
    shingles = shingles[np.repeat(words.first[:-1], windows) + np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = []
    for i in short.tolist():
        value = counts[i : i + 1].astype(np.uint64)
        for j in range(words.first[i], words.first[i + 1]):
            value = mixed(value * np.uint64(37) + hashes[j : j + 1])
        whole.append(value[0])
    doc = np.concatenate([doc, short]).astype(np.uint64)
    shingles = np.concatenate([shingles, np.array(whole, np.uint64)])
    top = np.uint64(64 - DOCS_BITS)
    found = np.unique(doc << top | shingles >> np.uint64(DOCS_BITS))
    first = np.searchsorted(found, np.arange(len(counts) + 1, dtype=np.uint64) << top)
    return found & np.uint64((1 << int(top)) - 1), first


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, (1 << DOCS_BITS) - 1):
            yield from batches_of(batch.slice(i, (1 << DOCS_BITS) - 1))


def minima(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least value of each hash function over each non-empty set: one row for each function."""
    folded = (shingles >> np.uint64(20)).astype(np.uint32) ^ shingles.astype(np.uint32)
    return np.stack([np.minimum.reduceat(folded * a + b, first) for a, b in zip(MULTIPLIERS, OFFSETS)])


def signatures(least: np.ndarray) -> np.ndarray:
    """Two low bits of every minimum, packed: one row of uint64 for each set, first all low, then all high bits."""
    bits = (mixed(least.astype(np.uint64)) & np.uint64(3)).astype(np.uint8).T
    return np.ascontiguousarray(np.packbits(np.concatenate([bits & 1, bits >> 1], axis=1), axis=1)).view("<u8")


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of signatures: equal pairs of bits, less the quarter of unequal minima that agree by chance."""
    half = others.shape[-1] // 2
    differ = one ^ others
    equal = HASHES - np.bitwise_count(differ[..., :half] | differ[..., half:]).sum(axis=-1, dtype=np.int64)
    return (equal / HASHES - 0.25) / 0.75


def sketches(docs: DataFrame, size: int, carried: Sequence[str] = ()) -> DataFrame:
    """doc_id, n_shingles, a 128-bit name of the shingle set, band keys, signature and carried columns of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(batch.column("text"), size)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            names = np.zeros((2, len(counts)), np.int64)
            bands, packed = [[]] * len(counts), [b""] * len(counts)
            if len(full):
                starts = first[full]
                names[0, full] = np.add.reduceat(mixed(shingles), starts).view(np.int64)
                names[1, full] = np.add.reduceat(mixed(shingles + np.uint64(1 << 60)), starts).view(np.int64)
                least = minima(shingles, starts)
                keys = np.arange(BANDS, dtype=np.uint64)[:, None] + np.zeros((1, len(full)), np.uint64)
                for row in least.reshape(BANDS, ROWS, -1).transpose(1, 0, 2):
                    keys = mixed(keys * np.uint64(31) + row)
                packed_full = signatures(least)
                for i, doc in enumerate(full.tolist()):
                    bands[doc], packed[doc] = keys[:, i].view(np.int64), packed_full[i].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(counts), pa.array(names[0]), pa.array(names[1]),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary()), *map(batch.column, carried),
                ],
                ["doc_id", "n_shingles", "name", "name2", "bands", "signature", *carried],
            )

    kinds = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in carried)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carried).mapInArrow(
        sketch, "doc_id long, n_shingles long, name long, name2 long, bands array<long>, signature binary" + kinds
    )


def in_block_pairs(rows: DataFrame, blocks: str) -> DataFrame:
    """Rows of a group dealt into `blocks` blocks, once for each pair of blocks: columns block and other_block."""
    own = F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    return (
        rows.withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
        .withColumn("block", F.least("own", "with"))
        .withColumn("other_block", F.greatest("own", "with"))
        .drop("own", "with")
    )


def walk(count: int, near) -> Iterator[tuple[int, int]]:
    """Links that join every node to its component; near(i, open) gives those of the open nodes that i links to."""
    open_nodes = np.arange(count)
    while len(open_nodes):
        queue, open_nodes = [int(open_nodes[0])], open_nodes[1:]
        while queue and len(open_nodes):
            node = queue.pop()
            hit = near(node, open_nodes)
            reached = open_nodes[hit].tolist()
            if reached:
                open_nodes = open_nodes[~hit]
                queue += reached
                yield from ((node, other) for other in reached)


def close_signatures(least: float):
    """Links between documents of the same band key whose signatures look similar enough."""

    def link(table: pa.Table) -> pa.Table:
        keys, ids = (np.asarray(table.column(name)) for name in ("key", "doc_id"))
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        packed = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u8").reshape(len(ids), -1)[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        pairs = pairs[similarity(packed[pairs], packed[pairs + 1]) >= least]
        one, other = [ids[pairs]], [ids[pairs + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = packed[start : start + size]
            found = list(walk(size, lambda i, rest: similarity(own[i], own[rest]) >= least))
            if found:
                a, b = np.array(found).T + start
                one.append(ids[a])
                other.append(ids[b])
        links = np.unique(np.stack([np.concatenate(one), np.concatenate(other)]), axis=1)
        return pa.table({"node": links[0], "other": links[1]})

    return link


def neighbourhoods(classes: DataFrame, threshold: float) -> DataFrame:
    """node and component of every document that some other one may be linked with, by bands and signatures."""
    agree = 0.25 + 0.75 * threshold
    least = threshold - MARGIN * (agree * (1 - agree) / HASHES) ** 0.5 / 0.75
    keyed = classes.select("doc_id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    rows = keyed.join(shared, "key").withColumn("blocks", F.ceil(F.col("rows") / BLOCK))
    rows = stored(in_block_pairs(rows, "blocks").drop("rows", "blocks"), "keys")
    bins = max(1, rows.count() // (4 * BLOCK))
    links = (
        rows.join(classes.select("doc_id", "signature"), "doc_id")
        .withColumn("bin", F.pmod(F.xxhash64("key", "block", "other_block"), F.lit(bins)))
        .groupBy("bin")
        .applyInArrow(close_signatures(least), "node long, other long")
    )
    return components(links)


def links_of_sets(sets: list[np.ndarray], threshold: int) -> Iterator[tuple[int, int]]:
    """Links that join sets to components, where 100 * shared values >= threshold * all values of two sets."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.r_[0, np.cumsum(sizes)]
    state = {"open": 0}

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        if not state["open"] or len(rest) < state["open"] // 2:  # list the holders of each value anew, open ones only
            held = np.concatenate([flat[first[j] : first[j + 1]] for j in rest.tolist()])
            order = np.argsort(held, kind="stable")
            state["holders"] = np.repeat(rest, sizes[rest])[order]
            state["begin"] = np.searchsorted(held[order], np.arange(len(values) + 1))
            state["open"] = len(rest)
        own = flat[first[i] : first[i + 1]]
        begin, count = state["begin"][own], state["begin"][own + 1] - state["begin"][own]
        at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(state["holders"][at], minlength=len(sets))[rest]
        return 100 * shared >= threshold * (sizes[i] + sizes[rest] - shared)

    return walk(len(sets), near)


def exact_links(docs: DataFrame, members: DataFrame, classes: DataFrame, size: int, threshold: int) -> DataFrame:
    """Links between documents of one neighbourhood, confirmed on their full shingle sets."""
    members = members.select(F.col("node").alias("doc_id"), "component").union(
        members.select("component", "component").distinct()
    )
    sized = members.join(classes.select("doc_id", "n_shingles"), "doc_id")
    groups = sized.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / (1000 * BLOCK))).alias("blocks")
    )
    placed = stored(in_block_pairs(sized.join(groups, "component"), "blocks"), "neighbours")
    bins = max(1, placed.count() // BLOCK)
    alone = F.pmod(F.xxhash64("component"), F.lit(bins))
    placed = placed.select(
        "doc_id", F.when(F.col("blocks") == 1, alone).otherwise(F.xxhash64("component", "block", "other_block")).alias("bin")
    )

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(batch.column("text"), size)
            sets = [shingles[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        ids = np.asarray(table.column("doc_id"))
        sets = [np.frombuffer(value, np.uint64) for value in table.column("shingles").to_pylist()]
        found = np.array(list(links_of_sets(sets, threshold)), np.int64).reshape(-1, 2)
        return pa.table({"node": ids[found[:, 0]], "other": ids[found[:, 1]]})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(sets_of, "doc_id long, shingles binary")
    return placed.join(sets.where(F.length("shingles") > 0), "doc_id").groupBy("bin").applyInArrow(link, "node long, other long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: int = 80, carried: Sequence[str] = ()) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and the carried columns of every document.

    Words are what blanks, tabs and line ends part, with A-Z in lower case. Two documents are linked when
    they share at least `threshold` percent of their distinct shingles. component_id is the smallest doc_id
    that links lead to, and the document of that id is the one kept. A text of fewer words than a shingle
    has is one shingle; an empty or NULL text has none and no links. Repeated rows get equal results; a
    doc_id with several texts counts as one document; rows without a doc_id follow the documents that have
    the same shingles, and stay where there are none. Other columns are ignored.
    """
    sketched = stored(sketches(docs, shingle_words, carried), "sketches")
    name = ["n_shingles", "name", "name2"]
    representative = sketched.where("n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("representative"))
    representative = stored(representative, "classes")
    chosen = representative.select(*name, F.col("representative").alias("doc_id"))
    classes = sketched.join(chosen, [*name, "doc_id"], "left_semi").dropDuplicates(["doc_id", *name])
    members = neighbourhoods(classes, threshold / 100)
    found = components(exact_links(docs, members, classes, shingle_words, threshold))
    named = representative.join(found, F.col("representative") == F.col("node"), "left").select(
        *name, F.coalesce("component", "representative").alias("component_id")
    )
    joined = sketched.select("doc_id", *name, *carried).join(named, name, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), *carried)
