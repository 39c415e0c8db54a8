"""Exact top-k search by inner product over an impact-ordered index.

Vectors are rows of integers. The index of a block of vectors groups its postings (vector, dimension,
value) into segments by the magnitude of the value, the impact, highest segment first. A search adds up
one segment after the other, for many queries together. What the segments still to come can add to a
score is bounded by the norms of what is left of the vector and of the query. Once no vector outside the
possible members can reach the k-th best lower bound, and few members are left, the search stops and
scores them exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_IN_BLOCK = 8192
QUERIES_IN_BLOCK = 1024
#: Of a block's vectors, the share of possible members at which exact scores are cheaper than more segments.
FEW = 0.02


class ImpactIndex:
    """Postings of a block of integer vectors in segments of falling impact."""

    def __init__(self, vectors: np.ndarray, levels: int = 4):
        self.vectors = vectors
        impact = np.abs(vectors)
        top = int(impact.max(initial=0))
        limits = [top + 1, *(top >> shift for shift in range(1, levels)), 0]
        self.segments = []
        left = vectors.astype(np.float64)
        for high, low in zip(limits, limits[1:]):
            chosen = (impact < high) & (impact >= low)
            segment = np.where(chosen, vectors, 0)
            left = left - segment
            # float32 sums of products are exact below 2 ** 24; larger values take the wider type.
            self.segments.append((segment.T.astype(np.float64), np.sqrt((left**2).sum(axis=1))))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of queries and of vectors, and scores, of at least the k best vectors of each query.

        own is the row of the query among the vectors, -1 if it is none of them; it is no candidate.
        """
        wide = queries.astype(np.float64)
        length = np.sqrt((wide**2).sum(axis=1))[:, None]
        sums = np.zeros((len(queries), len(self.vectors)))
        itself = np.flatnonzero(own >= 0)
        member = np.ones(sums.shape, bool)
        member[itself, own[itself]] = False
        for segment, rest in self.segments:
            sums += wide @ segment
            slack = length * rest * (1 + 1e-9) + 1e-6
            lower = sums - slack
            lower[itself, own[itself]] = -np.inf
            if k < lower.shape[1]:
                kth = np.partition(lower, -k, axis=1)[:, -k]
                member = sums + slack >= kth[:, None]
                member[itself, own[itself]] = False
            if member.mean() <= FEW:
                break
        query, vector = np.nonzero(member)
        return query, vector, np.einsum("ij,ij->i", queries[query], self.vectors[vector])


def search_blocks(k: int):
    """The best k of one block of vectors for each query of one block of queries."""

    def matrix(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table.column("packed").to_pylist()), "<i8").reshape(table.num_rows, -1)

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        vector_width, query_width = (set(map(len, t.column("packed").to_pylist())) for t in (vectors, queries))
        for width in vector_width & query_width:
            rows, asked = (
                t.filter(pa.compute.equal(pa.compute.binary_length(t.column("packed")), width)) for t in (vectors, queries)
            )
            ids, query_ids = (np.asarray(t.column("vec_id")) for t in (rows, asked))
            order = np.argsort(ids, kind="stable")
            ids, values = ids[order], matrix(rows)[order]
            at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
            own = np.where(ids[at] == query_ids, at, -1)
            query, vector, score = ImpactIndex(values).search(matrix(asked), own, k)
            best = np.lexsort((ids[vector], -score, query))
            query, vector, score = query[best], vector[best], score[best]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            kept = place < k
            for name, column in zip(found, (query_ids[query], ids[vector], score)):
                found[name].append(column[kept])
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in found.items()})

    return search


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and packed (int64 values) of every vector: each component times scale, rounded down.

    Vectors that are NULL or hold NULL or non-finite components are left out, and so are rows without an id.
    """
    values = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.transform(values, lambda x: F.floor(x * scale)).alias("components")
    )

    def pack(batches):
        for batch in batches:
            packed = [np.array(row, "<i8").tobytes() for row in batch.column("components").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())], ["vec_id", "packed"])

    return rows.mapInArrow(pack, "vec_id long, packed binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k highest integer inner products of each query.

    Both inputs hold vec_id and packed, as integer_vectors returns them. A query's own vec_id is no
    candidate; ties go to the smaller vec_id; a query with fewer candidates gets all of them. Vectors meet
    queries of the same number of dimensions only. A repeated vec_id counts once, with its smallest vector.
    Vectors and queries are dealt into blocks by id, and each task searches one block for one block.
    """
    vectors, queries = (t.groupBy("vec_id").agg(F.min("packed").alias("packed")) for t in (vectors, queries))
    blocks = max(1, -(-vectors.count() // VECTORS_IN_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_IN_BLOCK))

    def dealt(table: DataFrame, own: str, of: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(of)).alias(own)
        return table.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys = ["vector_block", "query_block"]
    sides = [
        dealt(vectors, keys[0], blocks, keys[1], query_blocks).select("vec_id", "packed", F.col(keys[0]).cast("long"), F.col(keys[1]).cast("long")),
        dealt(queries, keys[1], query_blocks, keys[0], blocks).select("vec_id", "packed", F.col(keys[0]).cast("long"), F.col(keys[1]).cast("long")),
    ]
    found = (
        sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys))
        .applyInArrow(search_blocks(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
