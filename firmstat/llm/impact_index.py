"""Exact top-k inner-product search over an impact-ordered index.

Vectors are scaled to integers and indexed in blocks.  A block's postings are
split by quantised magnitude into a few segments, each of which holds the
components of one level in all dimensions.  A block of queries takes the
segments in descending order of magnitude and adds them to its scores.  What a
vector has not yet received is bounded by the length of its open components
times the query's length.  Once these bounds prove that few vectors can still be
among the best, those are scored exactly; without that proof the queries go on
to the last segment.

Each query block meets each index block as one row, so work is dealt out
evenly whatever the ids are, and no pair of single vectors is ever a row.  The
blocks are read from stored tables rather than shuffled, and a task passes on
only its k best per query.
Vectors that are null or hold null or non-finite components take no part;
a shorter vector counts as ending in zeros; ties go to the smaller id; rows
that repeat an id are all candidates, except for a query with that id; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmstat.session import stored

SCALE = 256
# Components from 1/4, from 1/16 and below 1/16 of a block's largest magnitude.
LEVELS = (4, 16)
INDEX_ROWS = 4096
QUERY_ROWS = 256
# Scoring one chosen pair costs about as much as this many pairs of a whole segment.
SINGLE_COST = 10
_BLOCK = "block long, ids binary, vectors binary, dims int"


def integer_vectors(vectors: DataFrame, vector_id: str, embedding: str) -> DataFrame:
    """Usable vectors as id and components floor(SCALE * x)."""
    usable = F.forall(F.col(embedding), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(F.col(embedding), lambda x: F.floor(SCALE * x.cast("double")))
    return vectors.where(usable & F.col(vector_id).isNotNull()).select(F.col(vector_id).cast("long").alias("id"), scaled.alias("vector"))


def _blocks(rows: int):
    """Gather rows of id and vector into blocks of ``rows``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        vectors: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            dims = max(map(len, vectors))
            matrix = np.zeros((len(vectors), dims), np.int64)
            for row, vector in zip(matrix, vectors):
                row[: len(vector)] = vector
            out = {"block": [0], "ids": [np.array(ids, np.int64).tobytes()], "vectors": [matrix.tobytes()], "dims": pa.array([dims], pa.int32())}
            ids.clear()
            vectors.clear()
            return pa.RecordBatch.from_pydict(out)

        for batch in batches:
            for vector_id, vector in zip(batch["id"].to_pylist(), batch["vector"]):
                ids.append(vector_id)
                vectors.append(vector.values.to_numpy())
                if len(ids) == rows:
                    yield close()
        if ids:
            yield close()

    return gather


class ImpactIndex:
    """Postings of one block in segments of like magnitude, largest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors.astype(np.float64))
        top = size.max(initial=0)
        level = sum((size < top / part).astype(int) for part in LEVELS)
        self.segments = [np.where(level == n, vectors, 0) for n in range(len(LEVELS) + 1)]
        self.length = np.linalg.norm(size, axis=1)
        # Length of what the later segments hold, a little more than that for rounding.
        rest = [np.linalg.norm(np.where(level > n, size, 0), axis=1) for n in range(len(LEVELS) + 1)]
        self.rest = [np.where(length > 0, length * 1.001 + 1, 0) for length in rest]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query row, id and score of every vector that may be among a query's k best.

        ``floor`` has a score per query below which no vector is of interest.
        """
        width = min(queries.shape[1], self.vectors.shape[1])
        queries = queries[:, :width]
        length = np.linalg.norm(queries.astype(np.float64), axis=1)
        number = _exact_type(length.max(initial=0) * self.length.max(initial=0))
        queries = queries.astype(number)
        own = np.nonzero(query_ids[:, None] == self.ids)
        scores = np.zeros((len(query_ids), len(self.ids)), number)
        scores[own] = -np.inf
        for n, (segment, rest) in enumerate(zip(self.segments, self.rest)):
            scores += queries @ segment[:, :width].T.astype(number)
            slack = np.outer(length, rest).astype(number)
            floor = np.maximum(floor, _reached(scores - slack, k))
            possible = scores + slack >= floor[:, None]
            possible[own] = False
            open_segments = len(self.segments) - n - 1
            if open_segments and np.count_nonzero(possible) * SINGLE_COST <= open_segments * possible.size:
                at, rows = np.nonzero(possible)
                return at, self.ids[rows], np.einsum("ij,ij->i", queries[at], self.vectors[rows, :width].astype(number))
        at, rows = np.nonzero(possible)
        return at, self.ids[rows], scores[at, rows]


def _exact_type(largest: float) -> type:
    """The fastest type that holds all integers up to ``largest`` with room for rounding."""
    return np.float32 if largest < 1 << 22 else np.float64 if largest < 1 << 51 else np.longdouble


def _reached(scores: np.ndarray, k: int) -> np.ndarray:
    """A score that at least k vectors reach, per query: the k-th best among the maxima of small groups."""
    groups = np.maximum.reduceat(scores, np.arange(0, scores.shape[1], max(1, scores.shape[1] // (8 * k))), axis=1)
    if groups.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(groups, -k, axis=1)[:, -k].astype(np.float64)


def _best(at: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best hits of each query, and each hit's rank from 0."""
    order = np.lexsort((ids, -scores, at))
    at, ids, scores = at[order], ids[order], scores[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    kept = rank < k
    return at[kept], ids[kept], scores[kept], rank[kept]


def _matrix(ids: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, np.int64).reshape(len(numbers), dims)


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, index = None, None
        # Of each query block: its ids and the best hits so far.
        best: dict[int, tuple[np.ndarray, tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block, ids, vectors, dims, asked, query_ids, queries, query_dims = (column[row].as_py() for column in batch.columns)
                if block != kept:
                    kept, index = block, ImpactIndex(*_matrix(ids, vectors, dims))
                numbers, wanted = _matrix(query_ids, queries, query_dims)
                floor = np.full(len(numbers), -np.inf)
                found = best.get(asked, (numbers, None))[1]
                if found:
                    last = found[3] == k - 1
                    floor[found[0][last]] = found[2][last]
                hits = index.search(numbers, wanted, k, floor)
                if found:
                    hits = tuple(np.concatenate(both) for both in zip(found, hits))
                best[asked] = numbers, _best(*hits, k)
        for numbers, (at, ids, scores, _) in best.values():
            columns = [numbers[at], ids, scores.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query: query_id, rank, vec_id and score.

    Both tables have the columns id and vector of :func:`integer_vectors`; a
    candidate with the query's own id is left out.  Query ids are unique.
    """
    number = F.monotonically_increasing_id()
    index = stored(vectors.mapInArrow(_blocks(INDEX_ROWS), _BLOCK).withColumn("block", number), "index")
    asked = queries.mapInArrow(_blocks(QUERY_ROWS), _BLOCK).select(
        number.alias("asked"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("dims").alias("query_dims")
    )
    # Every query block goes to every index block.
    both = index.crossJoin(stored(asked, "queries").hint("shuffle_replicate_nl"))
    hits = both.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k vectors of highest integer inner product with each vector whose id is divisible by ``every``."""
    vectors = integer_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("id") % every == 0), k)
