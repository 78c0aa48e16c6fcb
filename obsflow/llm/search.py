"""Exact top-k search by inner product with MaxScore.

A vector's components are its terms.  In each shard, a term's largest possible contribution
to a query is known.  The terms with the smallest bounds are non-essential while together
they cannot lift a vector to the k-th best score found so far: only the essential terms are
read for all vectors, and the others are probed for those that still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD = 4096
QUERY_BLOCK = 1024
PROBED_TOGETHER = 8


def top_of_shard(query: np.ndarray, terms: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of all vectors of a shard that may be among a query's k best there.

    ``terms`` holds one row for each component, over all vectors, so a row is a posting list.
    """
    bounds = np.maximum(query * terms.max(axis=1), query * terms.min(axis=1))
    order = np.argsort(-np.abs(query) * np.ptp(terms, axis=1), kind="stable")
    left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # the most that terms from each on can add
    alive = np.flatnonzero(ids != own)
    if len(alive) <= k:
        return ids[alive], query @ terms[:, alive]
    first = np.sort(query @ terms[:, alive[:16 * k]])
    threshold = first[-k] if len(first) >= k else np.iinfo(np.int64).min
    essential = int(np.searchsorted(-left, -threshold, "right")) if threshold > 0 else len(order)
    essential = min(max(essential, 1), len(order))
    scores = query[order[:essential]] @ terms[order[:essential]][:, alive]
    for start in range(essential, len(order), PROBED_TOGETHER):
        competing = scores + left[start] >= threshold
        alive, scores = alive[competing], scores[competing]
        some = order[start:start + PROBED_TOGETHER]
        scores = scores + query[some] @ terms[some][:, alive]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best]


def _packed(size: int):
    """Rows of vectors as blocks of up to ``size``, each one row of raw numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ids = part.column(0).to_numpy()
                vectors = part.column(1).to_pylist()
                width = max(map(len, vectors))
                filled = np.zeros((len(vectors), width), np.int64)
                for row, vector in zip(filled, vectors):
                    row[:len(vector)] = vector
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([filled.tobytes()])], ["ids", "vectors"])

    return run


def _unpacked(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids.as_py(), np.int64)
    return numbers, np.frombuffer(vectors.as_py(), np.int64).reshape(len(numbers), -1)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                ids, vectors = _unpacked(*row[:2])
                query_ids, queries = _unpacked(*row[2:])
                width = max(vectors.shape[1], queries.shape[1], 1)
                terms = np.ascontiguousarray(np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).T)
                queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
                found = [top_of_shard(query, terms, ids, own, k) for own, query in zip(query_ids, queries)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                    pa.array(np.concatenate([f[0] for f in found])),
                    pa.array(np.concatenate([f[1] for f in found]))], ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``vectors`` has ``vec_id`` and ``vector`` (``array<long>``).  Every row that ``is_query``
    marks is searched against all rows with another id.  Returns ``query_id, rank, vec_id,
    score``; ties go to the smaller id.  NULL ids and vectors and vectors with a NULL take no
    part; shorter vectors count as zero past their end.  Repeated rows are found repeatedly,
    and a query row that occurs twice is searched once.
    """
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    schema = "ids binary, vectors binary"
    shards = usable.select("vec_id", "vector").mapInArrow(_packed(SHARD), schema)
    # Queries are dealt into numbered blocks, and every shard meets every block once.
    queries = usable.filter(is_query).dropDuplicates(["vec_id"]).select("vec_id", "vector")
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    blocks = (queries.repartition(n_blocks, "vec_id").mapInArrow(_packed(QUERY_BLOCK), schema)
              .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))
    pairs = shards.crossJoin(blocks)
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vector: Column, scale: int) -> Column:
    """Components as whole numbers, ``floor(scale * x)``; NULL if one is NULL or not finite."""
    odd = F.exists(vector, lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every hundredth id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", scaled(F.col("embedding"), 1024).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 100 == 0)
