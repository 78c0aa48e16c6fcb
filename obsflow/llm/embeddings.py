"""Near-duplicate embeddings by cross-polytope hashing.

A hash turns a vector by a fast pseudo-random rotation (random signs and a Hadamard
transform, three times over) and takes the nearest corner of the cross-polytope: the largest
component and its sign.  A few hashes together name a bucket of one table.  Besides its own
bucket, a vector visits those of its nearest other corners, so few tables find nearly all
close pairs.  Vectors that share a bucket are compared by cosine, so no false link is left.

Pairs are never written out.  A task counts the links of each vector in its bucket, a pair
only in the first bucket that it shares, and passes on links that span what is connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.components import connected_components
from obsflow.llm.storage import saved

MIN_COSINE = 0.95
TABLES = 5
HASHES = 3  # hashes that name a bucket of one table together
PROBES = 4  # buckets that a vector visits in each table, its own included
BLOCK = 2048  # vectors compared with each other at once; fuller buckets are split
HASHED_AT_ONCE = 1024
SEED = 42


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Each row flipped by random signs and Hadamard-transformed, once for each row of ``signs``."""
    for flips in signs:
        vectors = vectors * flips
        half = 1
        while half < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), -1)
            half *= 2
    return vectors / np.sqrt(float(vectors.shape[1])) ** len(signs)


def bucket_numbers(vectors: np.ndarray) -> np.ndarray:
    """The buckets of unit vectors, an array of vectors by tables by probes.

    The probes of a table replace one of its corners by the next nearest, cheapest first.
    """
    n, width = vectors.shape
    size = max(2, 1 << max(0, width - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, size - width)))
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (TABLES, HASHES, 3, size))
    rows = np.arange(n)
    buckets = np.empty((n, TABLES, PROBES), np.int64)
    for table in range(TABLES):
        near, cost = [], []
        for flips in signs[table]:
            turned = rotated(padded, flips)
            corners = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            heights = np.abs(turned[rows[:, None], corners])
            corners = np.where(heights[:, :1] >= heights[:, 1:], corners, corners[:, ::-1])
            near.append(2 * corners + (turned[rows[:, None], corners] < 0))
            cost.append(np.abs(heights[:, 0] - heights[:, 1]))
        cheapest = np.argsort(np.stack(cost, axis=1), axis=1, kind="stable")
        for probe in range(PROBES):
            number = np.full(n, table, np.int64)
            for k in range(HASHES):
                moved = (cheapest[:, probe - 1] == k) if probe else np.zeros(n, bool)
                number = number * (2 * size) + np.where(moved, near[k][:, 1], near[k][:, 0])
            buckets[:, table, probe] = number
    return buckets


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of length one, padded with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    lengths = pa.compute.list_value_length(vectors).to_numpy()
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of very large and small numbers in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def place(width: int):
    """``node, vector`` to one row for each bucket that a vector visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, HASHED_AT_ONCE):
                part = batch.slice(start, HASHED_AT_ONCE)
                buckets = bucket_numbers(unit_rows(part.column(1), width))
                nodes = np.repeat(part.column(0).to_numpy(), TABLES * PROBES)
                yield pa.RecordBatch.from_arrays([pa.array(buckets.ravel()), pa.array(nodes)], ["bucket", "node"])

    return run


def first_met(bucket: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether ``bucket`` is the lowest that two vectors share, for rows of their buckets."""
    shared = (left[:, :, :, None] == right[:, :, None, :]).any(axis=3)
    return np.where(shared, left, np.iinfo(np.int64).max).min(axis=(1, 2)) == bucket


def cell_links(bucket: int, split: bool, parts: np.ndarray, copies: np.ndarray, vectors: np.ndarray, min_cosine: float):
    """Link counts of the vectors of one cell, and for each a vector that it is connected to.

    In a cell of a split bucket only vectors of different parts are compared.
    """
    n = len(vectors)
    close = np.triu(vectors @ vectors.T >= min_cosine, 1)
    if split:
        close &= parts[:, None] != parts
    a, b = np.nonzero(close)
    if not len(a):
        return np.zeros(n, np.int64), np.arange(n)
    buckets = bucket_numbers(vectors)
    new = np.concatenate([first_met(bucket, buckets[a[k:k + BLOCK]], buckets[b[k:k + BLOCK]]) for k in range(0, len(a), BLOCK)])
    a, b = a[new], b[new]
    counts = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    lowest, before = np.arange(n), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        low = np.minimum(lowest[a], lowest[b])
        np.minimum.at(lowest, a, low)
        np.minimum.at(lowest, b, low)
        lowest = lowest[lowest]
    return counts.astype(np.int64), lowest


def compare(width: int, min_cosine: float):
    """Links of each cell; rows come sorted by ``bucket, low, high``."""

    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket, low, high, part, node, copies = (rows.column(k).to_numpy() for k in range(6))
        vectors = unit_rows(rows.column(6).combine_chunks(), width)
        new_cell = (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        edges = np.concatenate([[0], np.flatnonzero(new_cell) + 1, [len(bucket)]])
        for start, end in zip(edges[:-1], edges[1:]):
            at = slice(start, end)
            counts, lowest = cell_links(bucket[start], low[start] != high[start], part[at], copies[at], vectors[at], min_cosine)
            linked = counts > 0
            if linked.any():
                nodes = node[at]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[lowest[linked]]), pa.array(counts[linked])], ["node", "other", "n_links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            # The last cell may go on in the next batch.
            keys = np.stack([held.column(k).to_numpy() for k in range(3)], axis=1)
            others = np.flatnonzero((keys != keys[-1:]).any(axis=1))
            whole = others[-1] + 1 if len(others) else 0
            if whole:
                yield from found(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield from found(held)

    return run


def usable(vector: Column) -> Column:
    """Not NULL, without NULL, NaN and infinite components, and not zero throughout."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group what is connected.

    Returns ``vec_id, n_links, component_id, kept``, one row for each input row: how many
    other rows it is linked with, the smallest id reachable, and whether that is its own.
    Hashing finds about 998 of 1000 pairs at a cosine of 0.95 and more of closer ones.
    Equal vectors are linked and compared as one.  NULL and zero vectors and those with a
    NULL, NaN or infinite component are linked with nothing; shorter vectors count as zero
    past their end.  Rows with a NULL id are linked like others and name no component; a
    component without any id has NULL and keeps its rows.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    classes = saved(rows.filter(usable(F.col("vector"))).groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                    .withColumn("node", F.monotonically_increasing_id()), "vectors")
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1

    placed = saved(classes.select("node", "vector").mapInArrow(place(width), "bucket long, node long"), "buckets")
    shared = placed.groupBy("bucket").count().filter("count > 1")
    parts = F.when(F.col("count") > BLOCK, F.ceil(2 * F.col("count") / BLOCK)).otherwise(1).cast("int")
    cells = (placed.join(shared.select("bucket", parts.alias("parts")), "bucket")
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("bucket", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "node"))
    filled = cells.join(classes.select("node", "copies", "vector"), "node").select("bucket", "low", "high", "part", "node", "copies", "vector")
    keys = ["bucket", "low", "high"]
    met = saved(filled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare(width, min_cosine), "node long, other long, n_links long"), "links")

    counts = met.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(met.select("node", "other").distinct())
    rooted = (classes.join(counts, "node", "left").join(components, "node", "left")
              .select("vector", "first_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.lit(True).alias("grouped"))
    return (rows.join(rooted.join(named, "root").select("vector", "n_links", "component_id", "grouped"), "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every row of ``embeddings``, whatever its label."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), vector="embedding")
