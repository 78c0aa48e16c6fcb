"""How document filters interact when they are applied one after another, in every order.

Which filters a document fails is a mask.  In lexicographic order, all orders that begin
alike are neighbours, so the orders in which a mask's documents leave at a given step are a
few runs of ranks.  Only the ends of these runs are written, with the number of documents,
and a running sum over the ranks gives the totals of every order: no order is tried out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from obsflow.llm.storage import saved

FILTERS = "ABCDE"  # too short, repetitive words, many capitals, markup signs, copy of an earlier text
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKUP = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
MEASURES = ["removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failures(text: str) -> int:
    """The mask of the filters that a text fails by itself: bit 0 for A up to bit 3 for D."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = [len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITAL_PERCENT * len(text), len(data.translate(None, MARKUP)) < len(data)]
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def judged(text: Column) -> Column:
    """The ``mask`` of failures and the ``digest`` of a text."""

    @F.arrow_udf("struct<mask: int, digest: binary>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [t.as_py() or "" for t in texts]
            yield pa.StructArray.from_arrays([pa.array(map(failures, values), pa.int32()), pa.array([xxh3_128_digest(v.encode()) for v in values], pa.binary())], ["mask", "digest"])

    return of(text)


def rank_intervals(n: int) -> Iterator[tuple[int, int, int, str, int]]:
    """``mask, step, rank, measure, sign``: where runs of orders begin (1) and end (-1).

    All orders that begin with the same ``step`` filters are one run of ranks.
    """
    for step in range(1, n + 1):
        width = factorial(n - step)
        for k, head in enumerate(permutations(range(n), step)):
            for mask in range(1, 1 << n):
                if mask >> head[-1] & 1:
                    earlier = any(mask >> f & 1 for f in head[:-1])
                    measures = ["redundant" if earlier else "removed"] + ["unique_fails"] * (mask == 1 << head[-1])
                    for measure in measures:
                        yield mask, step, k * width, measure, 1
                        yield mask, step, (k + 1) * width, measure, -1


def interval_ends(spark: SparkSession) -> DataFrame:
    """The ends of all runs, one row for each mask, step and rank at which a measure changes."""
    changes: dict[tuple[int, int, int], dict[str, int]] = {}
    for mask, step, rank, measure, sign in rank_intervals(len(FILTERS)):
        at = changes.setdefault((mask, step, rank), dict.fromkeys(MEASURES[:3], 0))
        at[measure] += sign
    rows = [(*key, *at.values()) for key, at in changes.items() if any(at.values())]
    return spark.createDataFrame(rows, "mask int, step int, rank int, removed int, redundant int, unique_fails int")


def audit_filters(documents: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """What each filter removes at each step of each order, for every part of the documents.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id, quality, toxic``.
    Returns ``part, filter_order, step, filter, kept`` and the measures; ``shapley`` sums what
    the step's filter removes over all orders.  NULL texts count as empty and NULL parts as
    an empty string.  A text is a copy if a smaller id has the same one; rows repeated under
    one id are no copies of each other, and rows with a NULL id are never copies.  An id
    labelled more than once is good or toxic if one of its labels says so.
    """
    spark = documents.sparkSession
    texts = saved(documents.select("doc_id", F.coalesce(part.cast("string"), F.lit("")).alias("part"), judged(F.col("text")).alias("found"))
                  .select("doc_id", "part", "found.*"), "judged-texts")
    firsts = texts.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), COPY).otherwise(0)
    counted = (texts.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
               .groupBy("part", F.col("mask").bitwiseOR(copy).alias("mask"))
               .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("n_toxic")))
    counted = saved(counted, "masks")

    ends = counted.join(F.broadcast(interval_ends(spark)), "mask").select(
        "part", "step", "rank", *[(F.col("n") * F.col(m)).alias(m) for m in MEASURES[:3]],
        (F.col("n_good") * F.col("removed")).alias("good_lost"), (F.col("n_toxic") * F.col("removed")).alias("toxic_lost"))
    orders = ["".join(order) for order in permutations(FILTERS)]
    every = spark.createDataFrame([(k, order) for k, order in enumerate(orders)], "rank int, filter_order string")
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    sizes = counted.groupBy("part").agg(F.sum("n").alias("documents"))
    zeros = sizes.select("part", steps, F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *[F.lit(0).cast("long").alias(m) for m in MEASURES])
    changes = ends.union(zeros.select(ends.columns)).groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in MEASURES])

    along_ranks = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    along_steps = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("part", "step", "rank", *[F.sum(m).over(along_ranks).alias(m) for m in MEASURES])
    return (totals.join(F.broadcast(every), "rank").join(sizes, "part")
            .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
            .withColumn("kept", F.col("documents") - F.sum("removed").over(along_steps))
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
            .select("part", "filter_order", "step", "kept", *MEASURES, "shapley", "filter"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters over ``documents``, by source."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return audit_filters(documents, spark.read.parquet(f"{folder}/labels.parquet"), F.col("source"))
