"""Importance resampling of documents towards a target distribution.

Texts are bags of hashed features: runs of one to three words.  A feature that is more
frequent in the target than in the documents adds to a document's weight.  Gumbel noise
on the weights turns the highest scores into a random draw in proportion to the weights.

A batch's texts are joined with a separator that is a token of its own, so one pass of a
regular expression finds the words of all of them.  The separators' places then tell by
binary search which text a word is in and which runs would cross from one into the next.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.storage import saved

BUCKETS = 10_000
LONGEST = 3  # words in a feature
MIN_WORDS = 20
PERCENT = 5
SEED = 42

SEPARATOR = b"\0"
# A-Z to lower case; a NUL inside a text separates words like other control characters.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\0", b"abcdefghijklmnopqrstuvwxyz ")
TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|\x00")
NO_WORD = re.compile(rb"[^0-9a-z\x80-\xff]")
BYTES_AT_ONCE = 1 << 20


def feature_buckets(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The buckets of all features, as ``length, text number, bucket`` in pieces of bounded size."""
    stream = SEPARATOR.join([*(t.translate(LOWER) for t in texts), b""])
    at, text, carried = 0, 0, []
    while at < len(stream):
        gap = NO_WORD.search(stream, at + BYTES_AT_ONCE)
        end = gap.start() if gap else len(stream)
        # The last words of the piece before begin runs that end in this one.
        tokens = carried + TOKEN.findall(stream, at, end)
        ends = np.flatnonzero(np.fromiter(map(SEPARATOR.__eq__, tokens), bool, len(tokens)))
        places = np.arange(len(tokens))
        texts_before = np.searchsorted(ends, places)
        next_end = np.append(ends, len(tokens))[texts_before]
        hashes = list(map(crc32, tokens))
        spaced = list(map(b" ".__add__, tokens))
        for length in range(1, LONGEST + 1):
            if length > 1:
                hashes = list(map(crc32, spaced[length - 1:], hashes))
            first = max(0, len(carried) - length + 1)
            starts = places[first:len(hashes)]
            inside = starts[next_end[starts] >= starts + length]
            found = np.fromiter(hashes, np.uint32, len(hashes))[inside] % BUCKETS
            yield length, text + texts_before[inside], found
        at = end
        carried = tokens[len(tokens) - min(len(tokens), LONGEST - 1):]
        text += int(np.searchsorted(ends, len(tokens) - len(carried)))


def encoded(texts: pa.Array) -> list[bytes]:
    return [(t.as_py() or "").encode() for t in texts]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, buckets in feature_buckets(encoded(batch.column(0))):
            totals += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])


def feature_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = texts.select(text).mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():  # one row for each bucket at most
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket is likelier in the target, as a smoothed logarithm."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.astype(float), target.astype(float))])


def weighed(text: Column, gains: np.ndarray) -> Column:
    """``n_words, n_features, weight`` of a text."""
    kind = "struct<n_words: bigint, n_features: bigint, weight: bigint>"

    @F.arrow_udf(kind)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = np.zeros((3, len(texts)), np.int64)
            for length, numbers, buckets in feature_buckets(encoded(texts)):
                found = np.bincount(numbers, minlength=len(texts))
                sums[0] += found if length == 1 else 0
                sums[1] += found
                sums[2] += np.bincount(numbers, gains[buckets], len(texts)).astype(np.int64)
            yield pa.StructArray.from_arrays([pa.array(x) for x in sums], ["n_words", "n_features", "weight"])

    return of(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the id and the seed alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, as if from the target's texts.

    Returns ``doc_id, n_features, weight, score, rank, n_words``, one row for each document;
    ``rank`` counts the drawn ones from the highest score, ties by id, and is NULL for others.
    NULL texts have no words.  Rows with a NULL id are weighed, but have no score and are not
    drawn; rows repeated under one id are drawn one by one.  Without target texts all weights
    come from the documents' own counts.
    """
    gains = bucket_gains(feature_counts(documents, text), feature_counts(target, text))
    found = documents.select(F.col(doc_id).alias("doc_id"), weighed(F.col(text), gains).alias("found")).select("doc_id", "found.*")
    scored = found.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    judged = saved(scored.withColumn("eligible", (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()), "weights")

    # Sorted by ranges over all tasks: a row's place is its place in its range after all ranges before it.
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    placed = saved(judged.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ranks")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("eligible").alias("eligible")).orderBy("part").collect()
    before, starts = 0, []
    for row in sizes:  # one row for each task of the sort
        starts.append((row.part, before))
        before += row.rows
    drawn = percent * sum(row.eligible for row in sizes) // 100
    offsets = documents.sparkSession.createDataFrame(starts, "part long, before long")
    place = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (placed.withColumn("part", part).join(F.broadcast(offsets), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"), "n_words"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw from ``documents`` towards the texts of ``benchmark``."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
