"""Benchmark passages inside documents, by a prefix-filtered set join.

An item's text is cut into windows of ten words, and a window is the set of its three-word
shingles.  A document that contains the window contains all of them, so the necessary prefix
in order of rarity is the rarest one: only places where a document has that shingle can hold
the window.  There, the shingle's place bounds where the window would start and end; it has
to fit into the document, and its words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.hashing import gram_hashes, word_hashes
from obsflow.llm.storage import saved

WINDOW = 10
SHINGLE = 3
FILTER_BITS = 22  # a filter of 512 KB, whatever the number of items

# Letters A-Z as lower case; every other ASCII sign but digits and letters parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def word_count(text: Column) -> Column:
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([len(words_of(t.as_py())) for t in texts], pa.int64())

    return count(text)


def shingles_of(words: list[bytes]) -> np.ndarray:
    """Hashes of the three-word shingles; a shorter text is one shingle of all its words, and
    its words and pairs are also looked up as such in documents."""
    return gram_hashes(word_hashes(words), min(SHINGLE, max(1, len(words)))).view(np.int64)


def item_windows(window: int):
    """Every window of every item: its words, and its shingles with their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows, shingles = [], [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                for start in range(max(1, len(words) - window + 1) if words else 0):
                    part = words[start:start + window]
                    ids.append(item)
                    windows.append([w.decode() for w in part])
                    shingles.append(shingles_of(part).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.list_(pa.string())),
                                              pa.array(shingles, pa.list_(pa.int64()))], ["item_id", "words", "shingles"])

    return run


def shingle_filter(hashes: DataFrame) -> Broadcast:
    """A bit array that has the cells of all given hashes set; fixed in size."""
    cells = hashes.select(F.pmod(F.col(hashes.columns[0]), F.lit(1 << FILTER_BITS)).cast("int").alias("cell")).distinct()
    bits = np.zeros(1 << FILTER_BITS, bool)
    for part in cells.groupBy(F.expr("cell div 65536")).agg(F.collect_list("cell").alias("cells")).toLocalIterator():
        bits[part["cells"]] = True
    return hashes.sparkSession.sparkContext.broadcast(np.packbits(bits))


def passing(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The places of hashes that the filter lets through."""
    cell = hashes & ((1 << FILTER_BITS) - 1)
    return np.flatnonzero(bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1)


def document_shingles(words: list[bytes], lengths: list[int]) -> Iterator[np.ndarray]:
    hashes = word_hashes(words)
    for length in lengths:
        yield gram_hashes(hashes, length).view(np.int64)


def count_shingles(wanted: Broadcast, lengths: list[int]):
    """How often documents hold the shingles that pass the filter, summed for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for text in batch.column(0):
                found += [s[passing(s, wanted.value)] for s in document_shingles(words_of(text.as_py()), lengths)]
            shingle, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(n)], ["shingle", "n"])

    return run


def probe_documents(prefixes: Broadcast, lengths: list[int], window: int):
    """Every place of a document that may hold a prefix, with the words around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, shingles, places, firsts, around = [], [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                for hashes in document_shingles(words, lengths):
                    for place in passing(hashes, prefixes.value).tolist():
                        first = max(0, place - window + 1)
                        keys.append(key)
                        shingles.append(hashes[place])
                        places.append(place)
                        firsts.append(first)
                        around.append([w.decode() for w in words[first:place + window]])
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), pa.array(shingles, pa.int64()), pa.array(places, pa.int32()),
                pa.array(firsts, pa.int32()), pa.array(around, pa.list_(pa.string()))], ["text_key", "prefix", "place", "first", "around"])

    return run


def find_benchmark_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which words of which documents occur in a window of ``window`` words of an item.

    An item of fewer words is one window; an item or document without words (NULL, empty)
    matches nothing.  Adds ``n_words``, ``n_hit`` (words inside any match) and ``item_ids``
    (matching items as text, sorted, each once), replacing columns so named; keeps all rows.
    """
    spark = documents.sparkSession
    cut = items.select(F.col(item_id).cast("string"), item_text).mapInArrow(
        item_windows(window), "item_id string, words array<string>, shingles array<long>")
    windows = saved(cut, "item-windows")
    lengths = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect())
    distinct = windows.dropDuplicates(["words"])
    placed = distinct.select("words", F.posexplode("shingles").alias("offset", "shingle"))
    keyed = documents.withColumn("_text_key", F.xxhash64(text))

    counts = (documents.select(text).mapInArrow(count_shingles(shingle_filter(placed.select("shingle")), lengths), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    rarest = saved(placed.join(counts, "shingle", "left").groupBy("words")
                   .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
                   .filter("rarest.n > 0").select("words", F.col("rarest.shingle").alias("prefix"), "rarest.offset"), "prefixes")

    probes = keyed.select("_text_key", text).mapInArrow(
        probe_documents(shingle_filter(rarest.select("prefix")), lengths, window),
        "text_key long, prefix long, place int, first int, around array<string>")
    start = F.col("place") - F.col("offset")
    fits = (start >= F.col("first")) & (start + F.size("words") <= F.col("first") + F.size("around"))
    inside = F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), F.size("words"))
    matches = saved(probes.join(rarest, "prefix").filter(fits).filter(inside == F.col("words"))
                    .select("text_key", start.alias("start"), "words").distinct(), "matches")

    hit = (matches.select("text_key", F.explode(F.sequence("start", F.col("start") + F.size("words") - 1)).alias("place"))
           .distinct().groupBy("text_key").agg(F.count("*").alias("_n_hit")))
    found = (matches.select("text_key", "words").distinct().join(windows.select("words", "item_id"), "words")
             .groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("_item_ids")))
    results = hit.join(found, "text_key").withColumnRenamed("text_key", "_text_key")
    return (keyed.withColumn("n_words", word_count(F.col(text))).join(results, "_text_key", "left")
            .withColumn("n_hit", F.coalesce("_n_hit", F.lit(0)).cast("long"))
            .withColumn("item_ids", F.coalesce("_item_ids", F.array().cast("array<string>")))
            .drop("_text_key", "_n_hit", "_item_ids"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every whole text of ``documents``, what it shares with the items of ``benchmark``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
