"""Removal of word passages that repeat anywhere in a corpus.

A window of consecutive words repeats if its word sequence also starts anywhere else.  Most
windows do not, so a Count-min sketch, filled per partition and merged, first gives an upper
bound of every window's count; only windows that it takes for repeated are then grouped
exactly.  The sketch holds few entries: each window is represented by its anchor, the gram
of ``GRAM`` words with the smallest hash inside it.  Equal windows have equal anchors at
different places, so an anchor occurs at least as often as its window does.

The exact pass sends back only windows that occur once after all.  Each has one row, so
neither a passage in a third of all documents nor a long document makes a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from obsflow.llm.hashing import gram_hashes, mix, running, word_hashes

WINDOW = 35
GRAM = 20
SKETCH_ROWS = 2
ROW_BITS = 27  # cells of a sketch row, as a power of two: 16 MB for each merged row
BLOCK_BITS = 20
CELLS_HELD = 4_000_000  # cells a task gathers before it hands them on


class Passages:
    """The words of a text as hashes, its windows and their anchors."""

    def __init__(self, text: str | None, window: int):
        self.window = window
        self.gram = min(GRAM, window)
        self.words = (text or "").encode().split()  # splits at ASCII white space only
        self.hashes = word_hashes(self.words)
        self.grams = gram_hashes(self.hashes, self.gram) if len(self.words) >= window else np.empty(0, np.uint64)

    def window_anchors(self) -> np.ndarray:
        """The anchor of each window."""
        return running(np.minimum, self.grams, self.window - self.gram + 1) if len(self.grams) else self.grams

    def anchors(self) -> np.ndarray:
        """Every place's gram that is the anchor of a window over it."""
        if not len(self.grams):
            return self.grams
        span = self.window - self.gram + 1
        edge = np.zeros(span - 1, np.uint64)
        return self.grams[self.grams == running(np.maximum, np.concatenate([edge, self.window_anchors(), edge]), span)]


def sketch_cells(anchors: np.ndarray, row: int) -> np.ndarray:
    return mix(anchors, 10 + row) >> np.uint64(64 - ROW_BITS)


def sketch_partition(window: int):
    """Count anchors in the partition's own sketch; hand it on as one row per block of cells."""

    def blocks(cells: list[np.ndarray]) -> pa.RecordBatch:
        held = np.concatenate(cells)
        # Twice is as good as often, so each cell is sent twice at most.
        cell, count = np.unique(held, return_counts=True)
        cell = np.repeat(cell, np.minimum(count, 2))
        block = cell >> np.uint64(BLOCK_BITS)
        names, starts = np.unique(block, return_index=True)
        offsets = (cell & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint32)
        parts = [p.tobytes() for p in np.split(offsets, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), pa.array(parts, pa.binary())], ["block", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held = [], 0
        for batch in batches:
            for text in batch.column(0):
                anchors = Passages(text.as_py(), window).anchors()
                if len(anchors):
                    cells += [sketch_cells(anchors, row) + np.uint64(row << ROW_BITS) for row in range(SKETCH_ROWS)]
                    held += SKETCH_ROWS * len(anchors)
                if held >= CELLS_HELD:
                    yield blocks(cells)
                    cells, held = [], 0
        if cells:
            yield blocks(cells)

    return run


def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partition sketches, which come sorted by block; keep a bit per cell that
    counts more than one."""

    def merged(block: int, counts: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(counts > 1, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([bits], pa.binary())], ["block", "bits"])

    current, counts = None, np.zeros(1 << BLOCK_BITS, np.uint8)
    for batch in batches:
        for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            if block != current:
                if current is not None:
                    yield merged(current, counts)
                current, counts = block, np.zeros(1 << BLOCK_BITS, np.uint8)
            cell, count = np.unique(np.frombuffer(cells.as_py(), np.uint32), return_counts=True)
            counts[cell] = np.minimum(counts[cell] + count, 2)
    if current is not None:
        yield merged(current, counts)


def repeated_anchor_sketch(documents: DataFrame, window: int, text: str) -> Broadcast:
    """The merged sketch of a corpus: bits of the cells that count more than one anchor.

    Its size is fixed (``SKETCH_ROWS * 2**ROW_BITS`` bits, 32 MB), whatever the corpus.  A
    fuller sketch lets more windows through to the exact pass and loses none.
    """
    parts = documents.select(text).mapInArrow(sketch_partition(window), "block int, cells binary")
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(merge_blocks, "block int, bits binary")
    sketch = np.zeros(SKETCH_ROWS << ROW_BITS >> 3, np.uint8)
    size = 1 << BLOCK_BITS >> 3
    for row in merged.toLocalIterator():
        sketch[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return documents.sparkSession.sparkContext.broadcast(sketch)


def maybe_repeated(passages: Passages, sketch: np.ndarray) -> np.ndarray:
    """For each window, whether the sketch takes it for repeated: all its cells count more than one."""
    anchors = passages.window_anchors()
    found = np.ones(len(anchors), bool)
    for row in range(SKETCH_ROWS):
        cells = sketch_cells(anchors, row) + np.uint64(row << ROW_BITS)
        found &= (sketch[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def candidate_windows(window: int, sketch: Broadcast):
    """One row per window taken for repeated: a 96-bit hash of its words, its text and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                passages = Passages(text.as_py(), window)
                places = np.flatnonzero(maybe_repeated(passages, sketch.value))
                if len(places):
                    key = text_key(text.as_py())
                    yield pa.RecordBatch.from_arrays([
                        pa.array(gram_hashes(passages.hashes, window, 2)[places].view(np.int64)),
                        pa.array(gram_hashes(passages.hashes, window, 4)[places].view(np.int64).astype(np.int32)),
                        pa.array(np.full(len(places), key)), pa.array(places.astype(np.int32)),
                    ], ["high", "low", "text_key", "place"])

    return run


def text_key(text: str) -> int:
    """What Spark's ``xxhash64`` gives for the text."""
    key = xxh64_intdigest(text, 42)
    return key - (key >> 63 << 64)


def covered_words(places: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which words lie in a window that starts at one of the places."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, places, 1)
    np.add.at(edges, places + window, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Drop every word covered by a window of ``window`` words that also starts elsewhere.

    Windows are judged on the given texts, not on what is left of them.  Adds ``kept_text``
    (the kept words joined by single spaces), ``n_words`` and ``n_removed``, replacing
    columns so named, and keeps all rows.  NULL and empty texts have no words and give the
    empty text.  Texts shorter than a window stay whole.  A repeated row counts as another
    place, so its long passages go from both rows.
    """
    sketch = repeated_anchor_sketch(documents, window, text)
    candidates = documents.select(text).mapInArrow(candidate_windows(window, sketch), "high long, low int, text_key long, place int")
    single = (candidates.groupBy("high", "low")
              .agg(F.count("*").alias("n"), F.min("text_key").alias("_text_key"), F.min("place").alias("place"))
              .filter("n = 1").groupBy("_text_key").agg(F.collect_list("place").alias("_single")))

    @F.arrow_udf("kept_text string, n_words long, n_removed long")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, singles in batches:
            kept, n_words, n_removed = [], [], []
            for value, once in zip(texts, singles):
                passages = Passages(value.as_py(), window)
                repeated = maybe_repeated(passages, sketch.value)
                repeated[once.as_py() or []] = False
                gone = covered_words(np.flatnonzero(repeated), len(passages.words), window)
                kept.append(b" ".join([w for w, g in zip(passages.words, gone.tolist()) if not g]).decode())
                n_words.append(len(gone))
                n_removed.append(int(gone.sum()))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                             ["kept_text", "n_words", "n_removed"])

    keyed = documents.withColumn("_text_key", F.xxhash64(text))
    judged = keyed.join(single, "_text_key", "left").withColumn("_result", remove.asNondeterministic()(F.col(text), F.col("_single")))
    return judged.withColumns({c: F.col(f"_result.{c}") for c in ("kept_text", "n_words", "n_removed")}).drop("_text_key", "_single", "_result")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every whole text of ``documents``, as counts and a digest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
