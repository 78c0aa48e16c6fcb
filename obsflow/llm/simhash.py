"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The Manhattan
distance of two such vectors is at most the number of differing bits, so fingerprints at
up to four bits lie within distance four.  The grid makes that range an equality: the axes
fall into seven groups, a distance of four touches four groups at most, and so every such
pair shares the cell of some three groups.  Pairs inside a cell are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from obsflow.llm.components import connected_components
from obsflow.llm.storage import saved

SHINGLE = 4
MAX_BITS = 4
HASH_SEED = 42
CELL_LIMIT = 50_000  # fingerprints compared in one piece; fuller cells are split
LOW_BITS = 0x5555555555555555
SHINGLES_AT_ONCE = 1 << 16


def shingle_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit SimHash of a text.

    Letters A-Z count as lower case, words end at ASCII white space, and shingles count as
    often as they occur.  A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shingle_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of(text)


def segment_counts(fingerprint: Column) -> Column:
    """The bit counts of the 32 two-bit segments, each in its segment's place."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(fingerprint.bitwiseXOR(shifted).bitwiseAND(F.lit(LOW_BITS)))


def grid_masks(max_bits: int) -> list[int]:
    """A mask over the segments for every three of the ``max_bits + 3`` groups of axes."""
    groups = np.array_split(np.arange(32), max_bits + 3)
    masks = [sum(3 << 2 * int(axis) for axis in group) for group in groups]
    return [a | b | c for a, b, c in combinations(masks, 3)]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what pairs at up to ``max_bits`` bits connect: one link at most
    for each fingerprint, found by searching outwards among those not reached yet."""
    left, right = [], []
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), at))
                right.append(found)
                reached.extend(found)
    return left, right


def linked_cells(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> np.ndarray:
    """Which cells (runs of ``prints``) may hold a linked pair: cells of up to 16 are compared
    throughout, in steps over all cells at once, and larger ones are taken as they are."""
    found = ends - starts > 16
    cell = np.repeat(np.arange(len(starts)), ends - starts)
    for step in range(1, 16):
        same = np.flatnonzero(cell[step:] == cell[:-step])
        if not len(same):
            break
        found[cell[same[np.bitwise_count(prints[same] ^ prints[same + step]) <= max_bits]]] = True
    return found


def link_cells(max_bits: int, limit: int | None):
    """Links between the fingerprints of each cell; rows come sorted by cell.

    A cell of more than ``limit`` rows gives those rows back, with no ``other``.
    """

    def batch(cells: np.ndarray, nodes: np.ndarray, others: np.ndarray | None) -> pa.RecordBatch:
        other = pa.nulls(len(nodes), pa.int64()) if others is None else pa.array(others.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(nodes.view(np.int64)), other], ["cell", "node", "other"])

    def linked(cells: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        ends = np.append(starts[1:], len(cells))
        left, right = [], []
        for k in np.flatnonzero(linked_cells(prints, starts, ends, max_bits)):
            a, b = spanning_links(prints[starts[k]:ends[k]], max_bits)
            left += a
            right += b
        if left:
            nodes = np.concatenate(left)
            yield batch(np.zeros(len(nodes), np.int64), nodes, np.concatenate(right))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cells, held, full = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for rows in batches:
            held_cells = np.concatenate([held_cells, rows.column(0).to_numpy()])
            held = np.concatenate([held, rows.column(1).to_numpy().view(np.uint64)])
            if not len(held):
                continue
            if limit and len(held) > limit and held_cells[0] == held_cells[-1]:
                full = held_cells[0]
            if full is not None:  # its rows go back, up to where the next cell begins
                end = np.searchsorted(held_cells, full, "right")
                yield batch(held_cells[:end], held[:end], None)
                held_cells, held = held_cells[end:], held[end:]
                full = None if len(held) else full
            if len(held):
                last = np.searchsorted(held_cells, held_cells[-1], "left")
                yield from linked(held_cells[:last], held[:last]) if last else ()
                held_cells, held = held_cells[last:], held[last:]
        if len(held):
            yield from linked(held_cells, held)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """Links (``node, other``) that connect all fingerprints at up to ``max_bits`` bits.

    ``prints`` holds distinct fingerprints.  A cell with more than ``cell_limit`` of them is
    dealt out by hash into parts, and every two parts are compared in a task of their own.
    """
    counts = segment_counts(F.col("fingerprint"))
    cells = F.array(*[F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(signed(mask)))) for k, mask in enumerate(grid_masks(max_bits))])
    schema = "cell long, node long, other long"
    placed = prints.select(F.explode(cells).alias("cell"), "fingerprint")
    links = saved(placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(link_cells(max_bits, cell_limit), schema), "links")

    full = links.filter("other is null")
    parts = full.groupBy("cell").agg(F.ceil(2 * F.count("*") / cell_limit).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts"))
    split = (full.join(parts, "cell").withColumn("own", own)
             .withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
             .select(F.xxhash64("cell", F.least("own", "with"), F.greatest("own", "with")).alias("cell"), "node"))
    rest = split.repartition("cell").sortWithinPartitions("cell").mapInArrow(link_cells(max_bits, None), schema)
    return links.filter("other is not null").union(rest).select("node", "other").distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of up to ``max_bits`` bits.

    Returns ``doc_id, fingerprint, component_id``, one row per input row; the component is
    the smallest id reachable.  NULL and empty texts have fingerprint 0 and are linked like
    any other.  Rows with a NULL id stay and take no part in naming their component, which is
    NULL if it holds no other rows.
    """
    marked = saved(documents.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(components, distinct["fingerprint"] == components["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Drop every document but the one with the smallest id from each group of near-duplicates.

    Keeps all columns.  Rows with a NULL id, and rows repeated under one id, stay.
    """
    dropped = near_duplicates(documents, shingle, max_bits).filter("doc_id != component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every whole text of ``documents``."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
