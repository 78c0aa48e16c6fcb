"""Language-model scores of texts with a hidden Markov model.

The model emits words, each with its own probability in every state.  Its table of words
grows with the corpus and is never held whole: it is dealt out in parts by the words' hash,
while the texts are packed into blocks.  In each round of training a part sends every block
the rows of the words that occur there, and gets back how often each state emitted them.
Words are named by their places in these messages, so they travel only once.

Baum-Welch counts over whole texts train the model until their likelihood stops rising; the
scaled forward recursion then gives a text's exact likelihood.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from obsflow.fs import delete_own
from obsflow.llm.language import hash_part
from obsflow.llm.storage import saved, written

STATES = 8
MIN_GAIN = 0.01  # log10 of likelihood for each training token; training ends when a round brings less
SMOOTHING = 100.0
BLOCK_TOKENS = 4_000_000
PORTION_TOKENS = 1_000_000  # tokens that the model reads at a time; a longer text is read alone
PART_WORDS = 500_000  # words in the messages of one part, repeated ones included
END = b""  # the token after a text's last word; no word is empty


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end token."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def first_states(tokens: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The state each text is dealt to at first, by its word of highest hash: texts that share
    many words often share that one, and copies always do.  The end token's hash is zero."""
    return np.maximum.reduceat(hashes[tokens], starts) % STATES


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts by word and state with eight significant bits each, in two bytes."""
    return ((np.ascontiguousarray(counts, np.float32).view(np.uint32) + 0x8000) >> 16).astype(np.uint16).tobytes()


def unpacked_counts(data: bytes) -> np.ndarray:
    return (np.frombuffer(data, np.uint16).astype(np.uint32) << 16).view(np.float32).reshape(-1, STATES)


def packed_tokens(tokens: np.ndarray) -> bytes:
    """Compressed numbers, first the low bytes of all, then the next ones."""
    planes = tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def unpacked_tokens(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def block_schema(others: StructType) -> StructType:
    plain = StructType.fromDDL("block long, lengths array<int>, states array<int>, tokens binary, words array<binary>, hashes binary")
    return StructType([*plain, *StructType().add("others", ArrayType(others))])


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (``row, text, others``) in blocks, named by their first row: each text's length, first
    state and other columns, all tokens as places in the block's list of words, and the words."""
    texts: list[np.ndarray] = []
    others: list[pa.Array] = []
    places: dict[bytes, int] = defaultdict(count().__next__)
    name = held = 0

    def block() -> pa.RecordBatch:
        tokens, sizes = np.concatenate(texts), np.array([len(t) for t in texts], np.int32)
        hashes = np.fromiter(map(crc32, places), np.uint32, len(places))
        lists = [pa.array(sizes), pa.array(first_states(tokens, np.cumsum(sizes) - sizes, hashes), pa.int32()), pa.array(places, pa.binary()), pa.concat_arrays(others)]
        lengths, states, words, rest = (pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)
        return pa.RecordBatch.from_arrays(
            [pa.array([name]), lengths, states, pa.array([packed_tokens(tokens)]), words, pa.array([hashes.tobytes()]), rest],
            ["block", "lengths", "states", "tokens", "words", "hashes", "others"])

    for batch in batches:
        begun = 0
        for k, text in enumerate(batch.column(1)):
            if not texts:
                name = batch.column(0)[k].as_py()
            words = tokens_of(text.as_py())
            texts.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
            held += len(words)
            if held >= BLOCK_TOKENS:
                others.append(batch.column(2)[begun:k + 1])
                yield block()
                texts, others, held, begun = [], [], 0, k + 1
                places = defaultdict(count().__next__)
        if begun < batch.num_rows:
            others.append(batch.column(2)[begun:])
    if texts:
        yield block()


def in_portions(tokens: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts in portions that need little memory at a time, those of like length together:
    which texts they are, their tokens and their lengths."""
    order = np.argsort(-lengths, kind="stable")
    portion = np.empty(len(lengths), np.int64)
    portion[order] = np.cumsum(lengths[order], dtype=np.int64) // PORTION_TOKENS
    for k in np.unique(portion):
        chosen = portion == k
        yield chosen, tokens[np.repeat(chosen, lengths)], lengths[chosen]


def in_steps(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts ordered by their place in the text, how many texts reach each
    place, and the order of the texts, longest first, so that those still running come first."""
    order = np.argsort(-lengths, kind="stable")
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    stepped = np.empty_like(tokens)
    stepped[(np.cumsum(running) - running)[place] + np.repeat(rank, lengths)] = tokens
    return stepped, running, order


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # by state
    moves: np.ndarray  # from state, to state
    emissions: np.ndarray  # by word of a block, state

    def in_single_precision(self) -> HiddenMarkovModel:
        return HiddenMarkovModel(*(x.astype(np.float32) for x in (self.start, self.moves, self.emissions)))

    def forward(self, stepped: np.ndarray, running: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """The scaled forward recursion over all texts at once: for each step its tokens, the
        chance of each state after them, and their probabilities given all before."""
        state, at, ones = None, 0, np.ones_like(self.start)
        for n in running.tolist():
            step = slice(at, at + n)
            state = (self.start if state is None else state[:n] @ self.moves) * self.emissions.take(stepped[step], axis=0)
            scale = state @ ones  # much faster than a sum over so short rows
            state /= scale[:, None]
            yield step, state, scale
            at += n

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 of each text's probability."""
        out = np.empty(len(lengths))
        for chosen, some, sizes in in_portions(tokens, lengths):
            stepped, running, order = in_steps(some, sizes)
            logs, found = np.zeros(len(sizes)), np.empty(len(sizes))
            for _, _, scale in self.forward(stepped, running):
                logs[:len(scale)] += np.log10(scale)
            found[order] = logs
            out[chosen] = found
        return out

    def expected_counts(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Baum-Welch counts of first states, moves and emissions over whole texts, and log10 of
        the texts' likelihood."""
        first, moves, emitted, likelihood = np.zeros(len(self.start)), np.zeros(self.moves.shape), np.zeros(self.emissions.shape[::-1]), 0.0
        for _, some, sizes in in_portions(tokens, lengths):
            stepped, running, _ = in_steps(some, sizes)
            chances, scales = np.empty((len(some), len(self.start)), self.emissions.dtype), np.empty(len(some), self.emissions.dtype)
            for step, state, scale in self.forward(stepped, running):
                chances[step], scales[step] = state, scale
            at = len(some)
            backward = np.ones((len(sizes), len(self.start)), self.emissions.dtype)
            for n, before in zip(running[:0:-1].tolist(), running[-2::-1].tolist()):
                step, earlier = slice(at - n, at), slice(at - n - before, at - n - before + n)
                ahead = backward[:n] * self.emissions.take(stepped[step], axis=0) / scales[step, None]
                moves += chances[earlier].T @ ahead
                chances[step] *= backward[:n]  # now the chance of each state, given the whole text
                backward[:n] = ahead @ self.moves.T
                at -= n
            chances[:at] *= backward[:at]
            for k in range(len(self.start)):
                emitted[k] += np.bincount(stepped, chances[:, k], len(self.emissions))
            first += chances[:at].sum(axis=0, dtype=np.float64)
            likelihood += float(np.log10(scales).sum(dtype=np.float64))
        return first, moves * self.moves, emitted.T, likelihood


def listed(block: pa.Table, name: str) -> pa.Array:
    """The elements of a list column of a block's one row."""
    return block[name].combine_chunks().flatten()


class Block:
    """The texts of a block, and which part of the table of words holds each of its words."""

    def __init__(self, row: pa.Table, parts: int) -> None:
        self.name = row["block"][0].as_py()
        self.lengths = listed(row, "lengths").to_numpy()
        self.trains = listed(row, "trains").fill_null(False).to_numpy(zero_copy_only=False)
        self.tokens = unpacked_tokens(row["tokens"][0].as_py(), int(self.lengths.sum()))
        part = np.frombuffer(row["hashes"][0].as_py(), np.uint32) % parts
        self.size = len(part)
        self.by_part = np.argsort(part, kind="stable")
        self.bounds = np.searchsorted(part[self.by_part], np.arange(parts + 1))

    def places(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each part that holds words of this block, with their places here."""
        for part in np.flatnonzero(np.diff(self.bounds)).tolist():
            yield part, self.by_part[self.bounds[part]:self.bounds[part + 1]]

    def training(self) -> tuple[np.ndarray, np.ndarray]:
        return self.tokens[np.repeat(self.trains, self.lengths)], self.lengths[self.trains]


@dataclass
class Parameters:
    """What all blocks share of a model: a few numbers for each state, and totals of training."""

    start: np.ndarray
    moves: np.ndarray
    totals: np.ndarray  # expected tokens by state
    tokens: int
    distinct: int
    parts: int

    def of_block(self, block: Block, sent: pa.Table) -> tuple[HiddenMarkovModel, np.ndarray, np.ndarray]:
        """The model for the words of a block, with their training counts and unigram
        probabilities.  A state's counts are smoothed by a share of one for each word and one
        unknown word, and by the unigram probabilities."""
        n, counts = np.zeros(block.size, np.int64), np.zeros((block.size, STATES))
        places = dict(block.places())
        for part, some_n, some_counts in zip(*(sent[name].to_pylist() for name in ("part", "n", "counts"))):
            n[places[part]] = np.frombuffer(some_n, np.int64)
            counts[places[part]] = unpacked_counts(some_counts)
        unigram = (n + 1) / (self.tokens + self.distinct + 1)
        counts += 1 / STATES
        counts += SMOOTHING * unigram[:, None]
        counts /= self.totals + (self.distinct + 1) / STATES + SMOOTHING
        return HiddenMarkovModel(self.start, self.moves, counts), n, unigram


OFFER_SCHEMA = "part int, block long, words array<binary>, dealt binary"


def offer_words(parts: int):
    """What each part is to hold of a block: the words, and how often each occurs in the training
    texts dealt to each state."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(k, 1)])
                block, words = Block(row, parts), listed(row, "words")
                state = np.repeat(np.where(block.trains, listed(row, "states").to_numpy(), STATES), block.lengths)
                dealt = np.bincount(state * block.size + block.tokens, minlength=(STATES + 1) * block.size).reshape(STATES + 1, -1)[:STATES].T
                for part, places in block.places():
                    yield pa.RecordBatch.from_pylist([{"part": part, "block": block.name, "words": words.take(pa.array(places)).to_pylist(),
                                                       "dealt": dealt[places].astype(np.int32).tobytes()}],
                                                     pa.schema({"part": pa.int32(), "block": pa.int64(), "words": pa.list_(pa.binary()), "dealt": pa.binary()}))

    return run


PART_SCHEMA = "part int, blocks array<long>, sizes array<int>, places binary, n binary, counts binary, totals array<double>"


def part_row(part: int, blocks: list[int], sizes: list[int], places: bytes, n: bytes, counts: np.ndarray) -> pa.Table:
    """A part of the table of words: each word's training count and expected count in each state,
    and for each block the places here of the words it asks for.  The totals are those of the
    states, of tokens and of distinct words."""
    data, known = packed_counts(counts), np.frombuffer(n, np.int64)
    totals = [*unpacked_counts(data).sum(axis=0, dtype=np.float64).tolist(), float(known.sum()), float(np.count_nonzero(known))]
    kinds = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.float64())]
    names = ["part", "blocks", "sizes", "places", "n", "counts", "totals"]
    return pa.table([pa.array([x], kind) for x, kind in zip([part, blocks, sizes, places, n, data, totals], kinds)], names)


def first_part(offers: pa.Table) -> pa.Table:
    """Number the words that blocks offer.  Half of a word's count goes to the states its texts
    were dealt to, half to all alike."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    places = [np.fromiter(map(numbers.__getitem__, words.as_py()), np.int32, len(words)) for words in offers["words"]]
    dealt = np.zeros((len(numbers), STATES), np.int64)
    for at, counts in zip(places, offers["dealt"].to_pylist()):
        dealt[at] += np.frombuffer(counts, np.int32).reshape(-1, STATES)
    n = dealt.sum(axis=1)
    return part_row(offers["part"][0].as_py(), offers["block"].to_pylist(), [len(p) for p in places], np.concatenate(places).tobytes(), n.tobytes(),
                    dealt / 2 + n[:, None] / (2 * STATES))


def places_by_block(part: dict) -> Iterator[tuple[int, np.ndarray]]:
    return zip(part["blocks"], np.split(np.frombuffer(part["places"], np.int32), np.cumsum(part["sizes"])[:-1]))


def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each part to each block the rows of its words."""
    for batch in batches:
        for part in batch.to_pylist():
            n, counts = np.frombuffer(part["n"], np.int64), np.frombuffer(part["counts"], np.uint16).reshape(-1, STATES)
            for block, places in places_by_block(part):
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part["part"]], pa.int32()), pa.array([n[places].tobytes()]),
                                                  pa.array([counts[places].tobytes()])], ["holder", "part", "n", "counts"])


COUNT_SCHEMA = "part int, block long, counts binary, shared array<double>"


def count_block(parameters: Parameters):
    """The Baum-Welch counts of a block's training texts: a row for each part of the table of words,
    and one without a part for first states, moves and the texts' likelihood."""

    def run(row: pa.Table, sent: pa.Table) -> pa.Table:
        block = Block(row, parameters.parts)
        model = parameters.of_block(block, sent)[0].in_single_precision()
        start, moves, emitted, likelihood = model.expected_counts(*block.training())
        parts, counts = zip(*((part, packed_counts(emitted[places])) for part, places in block.places()))
        return pa.table([pa.array([*parts, None], pa.int32()), pa.array([block.name] * (len(parts) + 1)), pa.array([*counts, None], pa.binary()),
                         pa.array([None] * len(parts) + [[*start, *moves.ravel(), likelihood]], pa.list_(pa.float64()))],
                        ["part", "block", "counts", "shared"])

    return run


def sum_counts(part: pa.Table, counted: pa.Table) -> pa.Table:
    """A part of the table of words with the expected counts that the blocks found."""
    old = part.to_pylist()[0]
    found = dict(zip(counted["block"].to_pylist(), counted["counts"].to_pylist()))
    counts = np.zeros((len(old["n"]) // 8, STATES))
    for block, places in places_by_block(old):
        counts[places] += unpacked_counts(found[block])
    return part_row(*(old[name] for name in ("part", "blocks", "sizes", "places", "n")), counts)


def score_block(parameters: Parameters):
    """The other columns and the scores of all texts of a block."""

    def run(row: pa.Table, sent: pa.Table) -> pa.Table:
        block = Block(row, parameters.parts)
        model, n, unigram = parameters.of_block(block, sent)
        starts = np.cumsum(block.lengths) - block.lengths
        return pa.table([listed(row, "others"), pa.array(block.lengths, pa.int64()), pa.array(np.add.reduceat((n > 0)[block.tokens].astype(np.int64), starts)),
                         pa.array(np.add.reduceat(np.log10(unigram)[block.tokens], starts)), pa.array(model.log_likelihoods(block.tokens, block.lengths))],
                        ["others", "n_tokens", "n_known", "base_score", "score"])

    return run


def with_words(blocks: DataFrame, parts: DataFrame, run, schema: str | StructType, *columns: str) -> DataFrame:
    """Apply a function to each block and what the parts of the table of words send it."""
    sent = parts.drop("totals").mapInArrow(send_words, "holder long, part int, n binary, counts binary")
    rows = blocks.select("block", "lengths", F.col("others._trains").alias("trains"), "tokens", "hashes", *columns)
    return rows.groupBy("block").cogroup(sent.groupBy("holder")).applyInArrow(run, schema)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each query's shuffle files when it ends, not at some later garbage
    collection: every round of training shuffles the packed texts again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def summed(lists: DataFrame, name: str) -> np.ndarray:
    """The sums of a list column's elements by place."""
    return np.array([r.total for r in lists.select(F.posexplode(name)).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()])


def train(blocks: DataFrame) -> tuple[Parameters, DataFrame]:
    """Fit the model to the training texts of all blocks.  Returns what the states share and the
    parts of the table of words."""
    spark = blocks.sparkSession
    n_words = blocks.agg(F.sum(F.size("words"))).first()[0] or 0
    n_parts = 1 + n_words // PART_WORDS
    offers = blocks.select("block", "lengths", "states", F.col("others._trains").alias("trains"), "tokens", "words", "hashes").mapInArrow(offer_words(n_parts), OFFER_SCHEMA)
    parts, path = written(offers.groupBy("part").applyInArrow(first_part, PART_SCHEMA), "words")
    totals = summed(parts, "totals") if n_words else np.zeros(STATES + 2)
    stay = 0.9
    parameters = Parameters(np.full(STATES, 1 / STATES), np.full((STATES, STATES), (1 - stay) / STATES) + stay * np.eye(STATES),
                            totals[:STATES], int(totals[STATES]), int(totals[STATES + 1]), n_parts)
    before, rising = -np.inf, parameters.tokens > 0
    while rising:
        counted, counted_path = written(with_words(blocks, parts, count_block(parameters), COUNT_SCHEMA), "word-counts")
        shared = summed(counted.filter("part is null"), "shared")
        start, moves = shared[:STATES] + 1 / STATES, shared[STATES:-1].reshape(STATES, STATES) + 1 / STATES
        old_path = path
        parts, path = written(parts.groupBy("part").cogroup(counted.filter("part is not null").groupBy("part")).applyInArrow(sum_counts, PART_SCHEMA), "words")
        for used in (old_path, counted_path):  # the new table holds all that is needed of them
            delete_own(spark, used)
        parameters = Parameters(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), summed(parts, "totals")[:STATES],
                                parameters.tokens, parameters.distinct, n_parts)
        rising = shared[-1] - before > MIN_GAIN * parameters.tokens
        before = shared[-1]
    return parameters, parts


def packed_texts(documents: DataFrame, is_training: Column, text: str, *without: str) -> DataFrame:
    """All texts in blocks, with the other columns but those named."""
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in (text, *without)]
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"), F.struct(*kept, is_training.alias("_trains")).alias("others"))
    return saved(rows.mapInArrow(pack_blocks, block_schema(rows.schema["others"].dataType)), "blocks")


def score_texts(documents: DataFrame, is_training: Column, text: str = "text") -> DataFrame:
    """Score every text by a model of the texts that ``is_training`` marks.

    Adds ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (add-one unigram) and ``score`` (the model), both log10 probabilities,
    in place of ``text`` and of columns so named, and keeps all rows.  A NULL or empty text is its end token
    alone.  Without training texts every token is unknown.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    with shuffles_dropped(documents.sparkSession):
        blocks = packed_texts(documents, is_training, text, *new)
        parameters, parts = train(blocks)
    others = blocks.schema["others"].dataType.elementType
    schema = StructType([*StructType().add("others", others), *StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")])
    scores = with_words(blocks, parts, score_block(parameters), schema, "others")
    return scores.withColumn("train_tokens", F.lit(parameters.tokens).cast("long")).select("others.*", *new).drop("_trains")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every whole text of ``documents`` from the six sevenths not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (hash_part("doc_id", 7) == 2).alias("held_out"))
    return score_texts(documents, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
