"""Byte-level BPE encoding and decoding with a public tokenizer file.

A text is split into pieces by the tokenizer's pattern; the symbols of a piece are merged
with a segment tree over the ranks of adjacent pairs.  The tree's root names the leftmost
pair of the lowest rank, each merge changes three leaves, and merging ends when no pair
in the tree can be merged.  A piece of n bytes so costs O(n log n), however long it is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The split pattern of byte-level BPE tokenizers of this family: contractions, then runs
# of letters, digits or other signs with at most one space before them, then white space.
# Python's classes count six Latin-1 number signs as letters, so these are named.
PIECES = re.compile(r" ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+|'(?:[stmd]|re|ve|ll)| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# From U+0558 on, Unicode versions differ in which code points are letters; texts with
# such characters, or with the control signs that only Python counts as white space, are
# split by the tokenizer's own pre-tokenizer.
OTHER_CLASSES = re.compile("[\x1c-\x1f\u0558-\U0010ffff]")
MAX_CACHED_PIECES = 500_000
SHORT_PIECE = 32  # bytes; shorter pieces are merged many at a time
CHARACTERS_AT_ONCE = 1_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(rest)}


def merge_pairs(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge adjacent symbols, lowest rank and then leftmost first, until none can be.

    ``merges`` maps a pair to its rank and the merged symbol.  A leaf holds
    ``rank * leaves + position``, so the smallest value in the tree is the next merge.
    """
    pairs = len(symbols) - 1
    if pairs < 1:
        return symbols
    leaves = 1 << (pairs - 1).bit_length()
    none = 1 << 62
    found = [merges.get(pair) for pair in zip(symbols, symbols[1:])]
    tree = [none] * leaves + [none if m is None else m[0] * leaves + i for i, m in enumerate(found)]
    tree += [none] * (2 * leaves - len(tree))
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    symbols = list(symbols)
    after, before = list(range(1, pairs + 2)), list(range(-1, pairs))
    while tree[1] != none:
        i = tree[1] % leaves
        j = after[i]
        symbols[i] = merges[symbols[i], symbols[j]][1]
        symbols[j] = -1
        k = after[i] = after[j]
        pair = None
        if k <= pairs:
            before[k] = i
            pair = merges.get((symbols[i], symbols[k]))
        changed = [(i, none if pair is None else pair[0] * leaves + i)]
        if j < pairs:
            changed.append((j, none))
        if i:
            h = before[i]
            pair = merges.get((symbols[h], symbols[i]))
            changed.append((h, none if pair is None else pair[0] * leaves + h))
        for leaf, value in changed:
            node = leaves + leaf
            if tree[node] == value:
                continue
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    return [s for s in symbols if s >= 0]


class PairTable:
    """The merges as sorted arrays: rank and merged symbol of many pairs at a time."""

    NONE = 1 << 40

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        pairs = np.array(list(merges), np.int64).reshape(-1, 2)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        ranked = np.array(list(merges.values()), np.int64).reshape(-1, 2)[order]
        self.keys, self.ranks, self.merged = keys[order], ranked[:, 0], ranked[:, 1]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's place in the arrays, and whether it can be merged."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, (self.keys[at] == keys) & (left >= 0) & (right >= 0)

    def values(self, left: np.ndarray, right: np.ndarray, leaf: np.ndarray, leaves: int) -> np.ndarray:
        at, found = self.find(left, right)
        return np.where(found, self.ranks[at] * leaves + leaf, self.NONE)


def leaves_for(length: int) -> int:
    """Leaves of a tree over the adjacent pairs of ``length`` symbols."""
    return 1 << max(length - 2, 0).bit_length()


def merge_many(pieces: list[list[int]], table: PairTable) -> list[tuple[int, ...]]:
    """:func:`merge_pairs` for many short pieces at once: one tree per row of an array."""
    leaves = leaves_for(max(map(len, pieces)))
    end = leaves + 1  # a place without a symbol, where every chain of neighbours stops
    symbols = np.full((len(pieces), end + 1), -1, np.int64)
    symbols[np.arange(end + 1) < np.array([len(p) for p in pieces])[:, None]] = [*chain.from_iterable(pieces)]
    after = np.tile(np.minimum(np.arange(1, end + 2), end), (len(pieces), 1))
    before = np.tile(np.arange(-1, end), (len(pieces), 1))
    tree = np.full((len(pieces), 2 * leaves), table.NONE, np.int64)
    tree[:, leaves:] = table.values(symbols[:, :leaves], symbols[:, 1:end], np.arange(leaves), leaves)
    for node in range(leaves - 1, 0, -1):
        np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
    row = np.arange(len(pieces))
    while len(row := row[tree[row, 1] != table.NONE]):
        i = tree[row, 1] % leaves
        j = after[row, i]
        symbols[row, i] = table.merged[table.find(symbols[row, i], symbols[row, j])[0]]
        symbols[row, j] = -1
        k, h = after[row, j], before[row, i]
        after[row, i], before[row, k] = k, i
        # Where there is no pair at j or before i, leaf i is written instead, and last.
        gone, previous = np.where(j < leaves, j, i), np.where(h >= 0, h, i)
        tree[row, leaves + gone] = table.NONE
        tree[row, leaves + previous] = table.values(symbols[row, h], symbols[row, i], previous, leaves)
        tree[row, leaves + i] = table.values(symbols[row, i], symbols[row, k], i, leaves)
        nodes = leaves + np.stack([i, gone, previous])
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[row, nodes] = np.minimum(tree[row, 2 * nodes], tree[row, 2 * nodes + 1])
    kept = symbols >= 0
    flat, ends = symbols[kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
    return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]


class BytePairCodec:
    """Encodes and decodes single texts with the vocabulary of a tokenizer file's text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        characters = byte_characters()
        self.byte_ids = [vocab[c] for c, _ in sorted(characters.items(), key=lambda x: x[1])]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(characters[c] for c in token) for token, i in vocab.items()
                            if token not in self.special}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")
        self.pre_tokenizer = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self.table = PairTable(self.merges)
        self.cache = self.special_ids()

    def special_ids(self) -> dict[str, tuple[int, ...]]:
        return {text: (i,) for text, i in self.special.items()}

    def pieces(self, text: str) -> list[str]:
        if OTHER_CLASSES.search(text):
            return [text[a:b] for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(text)]
        return PIECES.findall(text)

    def learn(self, pieces: set[str]) -> None:
        """Merge the given pieces and keep their ids."""
        short: dict[int, list[tuple[str, list[int]]]] = {}
        for piece in pieces:
            symbols = [self.byte_ids[b] for b in piece.encode()]
            if len(symbols) > SHORT_PIECE:
                self.cache[piece] = tuple(merge_pairs(symbols, self.merges))
            else:
                short.setdefault(leaves_for(len(symbols)), []).append((piece, symbols))
        for group in short.values():
            names, symbols = zip(*group)
            self.cache.update(zip(names, merge_many(symbols, self.table)))

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        pieces = [[p for part in self.special_pattern.split(text)
                   for p in ([part] if part in self.special else self.pieces(part))] for text in texts]
        distinct = set().union(*pieces)
        unknown = distinct - self.cache.keys()
        if len(self.cache) + len(unknown) > MAX_CACHED_PIECES:
            self.cache = self.special_ids()
            unknown = distinct - self.cache.keys()
        self.learn(unknown)
        return [np.fromiter(chain.from_iterable(map(self.cache.__getitem__, p)), np.int32) for p in pieces]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of token ids, working through some texts at a time to bound memory."""
        ids: list[np.ndarray] = []
        group: list[str] = []
        held = 0
        for text in texts:
            group.append(text.as_py() or "")
            held += len(group[-1])
            if held >= CHARACTERS_AT_ONCE:
                ids += self.encode_batch(group)
                group, held = [], 0
        ids += self.encode_batch(group)
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that form no valid UTF-8 become U+FFFD."""
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        tokens = self.token_bytes.__getitem__
        return pa.array([b"".join(map(tokens, values[a:b].tolist())).decode("utf-8", "replace")
                         for a, b in zip(offsets, offsets[1:])], pa.string())


@lru_cache(maxsize=1)
def codec_of(tokenizer_json: str) -> BytePairCodec:
    """One codec per Python worker, so that tasks share its cache of pieces."""
    return BytePairCodec(tokenizer_json)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextCodec:
    """Column functions that encode and decode text with one tokenizer file.

    The driver reads the file (a few megabytes, whatever the corpus) and broadcasts it.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as f:
            self.spec = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Token ids (``array<int>``) of a text; none for NULL and empty texts."""
        spec = self.spec

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = codec_of(spec.value)
            for texts in batches:
                yield codec.encode(texts)

        # So marked, the ids are computed once however many columns use them.
        return encode.asNondeterministic()(text)

    def encode_and_decode(self, text: Column) -> Column:
        """``token_ids`` and the ``decoded_text`` they stand for, from one pass over the text."""
        spec = self.spec

        @F.arrow_udf("token_ids array<int>, decoded_text string")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = codec_of(spec.value)
            for texts in batches:
                ids = codec.encode(texts)
                yield pa.StructArray.from_arrays([ids, codec.decode(ids)], ["token_ids", "decoded_text"])

        return both.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for; empty for NULL."""
        spec = self.spec

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = codec_of(spec.value)
            for rows in batches:
                yield codec.decode(rows)

        return decode.asNondeterministic()(ids)


def encode_documents(documents: DataFrame, tokenizer_path: str | None = None, text: str = "text") -> DataFrame:
    """Each document with its token ids and the text decoded from them.

    Adds ``token_ids`` and ``decoded_text`` (replacing columns so named) and keeps all
    rows, repeated ones included.  NULL and empty texts have no tokens and decode to
    the empty text.
    """
    coded = documents.withColumn("_coded", TextCodec(documents.sparkSession, tokenizer_path).encode_and_decode(F.col(text)))
    return coded.withColumns({c: F.col(f"_coded.{c}") for c in ("token_ids", "decoded_text")}).drop("_coded")


def token_digests(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Per document: its token count and SHA-256 digests of the ids and the decoded text."""
    encoded = encode_documents(documents.select("doc_id", "text"), tokenizer_path)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every whole text of ``documents``, decode it again and digest both."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"))
