"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds those of its
letters, each rotated by its place, by elementwise multiplication; a text bundles its
n-grams' vectors by addition, and a language the texts known to be in it.  A text has the
language whose prototype it has the largest cosine with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
GRAM = 3
UNKNOWN = "und"
MAX_CACHED_GRAMS = 30_000
LETTERS_AT_ONCE = 1_000_000


class Encoder:
    """Turns texts into vectors; keeps the vectors of grams met before."""

    def __init__(self) -> None:
        self.is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
        self.letters: dict[int, np.ndarray] = {}
        self.reset()

    def reset(self) -> None:
        self.rows: dict[int, int] = {}
        self.vectors = np.empty((MAX_CACHED_GRAMS, DIMENSIONS), np.int8)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)
        return self.letters[code]

    def bind(self, gram: int) -> np.ndarray:
        """The vector of a gram given as one number of 21 bits for each letter."""
        bound = np.ones(DIMENSIONS, np.int8)
        for place in range(GRAM):
            bound *= np.roll(self.letter(gram >> 21 * place & 0x1FFFFF), place)
        return bound

    def grams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The distinct grams of a text and their counts; other signs than letters only part words."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        codes = np.where(self.is_letter[codes], codes, 0)
        codes = np.concatenate([[0], codes[(codes > 0) | np.append(codes[1:] > 0, False)], [0]])
        if not codes.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.unique(sum(codes[k:len(codes) - GRAM + 1 + k] << 21 * k for k in range(GRAM)), return_counts=True)

    def vector(self, text: str | None) -> np.ndarray | None:
        """The unit vector of a text, or None without a letter."""
        total = np.zeros(DIMENSIONS, np.float32)
        for start in range(0, len(text or ""), LETTERS_AT_ONCE):
            grams, counts = self.grams(text[start:start + LETTERS_AT_ONCE])
            for part in range(0, len(grams), MAX_CACHED_GRAMS):
                total += self.bundle(grams[part:part + MAX_CACHED_GRAMS].tolist(), counts[part:part + MAX_CACHED_GRAMS])
        length = np.linalg.norm(total)
        return total / length if length else None

    def bundle(self, grams: list[int], counts: np.ndarray) -> np.ndarray:
        new = [g for g in grams if g not in self.rows]
        if len(self.rows) + len(new) > MAX_CACHED_GRAMS:
            self.reset()
            new = grams
        for gram in new:
            self.vectors[len(self.rows)] = self.bind(gram)
            self.rows[gram] = len(self.rows)
        return counts.astype(np.float32) @ self.vectors[[self.rows[g] for g in grams]].astype(np.float32)


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of a partition's text vectors for each language, in thousandths."""
    encoder, sums = Encoder(), {}
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            vector = encoder.vector(text.as_py())
            if vector is not None:
                sums[language] = sums.get(language, 0) + np.rint(1000 * vector).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.int64()))], ["language", "bundle"])


class LanguageModel:
    """Prototype vectors of some languages (a few kilobytes each)."""

    def __init__(self, languages: list[str], prototypes: np.ndarray):
        self.languages, self.prototypes = languages, prototypes

    def predict(self, text: Column) -> Column:
        """A struct of the text's ``language`` and its cosine, ``score``, from 0 to 1.

        NULL texts and texts without a letter are ``und`` with score 0, as is every text
        if no language was learned.  Ties go to the language first in alphabetical order.
        """
        languages, prototypes = self.languages, self.prototypes

        @F.arrow_udf("language string, score double")
        def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder()
            for texts in batches:
                names, scores = [], []
                for text in texts:
                    vector = encoder.vector(text.as_py())
                    cosines = prototypes @ vector if vector is not None and languages else np.zeros(0)
                    names.append(languages[int(cosines.argmax())] if len(cosines) else UNKNOWN)
                    scores.append(float(min(1, max(0, cosines.max()))) if len(cosines) else 0.0)
                yield pa.StructArray.from_arrays([pa.array(names), pa.array(scores)], ["language", "score"])

        return predicted.asNondeterministic()(text)


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Bundle all labelled texts into one prototype for each language.

    Rows with a NULL language, or a text without letters, teach nothing.
    """
    bundles = labelled.filter(F.col(language).isNotNull()).select(language, text).mapInArrow(_bundles, "language string, bundle array<long>")
    sums = (bundles.select("language", F.posexplode("bundle").alias("place", "value"))
            .groupBy("language", "place").agg(F.sum("value").alias("value"))
            .groupBy("language").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("values")).collect())
    sums.sort(key=lambda row: row["language"])
    vectors = np.array([[v["value"] for v in row["values"]] for row in sums], np.float64).reshape(len(sums), DIMENSIONS)
    return LanguageModel([row["language"] for row in sums], vectors / np.maximum(1, np.linalg.norm(vectors, axis=1, keepdims=True)))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for NULL."""

    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], pa.bool_())

    return found(text)


def hash_part(key: str, parts: int) -> Column:
    """A fixed division of rows into parts by the CRC-32 of a key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every ``documents`` row from the three quarters not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", hash_part("doc_id", 4) == 2)
    model = learn_languages(documents.filter("not held_out"))
    judged = documents.select("doc_id", "held_out", model.predict(F.col("text")).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
