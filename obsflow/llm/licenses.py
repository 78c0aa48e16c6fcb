"""Which licence each file of a source tree is under.

Licence files are compared as a whole with the full texts of licences, and the lines of
all others with licence notices, by the cosine of sparse TF-IDF vectors.  A file without a
notice of its own has the licence of the nearest directory above it that holds a licence
file; if that file's licence is not recognised, it has none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, sqrt
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.contamination import words_of

LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.\w+)?$"
# Of these, a file named like source code (license.py) does not stop inheritance.
LICENSE_DOCUMENT = r"(?i)(^|/)(licen[cs]e|copying)(\.(txt|text|md|markdown|rst|html?))?$"
MIN_COSINE = 0.6
MIN_TEXT_COSINE = 0.8

GNU = [("GPL", "General Public License", ("1", "2", "3")), ("LGPL", "Lesser General Public License", ("2.1", "3")),
       ("LGPL", "Library General Public License", ("2",)), ("AGPL", "Affero General Public License", ("3",))]
CREATIVE_COMMONS = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]

# Usual notices of common licences, by SPDX identifier.
NOTICES = [
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1"),
    ("Apache-2.0", "Licensed under the Apache License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CDDL-1.0", "Licensed under the Common Development and Distribution License, Version 1.0"),
    ("EPL-1.0", "Made available under the terms of the Eclipse Public License, version 1.0"),
    ("EPL-2.0", "Made available under the terms of the Eclipse Public License, version 2.0"),
    ("ISC", "Licensed under the ISC License"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("GPL-1.0-or-later", "Licensed under the GNU General Public License"),
    ("LGPL-2.0-or-later", "Licensed under the GNU Lesser General Public License"),
    *[(f"{short}-{version if '.' in version else version + '.0'}", notice.format(name, version))
      for short, name, versions in GNU for version in versions for notice in (
          "Licensed under the GNU {}, version {}",
          "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License")],
    *[(f"CC-{kind}-4.0", f"Licensed under CC {kind}") for kind in CREATIVE_COMMONS],
    *[(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}") for kind in CREATIVE_COMMONS for version in ("2.0", "2.5", "3.0", "4.0")],
]
LICENSE_WORDS = {b"licence", b"licenced", b"license", b"licensed"}

# Licences whose text is, for a comparison of words, that of another with its name changed.
RENAMED = [
    ("AGPL-3.0", "GPL-3.0", "gnu general public", "gnu affero general public"),
    ("CC-BY-4.0", "CC-BY-SA-4.0", "sharealike", ""),
    ("CC-BY-NC-4.0", "CC-BY-SA-4.0", "sharealike", "noncommercial"),
    ("CC-BY-ND-4.0", "CC-BY-SA-4.0", "sharealike", "noderivatives"),
    ("CC-BY-NC-SA-4.0", "CC-BY-SA-4.0", "sharealike", "noncommercial-sharealike"),
    ("CC-BY-NC-ND-4.0", "CC-BY-SA-4.0", "sharealike", "noncommercial-noderivatives"),
]


def license_texts() -> list[tuple[str, str]]:
    """The full texts of common licences, in lower case, by SPDX identifier."""
    texts = {p.name.removesuffix(".txt"): p.read_text("utf-8").lower() for p in (Path(__file__).parent / "license_texts").glob("*.txt")}
    texts |= {name: texts[like].replace(old, new) for name, like, old, new in RENAMED}
    return sorted((name, without_holders(text)) for name, text in texts.items())


def without_holders(text: str | None) -> str:
    """A licence text without the lines that name who holds the copyright."""
    return "\n".join(line for line in (text or "").splitlines()
                     if not line.lower().lstrip(" \t*#/;-").startswith(("copyright (c)", "copyright \u00a9", "copyright 1", "copyright 2", "(c)", "\u00a9", "all rights reserved")))


class NoticeVectors:
    """TF-IDF vectors of notices, to compare single lines with, or of whole licence texts.

    A line is like a notice only if it has the notice's numbers, which are those of a version.
    In whole texts, words of no licence are names and do not count.
    """

    def __init__(self, notices: list[tuple[str, str]], files: int, files_with: dict[bytes, int], whole_texts: bool = False):
        self.files, self.files_with = files, files_with
        self.rare = 0.0 if whole_texts else log(files + 2)
        self.numbers = [set() if whole_texts else {w for w in words_of(text) if w.isdigit()} for _, text in notices]
        self.terms: dict[bytes, dict[int, float]] = {}
        self.names = [name for name, _ in notices]
        for k, (_, text) in enumerate(notices):
            weights, length = self.weigh(words_of(text))
            for word, weight in weights.items():
                self.terms.setdefault(word, {})[k] = weight / length

    def weigh(self, words: list[bytes]) -> tuple[dict[bytes, float], float]:
        """Each word's count times its inverse frequency, and the vector's length.  Words of no
        notice are taken as rare in lines."""
        weights = {w: n * (log((self.files + 2) / (self.files_with[w] + 1)) if w in self.files_with else self.rare)
                   for w, n in Counter(words).items()}
        return weights, sqrt(sum(x * x for x in weights.values())) or 1.0

    def closest(self, words: list[bytes], least: float) -> tuple[str | None, float]:
        """The notice most like some words; of equal ones the first named.  None if no cosine can
        reach ``least``, as with most lines: their words that are in notices weigh too little."""
        if self.terms.keys().isdisjoint(words):
            return None, 0.0
        weights, length = self.weigh(words)
        if sum(x * x for w, x in weights.items() if w in self.terms) < (0.99 * least * length) ** 2:
            return None, 0.0
        cosines: dict[int, float] = {}
        for word, weight in weights.items():
            for k, other in self.terms.get(word, {}).items():
                if self.numbers[k] <= weights.keys():
                    cosines[k] = cosines.get(k, 0.0) + weight * other / length
        if not cosines:
            return None, 0.0
        k = min(cosines, key=lambda k: (-cosines[k], self.names[k]))
        return self.names[k], min(cosines[k], 1.0)

    def best(self, text: str | None, least: float) -> tuple[str | None, float]:
        """The notice most like any line of a text, or any two to four lines with the word
        "license", since notices may be wrapped."""
        found: tuple[str | None, float] = (None, 0.0)
        lines = [words_of(line) for line in (text or "").splitlines()]
        for k, words in enumerate(lines):
            spans = [words]
            if not LICENSE_WORDS.isdisjoint(words):
                spans += [sum(lines[start:start + n], []) for n in (2, 3, 4) for start in range(max(0, k - n + 1), k + 1)]
            found = max(found, *(self.closest(span, least) for span in spans), key=lambda f: f[1])
        return found


def text_vectors() -> NoticeVectors:
    """Vectors of the full licence texts.  Words are weighed by how few licences use them, which
    is what tells licences and their versions apart."""
    texts = license_texts()
    return NoticeVectors(texts, len(texts), Counter(w for _, text in texts for w in set(words_of(text))), whole_texts=True)


def files_with_terms(terms: set[bytes]):
    """In how many files of a partition each term occurs; the empty term counts all files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(terms.intersection(words_of(text.as_py())))
            counts[b""] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    return run


def find_licenses(files: DataFrame, notices: list[tuple[str, str]] | None = None, min_cosine: float = MIN_COSINE,
                  path: str = "path", text: str = "text") -> DataFrame:
    """Add ``license``, its ``score`` and ``licensed_by`` to every file.

    ``licensed_by`` is the file's own path, or that of the licence file it inherits from.  All
    three are NULL where neither gives a licence.  Of several licence files in a directory
    the first by path that is recognised counts; if none is, nothing is inherited from farther up.  NULL and empty texts hold no notice, a NULL path inherits
    nothing, and all rows are kept.
    """
    notices = NOTICES if notices is None else notices
    terms = {w for _, notice in notices for w in words_of(notice)}
    counts = files.select(text).mapInArrow(files_with_terms(terms), "term string, n long").groupBy("term").agg(F.sum("n")).collect()
    frequencies = {r[0].encode(): r[1] for r in counts}
    total = frequencies.pop(b"", 0)
    known = {w: frequencies.get(w, 0) for w in terms}

    whole = files.sparkSession.sparkContext.broadcast(text_vectors())

    @F.arrow_udf("license string, score double")
    def notice(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vectors = NoticeVectors(notices, total, known)

        def judge(text: str | None, is_license: bool | None) -> tuple[str | None, float | None]:
            found = whole.value.closest(words_of(without_holders(text)), MIN_TEXT_COSINE) if is_license else (None, 0.0)
            if found[1] < MIN_TEXT_COSINE:
                found = vectors.best(text, min_cosine)
            return found if found[1] >= min_cosine else (None, None)

        for texts, are_licenses in batches:
            kept = [judge(t.as_py(), x.as_py()) for t, x in zip(texts, are_licenses)]
            yield pa.StructArray.from_arrays([pa.array([k[0] for k in kept], pa.string()), pa.array([k[1] for k in kept], pa.float64())], ["license", "score"])

    directory = F.regexp_replace(path, "/?[^/]*$", "")
    own = files.withColumns({"_own": notice.asNondeterministic()(F.col(text), F.col(path).rlike(LICENSE_FILE)), "_directory": directory})

    unrecognised = F.col("_own.license").isNull()
    holders = (own.filter(F.col(path).rlike(LICENSE_DOCUMENT) | (F.col(path).rlike(LICENSE_FILE) & ~unrecognised))
               .groupBy(F.col("_directory").alias("_above"))
               .agg(F.min(F.struct(unrecognised.alias("unrecognised"), F.col(path).alias("licensed_by"), "_own.license", "_own.score")).alias("_holder")))
    # Directories, not files, are joined with those above them, the root's name being empty.
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (files.select(directory.alias("_directory")).dropna().distinct().withColumn("_above", F.explode(F.array_distinct(above)))
                 .join(holders, "_above").groupBy("_directory").agg(F.max_by("_holder", F.length("_above")).alias("_inherited")))
    has_own = F.col("_own.license").isNotNull()
    return own.join(inherited, "_directory", "left").withColumns({
        "license": F.coalesce("_own.license", "_inherited.license"),
        "score": F.coalesce("_own.score", "_inherited.score"),
        "licensed_by": F.when(has_own, F.col(path)).when(~F.col("_inherited.unrecognised"), F.col("_inherited.licensed_by"))}).drop("_own", "_directory", "_inherited")
