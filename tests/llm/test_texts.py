"""Operators on texts against plain-Python versions, on small rows made up for the tests:
NULL, empty and long texts, repeated rows, ties, clashing column names and empty tables."""

import os
import random

import pytest
import regex
import xxhash
from tokenizers import Tokenizer

from obsflow.llm import contamination, simhash, substrings, tokens

RANDOM = random.Random(5)
WORDS = [f"w{k}" for k in range(400)] + ["Über", "naïve", "x,", "Y."]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


SHARED = prose(60)
TEXTS = [None, "", " \t\n", "one", prose(34), prose(35), prose(200), SHARED, f"{prose(50)}\n{SHARED}  {prose(9)}",
         "a b " * 60, prose(5000), "z" * 20_000, *[prose(80)] * 3]


def table(spark, texts=TEXTS):
    rows = [(k, t, "extra", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, place int")


def expected_removal(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = {}
    for w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            seen[key] = seen.get(key, 0) + 1
    for w in words:
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if seen[tuple(w[k:k + window])] > 1:
                gone[k:k + window] = [True] * window
        yield b" ".join(x for x, g in zip(w, gone) if not g).decode(), len(w), sum(gone)


@pytest.mark.parametrize("window", [35, 3])
def test_repeated_passages(spark, window):
    found = substrings.remove_repeated_passages(table(spark), window).orderBy("doc_id").collect()
    assert [(r.kept_text, r.n_words, r.n_removed) for r in found] == list(expected_removal(TEXTS, window))
    assert {r.place for r in found} == set(range(len(TEXTS)))


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints):
    group = list(range(len(prints)))
    for _ in prints:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates(spark):
    long = prose(600)
    texts = [*TEXTS, long, long + " end", long.replace("w7 ", "w8 "), long.upper()]
    found = simhash.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    prints = [fingerprint(t) for t in texts]
    assert [r.fingerprint % (1 << 64) for r in found] == prints
    assert [r.component_id for r in found] == expected_groups(prints)


@pytest.mark.parametrize("limit", [4, 50_000])
def test_crowded_cells_lose_no_link(spark, limit):
    prints = [0]
    for _ in range(60):  # a chain of close fingerprints
        prints.append(prints[-1] ^ (1 << RANDOM.randrange(64)) ^ (1 << RANDOM.randrange(64)) ^ (1 << RANDOM.randrange(8)))
    prints = sorted({simhash.signed(p) for p in prints} | {simhash.signed(RANDOM.getrandbits(64)) for _ in range(40)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), cell_limit=limit)
    joined = {r.node: r.component for r in simhash.connected_components(links).collect()}
    groups = expected_groups([p % (1 << 64) for p in prints])
    got = [joined.get(p, p) for p in prints]
    assert len(set(groups)) == len(set(got)) == len(set(zip(groups, got)))


def test_tokens_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*TEXTS, "it's <|endoftext|> 漢字 ՘ 😀 \x1c\x85 x²  \n", "<|endoftext|>", "ab" * 3000]
    library = Tokenizer.from_file(path)
    found = tokens.encode_documents(table(spark, texts), path).orderBy("doc_id").collect()
    assert [r.token_ids for r in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.decoded_text for r in found] == [t or "" for t in texts]


def test_benchmark_passages(spark):
    item = prose(30)
    items = [("b", item), ("a", item), ("c", "Rare-One two"), ("d", None), ("e", "!"), ("f", prose(40))]
    texts = [*TEXTS, f"x {item} y", "so rare one, TWO!", "rare one", f"{prose(20)} {' '.join(item.split()[3:14])}"]
    found = contamination.find_benchmark_passages(table(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    words = lambda t: regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", regex.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(name)
    for row, text in zip(found.orderBy("doc_id").collect(), texts):
        w, hit, names = words(text), set(), set()
        for window, holders in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= holders
        assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(names))


def test_empty_tables(spark):
    none = table(spark, [])
    items = spark.createDataFrame([], "item_id string, text string")
    assert substrings.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert tokens.encode_documents(none).count() == 0
    assert contamination.find_benchmark_passages(none, items).count() == 0
    assert contamination.find_benchmark_passages(table(spark), items).filter("n_hit = 0").count() == len(TEXTS)
