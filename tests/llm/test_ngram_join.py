"""The n-gram join against a brute-force comparison of every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fuelgrid.llm import ngram_join
from fuelgrid.llm.ngram_join import index_entries, similar_documents
from fuelgrid.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, node string, n long, source string"


def _shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return frozenset()
    width = min(5, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def brute_force(rows):
    sets = [_shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                links[i] += 1
                low, high = sorted((root(i), root(j)), key=lambda k: rows[k][0])
                parent[high] = low
    return sorted((rows[i][0], len(sets[i]), rows[root(i)][0], links[i]) for i in range(len(rows)))


def _varied_rows(seed):
    """Invented documents in families of light and heavy edits, with copies and odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "The", "the", "ß"]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "a b c d e", " ", "a b c d e"]
    for length in (6, 8, 9, 13, 20, 40, 90, 150, 400):
        base = [rng.choice(words) for _ in range(length)]
        for edits in [0, 0, 1, 1, 2, 3, 4, 5, 6, 8]:
            text = list(base)
            for _ in range(edits * max(1, length // 100)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(text[: rng.choice([len(text), len(text) - 1])]))
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("cell", [ngram_join.CELL_SHINGLES, 300])
def test_groups_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(ngram_join, "CELL_SHINGLES", cell)
    rows = _varied_rows(3)
    df = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in similar_documents(df).collect())
    assert got == brute_force(rows)


def test_a_chain_of_texts_is_not_compared_as_a_whole(spark, monkeypatch):
    """Invented texts, each like its neighbours only; a set should meet few others, however long the chain."""
    monkeypatch.setattr(ngram_join, "CELL_SHINGLES", 500)
    store = ngram_join.run_store(spark)
    monkeypatch.setattr(ngram_join, "run_store", lambda _: store)
    rows = [(i, " ".join(f"w{k}" for k in range(5 * i, 5 * i + 60))) for i in range(300)]
    df = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)
    got = sorted(tuple(r) for r in similar_documents(df).collect())
    assert got == brute_force(rows)
    assert store.read("join", "compared").count() < 15 * len(rows)


def test_every_similar_pair_shares_an_entry():
    rng = np.random.default_rng(5)
    for n in [*range(1, 60), 100, 127, 128, 300, 1000]:
        for _ in range(30):
            common = rng.integers(1, 1 << 62, n, dtype=np.uint64)
            drop = int(rng.integers(0, n // 5 + 1))
            add = int(rng.integers(0, n // 4 + 1))
            a = np.unique(common)
            b = np.unique(np.append(common[drop:], rng.integers(1, 1 << 62, add, dtype=np.uint64)))
            both, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
            if 100 * both >= 80 * union and both < union:
                assert np.intersect1d(index_entries(a), index_entries(b)).size, (n, drop, add)


def test_long_text_hashes_like_its_parts():
    text = "Word salad of some length ".encode() * 8000
    assert len(shingle_set(text)) == 5


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_documents(empty).collect() == []
    rows = [(None, "a b c d e f", "x", 1, None), (3, "a b c d e f", "x", 1, None), (None, None, "x", 1, None), (4, "z", "x", 1, None), (4, "z", "x", 1, None)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(3, 2, 3, 1), (4, 1, 4, 1), (4, 1, 4, 1), (None, 0, None, 0), (None, 2, 3, 1)]
