"""Manifest, lexical search and line deduplication against plain versions, on made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelgrid.llm import lexical_search, line_dedup, merkle

#: Columns beyond the needed ones, named like those that the operators work with or add.
EXTRA = "row string, path string, line string, score string, rank string, n_lines string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _docs(spark, rows):
    return spark.createDataFrame([(*r, *"abcdef") for r in rows], f"doc_id long, lang string, text string, {EXTRA}")


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """The root, and for each node the digests before and after its way at each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            start = at[k] - at[k] % fanout
            run, own = nodes[start : start + fanout], at[k] % fanout
            path.append(("".join(run[:own]), "".join(run[own + 1 :])))
            at[k] //= fanout
        nodes = [_digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3, 7])
def test_manifest_equals_a_plain_tree(spark, fanout):
    rows = [(i, lang, f"{lang} {i}") for lang, n in ((None, 3), ("", 1), ("de", 9), ("en", 70), ("é", 2)) for i in range(n)]
    rows += [(None, "en", None), (5, "en", "en 5")]
    random.Random(3).shuffle(rows)
    leaves = _docs(spark, rows).repartition(5).withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    got = merkle.manifest(leaves, "lang", ["doc_id"], "leaf", fanout)
    assert got.columns == [c for c in leaves.columns if c != "path"] + ["subroot", "root", "path"]
    folded = got.withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()

    def leaf(i, text):
        return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)])

    groups = defaultdict(list)
    for i, lang, text in rows:
        groups[lang].append((i is not None, i or 0, leaf(i, text)))
    names = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: _tree([x[2] for x in sorted(groups[k])], fanout) for k in names}
    root, above = _tree([trees[k][0] for k in names], fanout)
    want = Counter()
    for k, up in zip(names, above):
        for x, path in zip(sorted(groups[k]), trees[k][1]):
            want[(k, x[2], trees[k][0], root, tuple(path + up))] += 1
    assert Counter((r.lang, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in folded) == want
    assert all(r.folded == root for r in folded)


def test_manifest_of_small_tables(spark):
    empty = _docs(spark, []).withColumn("leaf", merkle.row_digest(F.col("doc_id")))
    assert merkle.manifest(empty, "lang", ["doc_id"], "leaf").count() == 0
    one = _docs(spark, [(1, None, None)]).withColumn("leaf", merkle.row_digest(F.col("doc_id")))
    row = merkle.manifest(one, "lang", ["doc_id"], "leaf").first()
    assert row.root == row.subroot == row.leaf == _digest("1:1") and row.path == []


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _ranking(docs, queries, top):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    out = []
    for name, text in queries:
        hits = []
        for i, c in held:
            length = 75 + 25 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * sum(1 for _, d in held if x in d) + 1))) * (10**9 * c[x] // (1000 * c[x] + 12 * length))
                for x in _terms(text)
            )
            if score > 0:
                hits.append((-score, i is None, i or 0))
        out += [(name, k, None if unnamed else i, -s) for k, (s, unnamed, i) in enumerate(sorted(hits)[:top], 1)]
    return Counter(out)


def test_ranking_equals_a_plain_version(spark, monkeypatch):
    rng = random.Random(5)
    words = ["aa", "Ab", "ÉCU", "écu", "x1", "漢字", "the", "b"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(12)))) for i in range(150)]
    docs += [(3, docs[3][1]), (None, "aa b"), (900, None), (901, ""), (902, "?! ..."), (903, "the " * 30_000 + "x1")]
    queries = [(1, "aa,AB the"), (2, None), (3, "nowhere"), (4, "b b B x1"), (4, "b b B x1"), (None, "écu"), (6, "漢字-ÉCU")]
    table = _docs(spark, [(i, "en", t) for i, t in docs]).repartition(3)
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, score string")
    want = _ranking(docs, dict.fromkeys(queries), 7)
    assert Counter(map(tuple, lexical_search.rank_documents(table, asked, top=7).collect())) == want
    # Small blocks and several passes over the documents give the same.
    monkeypatch.setattr(lexical_search, "MOST_CELLS", 16)
    assert Counter(map(tuple, lexical_search.rank_documents(table, asked, top=7).collect())) == want
    for a, b in ((table.limit(0), asked), (table, asked.limit(0))):
        assert lexical_search.rank_documents(a, b).count() == 0


def test_blocks_stay_exact():
    rng = np.random.default_rng(1)
    most = (2**53 - 1) // lexical_search.SCALE
    weights = rng.integers(0, most // 3, size=(4, 50))
    weights[2, 7] = 3 * most + 5
    total = np.zeros_like(weights)
    for at, block in lexical_search.exact_tiles(weights):
        assert block.sum(axis=1).max() <= most
        total[:, at] += block.astype(np.int64)
    assert (total == weights).all()


def _plain_dedup(docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for doc in docs:
        for line in (doc[1] or "").split("\n"):
            holders[key(line)].add(doc)
    out = Counter()
    for doc in docs:
        lines = (doc[1] or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc[0] == max(d[0] for d in holders[key(x)])
        ]
        out[(doc[0], "\n".join(kept), len(lines), len(lines) - len(kept))] += 1
    return out


def test_lines_equal_a_plain_version(spark):
    rng = random.Random(8)
    shared = [f"Line {i} that some documents share" for i in range(12)] + ["too short", "", "É" * 20, "é" * 20, " " * 30]
    docs = []
    for i in range(120):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(shared)) for _ in range(rng.randrange(9))]
        docs.append((i, "\n".join([*lines, f"only document {i} has this line"] * rng.choice([1, 1, 2]))))
    docs += [(500, None), (501, ""), (502, "\n\n"), (503, "Cookie notice: accept all of them\n" * 20_000 + "end"), docs[7]]
    docs += [(600 + i, "Cookie notice: accept all of them") for i in range(60)]
    table = _docs(spark, [(i, "en", t) for i, t in docs]).repartition(4)
    got = line_dedup.drop_repeated_lines(table)
    assert got.columns == [c for c in table.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert Counter(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect())) == _plain_dedup(docs)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_lines_with_null_ids_and_empty_tables(spark):
    line = "a line of more than twenty characters"
    rows = [(None, "en", line), (None, "en", line + "\nx"), (1, "en", line), (2, "en", line)]
    got = line_dedup.drop_repeated_lines(_docs(spark, rows)).select("doc_id", "text", "n_dropped").collect()
    assert Counter(map(tuple, got)) == Counter([(None, "", 1), (None, "x", 1), (1, "", 1), (2, line, 0)])
    assert line_dedup.drop_repeated_lines(_docs(spark, [])).count() == 0


def test_runs_are_compacted_and_keep_their_lines(spark):
    runs = line_dedup.LineRuns(spark, line_dedup.run_store(spark))
    for start in range(0, 100, 10):
        batch = spark.range(0, start + 10).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("line"))
        new = runs.new(batch)
        assert new.count() == 10
        runs.add(new)
    assert sum(map(len, runs.levels)) <= 2 * (line_dedup.RUNS_PER_LEVEL - 1) + 1
    runs.close()
