"""Finds documents that hold benchmark items, by greedy string tiling.

Documents and items meet where they share a seed of a few words. Each such pair is tiled: the longest
match that doesn't overlap an earlier tile is marked, again and again, down to short ones. Tiles may
lie in any order, so an item whose sentences were rearranged is still covered. A document is
contaminated by an item of which its tiles cover enough words.

Words are compared by rolling hashes of their runs, without case or punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from fuelgrid.llm.hash_filter import hash_filter, passes
from fuelgrid.llm.shingles import combine, distinct, word_hashes
from fuelgrid.sources.store import run_store

#: Words that a document and an item must share in a row to be compared; a shorter item is shared whole.
SEED_WORDS = 5
#: Fewest words of a tile. Items with fewer can't be told from ordinary text and are never found.
TILE_WORDS = 3
#: Percentage of an item's words that the tiles of a contaminated document cover at least.
LEAST_COVERAGE = 60
#: Items, about, that are sent along with one text; where it may hold more, it is sent again.
ITEMS_AT_ONCE = 1_000
_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def normal_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words, without case and ASCII punctuation."""
    return word_hashes((text or "").lower().encode().translate(_PUNCTUATION))


def covered_words(item: np.ndarray, text: np.ndarray, least: int = TILE_WORDS) -> int:
    """How many words of the item lie in tiles of the text."""
    if min(len(item), len(text)) < least:
        return 0
    runs, positions = combine(item, least), combine(text, least)
    known = np.sort(runs)
    hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, positions), len(known) - 1)] == positions)
    hits = hits[np.argsort(positions[hits], kind="stable")]
    low, high = (np.searchsorted(positions[hits], runs, side=s) for s in ("left", "right"))
    # Backwards through the item: a match is one run longer than that of the next position in both.
    # Only the whole matches are listed, those that can't be extended to the left.
    matches, behind, length = [], hits[:0], np.zeros(len(positions) + 1, dtype=np.int64)
    for i in range(len(runs) - 1, -1, -1):
        here = hits[low[i] : high[i]]
        grown = length[here + 1] + 1
        length[behind] = 0
        length[here] = grown
        behind = here
        whole = (here == 0) | (positions[here - 1] != runs[i - 1]) if i else np.ones(len(here), dtype=bool)
        matches += zip((1 - least - grown[whole]).tolist(), repeat(i), here[whole].tolist())
    heapify(matches)
    marked, used = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)
    while matches and not marked.all():
        n, i, j = heappop(matches)
        taken = marked[i : i - n] | used[j : j - n]
        if not taken.any():
            marked[i : i - n] = used[j : j - n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], taken, [True]))))
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a >= least:
                heappush(matches, (int(a - b), i + int(a), j + int(a)))
    return int(marked.sum())


def _seeds(batches: Iterator[pa.RecordBatch], keep=None) -> Iterator[pa.RecordBatch]:
    """Adds `seeds`, the distinct seed hashes of the last column: those of items, or with `keep` of documents.

    Of documents, only those that may share a seed with an item are passed on.
    """
    for batch in batches:
        found = []
        for text in batch.columns[-1]:
            words = normal_words(text.as_py())
            if keep is None:
                seeds = combine(words, max(TILE_WORDS, min(SEED_WORDS, len(words))))
            else:
                seeds = np.concatenate([x[passes(keep, x)] for x in (combine(words, n) for n in range(TILE_WORDS, SEED_WORDS + 1))])
            found.append(distinct(seeds))
        if keep is not None:
            rows = pa.array(np.flatnonzero([len(x) > 0 for x in found]), pa.int64())
            batch, found = batch.take(rows), [x for x in found if len(x)]
        seeds = pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns, seeds], names=[*batch.schema.names, "seeds"])


def _seeded(df: DataFrame, keep=None) -> DataFrame:
    schema = StructType([*df.schema.fields, StructField("seeds", ArrayType(LongType()))])
    return df.mapInArrow(lambda batches: _seeds(batches, keep and keep.value), schema)


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles each text with all its passages."""
    for batch in batches:
        ids, texts, found = batch.columns
        rows, passages = pc.list_parent_indices(found), pc.list_flatten(found)
        coverage, last = [], None
        for row, passage in zip(rows.to_pylist(), pc.struct_field(passages, "passage")):
            if row != last:
                text, last = normal_words(texts[row].as_py()), row
            words = normal_words(passage.as_py())
            coverage.append(100.0 * covered_words(words, text) / len(words))
        columns = [ids.take(rows), pc.struct_field(passages, "item_id"), pa.array(coverage, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "item_id", "coverage"])


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, item_id, coverage) for each document and benchmark item it holds; coverage in percent.

    Null and empty texts hold nothing. Rows that share an id count as one document with several texts;
    the best coverage counts. A null id stays null, that of an item too.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").alias("passage")).where("passage is not null").distinct()
    items = items.select(F.xxhash64("item_id", "passage").alias("item"), "item_id", "passage")
    seeds = _seeded(items.select("item", "passage")).select("item", F.explode("seeds").alias("seed"))
    keep = hash_filter(seeds, "seed")
    texts = docs.select(F.col(id_col).alias("id"), "text")
    # Stored, so that the row numbers stay the same and each text moves once however many items it may hold.
    near = run_store(spark).write(_seeded(texts, keep).withColumn("row", F.monotonically_increasing_id()), "leaks", "near")
    pairs = near.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed").select("row", "item").distinct()
    parts = items.count() // ITEMS_AT_ONCE + 1
    found = pairs.join(items, "item").groupBy("row", F.pmod("item", F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("item_id", "passage")).alias("found")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    tiled = near.select("row", "id", "text").join(found, "row").select("id", "text", "found").mapInArrow(
        _tiled, f"id {id_type}, item_id {item_type}, coverage double"
    )
    return (
        tiled.where(F.col("coverage") >= LEAST_COVERAGE)
        .groupBy(F.col("id").alias(id_col), "item_id").agg(F.max("coverage").alias("coverage"))
    )


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of a folder that hold items of its `benchmark` table."""
    return contaminated(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark")))
