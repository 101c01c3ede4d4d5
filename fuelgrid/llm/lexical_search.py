"""Ranks all documents for each query of a set, by shared terms, with exact integer scores.

A document's score for a query is the sum, over the query's terms, of the term's weight times its impact
in the document. That is a matrix product: queries by terms times terms by documents. It's worked out in
dense blocks by the machine's BLAS routines: only terms that occur in queries have a column, and documents
come in tiles. Blocks hold whole numbers as float64, which is exact below 2**53, so the terms are cut into
tiles whose sums stay below that; the tiles' sums are added as integers.

Each tile of documents passes on its best for each query, ties decided by id, so few rows are shuffled.
Terms are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelgrid.llm.shingles import word_hashes
from fuelgrid.sources.store import run_store

#: Documents in the ranking of a query.
TOP = 20
#: An impact is SCALE times the term's share of its weight at saturation.
SCALE = 1_000_000
#: How far length counts against a document, in percent.
LENGTH_PERCENT = 25
#: Documents and terms in a block at most.
TILE_DOCUMENTS = 1_024
TILE_TERMS = 2_048
#: Most numbers in a block, and in the matrix of the queries that one pass over the documents ranks.
MOST_CELLS = 1 << 24

_EXACT = 2**53
_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> np.ndarray:
    """Hashes of a UTF-8 text's terms in order: runs of letters A-Z (in any case), digits and non-ASCII characters."""
    return word_hashes((text or b"").translate(_SEPARATORS))


def _counted(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For (id, text) rows: id, the number of terms, and the known terms' numbers and occurrences."""
    for batch in batches:
        sizes, found, counts = [], [], []
        for text in batch.column(1).cast(pa.binary()):
            here = terms(text.as_py())
            sizes.append(len(here))
            at = np.searchsorted(known, here)
            at = at[known.take(at, mode="clip") == here] if len(known) else at[:0]
            number, count = np.unique(at, return_counts=True)
            found.append(number.astype(np.int32))
            counts.append(count.astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
            names=["id", "size", "terms", "counts"],
        )


def term_weight(documents: int, with_term: int) -> int:
    """A term's weight: the rarer, the higher."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


def impacts(counts: np.ndarray, sizes: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What terms add to a score by weight, from their occurrences and the sizes of their documents."""
    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * documents // max(all_terms, 1)
    return 1000 * SCALE * counts // (1000 * counts + 12 * length)


def exact_tiles(weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cuts a queries-by-terms matrix into (terms, block), so that no product with impacts reaches 2**53.

    A weight that is too large by itself is spread over several blocks.
    """
    most = (_EXACT - 1) // SCALE
    rest = weights
    while rest.any():
        part = np.minimum(rest, most)
        start = 0
        while start < part.shape[1]:
            sums = np.cumsum(part[:, start : start + TILE_TERMS], axis=1).max(axis=0)
            end = start + int(np.searchsorted(sums, most, side="right"))
            yield np.arange(start, end), part[:, start:end].astype(np.float64)
            start = end
        rest = rest - part


def best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Positions of the highest scores above 0, equal scores by ascending id (ids that are null last)."""
    if len(scores) > top:
        least = max(np.partition(scores, -top)[-top], 1)
        at = np.flatnonzero(scores >= least)
    else:
        at = np.flatnonzero(scores > 0)
    return at[np.lexsort((ids[at], -scores[at]))][:top]


def _ranked(batches: Iterator[pa.RecordBatch], tiles: list, queries: int, documents: int, all_terms: int, top: int):
    """The best documents of this task for each query; rows hold id, size, terms and counts."""
    width = max((int(at[-1]) + 1 for at, _ in tiles), default=1)
    tile = max(1, min(TILE_DOCUMENTS, MOST_CELLS // width))
    best_scores, best_ids = [np.empty(0, np.int64)] * queries, [np.empty(0, np.int64)] * queries
    last = np.iinfo(np.int64).max
    for batch in batches:
        for start in range(0, batch.num_rows, tile):
            part = batch.slice(start, tile)
            ids = part.column(0).fill_null(last).to_numpy()
            found, counts = part.column(2), part.column(3)
            per_row = np.diff(found.offsets.to_numpy())
            rows = np.repeat(np.arange(part.num_rows), per_row)
            sizes = part.column(1).to_numpy()[rows]
            block = np.zeros((width, part.num_rows))
            block[found.flatten().to_numpy(), rows] = impacts(counts.flatten().to_numpy().astype(np.int64), sizes, documents, all_terms)
            used = block.any(axis=1)
            scores = np.zeros((queries, part.num_rows), dtype=np.int64)
            for at, weights in tiles:
                here = used[at]
                scores += (weights[:, here] @ block[at[here]]).astype(np.int64)
            for query in np.flatnonzero(scores.any(axis=1)):
                both = np.concatenate([best_scores[query], scores[query]]), np.concatenate([best_ids[query], ids])
                order = best(*both, top)
                best_scores[query], best_ids[query] = both[0][order], both[1][order]
    size = [len(x) for x in best_ids]
    ids = np.concatenate(best_ids)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(queries, dtype=np.int64), size)), pa.array(ids, mask=ids == last), pa.array(np.concatenate(best_scores))],
        names=["query", "id", "score"],
    )


def _passes(rows: Iterator) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Groups queries for a pass each: their ids, their terms (sorted) and how often each query has each term.

    `rows` holds (id, terms), ordered by id; rows that share an id are one query.
    """
    ids, found, cells = [], [], 0

    def matrix():
        known, at = np.unique(np.concatenate(found), return_inverse=True)
        counts = np.zeros((len(ids), len(known)), dtype=np.int64)
        np.add.at(counts, (np.repeat(np.arange(len(ids)), [len(x) for x in found]), at), 1)
        return ids, known, counts

    for name, hashes in rows:
        hashes = np.array(hashes, dtype=np.int64).view(np.uint64)
        if ids and ids[-1] == name:
            found[-1] = np.concatenate([found[-1], hashes])
            continue
        cells += len(hashes)
        if ids and (len(ids) + 1) * cells > MOST_CELLS:
            yield matrix()
            ids, found, cells = [], [], len(hashes)
        ids.append(name)
        found.append(hashes)
    if ids:
        yield matrix()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [terms(text.as_py()).view(np.int64) for text in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "terms"])


def rank_documents(
    docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", query_id: str = "item_id", text_col: str = "text", top: int = TOP
) -> DataFrame:
    """(query id, rank, document id, score): the highest-scoring documents of each query, from rank 1.

    Only documents that share a term with the query are listed; equal scores go by ascending document id.
    Ids of documents are whole numbers; null ids come last among equals. Repeated documents are listed
    each. Repeated rows of `queries` count once, and rows that share an id are one query. Null and empty
    texts have no terms: such documents don't count in any figure, and such queries have no rows.
    """
    spark = docs.sparkSession
    store = run_store(spark)
    id_type = queries.schema[query_id].dataType.simpleString()
    asked = queries.select(F.col(query_id).alias("id"), text_col).distinct().mapInArrow(_query_terms, f"id {id_type}, terms array<long>")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), text_col)
    ranked = spark.createDataFrame([], f"{query_id} {id_type}, id long, score long")
    for number, (ids, known, counts) in enumerate(_passes(asked.orderBy("id").toLocalIterator())):
        vocabulary = spark.sparkContext.broadcast(known)
        found = store.write(
            texts.mapInArrow(lambda batches: _counted(batches, vocabulary.value), "id long, size long, terms array<int>, counts array<int>"),
            "search", f"terms-{number}",
        )
        documents, all_terms = found.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        with_term = np.zeros(len(known), dtype=np.int64)
        for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            with_term[term] = n
        weights = counts * np.array([term_weight(documents, int(n)) for n in with_term], dtype=np.int64)
        tiles = spark.sparkContext.broadcast(list(exact_tiles(weights)))
        hits = found.mapInArrow(
            lambda batches, n=len(ids), t=tiles: _ranked(batches, t.value, n, documents, all_terms, top), "query long, id long, score long"
        )
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, {query_id} {id_type}")
        ranked = ranked.unionAll(hits.join(names, "query").select(query_id, "id", "score"))
    order = Window.partitionBy(query_id).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (
        ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select(query_id, "rank", F.col("id").alias(doc_id), "score")
    )


def benchmark_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a folder that are closest to each item of its `benchmark` table."""
    return rank_documents(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark")))
