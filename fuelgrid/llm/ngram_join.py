"""Exact Jaccard join of documents on their word shingles, by partitioning the shingle universe.

Two sets with a Jaccard similarity of at least t differ in at most (1 - t) / (1 + t) of their summed
sizes. Hashing the universe into segments spreads these differences, so two similar sets agree on
whole segments:

1. **Index.** Sets fall into size bands that double. A band has a fixed number of segments, and a set
   is indexed in its band and, where a similar set can be larger, in the next. If a set has more
   non-empty segments than it can have differences, it needs only one index entry more than it has
   possible differences. The entries go to its fullest segments, whose keys are the rarest and so
   cost the fewest comparisons. Both sides rank segments alike, so a pair above the threshold always
   shares an entry. The few sets with too few non-empty segments index all of them together with
   their one-deletion neighbourhoods, where a segment pair that differs by one shingle still meets.
2. **Families.** Sets that share an entry are joined to the smallest of them, within each batch first
   and then across batches, which gives families without forming pairs. No link leaves its family.
3. **Circles.** With many documents, chance entries chain unrelated sets into large families. Such a
   family is cut into circles: the sets that share an entry with a given one, the smallest that holds
   that entry. Similar sets share an entry, so they meet in a circle. If they meet in several, the first
   one alone counts their link. A group of copies that all share entries stays whole.
4. **Verify.** The sets of each family or circle are compared exactly. A large one is cut into cells by
   set size and hash, each holding a bounded number of shingles; a task compares two cells and returns
   one row per set, never the pairs.

Equal sets are one node throughout, so copies cost one row per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.llm.hash_filter import hash_filter, passes
from fuelgrid.llm.shingles import distinct, mix, shingle_set
from fuelgrid.operators.graph import star_labels
from fuelgrid.sources.store import TableStore, run_store

#: Similarity threshold as a percentage: linked when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Shingles that one cell of a family holds at most, about 8 bytes each.
CELL_SHINGLES = 500_000

_INDEX_SCHEMA = "row_id {id}, text_key long, node long, n long, entries array<long>, peers array<long>"


def _most_differences(n: int, largest: int) -> int:
    """The most shingles in which a set of size n and a similar one of up to `largest` can differ."""
    other = min(largest, n * 100 // PERCENT)
    return (n + other) * (100 - PERCENT) // (100 + PERCENT)


def index_entries(shingles: np.ndarray) -> np.ndarray:
    """The index keys of a set: any two sets above the threshold have one in common."""
    n = len(shingles)
    band = n.bit_length()
    found = []
    for b in (band, band + 1):
        largest = (1 << b) - 1
        if b > band and n * 100 // PERCENT < 1 << band:
            break
        differences = _most_differences(n, largest)
        if not differences:  # only an equal set is similar enough
            continue
        segments = max(_most_differences(largest, largest) + 1, largest * 3 // 10)
        tokens = mix(shingles + np.uint64(b << 32))
        segment = tokens % np.uint64(segments)
        order = np.argsort(segment)
        segment, tokens = segment[order], tokens[order]
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        sizes = np.diff(np.append(starts, n))
        sums = np.add.reduceat(tokens, starts)
        keys = mix(sums)
        if len(keys) > differences:
            found.append(keys[np.lexsort((keys, -sizes))[: differences + 1]])
            continue
        several = np.repeat(sizes > 1, sizes)
        found += [keys, mix((np.repeat(sums, sizes) - tokens)[several])]
        if len(keys) + (sizes > 1).sum() <= differences:  # then an empty segment may be all they share
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment)
            found.append(mix(empty + np.uint64((b << 32) + 1)))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document; the entries stand with the first holder of each set in the batch.

    Of sets that share an entry within the batch, the smallest keeps it and is the others' peer.
    """
    for batch in batches:
        nodes, sizes, keys, owners, seen = [], [], [], [], set()
        for i, text in enumerate(batch.column(1)):
            shingles = shingle_set(text.as_buffer() and text.as_buffer().to_pybytes())
            node = _set_key(shingles) if len(shingles) else None
            nodes.append(node)
            sizes.append(len(shingles))
            if node is not None and node not in seen:
                seen.add(node)
                keys.append(index_entries(shingles))
                owners.append(np.full(len(keys[-1]), i))
        entries, peers = _listed(len(nodes), keys, owners, np.array([x or 0 for x in nodes], dtype=np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), entries, peers],
            names=["row_id", "text_key", "node", "n", "entries", "peers"],
        )


def _listed(rows: int, keys: list, owners: list, nodes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    key = np.concatenate([*keys, np.empty(0, np.uint64)]).astype(np.uint64)
    owner = np.concatenate([*owners, np.empty(0, np.int64)]).astype(np.int64)
    order = np.lexsort((nodes[owner], key))
    key, owner = key[order], owner[order]
    first = np.append(True, key[1:] != key[:-1]) if len(key) else np.empty(0, bool)
    holder = owner[np.flatnonzero(first)][np.cumsum(first) - 1] if len(key) else owner
    other = (~first) & (holder != owner)
    pairs = distinct(owner[other].astype(np.uint64) << np.uint64(32) | holder[other].astype(np.uint64))
    peer_of = (pairs >> np.uint64(32)).astype(np.int64)
    peer = nodes[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return _lists(rows, owner[first], key[first].view(np.int64)), _lists(rows, peer_of, peer)


def _lists(rows: int, owner: np.ndarray, values: np.ndarray) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[order], pa.int64()))


def _shingled(batches: Iterator[pa.RecordBatch], keep: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Set key and packed shingle set of the rows that pass the filter; columns: text, source hash."""
    for batch in batches:
        chosen = batch.column(0).filter(pa.array(passes(keep, batch.column(1).to_numpy())))
        sets = [shingle_set(x.as_buffer() and x.as_buffer().to_pybytes()) for x in chosen]
        sets = [x for x in sets if len(x)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([_set_key(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())],
            names=["node", "shingles"],
        )


def _entries(batches: Iterator[pa.RecordBatch], keep: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Set key and index entries of the rows that pass the filter; columns: text, source hash."""
    for shingled in _shingled(batches, keep):
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in shingled.column(1)]
        keys = [index_entries(x) for x in sets]
        owner = np.repeat(np.arange(len(keys)), [len(x) for x in keys]).astype(np.int64)
        entries = _lists(len(keys), owner, np.concatenate([*keys, np.empty(0, np.uint64)]).astype(np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays([shingled.column(0), entries], names=["node", "entries"])


def _overlaps(lists: list[np.ndarray]) -> Callable[[int], np.ndarray | None]:
    """Tells how many values a list, given by its place, shares with each list; None if with no other.

    The counts come from the posting lists of its values.
    """
    sizes = np.array([len(x) for x in lists])
    tokens = np.concatenate(lists)
    order = np.argsort(tokens, kind="stable")
    posting = np.repeat(np.arange(len(lists)), sizes)[order]
    new = np.append(True, tokens[order][1:] != tokens[order][:-1])[: len(tokens)]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(tokens)))
    token_id = np.empty(len(tokens), dtype=np.int64)
    token_id[order] = np.cumsum(new) - 1
    at = np.append(0, np.cumsum(sizes))

    def common(i: int) -> np.ndarray | None:
        ids = token_id[at[i] : at[i + 1]]
        ids = ids[lengths[ids] > 1]
        if not len(ids):
            return None
        runs = lengths[ids]
        where = np.repeat(starts[ids] - np.append(0, np.cumsum(runs)[:-1]), runs) + np.arange(runs.sum())
        return np.bincount(posting[where], minlength=len(lists))

    return common


def compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Labels the sets of a cell, or of two cells on sides 0 and 1, with the smallest set reachable.

    n_links counts documents: a set stands for its copies. Two sets that also meet in an earlier group are
    left to that group.
    """
    cell = cell.drop_duplicates("node").reset_index(drop=True)
    sets = [np.frombuffer(x, dtype=np.uint64) for x in cell.shingles]
    sizes, copies = np.array([len(x) for x in sets]), cell.copies.to_numpy()
    side = cell.side.to_numpy()
    across = side.any()
    shared, met = _overlaps(sets), _overlaps([np.asarray(x, dtype=np.int64) for x in cell.earlier])
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = np.zeros(len(sets), dtype=np.int64)
    for i in range(len(sets)):
        common = shared(i)
        if common is None:
            continue
        linked = 100 * common >= PERCENT * (sizes[i] + sizes - common)
        linked[i] = False
        if across:
            linked &= side != side[i]
        before = met(i) if linked.any() else None
        if before is not None:
            linked &= before == 0
        found = np.flatnonzero(linked)
        links[i] = copies[found].sum()
        for j in found[found > i]:
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = cell.node.to_numpy()
    return pd.DataFrame({"node": nodes, "peer": nodes[[root(i) for i in range(len(sets))]], "n_links": links})


def _cost(shingles: Column) -> Column:
    """The shingles sent to tasks for a group of sets: a large group's sets go to one task per cell."""
    return shingles * F.greatest(F.lit(1.0), shingles / CELL_SHINGLES)


def _circles(large: DataFrame, rows: DataFrame) -> DataFrame:
    """(node, circle) for the members of large families, each circle named by its smallest set."""
    keep = hash_filter(large, "source")
    entries = rows.select("text", F.xxhash64("row_id", "text_key")).mapInArrow(
        lambda batches: _entries(batches, keep.value), "node long, entries array<long>"
    )
    entry = Window.partitionBy("entry").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    shared = (
        entries.select("node", F.explode("entries").alias("entry"))
        .select("node", F.first("node").over(entry).alias("circle"))
        .where("node != circle")
    )
    return shared.select(F.explode(F.array("node", "circle")).alias("node"), "circle").distinct()


def _groups(members: DataFrame, rows: DataFrame, store: TableStore) -> DataFrame:
    """The groups in which each set meets others: (node, copies, n, group, cut, earlier).

    Small families and circles share groups; `cut` marks the large ones, which need several tasks.
    `earlier` lists the set's groups before this one.
    """
    whole = members.groupBy("family").agg(F.sum("n").alias("family_n"))
    sized = members.join(whole, "family").select("node", "copies", "n", "source", "family", "family_n")
    large = sized.where(F.col("family_n") > CELL_SHINGLES)
    placed = sized.select("node", "copies", "n", F.col("family").alias("circle"), F.col("family_n").alias("circle_n"))
    if not large.isEmpty():
        circles = store.write(_circles(large, rows).join(large.drop("source"), "node"), "join", "circles")
        sums = circles.groupBy("family", "family_n", "circle").agg(F.sum("n").alias("circle_n"))
        looser = sums.groupBy("family", "family_n").agg(F.sum(_cost(F.col("circle_n"))).alias("cost"))
        looser = looser.where(F.col("cost") < _cost(F.col("family_n"))).select("family")
        parts = circles.join(looser, "family", "left_semi").join(sums.select("circle", "circle_n"), "circle")
        placed = placed.join(looser, F.col("circle") == F.col("family"), "left_anti").unionByName(
            parts.select("node", "copies", "n", "circle", "circle_n")
        )
    tasks = (placed.agg(F.sum("n")).first()[0] or 0) // CELL_SHINGLES + 1
    cut = F.col("circle_n") > CELL_SHINGLES
    group = F.when(cut, F.col("circle")).otherwise(F.pmod(F.xxhash64("circle"), F.lit(tasks)))
    every = placed.groupBy("node", "copies", "n").agg(F.collect_set(F.struct(group.alias("group"), cut.alias("cut"))).alias("groups"))
    return every.select("node", "copies", "n", "groups", F.explode("groups").alias("own")).select(
        "node", "copies", "n", "own.*",
        F.filter("groups.group", lambda other: other < F.col("own.group")).alias("earlier"),
    )


def _cells(groups: DataFrame) -> DataFrame:
    """The tasks that each set takes part in: (node, copies, earlier, task, side).

    A large group is cut by set size, each class reaching 25 % further than the last, so that only
    neighbouring classes hold similar sets.
    """
    sized = groups.withColumn("class", F.floor(F.log(100 / PERCENT, F.col("n"))).cast("int"))
    small = sized.where("not cut").select(
        "node", "copies", "earlier", F.struct("group", *(F.lit(-1).alias(x) for x in ("c", "p", "d", "q"))).alias("task"), F.lit(0).alias("side")
    )
    large = sized.where("cut")
    parts = large.groupBy("group", "class").agg(F.ceil(F.sum("n") / CELL_SHINGLES).cast("int").alias("parts"))
    near = parts.select("group", F.explode(F.array(*(F.col("class") + d for d in (-1, 0, 1)))).alias("class"), F.struct(F.col("class").alias("d"), "parts").alias("near"))
    near = near.groupBy("group", "class").agg(F.collect_list("near").alias("near"))
    placed = (
        large.join(parts, ["group", "class"]).join(near, ["group", "class"])
        .withColumn("p", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .select("node", "copies", "earlier", "group", F.struct(F.col("class").alias("c"), "p").alias("own"), F.explode("near").alias("near"))
        .select("node", "copies", "earlier", "group", "own", F.explode(F.transform(F.sequence(F.lit(0), F.col("near.parts") - 1), lambda q: F.struct(F.col("near.d").alias("c"), q.alias("p")))).alias("other"))
    )
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return small.unionAll(placed.select(
        "node", "copies", "earlier",
        F.struct("group", low["c"].alias("c"), low["p"].alias("p"), high["c"].alias("d"), high["p"].alias("q")).alias("task"),
        F.when(F.col("own") == low, 0).otherwise(1).alias("side"),
    ))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents linked, directly or through others, by similar shingle sets.

    Returns one row per row of `docs`: the id, n_shingles, component_id (the smallest id reachable,
    its own included) and n_links (documents linked directly). A null, empty or blank text has no
    shingle and no link. Repeated rows each get their row; a null id stays null and is never the
    smallest unless the whole group has none.
    """
    store = run_store(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    id_type = rows.schema["row_id"].dataType.simpleString()
    index = store.write(rows.select("row_id", "text", "text_key").mapInArrow(_indexed, _INDEX_SCHEMA.format(id=id_type)), "join", "index")

    entry = Window.partitionBy("entry").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    shared = (
        index.select("node", F.explode("entries").alias("entry"))
        .select("node", F.first("node").over(entry).alias("peer"))
        .where("node != peer")
    )
    families = star_labels(shared.unionAll(index.select("node", F.explode("peers").alias("peer"))), "node", "peer")

    sets = index.where("node is not null").groupBy("node").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("copies"), F.first("n").alias("n"),
        F.min(F.xxhash64("row_id", "text_key")).alias("source"),
    )
    members = store.write(families.withColumnRenamed("label", "family").join(sets, "node"), "join", "members")
    keep = hash_filter(members, "source")
    shingles = rows.select("text", F.xxhash64("row_id", "text_key")).mapInArrow(
        lambda batches: _shingled(batches, keep.value), "node long, shingles binary"
    )
    compared = store.write(
        _cells(_groups(members, rows, store)).hint("merge").join(shingles, "node").groupBy("task").applyInPandas(
            lambda cell: compare(cell), "node long, peer long, n_links long"
        ), "join", "compared",
    )
    labels = star_labels(compared, "node", "peer")
    links = compared.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = sets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = groups.join(smallest, "label").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return index.select("row_id", "node", "n").join(found, "node", "left").select(
        F.col("row_id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "row_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def document_groups(spark, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table of a folder."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
