"""A Merkle manifest: one root digest for a table, and for each row a proof that it belongs to it.

Each group of rows forms a tree, and the groups' roots form one more. In a tree, every run of `fanout`
consecutive nodes is hashed into a parent until one node is left. A tree is built by slot pivots:
conditional aggregates spread the children of a block into columns, one per slot. Hashing the columns
of a run side by side gives its parent, and the run without a node's own column gives its siblings. A
block covers several levels, so that a tree over billions of rows takes few shuffles.

Rows are numbered by sorted ranges, so a group that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelgrid.sources.store import TableStore, run_store

#: Most children that one block spreads into columns.
MOST_SLOTS = 4


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts side by side; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: `-` for a null value, else its size in UTF-8 bytes, a colon and the value.

    The sizes tell apart rows whose values would run into each other.
    """
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by way of its siblings; another leaf leads to another root."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def siblings(path: Column) -> Column:
    """The digests beside a leaf's way to the root as one text, from the leaf up and from left to right."""
    return F.concat_ws("", F.transform(path, lambda level: F.concat(level["before"], level["after"])))


class _Forest:
    """Trees over stored nodes. `nodes` holds `key` (the tree), `node` (a digest) and `row` (kept along).

    Nodes of a tree are ordered by `order`, and equal ones by their digest.
    """

    def __init__(self, nodes: DataFrame, order: list[Column], fanout: int, store: TableStore, name: str):
        self.fanout, self.store, self.name = fanout, store, name
        self.span = 1
        while fanout ** (self.span + 1) <= MOST_SLOTS:
            self.span += 1
        self.slots = fanout**self.span
        in_order = [F.col("key").asc_nulls_first(), *order, F.col("node")]
        stored = store.write(
            nodes.repartitionByRange(*in_order).sortWithinPartitions(*in_order).withColumn("at", F.monotonically_increasing_id()),
            "merkle", f"{name}-sorted",
        )
        self.leaves = self._placed(stored)
        most = self.leaves.agg(F.max("left")).first()[0] or 0
        self.blocks = []
        level = self.leaves
        for _ in range(max(1, -(-most // self.span))):
            self.blocks.append(store.write(self._pivot(level), "merkle", f"{name}-{len(self.blocks)}"))
            level = self.blocks[-1].select(
                "tree", "place", F.greatest(F.col("left") - self.span, F.lit(0)).alias("left"),
                F.get(F.array(*[F.col(f"n{k}_0") for k in range(self.span + 1)]), F.least("left", F.lit(self.span))).alias("node"),
                F.lit(None).cast("string").alias("row"),
            )
        #: (tree, node) for each tree: its root. `tree` ascends in the order of the keys.
        self.roots = level.select("tree", "node")

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Adds `tree`, `place` (the position in it) and `left` (the levels above) to sorted rows.

        Positions come from the row counts of earlier ranges, of which there is one row per range and tree.
        """
        ranges = rows.groupBy("key", F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
        tree = Window.partitionBy("key")
        size = F.sum("n").over(tree)
        starts = ranges.select(
            F.col("key").alias("of"), "part", "first", F.min("first").over(tree).alias("tree"),
            F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
            F.when(size > 1, F.length(F.conv((size - 1).cast("string"), 10, self.fanout))).otherwise(0).alias("left"),
        )
        same = F.col("key").eqNullSafe(F.col("of")) & (F.shiftright("at", 33) == F.col("part"))
        return rows.join(starts, same).select("tree", (F.col("start") + F.col("at") - F.col("first")).alias("place"), "left", "node", "row")

    def _pivot(self, nodes: DataFrame) -> DataFrame:
        """One row per block: its nodes in the columns n0_0, n0_1 and so on, those above in n1_0 and so on."""
        slot = F.col("place") % self.slots

        def spread(column: str, to: str) -> list[Column]:
            return [F.any_value(F.when(slot == i, F.col(column)), ignoreNulls=True).alias(f"{to}{i}") for i in range(self.slots)]

        blocks = nodes.groupBy("tree", F.expr(f"place div {self.slots}").alias("place")).agg(
            F.max("left").alias("left"), *spread("node", "n0_"), *spread("row", "row_")
        )
        for level in range(1, self.span + 1):
            blocks = blocks.withColumns({
                f"n{level}_{i}": F.when(F.col(f"n{level - 1}_{i * self.fanout}").isNotNull(), digest(*self._run(level - 1, i)))
                for i in range(self.slots // self.fanout**level)
            })
        return blocks

    def _run(self, level: int, parent: int) -> list[Column]:
        return [F.col(f"n{level}_{parent * self.fanout + k}") for k in range(self.fanout)]

    def _siblings(self, slot: int) -> Column:
        """For each level that the tree has in this block, the run of a slot's node without the node itself."""
        levels = []
        for level in range(self.span):
            parent, own = divmod(slot // self.fanout**level, self.fanout)
            run = self._run(level, parent)
            levels.append(F.struct(F.concat_ws("", *run[:own]).alias("before"), F.concat_ws("", *run[own + 1 :]).alias("after")))
        return F.slice(F.array(*levels), F.lit(1), F.least("left", F.lit(self.span)))

    def paths(self, tops: DataFrame) -> DataFrame:
        """(row, node, top, path) for each leaf; `tops` holds `tree`, `path` above its root, and `top`, kept along."""
        above = tops.select("tree", F.lit(0).cast("long").alias("place"), "top", "path")
        for blocks in reversed(self.blocks):
            children = F.array(*[
                F.struct(
                    (F.col("place") * self.slots + i).alias("place"), F.col(f"n0_{i}").alias("node"), F.col(f"row_{i}").alias("row"),
                    F.concat(self._siblings(i), "path").alias("path"),
                ) for i in range(self.slots)
            ])
            above = blocks.join(above, ["tree", "place"]).select("tree", "top", F.inline(F.filter(children, lambda c: c["node"].isNotNull())))
        return above


def manifest(rows: DataFrame, group: str, order: list[str], leaf: str, fanout: int = 2) -> DataFrame:
    """Adds `subroot` (of the row's group), `root` (of the table) and `path` to every row.

    `leaf` names the column with each row's digest. Within a group, leaves ascend by `order`, nulls first,
    then by digest; so do the groups. `path` holds the digests `before` and `after` the row's own way at
    each level, from the leaf to the root; see `fold` and `siblings`. Null groups form one group. Repeated
    rows are leaves of their own. Columns named like the three new ones are replaced. An empty table has
    no rows and no root.
    """
    rows = rows.drop("subroot", "root", "path")
    store = run_store(rows.sparkSession)
    keys = [F.col(f"row.{c}").asc_nulls_first() for c in order]
    nodes = rows.select(F.col(group).alias("key"), F.col(leaf).alias("node"), F.struct(*[F.col(c) for c in rows.columns]).alias("row"))
    groups = _Forest(nodes, keys, fanout, store, "groups")
    subroots = groups.roots.select(
        F.lit(0).alias("key"), "node", F.struct("tree", F.col("node").alias("subroot")).alias("row")
    )
    table = _Forest(subroots, [F.col("row.tree")], fanout, store, "table")
    nothing = F.slice(F.array(F.struct(F.lit("").alias("before"), F.lit("").alias("after"))), 1, 0)
    above = table.paths(table.roots.select("tree", F.col("node").alias("top"), nothing.alias("path")))
    tops = above.select("row.tree", F.struct("row.subroot", F.col("top").alias("root")).alias("top"), "path")
    return groups.paths(tops).select("row.*", "top.subroot", "top.root", "path")


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proofs for the `documents` table of a folder, with a check that they expose altered rows.

    In about a seventh of the rows, n_chars is raised by one before the proof is checked.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    altered = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns]
    leaves = docs.select(*columns, row_digest(*map(F.col, columns)).alias("leaf")).select(
        "doc_id", "lang", "leaf",
        F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, row_digest(*altered)).otherwise(F.col("leaf")).alias("found"),
    )
    return manifest(leaves, "lang", ["doc_id"], "leaf").select(
        "doc_id", "leaf", "subroot", "root", digest(siblings(F.col("path"))).alias("proof_sha256"),
        fold(F.col("found"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
