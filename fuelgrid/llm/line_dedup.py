"""Removes boilerplate lines: those that many documents share stay in one document only.

Lines are known by 128-bit digests. Documents are taken in batches, the newest ids first. The digests met
so far lie in sorted runs: each batch is merge-anti-joined with the runs, which leaves the lines that are
new; their newest document keeps them, and they become another run. Runs are levelled: whenever a level
has a few runs, they're compacted into one of the next level, so a batch meets few runs however many came
before. Runs are bucketed by digest, so joining with them moves only the batch.

No step gathers the documents that share a line, so a line that a third of all documents hold is no
bottleneck.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.sources.store import TableStore, run_store

#: Fewest code points of a line that can be boilerplate.
LEAST_CHARACTERS = 20
#: Fewest documents that share a boilerplate line.
LEAST_DOCUMENTS = 3
#: Parts of the table that are deduplicated one after another.
BATCHES = 6
#: Runs of a level that are compacted into one.
RUNS_PER_LEVEL = 3
#: Lines that make up over 1 / HEAVY_PARTS of all lines are joined by themselves; there are fewer than HEAVY_PARTS.
HEAVY_PARTS = 2_000

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Sorted runs of distinct line digests, in levels."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark, self.store = spark, store
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, lines: DataFrame) -> str:
        """Stores digests by bucket, each sorted. The table's name lasts until `close`, its files stay."""
        name = f"line_run_{uuid.uuid4().hex}"
        (
            lines.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
            .option("path", self.store.path("runs", name)).saveAsTable(name)
        )
        return name

    def new(self, lines: DataFrame) -> DataFrame:
        """The rows whose `line` is in no run."""
        runs = [self.spark.table(name) for level in self.levels for name in level]
        return reduce(lambda rest, run: rest.join(run.hint("merge"), "line", "left_anti"), runs, lines)

    def add(self, lines: DataFrame) -> None:
        """Adds digests that are in no run yet, and compacts the levels that are full."""
        self.levels[0].append(self._write(lines.select("line")))
        for number, level in enumerate(self.levels):
            if len(level) < RUNS_PER_LEVEL:
                break
            merged = self._write(reduce(DataFrame.unionAll, map(self.spark.table, level)))
            self._forget(level)
            self.levels[number] = []
            if number + 1 == len(self.levels):
                self.levels.append([])
            self.levels[number + 1].append(merged)

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        """Takes the runs' names off the catalog."""
        for level in self.levels:
            self._forget(level)


def line_digests(text: Column) -> Column:
    """A digest for each line, null for short ones. Outer white space and the case of A-Z don't count."""
    lines = F.split(F.translate(text, _UPPER, _UPPER.lower()), "\n")
    keys = F.transform(lines, lambda x: F.btrim(x, F.lit(_SPACE)))
    return F.transform(keys, lambda k: F.when(F.char_length(k) >= LEAST_CHARACTERS, F.unhex(F.md5(k))))


def _common_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """The rows whose line is in LEAST_DOCUMENTS or more documents.

    The heaviest lines are joined by broadcast, which their share of all rows bounds in number, so that
    none of them lands in one task.
    """
    counts = store.write(
        lines.groupBy("line").agg(F.count("*").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS), "lines", "common"
    )
    heavy = F.broadcast(counts.where(F.col("documents") * HEAVY_PARTS > lines.count()).select("line"))
    return lines.join(heavy, "line", "left_semi").unionByName(
        lines.join(heavy, "line", "left_anti").join(counts.select("line"), "line", "left_semi")
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, store: TableStore) -> DataFrame:
    """(doc, places): the lines that each document loses, counted from 0 and in order."""
    spark = docs.sparkSession
    found = docs.select(_row_key(id_col, text_col).alias("doc"), F.posexplode(line_digests(F.col(text_col))).alias("place", "line"))
    # A line that a document repeats counts once for it.
    of_docs = found.where("line is not null").groupBy("doc", "line").agg(F.collect_set("place").alias("places"))
    common = store.write(_common_lines(store.write(of_docs, "lines", "found"), store), "lines", "shared")
    shares = [i / BATCHES for i in range(1, BATCHES)]
    edges = sorted(set(common.agg(F.percentile_approx("doc.id", shares, 10_000)).first()[0] or []), reverse=True)
    runs, lost = LineRuns(spark, store), []
    for number, (low, high) in enumerate(zip([*edges, None], [None, *edges])):
        batch = common if high is None else common.where(F.coalesce(F.col("doc.id") <= high, F.lit(True)))
        batch = batch if low is None else batch.where(F.col("doc.id") > low)
        newest = batch.groupBy("line").agg(F.max("doc").alias("doc"))
        kept = store.write(runs.new(newest), "lines", f"kept-{number}")
        runs.add(kept)
        lost.append(batch.join(kept, ["line", "doc"], "left_anti").select("doc", "places"))
    runs.close()
    return reduce(DataFrame.unionAll, lost).groupBy("doc").agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("places"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes boilerplate lines from each text; adds `n_lines` (before) and `n_dropped`.

    A line that LEAST_DOCUMENTS or more documents share stays only in the one with the largest id, there
    as often as it occurs. Ids are numbers; null ids rank below all others. Null and empty texts have one
    empty line and become empty. Repeated rows are one document and keep or lose the same lines; rows
    that share only their id are documents of their own. Columns named like the new ones are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lost = repeated_lines(docs, id_col, text_col, run_store(docs.sparkSession))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), _row_key(id_col, text_col).alias("doc")).join(lost, "doc", "left")
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    split = rows.select("row", F.split(text, "\n").alias("lines"), F.coalesce("places", F.array().cast("array<int>")).alias("cuts"))

    def stretch(end: Column, i: Column) -> Column:
        start = F.when(i > 0, F.get("cuts", i - 1) + 1).otherwise(0)
        return F.slice("lines", start + 1, end - start)

    # What stays are the stretches between the cuts; copying them takes time in proportion to the text.
    kept = F.flatten(F.transform(F.concat("cuts", F.array(F.size("lines"))), stretch))
    return split.select(
        *[F.array_join(kept, "\n").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns],
        F.size("lines").cast("long").alias("n_lines"), F.size("cuts").cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of the `documents` texts of a folder without the lines that many documents share."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
