"""Tables that change in parts: a new version rewrites only the buckets whose rows changed.

Each table is cut into buckets by a hash of its keys. A version writes whole buckets to a folder of its
own; a ledger then names them, in one append for all tables. Readers take the newest version of each
bucket that the ledger names. So a stop before that append leaves every table as it was, and the next
run writes the same version again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelgrid.sources.store import TableStore

BUCKET = "__bucket"
_LEDGER = "version long, table_name string, bucket int, filled boolean"


class VersionedTables:
    """Tables under one layer of a store. ``buckets`` must stay the same for its lifetime."""

    def __init__(self, store: TableStore, layer: str, buckets: int = 64):
        self.store, self.layer, self.buckets = store, layer, buckets
        self._written: list[tuple[int, str, int, bool]] = []

    def bucket_of(self, keys: Sequence[str]) -> Column:
        """The bucket of a row; null key parts are as good as others."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def _ledger(self) -> DataFrame:
        if not self.store.has(self.layer, "_ledger"):
            return self.store.spark.createDataFrame([], _LEDGER)
        return self.store.read(self.layer, "_ledger")

    def version(self) -> int:
        """The newest version; 0 before the first."""
        return self._ledger().agg(F.max("version")).first()[0] or 0

    def paths(self, name: str, buckets: Iterable[int] | None = None) -> list[str]:
        """The folders that hold a table (or some of its buckets) now."""
        mine = self._ledger().where(F.col("table_name") == name)
        newest = mine.groupBy("bucket").agg(F.max("version").alias("version"), F.max_by("filled", "version").alias("filled"))
        wanted = None if buckets is None else set(buckets)
        return sorted(
            self.store.path(self.layer, f"{name}/v{r.version:06d}/{BUCKET}={r.bucket}")
            for r in newest.collect() if r.filled and (wanted is None or r.bucket in wanted)
        )

    def read(self, name: str, schema: T.StructType, buckets: Iterable[int] | None = None) -> DataFrame:
        """A table, or some of its buckets; without rows before the first version."""
        paths = self.paths(name, buckets)
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths)

    def write(self, name: str, rows: DataFrame, keys: Sequence[str], buckets: Iterable[int]) -> None:
        """Writes the named buckets anew from ``rows``, for the version that ``commit`` completes."""
        version, buckets = self.version() + 1, sorted(set(buckets))
        if not buckets:
            return
        place = f"{name}/v{version:06d}"
        chosen = rows.withColumn(BUCKET, self.bucket_of(keys)).where(F.col(BUCKET).isin(buckets))
        chosen.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(self.store.path(self.layer, place))
        stored = self.store.spark.read.schema(T.StructType([*rows.schema, T.StructField(BUCKET, T.IntegerType())]))
        filled = {r[0] for r in stored.parquet(self.store.path(self.layer, place)).select(BUCKET).distinct().collect()}
        self._written += [(version, name, b, b in filled) for b in buckets]

    def commit(self) -> None:
        """Makes all tables written since the last commit current at once."""
        if self._written:
            self.store.append(self.store.spark.createDataFrame(self._written, _LEDGER).coalesce(1), self.layer, "_ledger")
            self._written = []
