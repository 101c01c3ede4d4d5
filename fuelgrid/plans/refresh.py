"""Keeps the model up to date with each new delivery of the raw exports, and its history.

The exports are complete, so a delivery is cleaned and modelled whole. Its tables are then compared with
the current ones by key. Only buckets with changed rows are written, and each changed row is kept with
its old and new values. All six tables change at once; a refresh that stops before that can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.operators.counts import RowCounts
from fuelgrid.operators.relational import count_where
from fuelgrid.operators.versions import BUCKET, VersionedTables
from fuelgrid.plans import warehouse
from fuelgrid.plans.publish import serving_columns
from fuelgrid.sources.store import TableStore, run_store

LAYER = "versions"

#: What identifies a row of each model table. The state table has no key: its rows are compared whole.
KEYS = {
    "dim_populacao_uf": ("uf", "nome_estado", "regiao", "populacao_estimada"),
    "dim_distribuidores": ("cnpj",),
    "dim_postos": ("cnpj",),
    "fct_tancagem_tanques": ("cnpj", "cod_instalacao", "tag"),
    "fct_tancagem_agregada": ("cnpj", "segmento", "grupo_produtos"),
    "fct_simp_postos": ("codigo_isimp", "produto", "produto_norm"),
}
CHANGES = ("inserted", "updated", "deleted", "unchanged")


def compare(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """(key, copy, old, new, change) for each key of either version of a model table; null key parts are equal.

    A row counts as updated when a value differs in its serving type. ``copy`` numbers the rows that share
    a key, which only the state table can have.
    """
    keys = KEYS[name]

    def side(df: DataFrame, is_new: bool) -> DataFrame:
        copy = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0))) if name == "dim_populacao_uf" else F.lit(1)
        return df.select(F.struct(*keys).alias("key"), copy.alias("copy"), F.lit(is_new).alias("is_new"), F.struct(*new.columns).alias("row"))

    def values(of: str) -> F.Column:
        return F.struct(*serving_columns(name, of + "."))

    both = side(old, False).unionAll(side(new, True)).groupBy("key", "copy").agg(
        F.any_value(F.when(~F.col("is_new"), F.col("row")), ignoreNulls=True).alias("old"),
        F.any_value(F.when(F.col("is_new"), F.col("row")), ignoreNulls=True).alias("new"),
    )
    change = (
        F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
        .when(values("old").eqNullSafe(values("new")), "unchanged").otherwise("updated")
    )
    return both.withColumn("change", change)


def current_tables(store: TableStore, schemas: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The model tables as the last refresh left them; ``schemas`` holds tables of the same columns."""
    tables = VersionedTables(store, LAYER)
    return {name: tables.read(name, schemas[name].schema) for name in KEYS}


def refresh_warehouse(raw: warehouse.Raw, store: TableStore) -> DataFrame:
    """Brings the stored model up to date with a delivery of raw exports; see ``refresh_model``."""
    return refresh_model(warehouse.build_warehouse(raw, run_store(store.spark)), store)


def refresh_model(delivered: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Makes the six stored model tables equal to those given; one row of counts per table.

    The first delivery inserts every row. A delivery that was applied before changes nothing.
    """
    tables = VersionedTables(store, LAYER)
    version, counts = tables.version() + 1, []
    for name, new in delivered.items():
        taken = RowCounts()
        rows = compare(name, tables.read(name, new.schema), new)
        rows = taken.take(rows, **{change: count_where(F.col("change") == change) for change in CHANGES})
        # Values that differ only beyond their serving type are stored anew, too, but are no change.
        changed = rows.where(~F.col("old").eqNullSafe(F.col("new")))
        history = store.write(
            changed.select("key", "change", "old", "new", tables.bucket_of([f"key.{k}" for k in KEYS[name]]).alias(BUCKET)),
            LAYER, f"_history/{name}/v{version:06d}",
        )
        tables.write(name, new, KEYS[name], [r[0] for r in history.select(BUCKET).distinct().collect()])
        found = taken.values()
        counts.append((name, *(found[change] for change in CHANGES)))
    tables.commit()
    return store.spark.createDataFrame(counts, "table_name string, " + ", ".join(f"{change} long" for change in CHANGES))


def changed_rows(store: TableStore, name: str) -> DataFrame:
    """(version, key, change, old, new) for every change that refreshes made to a model table."""
    versions = range(1, VersionedTables(store, LAYER).version() + 1)
    parts = [store.read(LAYER, f"_history/{name}/v{v:06d}").withColumn("version", F.lit(v)) for v in versions]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.where(F.col("change") != "unchanged").select("version", "key", "change", "old", "new")
