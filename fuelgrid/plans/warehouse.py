"""The raw-to-model job: extract all sources, build the six model tables, count rows.

``Model.from_raw`` composes the whole job lazily, so a single query only computes the
tables it needs. ``run_extract``, ``run_transform`` and ``build_warehouse`` persist each
stage through a ``TableStore``; every table is replaced whole, so a rerun after a stop at
any point ends with the same tables as an uninterrupted run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.operators.counts import RowCounts
from fuelgrid.plans import extract, model, reports
from fuelgrid.sources.registry import read_raw
from fuelgrid.sources.store import TableStore


class Raw:
    """The five raw exports, each read on first use."""

    NAMES = (
        "station_registry",
        "station_products",
        "distributor_registry",
        "tank_snapshots",
        "population_report",
    )

    def __init__(self, tables: dict[str, DataFrame] | None = None, spark=None, source_dir=None):
        self._tables = dict(tables or {})
        self._spark, self._source_dir = spark, source_dir

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> Raw:
        return cls(spark=spark, source_dir=source_dir)

    def scan(self, name: str) -> DataFrame:
        """The plain scan of a table, for cheap checks that need no rebalancing."""
        if self._source_dir is None:
            return getattr(self, name)
        return read_raw(self._spark, self._source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in Raw.NAMES:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_raw(self._spark, self._source_dir, name)
        return self._tables[name]


class Interim:
    """Cleaned sources under their interim table names, built (or read) on first use."""

    NAMES = ("postos", "distribuidores", "tancagem", "simp_postos", "populacao")

    def __init__(self, raw: Raw | None = None, store: TableStore | None = None):
        self._raw, self._store = raw, store

    @classmethod
    def from_raw(cls, raw: Raw) -> Interim:
        return cls(raw=raw)

    def _get(self, name: str, build) -> DataFrame:
        return self._store.read("interim", name) if self._store else build()

    @cached_property
    def postos(self) -> DataFrame:
        return self._get("postos", lambda: extract.clean_stations(self._raw.station_registry))

    @cached_property
    def distribuidores(self) -> DataFrame:
        return self._get(
            "distribuidores", lambda: extract.clean_distributors(self._raw.distributor_registry)
        )

    @cached_property
    def tancagem(self) -> DataFrame:
        return self._get("tancagem", lambda: extract.clean_tanks(self._raw.tank_snapshots))

    @cached_property
    def simp_postos(self) -> DataFrame:
        return self._get(
            "simp_postos", lambda: extract.clean_station_products(self._raw.station_products)
        )

    @cached_property
    def populacao(self) -> DataFrame:
        return self._get("populacao", lambda: extract.clean_population(self._raw.population_report))

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.NAMES}


class Model:
    """The six model tables, built from the interim tables (or read) on first use."""

    NAMES = (
        "dim_populacao_uf",
        "dim_distribuidores",
        "dim_postos",
        "fct_tancagem_tanques",
        "fct_tancagem_agregada",
        "fct_simp_postos",
    )

    def __init__(self, interim: Interim | None = None, store: TableStore | None = None):
        self._interim, self._store = interim, store

    @classmethod
    def from_interim(cls, interim: Interim) -> Model:
        return cls(interim=interim)

    @classmethod
    def from_raw(cls, raw: Raw) -> Model:
        return cls.from_interim(Interim.from_raw(raw))

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> Model:
        return cls.from_raw(Raw.read(spark, source_dir))

    def _get(self, name: str, build) -> DataFrame:
        return self._store.read("model", name) if self._store else build()

    @cached_property
    def dim_populacao_uf(self) -> DataFrame:
        return self._get("dim_populacao_uf", lambda: self._interim.populacao)

    @cached_property
    def dim_distribuidores(self) -> DataFrame:
        return self._get(
            "dim_distribuidores", lambda: model.build_dim_distributors(self._interim.distribuidores)
        )

    @cached_property
    def dim_postos(self) -> DataFrame:
        return self._get(
            "dim_postos",
            lambda: model.build_dim_stations(self._interim.postos, self._interim.simp_postos),
        )

    @cached_property
    def fct_tancagem_tanques(self) -> DataFrame:
        return self._get("fct_tancagem_tanques", lambda: model.build_fact_tanks(self._interim.tancagem))

    @cached_property
    def fct_tancagem_agregada(self) -> DataFrame:
        return self._get(
            "fct_tancagem_agregada", lambda: model.build_fact_tank_capacity(self.fct_tancagem_tanques)
        )

    @cached_property
    def fct_simp_postos(self) -> DataFrame:
        return self._get(
            "fct_simp_postos",
            lambda: model.build_fact_station_products(self._interim.simp_postos, self.dim_postos),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.NAMES}


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (lazy; nothing is collected)."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_rows(df: DataFrame, name: str) -> None:
    """Fails on an empty source before anything is written from it."""
    if df.isEmpty():
        raise ValueError(f"source {name} is empty")


def run_extract(raw: Raw, store: TableStore) -> dict[str, DataFrame]:
    """Cleans the five sources into the interim layer; returns the written tables."""
    for name in Raw.NAMES:
        require_rows(raw.scan(name), name)
    steps = {
        "postos": (extract.clean_stations, raw.station_registry),
        "distribuidores": (extract.clean_distributors, raw.distributor_registry),
        "tancagem": (extract.clean_tanks, raw.tank_snapshots),
        "simp_postos": (extract.clean_station_products, raw.station_products),
        "populacao": (extract.clean_population, raw.population_report),
    }
    return {name: write_step(store, "interim", name, clean, source) for name, (clean, source) in steps.items()}


def write_step(store: TableStore, layer: str, name: str, build, *inputs: DataFrame) -> DataFrame:
    """Builds a table, stores it and reports its counts; ``build`` takes the inputs and the counts."""
    counts = RowCounts()
    return reports.write_counted(build(*inputs, counts), counts, store, layer, name)


def interim_from_store(store: TableStore) -> Interim:
    return Interim(store=store)


def run_transform(interim: Interim, store: TableStore) -> dict[str, DataFrame]:
    """Builds the five derived model tables, dimensions before the facts that read them."""
    def write(name: str, build, *inputs: DataFrame) -> DataFrame:
        return write_step(store, "model", name, build, *inputs)

    written = {
        "dim_distribuidores": write("dim_distribuidores", model.build_dim_distributors, interim.distribuidores),
        "dim_postos": write("dim_postos", model.build_dim_stations, interim.postos, interim.simp_postos),
        "fct_tancagem_tanques": write("fct_tancagem_tanques", model.build_fact_tanks, interim.tancagem),
    }
    tanks = written["fct_tancagem_tanques"]
    written["fct_tancagem_agregada"] = write("fct_tancagem_agregada", model.build_fact_tank_capacity, tanks)
    written["fct_simp_postos"] = write(
        "fct_simp_postos", model.build_fact_station_products, interim.simp_postos, written["dim_postos"]
    )
    return written


def model_from_store(store: TableStore) -> Model:
    return Model(store=store)


def build_warehouse(raw: Raw, store: TableStore) -> dict[str, DataFrame]:
    """Extract then transform; returns the six written model tables."""
    run_extract(raw, store)
    interim = interim_from_store(store)
    written = {"dim_populacao_uf": store.write(interim.populacao, "model", "dim_populacao_uf")}
    written.update(run_transform(interim, store))
    return {name: written[name] for name in Model.NAMES}
