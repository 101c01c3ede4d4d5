"""Refreshing the stored model over deliveries of a few made-up registry rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fuelgrid.operators.versions import VersionedTables
from fuelgrid.plans import refresh, warehouse
from fuelgrid.plans.warehouse import Raw
from fuelgrid.sources.store import TableStore, run_store
from tests.builders import raw_frame
from tests.test_small_registry import A, B, DISTRIBUTORS, POPULATION, PRODUCTS, STATIONS, TANKS


def _model(spark, **changed):
    """The stored model of a delivery."""
    tables = dict(
        station_registry=STATIONS, station_products=PRODUCTS, distributor_registry=DISTRIBUTORS, tank_snapshots=TANKS,
        population_report=POPULATION,
    )
    raw = Raw(tables={name: raw_frame(spark, name, rows) for name, rows in (tables | changed).items()})
    return warehouse.build_warehouse(raw, run_store(spark))


def _counts(df):
    return {r.table_name: (r.inserted, r.updated, r.deleted, r.unchanged) for r in df.collect()}


def _assert_current(store, model):
    for name, df in refresh.current_tables(store, model).items():
        assert df.count() == model[name].count() and df.exceptAll(model[name]).isEmpty()


def test_deliveries_and_their_history(spark, monkeypatch):
    store = run_store(spark)
    first = _model(spark, station_registry=STATIONS[:2], tank_snapshots=TANKS[:1])
    assert _counts(refresh.refresh_model(first, store)) == {
        "dim_populacao_uf": (1, 0, 0, 0), "dim_distribuidores": (2, 0, 0, 0), "dim_postos": (1, 0, 0, 0),
        "fct_tancagem_tanques": (1, 0, 0, 0), "fct_tancagem_agregada": (1, 0, 0, 0), "fct_simp_postos": (2, 0, 0, 0),
    }
    # The second delivery resizes a tank, adds one, adds a station, and a product goes.
    second = _model(spark, station_products=PRODUCTS[:1])
    want = {
        "dim_populacao_uf": (0, 0, 0, 1), "dim_distribuidores": (0, 0, 0, 2), "dim_postos": (1, 0, 0, 1),
        "fct_tancagem_tanques": (1, 1, 0, 0), "fct_tancagem_agregada": (1, 1, 0, 0), "fct_simp_postos": (0, 0, 1, 1),
    }
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "commit", lambda self: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            refresh.refresh_model(second, store)
    _assert_current(store, first)
    assert _counts(refresh.refresh_model(second, store)) == want
    _assert_current(store, second)
    again = _counts(refresh.refresh_model(second, store))
    assert all(counts[:3] == (0, 0, 0) for counts in again.values())

    tanks = refresh.changed_rows(store, "fct_tancagem_tanques").where("change = 'updated'").collect()
    assert [(r.version, r.key.cnpj, r.old.tancagem_m3, r.new.tancagem_m3) for r in tanks] == [(2, A, 10.0, 12.5)]
    stations = refresh.changed_rows(store, "dim_postos").where("version = 2").collect()
    assert [(r.change, r.key.cnpj, r.old) for r in stations] == [("inserted", B, None)]


def test_only_buckets_with_changes_are_written(spark, work_dir):
    tables = VersionedTables(TableStore(spark, work_dir), "t", buckets=16)
    rows = spark.range(200).select("id", F.lit("a").alias("v"))
    tables.write("x", rows, ["id"], range(16))
    tables.commit()
    before = set(tables.paths("x"))
    changed = rows.withColumn("v", F.when(F.col("id") == 7, "b").otherwise("a")).where("id != 8")
    touched = {r[0] for r in rows.where("id in (7, 8)").select(tables.bucket_of(["id"])).collect()}
    tables.write("x", changed, ["id"], touched)
    assert set(tables.paths("x")) == before
    tables.commit()
    assert len(before - set(tables.paths("x"))) == len(touched) <= 2
    now = tables.read("x", rows.schema)
    assert now.count() == 199 and [r.id for r in now.where("v = 'b'").collect()] == [7]
