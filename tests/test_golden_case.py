"""A hand-worked case through the whole model: three brands, a cancelled distributor,
a station with two rows for one product, an orphan product row and four tank rows.
Every name, tax id and figure here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fuelgrid.plans import analytics, publish
from fuelgrid.plans.warehouse import Model, Raw
from fuelgrid.sources.store import TableStore
from tests.builders import raw_frame

A, B, C, D = "11222333000181", "22333444000102", "33444555000103", "44555666000104"


def _station_cnpj(i: int) -> str:
    return f"{50000000 + i:08d}000199"


@pytest.fixture(scope="module")
def golden(spark):
    distributors = [
        dict(line_id=1, cnpj=A, nome_reduzido="Alfa", uf="SP", situacao="Autorizada", data_publicacao="01/01/2020"),
        dict(line_id=2, cnpj=B, nome_reduzido="Alfa", uf="BA", situacao="Autorizada", data_publicacao="01/01/2020"),
        dict(line_id=3, cnpj=C, nome_reduzido="Beta", uf="RS", situacao="Autorizada", data_publicacao="01/01/2020"),
        dict(line_id=4, cnpj=C, nome_reduzido="Beta", uf="RS", situacao="Cancelada", data_publicacao="01/01/2024"),
        dict(line_id=5, cnpj=D, nome_reduzido="Gama", uf="PR", situacao="Autorizada", data_publicacao="01/01/2020"),
    ]
    brands = ["ALFA"] * 12 + ["BETA"] * 11 + ["GAMA"] * 10 + [None]
    stations, products = [], []
    line = 1
    for i, brand in enumerate(brands, start=1):
        stations.append(dict(line_id=i, codigoisimp=str(1000 + i), cnpj=_station_cnpj(i), uf="SP",
                             bandeira=brand or "BANDEIRA BRANCA", datapublicacao="01/01/2020"))
        if brand is None:
            continue
        if i == 1:
            products.append(dict(line_id=line, source_file="w.xlsx", codigo_isimp="1001", uf="SP",
                                 vinculacao_distribuidor=brand, produto="GASOLINA", tancagem_m3="10", qtde_bico="2"))
            products.append(dict(line_id=line + 1, source_file="w.xlsx", codigo_isimp="1001", uf="SP",
                                 vinculacao_distribuidor=brand, produto="GASOLINA", tancagem_m3="5",
                                 latitude="-23,5", longitude="-46,6"))
            line += 2
        else:
            products.append(dict(line_id=line, source_file="w.xlsx", codigo_isimp=str(1000 + i), uf="SP",
                                 vinculacao_distribuidor=brand, produto="GASOLINA", tancagem_m3="15", qtde_bico="4",
                                 latitude="-23.5", longitude="-46.6"))
            line += 1
    products.append(dict(line_id=line, source_file="w.xlsx", codigo_isimp="9999", uf="SP", produto="GASOLINA"))
    tanks = [
        dict(line_id=1, source_file="2024/tancagem_01.csv", data="2024-01-01", cnpj=A, uf="SP", cod_instalacao="7",
             segmento="TERMINAL", tag="TQ-1", tancagem_m3="80", nome_empresarial="ALFA SA"),
        dict(line_id=2, source_file="2024/tancagem_03.csv", data="2024-03-01", cnpj=A, uf=None, cod_instalacao="7",
             segmento="TERMINAL", tag="TQ-1", tancagem_m3="100", nome_empresarial="ALFA SA"),
        dict(line_id=3, source_file="2024/tancagem_02.csv", data="2024-02-01", cnpj=A, uf="RJ", cod_instalacao="7",
             segmento="TERMINAL", tag="TQ-2", tancagem_m3="50", nome_empresarial="ALFA SA"),
        dict(line_id=4, source_file="2024/tancagem_01.csv", data="2024-01-01", cnpj=A, uf="SP", cod_instalacao="7",
             segmento="TERMINAL", tag="TQ-3", tancagem_m3=None, nome_empresarial="ALFA SA"),
    ]
    population = [dict(line_id=1, nome_estado="São Paulo", populacao_estimada="46000000")]
    raw = Raw(tables={
        "station_registry": raw_frame(spark, "station_registry", stations),
        "station_products": raw_frame(spark, "station_products", products),
        "distributor_registry": raw_frame(spark, "distributor_registry", distributors),
        "tank_snapshots": raw_frame(spark, "tank_snapshots", tanks),
        "population_report": raw_frame(spark, "population_report", population),
    })
    return Model.from_raw(raw)


def test_dim_stations(golden):
    rows = {r.codigo_isimp: r for r in golden.dim_postos.collect()}
    assert len(rows) == 34
    assert rows["1001"].latitude is None and rows["1001"].longitude is None
    assert rows["1002"].latitude == -23.5


def test_dim_distributors(golden):
    rows = {r.cnpj: r for r in golden.dim_distribuidores.collect()}
    assert len(rows) == 4
    assert rows[C].is_ativa is False and rows[C].situacao == "CANCELADA"
    assert rows[A].is_ativa and rows[A].regiao == "Sudeste"


def test_fact_tank_capacity(golden):
    rows = golden.fct_tancagem_agregada.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.grupo_produtos, r.qtd_tanques, r.tancagem_total_m3, r.tancagem_media_m3) == ("NAO INFORMADO", 3, 150.0, 75.0)
    assert r.data_referencia == dt.date(2024, 3, 1) and r.uf == "RJ"


def test_fact_station_products(golden):
    rows = {(r.codigo_isimp, r.produto): r for r in golden.fct_simp_postos.collect()}
    assert (rows[("1001", "GASOLINA")].tancagem_m3, rows[("1001", "GASOLINA")].qtde_bico) == (15.0, 2.0)
    assert not any(k[0] == "9999" for k in rows)


def test_market_vs_capacity(golden):
    m = analytics.market_vs_capacity(golden.dim_distribuidores, golden.dim_postos, golden.fct_tancagem_agregada)
    assert sorted(tuple(r) for r in m.collect()) == [("Alfa", "Nordeste", 12, 0.0), ("Alfa", "Sudeste", 12, 150.0)]
    compat = analytics.market_vs_capacity(
        golden.dim_distribuidores, golden.dim_postos, golden.fct_tancagem_agregada, compat=True
    )
    assert sorted(tuple(r) for r in compat.collect()) == [("Alfa", "Nordeste", 12, 0.0), ("Alfa", "Sudeste", 12, 1800.0)]
    by_region = analytics.market_by_region(m)
    assert sorted(tuple(r) for r in by_region.collect()) == [("Nordeste", 12), ("Sudeste", 12)]


def test_publishing_replaces_all_tables_or_none(spark, golden, work_dir, monkeypatch):
    store = TableStore(spark, work_dir)
    states = F.explode(F.array(*map(F.lit, ("SP", "BA", "RS", "PR", "RJ"))))
    tables = golden.tables() | {"dim_populacao_uf": golden.dim_populacao_uf.withColumn("uf", states)}
    good = {name: store.write(df, "given", name) for name, df in tables.items()}
    done = publish.publish_tables(spark, good, store).collect()
    assert all(r.published and r.violations == 0 for r in done) and len(done) == 6
    assert publish.live_version(store) == 1
    assert publish.serving_table(store, "dim_postos").count() == 34

    twice = good["dim_postos"].unionAll(good["dim_postos"].limit(1))
    refused = {r.table_name: r for r in publish.publish_tables(spark, good | {"dim_postos": twice}, store).collect()}
    assert refused["dim_postos"].violations > 0 and not any(r.published for r in refused.values())
    assert publish.live_version(store) == 1

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(TableStore, "append", stop)
    with pytest.raises(InterruptedError):
        publish.publish_tables(spark, good, store)
    monkeypatch.undo()
    assert publish.live_version(store) == 1
    assert publish.serving_table(store, "dim_postos").count() == 34
    publish.publish_tables(spark, good, store)
    assert publish.live_version(store) == 2
