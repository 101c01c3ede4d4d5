"""Counts, warnings and audits of the jobs over a few registry rows, worked out by hand.

Every name, tax id and figure here is made up for the test.
"""

from __future__ import annotations

import logging

import pytest

from fuelgrid import jobs
from fuelgrid.plans.reports import latest_reports
from fuelgrid.sources.store import store_for_source
from tests.builders import landing_folder

A, B, C = "11222333000181", "22333444000102", "33444555000103"

STATIONS = [
    dict(line_id=1, codigoisimp="1", cnpj="11.222.333/0001-81", uf="SP", datapublicacao="01/01/2020"),
    dict(line_id=2, codigoisimp="1", cnpj=A, uf="sp ", datapublicacao="1/2/2021"),
    dict(line_id=3, codigoisimp="2", cnpj="abc", uf="SP"),
    dict(line_id=4, codigoisimp="3", cnpj=C, uf="XX"),
    dict(line_id=5, codigoisimp="4", cnpj=B, uf=None),
]
PRODUCTS = [
    dict(line_id=1, source_file="w", codigo_isimp="1", cnpj=A, uf="SP", produto="ETANOL", latitude="-23,5",
         longitude="-46,6", vinculacao_distribuidor="Alfa"),
    dict(line_id=2, source_file="w", codigo_isimp=" 1", uf="SP", produto="DIESEL"),
    dict(line_id=3, source_file="w", codigo_isimp="4", uf="BR", produto="DIESEL"),
    dict(line_id=4, source_file="w", codigo_isimp="99", cnpj="0", uf="RJ", produto="DIESEL"),
]
DISTRIBUTORS = [
    dict(line_id=1, cnpj=A, uf="SP", situacao="Autorizada", data_publicacao="01/01/2020"),
    dict(line_id=2, cnpj=A, uf="SP", situacao="autorizada ", data_publicacao="1/1/2020"),
    dict(line_id=3, cnpj=A, uf="SP", situacao="Cancelada", data_publicacao="01/01/2021"),
    dict(line_id=4, cnpj=B, uf="RJ", situacao="Habilitada", data_publicacao=None),
    dict(line_id=5, cnpj=None, uf="RJ"),
]
TANKS = [
    dict(line_id=1, source_file="2025/tancagem_01.csv", data="2025-01-01", cnpj=A, uf="SP", tag="1", segmento="Terminal", tancagem_m3="10"),
    dict(line_id=2, source_file="2025/tancagem_02.csv", data="2025-02-01", cnpj=A, uf="SP", tag="1", segmento="Terminal", tancagem_m3="12.5"),
    dict(line_id=3, source_file="2025/tancagem_02.csv", data="01/02/2025", cnpj=A, uf="SP", tag="2", segmento="TRR", tancagem_m3="7\n"),
    dict(line_id=4, source_file="2025/tancagem_02.csv", data="soon", cnpj=None, uf="SP", tag="3"),
    dict(line_id=5, source_file="2025/tancagem_02.csv", data="2025-02-01", cnpj="0", uf="??", tag="3"),
    dict(line_id=6, source_file="2025/tancagem_02.csv", data="2025-02-01", cnpj=B, uf="??", tag="3"),
]
POPULATION = [
    dict(line_id=1, nome_estado="Brasil", populacao_estimada="200"),
    dict(line_id=2, nome_estado="São Paulo", populacao_estimada=" 46 "),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return landing_folder(
        spark, str(tmp_path_factory.mktemp("registry")), station_registry=STATIONS, station_products=PRODUCTS,
        distributor_registry=DISTRIBUTORS, tank_snapshots=TANKS, population_report=POPULATION,
    )


EXPECTED = {
    "extract_stations": ("postos", dict(read=5, invalid_cnpj=1, invalid_uf=1, superseded=1, kept=2)),
    "extract_distributors": ("distribuidores", dict(read=5, invalid_cnpj=1, invalid_uf=0, superseded=1, kept=3)),
    "extract_tanks": ("tancagem", dict(read=6, null_date=1, invalid_cnpj=1, invalid_uf=1, superseded=1, kept=2)),
    "extract_station_products": ("simp_postos", dict(read=4, invalid_uf=1, without_valid_cnpj=3, superseded=0, kept=3)),
    "extract_population": ("populacao", dict(read=2, not_state=1, superseded=0, kept=1, states=1)),
    "build_dim_stations": ("dim_postos", dict(stations=2, without_coordinates=1, without_supplier=1)),
    "build_dim_distributors": ("dim_distribuidores", dict(active=1, inactive=1)),
    "build_fact_tanks": ("fct_tancagem_tanques", dict(tanks=2, distribution_tanks=1, distribution_pct=50)),
    "build_fact_tank_capacity": ("fct_tancagem_agregada", dict(groups=2, capacity_m3=12.5)),
    "build_fact_station_products": ("fct_simp_postos", dict(read=3, orphans=1)),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_jobs_report_their_counts(spark, source, name):
    table, counts = EXPECTED[name]
    getattr(jobs, name)(spark, source)
    assert latest_reports(store_for_source(spark, source))[table] == counts


def test_a_whole_run_reports_every_table_and_warns(spark, source, caplog):
    with caplog.at_level(logging.INFO, logger="fuelgrid"):
        jobs.build_warehouse(spark, source)
    assert latest_reports(store_for_source(spark, source)) == dict(EXPECTED.values())
    warnings = [r.getMessage() for r in caplog.records if r.levelno == logging.WARNING]
    assert "populacao: 1 states instead of 27" in warnings
    assert "fct_simp_postos: 1 rows orphans" in warnings


def test_counts_of_steps_that_keep_nothing(spark, tmp_path):
    folder = landing_folder(spark, str(tmp_path), station_registry=STATIONS[2:4])
    assert jobs.extract_stations(spark, folder).count() == 0
    report = latest_reports(store_for_source(spark, folder))["postos"]
    assert report == dict(read=2, invalid_cnpj=1, invalid_uf=1, superseded=0, kept=0)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_audits(spark, source):
    assert _rows(jobs.audit_rejects(spark, source)) == {
        ("station_registry", "read", 5), ("station_registry", "kept", 3), ("station_registry", "invalid_cnpj", 1),
        ("station_registry", "invalid_uf", 1), ("distributor_registry", "read", 5), ("distributor_registry", "kept", 4),
        ("distributor_registry", "invalid_cnpj", 1), ("tank_snapshots", "read", 6), ("tank_snapshots", "kept", 3),
        ("tank_snapshots", "null_date", 1), ("tank_snapshots", "invalid_cnpj", 1), ("tank_snapshots", "invalid_uf", 1),
        ("station_products", "read", 4), ("station_products", "kept", 3), ("station_products", "invalid_uf", 1),
        ("population_report", "read", 2), ("population_report", "kept", 1), ("population_report", "not_state", 1),
    }
    assert _rows(jobs.audit_duplicates(spark, source)) == {
        ("stations_superseded", 1), ("distributor_exact_copies", 1), ("distributors_superseded", 1),
        ("tank_snapshots_superseded", 1),
    }
    assert _rows(jobs.audit_completeness(spark, source)) == {
        ("simp_postos", "latitude", 1, 3, 100 / 3), ("dim_postos", "latitude", 1, 2, 50.0),
        ("dim_postos", "vinculacao_distribuidor", 1, 2, 50.0),
    }
    assert _rows(jobs.audit_control_totals(spark, source)) == {
        ("ativas", 1.0), ("inativas", 1.0), ("tanques", 2.0), ("tanques_distribuicao", 1.0), ("capacidade_total_m3", 12.5),
        ("pct_tanques_distribuicao", 50.0), ("postos_simp", 1.0), ("produtos_simp", 2.0), ("populacao_total", 46.0), ("ufs", 1.0),
    }


def test_rejected_rows_have_one_reason_each(spark, source):
    assert _rows(jobs.reject_rows(spark, source)) == {
        ("station_registry", 1, "superseded"), ("station_registry", 3, "invalid_cnpj"), ("station_registry", 4, "invalid_uf"),
        ("distributor_registry", 2, "exact_copy"), ("distributor_registry", 5, "invalid_cnpj"),
        ("tank_snapshots", 1, "superseded"), ("tank_snapshots", 4, "null_date"), ("tank_snapshots", 5, "invalid_cnpj"),
        ("tank_snapshots", 6, "invalid_uf"), ("station_products", 3, "invalid_uf"), ("population_report", 1, "not_state"),
    }
