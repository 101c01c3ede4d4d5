"""Explicit schemas of the raw exports, interim tables and model tables.

Nothing is ever inferred: raw exports are all text (ids keep their leading zeros), and
every later table has a fixed, ordered column list.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, L, B, I = (
    T.StringType(),
    T.DoubleType(),
    T.DateType(),
    T.LongType(),
    T.BooleanType(),
    T.IntegerType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def text_fields(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, S) for n in names]


# Raw exports, as landed in the raw folder: a position column plus text.
STATION_REGISTRY_COLUMNS = (
    "codigoisimp",
    "autorizacao",
    "datapublicacao",
    "razaosocial",
    "cnpj",
    "endereco",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "bandeira",
    "datavinculacao",
)

# The 27 columns of the station-product workbook, in sheet order.
STATION_PRODUCT_COLUMNS = (
    "num_autorizacao",
    "data_publicacao",
    "codigo_isimp",
    "razao_social",
    "cnpj",
    "endereco",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "vinculacao_distribuidor",
    "data_vinculacao_distribuidor",
    "produto",
    "tancagem_m3",
    "qtde_bico",
    "latitude_dms",
    "longitude_dms",
    "delivery",
    "data_autorizacao_delivery",
    "numero_despacho_delivery",
    "status_pmqc",
    "latitude",
    "longitude",
    "src",
    "data_obtencao",
    "origem",
)

DISTRIBUTOR_REGISTRY_COLUMNS = (
    "codigo_agente",
    "codigo_agente_isimp",
    "cnpj",
    "nome_reduzido",
    "razao_social",
    "endereco_matriz",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "situacao",
    "inicio_situacao",
    "data_publicacao",
    "tipo_ato",
    "tipo_autorizacao",
    "numero_autorizacao",
)

TANK_SNAPSHOT_COLUMNS = (
    "data",
    "cnpj",
    "nome_empresarial",
    "uf",
    "municipio",
    "cod_instalacao",
    "segmento",
    "detalhe_instalacao",
    "tag",
    "tipo_da_unidade",
    "grupo_de_produtos",
    "tancagem_m3",
)

POPULATION_REPORT_COLUMNS = ("nome_estado", "populacao_estimada", "nota")

FUEL_SALES_RAW_COLUMNS = (
    "data_envio",
    "mes_referencia",
    "cnpj",
    "cod_instalacao",
    "uf_destino",
    "grupo_de_produtos",
    "volume_m3",
)

RAW_SCHEMAS = {
    "station_registry": struct(("line_id", L), *text_fields(*STATION_REGISTRY_COLUMNS)),
    "station_products": struct(
        ("line_id", L), ("source_file", S), *text_fields(*STATION_PRODUCT_COLUMNS)
    ),
    "distributor_registry": struct(("line_id", L), *text_fields(*DISTRIBUTOR_REGISTRY_COLUMNS)),
    "tank_snapshots": struct(
        ("line_id", L), ("source_file", S), *text_fields(*TANK_SNAPSHOT_COLUMNS)
    ),
    "population_report": struct(("line_id", L), *text_fields(*POPULATION_REPORT_COLUMNS)),
    # The archive has some of the register's columns; the others read as null.
    "station_archive": struct(("line_id", L), *text_fields(*STATION_REGISTRY_COLUMNS)),
    "branch_tanks": struct(("line_id", L), ("source_file", S), *text_fields(*TANK_SNAPSHOT_COLUMNS)),
    "fuel_sales": struct(("line_id", L), ("source_file", S), *text_fields(*FUEL_SALES_RAW_COLUMNS)),
}

# Interim tables (cleaned sources). Column order is part of the contract of each job.
STATIONS_COLUMNS = (
    "codigo_isimp",
    "autorizacao",
    "data_publicacao",
    "razao_social",
    "cnpj",
    "endereco",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "municipio_norm",
    "bandeira",
    "data_vinculacao",
)

DISTRIBUTORS_COLUMNS = (
    "codigo_agente",
    "codigo_isimp",
    "cnpj",
    "nome_reduzido",
    "nome_reduzido_norm",
    "razao_social",
    "endereco",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "municipio_norm",
    "situacao",
    "inicio_situacao",
    "data_publicacao",
    "tipo_ato",
    "tipo_autorizacao",
    "numero_autorizacao",
)

TANKS_COLUMNS = (
    "data",
    "cnpj",
    "nome_empresarial",
    "uf",
    "municipio",
    "municipio_norm",
    "cod_instalacao",
    "segmento",
    "detalhe_instalacao",
    "tag",
    "tipo_unidade",
    "grupo_produtos",
    "tancagem_m3",
)

STATION_PRODUCTS_COLUMNS = (
    "line_id",
    "source_file",
    "codigo_isimp",
    "num_autorizacao",
    "data_publicacao",
    "razao_social",
    "cnpj",
    "endereco",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "municipio_norm",
    "vinculacao_distribuidor",
    "vinculacao_distribuidor_norm",
    "data_vinculacao_distribuidor",
    "produto",
    "produto_norm",
    "tancagem_m3",
    "qtde_bico",
    "delivery",
    "status_pmqc",
    "latitude",
    "longitude",
)

FUEL_SALES_COLUMNS = ("mes", "cnpj", "cod_instalacao", "uf", "grupo_produtos", "volume_m3", "data_envio")

POPULATION_COLUMNS = ("uf", "nome_estado", "regiao", "populacao_estimada")

# Model tables.
DIM_STATIONS_COLUMNS = (
    "codigo_isimp",
    "cnpj",
    "razao_social",
    "bandeira",
    "vinculacao_distribuidor",
    "vinculacao_distribuidor_norm",
    "uf",
    "municipio",
    "municipio_norm",
    "cep",
    "endereco",
    "complemento",
    "bairro",
    "latitude",
    "longitude",
    "status_pmqc",
    "data_publicacao",
    "data_vinculacao",
)

DIM_DISTRIBUTORS_COLUMNS = (
    "cnpj",
    "codigo_agente",
    "codigo_isimp",
    "nome_reduzido",
    "nome_reduzido_norm",
    "razao_social",
    "uf",
    "regiao",
    "municipio",
    "municipio_norm",
    "cep",
    "endereco",
    "bairro",
    "situacao",
    "is_ativa",
    "inicio_situacao",
    "data_publicacao",
    "tipo_autorizacao",
    "numero_autorizacao",
)

FACT_TANKS_COLUMNS = (
    "cnpj",
    "cod_instalacao",
    "tag",
    "data",
    "nome_empresarial",
    "uf",
    "municipio",
    "municipio_norm",
    "segmento",
    "detalhe_instalacao",
    "tipo_unidade",
    "grupo_produtos",
    "tancagem_m3",
    "is_distribuicao",
)

FACT_TANK_CAPACITY_COLUMNS = (
    "cnpj",
    "segmento",
    "grupo_produtos",
    "is_distribuicao",
    "nome_empresarial",
    "uf",
    "municipio",
    "qtd_tanques",
    "tancagem_total_m3",
    "tancagem_media_m3",
    "data_referencia",
)

FACT_STATION_PRODUCTS_COLUMNS = (
    "codigo_isimp",
    "produto",
    "produto_norm",
    "tancagem_m3",
    "qtde_bico",
)

# Names of the tables in the interim and model layers.
INTERIM_TABLES = ("postos", "distribuidores", "tancagem", "simp_postos", "populacao")
MODEL_TABLES = (
    "dim_populacao_uf",
    "dim_distribuidores",
    "dim_postos",
    "fct_tancagem_tanques",
    "fct_tancagem_agregada",
    "fct_simp_postos",
)
