"""Model jobs: dimension and fact tables built from the interim tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions import ACTIVE_STATUSES, DISTRIBUTION_SEGMENTS, region_of
from fuelgrid.functions.domains import in_set
from fuelgrid.operators.counts import RowCounts, take
from fuelgrid.operators.relational import count_where, latest_per_key, sum_or_zero
from fuelgrid.plans.extract import NOT_INFORMED_GROUP
from fuelgrid.schemas import (
    DIM_DISTRIBUTORS_COLUMNS,
    DIM_STATIONS_COLUMNS,
    FACT_STATION_PRODUCTS_COLUMNS,
    FACT_TANK_CAPACITY_COLUMNS,
    FACT_TANKS_COLUMNS,
)

# Attributes a station takes from its first product row.
STATION_LINK_COLUMNS = (
    "latitude",
    "longitude",
    "vinculacao_distribuidor",
    "vinculacao_distribuidor_norm",
    "status_pmqc",
)

def first_product_rows(products: DataFrame) -> DataFrame:
    """Per station id, the product row with the smallest position, nulls and all."""
    rows = products.where(F.col("codigo_isimp").isNotNull())
    first = latest_per_key(rows, ["codigo_isimp"], [F.col("line_id").asc()])
    return first.select("codigo_isimp", *STATION_LINK_COLUMNS)


def build_dim_stations(stations: DataFrame, products: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """Each cleaned station plus coordinates, supplier link and quality status of its
    first product row; stations without one get nulls. Matching is exact text on
    ``codigo_isimp`` and null matches nothing."""
    first = first_product_rows(products)
    base = stations.drop(*STATION_LINK_COLUMNS)
    return take(
        counts,
        base.join(first, "codigo_isimp", "left").select(*DIM_STATIONS_COLUMNS),
        stations=F.count("*"),
        without_coordinates=count_where(F.col("latitude").isNull() | F.col("longitude").isNull()),
        without_supplier=count_where(F.col("vinculacao_distribuidor").isNull()),
    )


def build_dim_distributors(distributors: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """Active flag and region, then the newest row per tax id (null dates last, ties to
    the row whose first copy came first in the report)."""
    flagged = distributors.withColumns(
        {
            "is_ativa": in_set(F.col("situacao"), ACTIVE_STATUSES),
            "regiao": region_of(F.col("uf")),
        }
    )
    order = [F.col("data_publicacao").desc_nulls_last(), F.col("line_id").asc()]
    newest = latest_per_key(flagged, ["cnpj"], order).select(*DIM_DISTRIBUTORS_COLUMNS)
    return take(counts, newest, active=count_where(F.col("is_ativa")), inactive=count_where(~F.col("is_ativa")))


def build_fact_tanks(tanks: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """One row per current tank with a filled product group and a distribution flag."""
    fact = tanks.withColumns(
        {
            "grupo_produtos": F.coalesce(F.col("grupo_produtos"), F.lit(NOT_INFORMED_GROUP)),
            "is_distribuicao": in_set(F.col("segmento"), DISTRIBUTION_SEGMENTS),
        }
    ).select(*FACT_TANKS_COLUMNS)
    return take(counts, fact, tanks=F.count("*"), distribution_tanks=count_where(F.col("is_distribuicao")))


def _first_non_null(c: str, order) -> F.Column:
    """First non-null value of ``c`` under ``order`` (a struct compared ascending)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def build_fact_tank_capacity(fact_tanks: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """Capacity per (cnpj, segmento, grupo_produtos, is_distribuicao).

    Tank count (non-null tags), total m³ (0 if none), mean m³, newest date, and name,
    state and city as the first non-null value over the group's tanks ordered by date
    descending, then installation and tag ascending with nulls last. All aggregates
    combine partially before the shuffle, so one company with many tanks stays cheap.
    """
    order = F.struct(
        (-F.unix_date("data")).alias("d"),
        F.col("cod_instalacao").isNull().alias("ci_null"),
        F.col("cod_instalacao").alias("ci"),
        F.col("tag").isNull().alias("tag_null"),
        F.col("tag").alias("tag"),
    )
    keys = ["cnpj", "segmento", "grupo_produtos", "is_distribuicao"]
    agg = fact_tanks.groupBy(*keys).agg(
        _first_non_null("nome_empresarial", order).alias("nome_empresarial"),
        _first_non_null("uf", order).alias("uf"),
        _first_non_null("municipio", order).alias("municipio"),
        F.count("tag").cast("int").alias("qtd_tanques"),
        sum_or_zero(F.col("tancagem_m3")).alias("tancagem_total_m3"),
        F.avg("tancagem_m3").alias("tancagem_media_m3"),
        F.max("data").alias("data_referencia"),
    )
    return take(counts, agg.select(*FACT_TANK_CAPACITY_COLUMNS), groups=F.count("*"), capacity_m3=F.sum("tancagem_total_m3"))


def station_keys(dim_stations: DataFrame) -> DataFrame:
    """The distinct non-null station ids of the station dimension."""
    return dim_stations.select("codigo_isimp").where(F.col("codigo_isimp").isNotNull()).distinct()


def build_fact_station_products(
    products: DataFrame, dim_stations: DataFrame, counts: RowCounts | None = None
) -> DataFrame:
    """Storage and nozzles per (codigo_isimp, produto, produto_norm) of known stations."""
    products = take(counts, products.select(*FACT_STATION_PRODUCTS_COLUMNS), read=F.count("*"))
    known = take(counts, products.join(station_keys(dim_stations), "codigo_isimp", "left_semi"), known=F.count("*"))
    agg = known.groupBy("codigo_isimp", "produto", "produto_norm").agg(
        sum_or_zero(F.col("tancagem_m3")).alias("tancagem_m3"),
        sum_or_zero(F.col("qtde_bico")).alias("qtde_bico"),
    )
    return agg.select(*FACT_STATION_PRODUCTS_COLUMNS)
