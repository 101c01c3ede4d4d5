"""Analytical queries over the model tables: the network figures behind the reports.

Every query is a function of model DataFrames returning a DataFrame; parameters that
narrow a selection are optional and add a filter only when given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions import capacity_thousands_label, dotted_thousands
from fuelgrid.operators.relational import count_where, share_of_total, sum_or_zero, top_k

NOT_INFORMED = "Não informado"
UNBRANDED_LABEL = "Bandeira Branca"
COUNTRY_LABEL = "Brasil"

# Map centre used without a state, and for a state without mapped stations.
COUNTRY_CENTRE = (-14.5, -51.0)
EMPTY_STATE_CENTRE = (-15.0, -51.0)


def network_kpis(dim_stations: DataFrame, dim_distributors: DataFrame, tank_capacity: DataFrame) -> DataFrame:
    """Headline figures in one row, from one aggregate over a union of narrow projections."""
    none_b, none_d = F.lit(None).cast("boolean"), F.lit(None).cast("double")
    parts = (
        dim_stations.select(
            F.lit(True).alias("is_station"),
            F.col("latitude").isNotNull().alias("has_coord"),
            none_b.alias("is_active"),
            none_d.alias("capacity"),
        )
        .unionByName(
            dim_distributors.select(
                F.lit(False).alias("is_station"),
                F.lit(False).alias("has_coord"),
                F.col("is_ativa").alias("is_active"),
                none_d.alias("capacity"),
            )
        )
        .unionByName(
            tank_capacity.where(F.col("is_distribuicao")).select(
                F.lit(False).alias("is_station"),
                F.lit(False).alias("has_coord"),
                none_b.alias("is_active"),
                F.col("tancagem_total_m3").alias("capacity"),
            )
        )
    )
    kpis = parts.agg(
        count_where(F.col("is_station")).alias("total_postos"),
        count_where(F.col("is_active")).alias("dist_ativas"),
        sum_or_zero(F.col("capacity")).alias("capacidade_m3"),
        count_where(F.col("is_station") & F.col("has_coord")).alias("postos_com_coord"),
    )
    return kpis.withColumn(
        "pct_com_coord",
        F.try_divide(F.col("postos_com_coord") * F.lit(100.0), F.col("total_postos").cast("double")),
    )


def _per_100k(stations: F.Column, population: F.Column) -> F.Column:
    """stations * 100000 / population rounded to one decimal, halves away from zero,
    in exact integer arithmetic."""
    scaled = stations.cast("long") * F.lit(1_000_000)
    remainder = F.pmod(scaled, population)
    tenths = ((scaled - remainder) / population).cast("long")
    rounded = F.when(remainder * 2 >= population, tenths + 1).otherwise(tenths)
    return F.when(population > 0, rounded / F.lit(10.0))


def station_density(dim_stations: DataFrame, population: DataFrame) -> DataFrame:
    """Stations per state and per 100,000 inhabitants, most stations first.

    The state table has one row per state (27), so it is broadcast.
    """
    counts = dim_stations.where(F.col("uf").isNotNull()).groupBy("uf").agg(
        F.count("*").alias("total_postos")
    )
    joined = counts.join(F.broadcast(population), "uf")
    return joined.select(
        "uf",
        "regiao",
        "nome_estado",
        "total_postos",
        "populacao_estimada",
        _per_100k(F.col("total_postos"), F.col("populacao_estimada")).alias("postos_por_100k"),
    ).orderBy(F.col("total_postos").desc(), F.col("uf"))


def top_brands(dim_stations: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` brands (raw text, null as one group) with the most stations."""
    counts = dim_stations.groupBy("bandeira").agg(F.count("*").alias("total_postos"))
    ranked = top_k(counts, k, [F.col("total_postos").desc(), F.col("bandeira").asc_nulls_first()])
    return ranked.select(
        F.coalesce(F.col("bandeira"), F.lit(NOT_INFORMED)).alias("bandeira"), "total_postos"
    )


def station_locations(
    dim_stations: DataFrame, uf: str | None = None, distribuidores: Sequence[str] | None = None
) -> DataFrame:
    """Map points: stations with both coordinates, optionally one state and suppliers."""
    rows = dim_stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if uf is not None:
        rows = rows.where(F.col("uf") == F.lit(uf))
    points = rows.select(
        "codigo_isimp",
        "uf",
        F.coalesce(F.col("razao_social"), F.lit(NOT_INFORMED)).alias("razao_social"),
        F.coalesce(F.col("bandeira"), F.lit(UNBRANDED_LABEL)).alias("bandeira"),
        "municipio",
        "latitude",
        "longitude",
        F.coalesce(F.col("status_pmqc"), F.lit(NOT_INFORMED)).alias("status_pmqc"),
        F.coalesce(F.col("vinculacao_distribuidor"), F.lit(NOT_INFORMED)).alias("distribuidor"),
    )
    if distribuidores:
        points = points.where(F.col("distribuidor").isin(*list(distribuidores)))
    return points


def location_centroid(
    dim_stations: DataFrame, uf: str | None = None, distribuidores: Sequence[str] | None = None
) -> DataFrame:
    """Map centre: the mean mapped position in a state, or fixed defaults."""
    points = station_locations(dim_stations, uf, distribuidores)
    if uf is None:
        lat, lon = F.lit(COUNTRY_CENTRE[0]), F.lit(COUNTRY_CENTRE[1])
    else:
        lat = F.coalesce(F.avg("latitude"), F.lit(EMPTY_STATE_CENTRE[0]))
        lon = F.coalesce(F.avg("longitude"), F.lit(EMPTY_STATE_CENTRE[1]))
    return points.agg(lat.cast("double").alias("centro_lat"), lon.cast("double").alias("centro_lon"))


def location_coverage(
    dim_stations: DataFrame,
    population: DataFrame,
    uf: str | None = None,
    distribuidores: Sequence[str] | None = None,
) -> DataFrame:
    """Mapped stations over registered stations for a state or the country.

    The supplier list narrows only the mapped count.
    """
    mapped = station_locations(dim_stations, uf, distribuidores).select(
        F.lit(0).cast("long").alias("registered"), F.lit(1).cast("long").alias("mapped")
    )
    if uf is None:
        registered = dim_stations.select(
            F.lit(1).cast("long").alias("registered"), F.lit(0).cast("long").alias("mapped")
        )
    else:
        registered = (
            station_density(dim_stations, population)
            .where(F.col("uf") == F.lit(uf))
            .select(F.col("total_postos").alias("registered"), F.lit(0).cast("long").alias("mapped"))
        )
    totals = registered.unionByName(mapped).agg(
        F.coalesce(F.sum("registered"), F.lit(0)).cast("long").alias("postos_cadastrados"),
        F.coalesce(F.sum("mapped"), F.lit(0)).cast("long").alias("postos_com_coord"),
    )
    return totals.select(
        F.lit(uf if uf is not None else COUNTRY_LABEL).alias("area"),
        "postos_cadastrados",
        "postos_com_coord",
        F.try_divide(
            F.col("postos_com_coord") * F.lit(100.0), F.col("postos_cadastrados").cast("double")
        ).alias("pct_com_coord"),
    )


def top_storage_companies(tank_capacity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` company names with the most distribution storage capacity."""
    per_name = (
        tank_capacity.where(F.col("is_distribuicao"))
        .groupBy("nome_empresarial")
        .agg(
            F.sum("tancagem_total_m3").alias("capacidade_m3"),
            F.sum("qtd_tanques").cast("long").alias("qtd_tanques"),
            F.max("uf").alias("uf"),
        )
    )
    ranked = top_k(per_name, k, [F.col("capacidade_m3").desc(), F.col("nome_empresarial").asc_nulls_first()])
    return ranked.select(F.col("nome_empresarial").alias("empresa"), "capacidade_m3", "qtd_tanques", "uf")


def capacity_by_segment(tank_capacity: DataFrame) -> DataFrame:
    """Capacity and tank count per segment (null is a group), largest first."""
    agg = tank_capacity.groupBy("segmento").agg(
        F.sum("tancagem_total_m3").alias("capacidade_m3"),
        F.sum("qtd_tanques").cast("long").alias("qtd_tanques"),
    )
    return agg.orderBy(F.col("capacidade_m3").desc(), F.col("segmento").asc_nulls_first())


def capacity_by_product(tank_capacity: DataFrame) -> DataFrame:
    """Capacity per stated product group, largest first."""
    stated = tank_capacity.where(
        F.col("grupo_produtos").isNotNull() & (F.col("grupo_produtos") != F.lit("NAO INFORMADO"))
    )
    agg = stated.groupBy(F.col("grupo_produtos").alias("produto")).agg(
        F.sum("tancagem_total_m3").alias("capacidade_m3")
    )
    return agg.orderBy(F.col("capacidade_m3").desc(), F.col("produto"))


def market_vs_capacity(
    dim_distributors: DataFrame,
    dim_stations: DataFrame,
    tank_capacity: DataFrame,
    min_stations: int = 10,
    compat: bool = False,
) -> DataFrame:
    """Linked stations against own distribution capacity per active brand and region.

    Each side is aggregated to its own grain before any join: distinct stations per
    normalized supplier name, and capacity per tax id. No station-by-tank rows are ever
    formed. ``compat=True`` multiplies capacity by the station count, reproducing the
    figure of a plan that joins stations and tanks before summing.
    """
    stations_per_brand = (
        dim_stations.where(
            F.col("codigo_isimp").isNotNull() & F.col("vinculacao_distribuidor_norm").isNotNull()
        )
        .groupBy(F.col("vinculacao_distribuidor_norm").alias("nome_reduzido_norm"))
        .agg(F.count_distinct("codigo_isimp").alias("postos_vinculados"))
    )
    capacity_per_cnpj = (
        tank_capacity.where(F.col("is_distribuicao"))
        .groupBy("cnpj")
        .agg(F.sum("tancagem_total_m3").alias("capacity"))
    )
    groups = (
        dim_distributors.where(F.col("is_ativa"))
        .select("cnpj", "nome_reduzido", "nome_reduzido_norm", "regiao")
        .join(capacity_per_cnpj, "cnpj", "left")
        .groupBy("nome_reduzido", "regiao")
        .agg(
            F.max("nome_reduzido_norm").alias("nome_reduzido_norm"),
            sum_or_zero(F.col("capacity")).alias("capacidade_m3"),
        )
    )
    joined = groups.join(stations_per_brand, "nome_reduzido_norm", "left").withColumn(
        "postos_vinculados", F.coalesce(F.col("postos_vinculados"), F.lit(0)).cast("long")
    )
    capacity = F.col("capacidade_m3")
    if compat:
        capacity = capacity * F.col("postos_vinculados")
    return joined.where(F.col("postos_vinculados") > min_stations).select(
        F.col("nome_reduzido").alias("distribuidora"),
        "regiao",
        "postos_vinculados",
        capacity.cast("double").alias("capacidade_m3"),
    )


def market_ranking(market: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` brand-region rows with the most linked stations."""
    return top_k(
        market,
        k,
        [
            F.col("postos_vinculados").desc(),
            F.col("distribuidora").asc_nulls_first(),
            F.col("regiao").asc_nulls_first(),
        ],
    )


def market_by_region(market: DataFrame) -> DataFrame:
    """Linked stations summed per distributor region; null region dropped."""
    return (
        market.where(F.col("regiao").isNotNull())
        .groupBy("regiao")
        .agg(F.sum("postos_vinculados").cast("long").alias("postos_vinculados"))
    )


def distributor_names(dim_stations: DataFrame) -> DataFrame:
    """Distinct supplier names on stations, in code-point order, for a selection list."""
    names = dim_stations.select("vinculacao_distribuidor").where(
        F.col("vinculacao_distribuidor").isNotNull()
        & (F.col("vinculacao_distribuidor") != F.lit(NOT_INFORMED))
    )
    return names.distinct().orderBy("vinculacao_distribuidor")


def product_coverage(fact_station_products: DataFrame, k: int = 16) -> DataFrame:
    """The ``k`` products sold at the most stations, with storage and nozzles."""
    agg = (
        fact_station_products.where(F.col("produto").isNotNull())
        .groupBy("produto")
        .agg(
            F.count_distinct("codigo_isimp").alias("postos"),
            F.sum("tancagem_m3").alias("tancagem_total_m3"),
            F.sum("qtde_bico").alias("total_bicos"),
        )
    )
    return top_k(agg, k, [F.col("postos").desc(), F.col("produto")])


def segment_share(by_segment: DataFrame) -> DataFrame:
    """Each segment's percentage of total capacity."""
    return share_of_total(by_segment.select("segmento", "capacidade_m3"), "capacidade_m3")


def product_share(by_product: DataFrame) -> DataFrame:
    """Each product group's percentage of stated-product capacity."""
    return share_of_total(by_product.select("produto", "capacidade_m3"), "capacidade_m3")


def region_share(by_region: DataFrame) -> DataFrame:
    """Each region's percentage of linked stations."""
    return share_of_total(by_region.select("regiao", "postos_vinculados"), "postos_vinculados")


def format_report_columns(storage_ranking: DataFrame) -> DataFrame:
    """Display labels for the storage ranking."""
    return storage_ranking.select(
        "empresa",
        capacity_thousands_label(F.col("capacidade_m3")).alias("capacidade_label"),
        dotted_thousands(F.col("qtd_tanques")).alias("tanques_label"),
    )
