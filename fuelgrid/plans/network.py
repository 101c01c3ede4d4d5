"""Network queries by state and city: brands, products, storage and company groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.functions import fold_text, region_of
from fuelgrid.functions.taxid import company_root
from fuelgrid.operators.relational import count_where, share_of_total, sum_or_zero

UNBRANDED = "BANDEIRA BRANCA"
ETHANOL_PREFIX = "ETANOL"


def ethanol_capacity_by_brand_state(dim_stations: DataFrame, fact_station_products: DataFrame) -> DataFrame:
    """Ethanol storage and nozzles of the stations of each folded brand in each state.

    Ethanol rows are first summed per station id, so the join with the station dimension
    meets one row per station.
    """
    per_station = (
        fact_station_products.where(
            F.col("codigo_isimp").isNotNull() & F.col("produto_norm").startswith(ETHANOL_PREFIX)
        )
        .groupBy("codigo_isimp")
        .agg(F.sum("tancagem_m3").alias("tancagem_m3"), F.sum("qtde_bico").alias("bicos"))
    )
    stations = dim_stations.where(F.col("codigo_isimp").isNotNull()).select(
        "codigo_isimp", fold_text(F.col("bandeira")).alias("bandeira"), "uf"
    )
    joined = stations.join(per_station, "codigo_isimp")
    return joined.groupBy("bandeira", "uf").agg(
        F.count("*").alias("postos"),
        F.sum("tancagem_m3").alias("tancagem_m3"),
        F.sum("bicos").alias("bicos"),
    )


def brand_presence_by_state(dim_stations: DataFrame) -> DataFrame:
    """Stations, share and dense rank of each folded brand within each state.

    The window runs over the (uf, brand) aggregate, at most 27 states times the brands.
    """
    counts = (
        dim_stations.where(F.col("uf").isNotNull())
        .groupBy("uf", fold_text(F.col("bandeira")).alias("bandeira"))
        .agg(F.count("*").alias("postos"))
    )
    shared = share_of_total(counts, "postos", "pct", within=["uf"])
    rank = F.dense_rank().over(Window.partitionBy("uf").orderBy(F.col("postos").desc()))
    return shared.withColumn("brand_rank", rank.cast("int"))


def product_availability_by_state(dim_stations: DataFrame, fact_station_products: DataFrame) -> DataFrame:
    """Stations of each state offering each product, and their share of the state."""
    offers = (
        fact_station_products.where(F.col("codigo_isimp").isNotNull() & F.col("produto_norm").isNotNull())
        .select("codigo_isimp", "produto_norm")
        .distinct()
    )
    stations = dim_stations.where(F.col("uf").isNotNull()).select("codigo_isimp", "uf")
    per_state = stations.groupBy("uf").agg(F.count("*").alias("state_total"))
    offered = (
        stations.where(F.col("codigo_isimp").isNotNull())
        .join(offers, "codigo_isimp")
        .groupBy("uf", "produto_norm")
        .agg(F.count("*").alias("postos"))
    )
    return offered.join(per_state, "uf").select(
        "uf",
        "produto_norm",
        "postos",
        (F.col("postos") * F.lit(100.0) / F.col("state_total")).alias("pct"),
    )


def stations_by_municipality(dim_stations: DataFrame) -> DataFrame:
    """Per (uf, municipio_norm): stations, mappable ones, distinct brands, unbranded share."""
    brand = fold_text(F.col("bandeira"))
    rows = dim_stations.select(
        "uf",
        "municipio_norm",
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("mapped"),
        brand.alias("brand"),
    )
    agg = rows.groupBy("uf", "municipio_norm").agg(
        F.count("*").alias("postos"),
        count_where(F.col("mapped")).alias("postos_com_coord"),
        F.count_distinct(F.when(F.col("brand") != F.lit(UNBRANDED), F.col("brand"))).alias("bandeiras"),
        count_where(F.col("brand") == F.lit(UNBRANDED)).alias("unbranded"),
    )
    return agg.select(
        "uf",
        "municipio_norm",
        "postos",
        "postos_com_coord",
        "bandeiras",
        (F.col("unbranded") * F.lit(100.0) / F.col("postos")).alias("pct_bandeira_branca"),
    )


def capacity_by_state(fact_tanks: DataFrame) -> DataFrame:
    """Tanks and capacity per state (null a group), in total and for distribution."""
    dist = F.col("is_distribuicao")
    agg = fact_tanks.groupBy("uf").agg(
        F.count("*").alias("tanques"),
        count_where(dist).alias("tanques_distribuicao"),
        sum_or_zero(F.col("tancagem_m3")).alias("capacidade_m3"),
        sum_or_zero(F.when(dist, F.col("tancagem_m3"))).alias("capacidade_distribuicao_m3"),
    )
    return agg.select(
        "uf",
        region_of(F.col("uf")).alias("regiao"),
        "tanques",
        "tanques_distribuicao",
        "capacidade_m3",
        "capacidade_distribuicao_m3",
    )


def storage_per_capita(by_state: DataFrame, population: DataFrame) -> DataFrame:
    """Distribution capacity per thousand inhabitants for every state of the state table."""
    cap = by_state.where(F.col("uf").isNotNull()).select("uf", "capacidade_distribuicao_m3")
    joined = population.select("uf", "populacao_estimada").join(cap, "uf", "left")
    capacity = F.coalesce(F.col("capacidade_distribuicao_m3"), F.lit(0.0))
    return joined.select(
        "uf",
        "populacao_estimada",
        capacity.alias("capacidade_distribuicao_m3"),
        F.try_divide(capacity * F.lit(1000.0), F.col("populacao_estimada").cast("double")).alias(
            "m3_por_mil_hab"
        ),
    )


def company_group_capacity(fact_tanks: DataFrame) -> DataFrame:
    """Capacity per company group: establishments sharing the 8-digit tax-id root."""
    rows = fact_tanks.select(F.substring("cnpj", 1, 8).alias("root"), "cnpj", "uf", "tancagem_m3")
    return rows.groupBy("root").agg(
        F.count_distinct("cnpj").alias("establishments"),
        F.count("*").alias("tanks"),
        sum_or_zero(F.col("tancagem_m3")).alias("capacidade_m3"),
        F.count_distinct("uf").alias("ufs"),
    )


def distributor_storage_by_root(
    dim_distributors: DataFrame, dim_stations: DataFrame, fact_tanks: DataFrame
) -> DataFrame:
    """Storage and linked stations of each company with an active distributor, and its share of both.

    ``fact_tanks`` holds the tanks of all sources. Stations are linked by brand name, so companies that
    share a name each count its stations. They're counted per set of names before the names are matched,
    so no pairs of stations and companies are formed.
    """
    root = company_root("cnpj").alias("root")
    active = dim_distributors.where("is_ativa")
    companies = active.groupBy(root).agg(F.min_by("nome_reduzido", "cnpj").alias("distribuidora"), F.count("*").alias("distribuidoras_ativas"))
    tanks = fact_tanks.where("is_distribuicao")
    storage = tanks.groupBy(root).agg(F.sum("tancagem_m3").alias("capacidade_m3"))

    stations = dim_stations.where(F.col("codigo_isimp").isNotNull())
    brands = stations.groupBy("codigo_isimp").agg(F.array_sort(F.collect_set("vinculacao_distribuidor_norm")).alias("brands"))
    per_set = brands.groupBy("brands").agg(F.count("*").alias("stations"))
    names = active.select(root, F.col("nome_reduzido_norm").alias("brand")).distinct()
    linked = (
        per_set.select("brands", "stations", F.explode("brands").alias("brand")).join(names, "brand")
        .select("root", "brands", "stations").distinct().groupBy("root").agg(F.sum("stations").alias("postos_vinculados"))
    )
    all_storage = tanks.agg(sum_or_zero(F.col("tancagem_m3"))).scalar()
    all_stations = stations.agg(F.count_distinct("codigo_isimp").cast("double")).scalar()
    out = companies.join(storage, "root", "left").join(linked, "root", "left").na.fill(0, ["capacidade_m3", "postos_vinculados"])
    return out.select(
        "root", "distribuidora", "distribuidoras_ativas", "capacidade_m3",
        F.try_divide(100 * F.col("capacidade_m3"), all_storage).alias("pct_capacidade"), "postos_vinculados",
        F.try_divide(100 * F.col("postos_vinculados"), all_stations).alias("pct_postos"),
    )
