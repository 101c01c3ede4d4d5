"""Station positions: nearest neighbours, outliers and imputed map positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.geo import haversine_km
from fuelgrid.functions.text import fold_text
from fuelgrid.operators.spatial import nearest_neighbors

# Bounding box of the country, in decimal degrees.
COUNTRY_LAT = (-34.0, 6.0)
COUNTRY_LON = (-74.0, -34.0)
FAR_FROM_CITY_KM = 100.0
MIN_CITY_STATIONS = 3


def in_country(lat: Column, lon: Column) -> Column:
    return lat.between(*COUNTRY_LAT) & lon.between(*COUNTRY_LON)


def nearest_station(dim_stations: DataFrame) -> DataFrame:
    """For each station with valid coordinates, the nearest other one and its distance."""
    valid = dim_stations.where(
        F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    ).select("cnpj", "latitude", "longitude")
    return nearest_neighbors(valid, "cnpj", "latitude", "longitude")


def station_coordinate_outliers(dim_stations: DataFrame) -> DataFrame:
    """Stations outside the country box, or over 100 km from their city's median point
    (cities with at least 3 in-country stations). Medians are exact."""
    placed = dim_stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    inside = in_country(F.col("latitude"), F.col("longitude"))
    outside = placed.where(~inside).select(
        "cnpj", "latitude", "longitude",
        F.lit("outside_country").alias("reason"), F.lit(None).cast("double").alias("distance_km"),
    )
    city = ["uf", "municipio_norm"]
    local = placed.where(inside & F.col("uf").isNotNull() & F.col("municipio_norm").isNotNull())
    medians = (
        local.groupBy(*city)
        .agg(F.median("latitude").alias("mlat"), F.median("longitude").alias("mlon"), F.count("*").alias("n"))
        .where(F.col("n") >= MIN_CITY_STATIONS)
    )
    scored = local.join(medians, city).withColumn(
        "distance_km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("mlat"), F.col("mlon"))
    )
    far = scored.where(F.col("distance_km") > FAR_FROM_CITY_KM).select(
        "cnpj", "latitude", "longitude", F.lit("far_from_city").alias("reason"), "distance_km"
    )
    return outside.unionByName(far)


def impute_station_coordinates(dim_stations: DataFrame) -> DataFrame:
    """Every station's map position: its own valid coordinates, else its city's mean."""
    own = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & in_country(F.col("latitude"), F.col("longitude"))
    )
    city = ["uf", "municipio_norm"]
    means = (
        dim_stations.where(own & F.col("uf").isNotNull() & F.col("municipio_norm").isNotNull())
        .groupBy(*city)
        .agg(F.avg("latitude").alias("city_lat"), F.avg("longitude").alias("city_lon"))
    )
    rows = dim_stations.select("cnpj", "latitude", "longitude", *city, own.alias("own"))
    joined = rows.join(means, city, "left")
    has_city = F.col("city_lat").isNotNull()
    return joined.select(
        "cnpj",
        F.when(F.col("own"), F.col("latitude")).otherwise(F.col("city_lat")).alias("latitude"),
        F.when(F.col("own"), F.col("longitude")).otherwise(F.col("city_lon")).alias("longitude"),
        F.when(F.col("own"), F.lit("own")).when(has_city, F.lit("city")).otherwise(F.lit("none")).alias(
            "position_source"
        ),
    )


# Match levels of the address geocoder, from the most to the least precise.
GEOCODE_LEVELS = ("address", "postal_code", "postal_area", "city")
POSTAL_AREA_DIGITS = 5


def _address_key(c: Column) -> Column:
    """Folded street address with runs of spaces and punctuation collapsed to one space."""
    return F.trim(F.regexp_replace(fold_text(c), r"[^A-Z0-9]+", " "))


def geocode_station_addresses(dim_stations: DataFrame) -> DataFrame:
    """Coordinates for stations without valid ones, found from their address.

    The stations that do have in-country coordinates serve as the gazetteer. A station
    without them takes the mean position of the located stations that share, in order
    of preference: street address and postal code, postal code, the first five postal
    digits (the postal area), then state and city. One row per station to place:
    ``cnpj``, the address fields used, ``latitude``, ``longitude``, ``match_level`` (one
    of ``GEOCODE_LEVELS``, or ``none``) and ``matched_stations``, the number of located
    stations averaged.

    Every level is a partial (map-side combined) mean per key joined back to the
    stations, so a city or postal code holding many stations costs one row per key.
    """
    area = F.substring("cep", 1, POSTAL_AREA_DIGITS)
    keyed = dim_stations.select(
        "cnpj",
        "endereco",
        "cep",
        "uf",
        "municipio",
        "latitude",
        "longitude",
        _address_key(F.col("endereco")).alias("addr_key"),
        F.col("cep").alias("cep_key"),
        F.when(F.length("cep") >= POSTAL_AREA_DIGITS, area).alias("area_key"),
        "municipio_norm",
    )
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    own = placed & in_country(F.col("latitude"), F.col("longitude"))
    located = keyed.where(own)
    pending = keyed.where(~F.coalesce(own, F.lit(False)))

    level_keys = {
        "address": ["addr_key", "cep_key"],
        "postal_code": ["cep_key"],
        "postal_area": ["area_key"],
        "city": ["uf", "municipio_norm"],
    }
    out = pending.drop("latitude", "longitude")
    for level in GEOCODE_LEVELS:
        keys = level_keys[level]
        usable = [F.col(k).isNotNull() & (F.col(k) != "") for k in keys]
        means = (
            located.where(reduce(lambda a, b: a & b, usable))
            .groupBy(*keys)
            .agg(
                F.avg("latitude").alias(f"{level}_lat"),
                F.avg("longitude").alias(f"{level}_lon"),
                F.count("*").alias(f"{level}_n"),
            )
        )
        out = out.join(means, keys, "left")

    def pick(suffix: str) -> Column:
        return F.coalesce(*[F.col(f"{lv}_{suffix}") for lv in GEOCODE_LEVELS])

    level = F.coalesce(
        *[F.when(F.col(f"{lv}_n").isNotNull(), F.lit(lv)) for lv in GEOCODE_LEVELS], F.lit("none")
    )
    return out.select(
        "cnpj",
        "endereco",
        "cep",
        "uf",
        "municipio",
        pick("lat").alias("latitude"),
        pick("lon").alias("longitude"),
        level.alias("match_level"),
        F.coalesce(pick("n"), F.lit(0)).cast("long").alias("matched_stations"),
    )
