"""Approximate aggregates with stated error bounds, for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1%, so the 5% bound is five deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations_per_product(station_products: DataFrame) -> DataFrame:
    """Estimated distinct stations per folded product (HyperLogLog++, mergeable)."""
    rows = station_products.where(F.col("produto_norm").isNotNull() & F.col("codigo_isimp").isNotNull())
    return rows.groupBy("produto_norm").agg(
        F.approx_count_distinct("codigo_isimp", DISTINCT_RSD).cast("double").alias("postos_estimate")
    )


def approx_capacity_quantiles(fact_tanks: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile capacity per segment."""
    rows = fact_tanks.where(F.col("tancagem_m3").isNotNull())
    q = F.percentile_approx("tancagem_m3", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("segmento").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select(
        "segmento", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
