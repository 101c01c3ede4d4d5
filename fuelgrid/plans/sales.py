"""Questions about fuel sold: market shares, seasonality, and how long storage would last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.functions import region_of
from fuelgrid.functions.taxid import company_root
from fuelgrid.operators.relational import sum_or_zero
from fuelgrid.plans.model import NOT_INFORMED_GROUP


def _per(value: Column, total: Column) -> Column:
    """``value / total``; null where the total is 0 or less, as returns can make it."""
    return F.when(total > 0, value / total)


def market_share_by_volume(sales: DataFrame, dim_distributors: DataFrame) -> DataFrame:
    """Each company's share of the volume sold per month and product group, beside that of a year before.

    A company is all establishments with the same first 8 digits of the tax id. The year before is looked
    up by calendar month, so months without sales don't shift it.
    """
    sold = sales.groupBy("mes", "grupo_produtos", company_root("cnpj").alias("root")).agg(F.sum("volume_m3").alias("volume_m3"))
    all_companies = F.sum("volume_m3").over(Window.partitionBy("mes", "grupo_produtos"))
    shares = sold.withColumn("pct", _per(100 * F.col("volume_m3"), all_companies))
    by_month = Window.partitionBy("grupo_produtos", "root").orderBy(F.year("mes") * 12 + F.month("mes"))
    names = dim_distributors.groupBy(company_root("cnpj").alias("root")).agg(F.min_by("nome_reduzido", "cnpj").alias("distribuidora"))
    return (
        shares.withColumn("pct_ano_anterior", F.max("pct").over(by_month.rangeBetween(-12, -12)))
        .join(names, "root", "left")
        .select("mes", "grupo_produtos", "root", "distribuidora", "volume_m3", "pct", "pct_ano_anterior")
    )


def demand_seasonality(sales: DataFrame) -> DataFrame:
    """How far each calendar month lies above or below the yearly average, per region and product group.

    Only calendar years with sales in all twelve months count. A month in which a pair sold nothing is 0.
    """
    sold = (
        sales.where(F.col("uf").isNotNull()).withColumns({"year": F.year("mes"), "month": F.month("mes")})
        .groupBy(region_of(F.col("uf")).alias("regiao"), "grupo_produtos", "year", "month").agg(F.sum("volume_m3").alias("volume"))
    )
    whole = sold.groupBy("year").agg(F.count_distinct("month").alias("months")).where("months = 12").select("year")
    years = whole.agg(F.count("*")).scalar()
    volumes = [sum_or_zero(F.when(F.col("month") == m, F.col("volume"))) for m in range(1, 13)]
    pairs = sold.join(whole, "year", "left_semi").groupBy("regiao", "grupo_produtos").agg(F.array(*volumes).alias("volumes"))
    months = pairs.withColumn("yearly", F.aggregate("volumes", F.lit(0.0), lambda total, v: total + v)).select(
        "regiao", "grupo_produtos", "yearly", F.posexplode("volumes").alias("month", "volume")
    )
    return months.select(
        "regiao", "grupo_produtos", (F.col("month") + 1).alias("mes_do_ano"),
        (F.col("volume") / years).alias("volume_medio_m3"), _per(12 * F.col("volume"), F.col("yearly")).alias("indice"),
    )


def storage_cover(fact_tanks: DataFrame, sales: DataFrame) -> DataFrame:
    """Days of sales that full distribution storage covers, per state and product group.

    Sales are those of the newest month and the eleven calendar months before it.
    """
    newest = sales.agg(F.max("mes")).scalar()
    tanks = fact_tanks.where("is_distribuicao").select(
        "uf", "grupo_produtos", F.col("tancagem_m3").alias("capacity"), F.lit(None).cast("double").alias("volume")
    )
    sold = sales.where(F.col("mes") > F.add_months(newest, -12)).select(
        "uf", "grupo_produtos", F.lit(None).cast("double").alias("capacity"), F.col("volume_m3").alias("volume")
    )
    known = F.col("uf").isNotNull() & (F.col("grupo_produtos") != NOT_INFORMED_GROUP)
    both = tanks.unionByName(sold).where(known).groupBy("uf", "grupo_produtos").agg(
        sum_or_zero(F.col("capacity")).alias("capacidade_m3"), sum_or_zero(F.col("volume")).alias("volume_12m_m3")
    )
    return both.withColumn("dias_cobertura", _per(365 * F.col("capacidade_m3"), F.col("volume_12m_m3")))
