"""Candidate pairs within a small edit distance, found by an equi-join, not a cross join.

Cut a string into k + 1 pieces. At most k edits leave one of them whole, and move it by at most
k places. Joining on these pieces yields every pair within distance k, and the exact distance is
then computed on the candidates only. A string takes a fixed number of keys, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pieces(df: DataFrame, k: int) -> DataFrame:
    """Adds ``piece``, ``start`` and ``size`` for each of the k + 1 pieces of ``total`` characters."""
    bound = F.floor(F.col("total") * F.col("piece") / (k + 1)).cast("int")
    after = F.floor(F.col("total") * (F.col("piece") + 1) / (k + 1)).cast("int")
    cut = df.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(k))))
    return cut.withColumns({"start": bound, "size": after - bound})


def within_edit_distance(
    left: DataFrame, lcol: str, right: DataFrame, rcol: str, k: int = 2
) -> DataFrame:
    """All (left, right, distance) pairs with Levenshtein distance at most ``k``."""
    rights = _pieces(right.select(F.col(rcol).alias("r")).distinct().withColumn("total", F.length("r")), k).select(
        "r", "total", "piece", F.substring("r", F.col("start") + 1, F.col("size")).alias("part")
    )
    length = F.length("l")
    lefts = left.select(F.col(lcol).alias("l")).distinct().withColumn(
        "total", F.explode(F.sequence(F.greatest(length - k, F.lit(0)), length + k))
    )
    lefts = (
        _pieces(lefts, k)
        .withColumn("start", F.explode(F.sequence(F.col("start") - k, F.col("start") + k)))
        .where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= length))
        .select("l", "total", "piece", F.substring("l", F.col("start") + 1, F.col("size")).alias("part"))
    )
    pairs = lefts.join(rights, ["total", "piece", "part"]).select("l", "r").distinct()
    scored = pairs.select(F.col("l").alias(lcol), F.col("r").alias(rcol), F.levenshtein("l", "r", k).alias("distance"))
    return scored.where(F.col("distance") >= 0)
