"""Relational building blocks shared by the jobs.

Each operator is a plain ``DataFrame -> DataFrame`` function made of built-in Spark
operations, so Catalyst sees the whole plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row per key under a total ``order``; null key parts compare equal.

    Planned as ``row_number() = 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle: every map task forwards at most one row
    per key, so a key holding a large share of the rows does not land whole on one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Adds the 1-based position of each row within its key under ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def share_of_total(
    df: DataFrame, value: str, out: str = "pct", within: Sequence[str] = ()
) -> DataFrame:
    """Adds ``100 * value / sum(value)`` over the rows (or within groups); null on a 0 sum.

    Meant for aggregated results, whose row count is bounded by the group domain.
    """
    total = F.sum(value).over(Window.partitionBy(*within))
    return df.withColumn(out, F.try_divide(F.col(value) * F.lit(100.0), total.cast("double")))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order`` (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def filter_optional(df: DataFrame, **equals: object) -> DataFrame:
    """Equality filters added only for the arguments that are given (not None)."""
    for name, value in equals.items():
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df


def filter_in_optional(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """IN-list filter added only for a non-empty list."""
    values = list(values or [])
    return df.where(F.col(column).isin(*values)) if values else df


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true, as a bigint."""
    return F.count_if(predicate).cast("long")


def sum_or_zero(c: Column) -> Column:
    """Sum of the non-null values; 0 when there is none."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def null_safe_join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition where null key parts match each other."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


#: Bits of the table that `without` sends to every task, as at most PLACES / 64 rows.
PLACES = 1 << 24


def without(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose `column` is not among the keys, in native Spark; null matches nothing.

    Most rows that stay are told by a bitmap of hashed keys, and aren't moved. Only possible hits are
    shuffled, for an exact anti join.
    """
    place = F.xxhash64(column).bitwiseAND(PLACES - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    words = keys.select(F.shiftright(place, 6).alias("__word"), bit.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    words = F.broadcast(words.checkpoint())
    hit = (F.shiftright(place, 6) == F.col("__word")) & (F.col("__bits").bitwiseAND(bit) != 0)
    possible = rows.join(words, hit, "left_semi").join(keys.select(column), column, "left_anti")
    return rows.join(words, hit, "left_anti").unionByName(possible.select(rows.columns))
