"""Row counts taken by the job that writes the rows, instead of by a pass of their own."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class RowCounts:
    """Named aggregates over the steps of a plan, filled in while the plan runs.

    Spark adds them up per finished task, so rows that are read again after an executor was lost may
    count again. The audits give exact figures.
    """

    def __init__(self) -> None:
        self._taken: list[tuple[Observation, DataFrame, list[Column]]] = []

    def take(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """The same rows; running a plan with them works out the aggregates."""
        columns = [a.alias(name) for name, a in aggregates.items()]
        seen = Observation()
        self._taken.append((seen, df, columns))
        return df.observe(seen, *columns)

    def values(self) -> dict[str, int | float]:
        """All aggregates by name; to be called once the plan has run. A sum over no rows is 0.

        A step may drop out of a plan at run time, when nothing can come of it. It's then counted here.
        """
        out = {}
        for seen, df, columns in self._taken:
            try:
                found = seen.get
            except Py4JJavaError:
                found = df.agg(*columns).first().asDict()
            out.update({name: value or 0 for name, value in found.items()})
        return out


def take(counts: RowCounts | None, df: DataFrame, **aggregates: Column) -> DataFrame:
    """The same rows, counted where the caller asks for counts."""
    return df if counts is None else counts.take(df, **aggregates)
