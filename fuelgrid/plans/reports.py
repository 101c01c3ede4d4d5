"""What the extract and model jobs report: row counts, rejects per rule and warnings.

Each report goes to the log and, as rows of (reported_at, table_name, measure, value), to a table of the
store that keeps the reports of all runs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.operators.counts import RowCounts
from fuelgrid.sources.store import TableStore

log = logging.getLogger(__name__)

REPORTS = ("reports", "measures")
STATES = 27


def write_counted(df: DataFrame, counts: RowCounts, store: TableStore, layer: str, name: str) -> DataFrame:
    """Replaces a table of the store, and reports the counts taken while writing it."""
    stored = store.write(df, layer, name)
    report(store, name, counts.values())
    return stored


def report(store: TableStore, name: str, values: dict[str, int | float]) -> dict[str, int | float]:
    """Completes, logs and stores the measures of one table, and warns of those that look wrong."""
    if {"passed", "kept"} <= values.keys():
        values["superseded"] = values.pop("passed") - values["kept"]
    if "known" in values:
        values["orphans"] = values["read"] - values.pop("known")
    if "distribution_tanks" in values:
        values["distribution_pct"] = 100.0 * values["distribution_tanks"] / max(values["tanks"], 1)
    log.info("%s: %s", name, ", ".join(f"{measure} {value:,}" for measure, value in values.items()))
    if values.get("states", STATES) != STATES:
        log.warning("%s: %d states instead of %d", name, values["states"], STATES)
    for measure in ("orphans", "without_coordinates", "without_supplier"):
        if values.get(measure):
            log.warning("%s: %d rows %s", name, values[measure], measure.replace("_", " "))
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(now, name, measure, float(value)) for measure, value in values.items()]
    store.append(store.spark.createDataFrame(rows, "reported_at timestamp, table_name string, measure string, value double").coalesce(1), *REPORTS)
    return values


def latest_reports(store: TableStore) -> dict[str, dict[str, float]]:
    """The newest report of each table."""
    out: dict[str, dict[str, float]] = {}
    newest = store.read(*REPORTS).groupBy("table_name", "measure").agg(F.max_by("value", "reported_at"))
    for table, measure, value in newest.toLocalIterator():
        out.setdefault(table, {})[measure] = value
    return out
