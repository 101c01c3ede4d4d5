"""Raw-table reads with an explicit text schema, and exports bound by their headers."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from fuelgrid.schemas import RAW_SCHEMAS
from fuelgrid.sources.registry import read_raw


def test_raw_schema_is_explicit_text(spark, sf0001):
    df = read_raw(spark, sf0001, "tank_snapshots")
    assert df.schema == RAW_SCHEMAS["tank_snapshots"]
    assert all(
        isinstance(f.dataType, (T.StringType, T.LongType)) for f in df.schema.fields
    )


@pytest.fixture()
def small_splits(spark):
    """Files are cut into splits of a few hundred bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "300")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _made_up_records(titles, n):
    """Records with quoted separators, quotes and line breaks, blank lines among them."""
    odd = ["", "a;b,c", 'say "so"', "two\nlines", "\n\n", '"', "a\r\nb", "é" * 40, "x\n;\n\"\n", "plain"]
    rng = random.Random(4)
    return [[f"{i}", *(rng.choice(odd) for _ in titles[1:])] for i in range(n)]


def _write_csv(path, titles, records, sep, encoding="utf-8", top="", end="\n"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(top)
        writer = csv.writer(f, delimiter=sep, lineterminator=end)
        writer.writerow(titles)
        for i, record in enumerate(records):
            f.write(end if i % 7 == 3 else "")
            writer.writerow(record)


def _expected(titles, records, columns):
    at = [titles.index(t) for t in columns]
    return [(n, *(r[i] or None for i in at)) for n, r in enumerate(records, start=1)]
