"""Plans over the raw exports do no more work per row than they need; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F
from fuelgrid.functions import clean_tax_id
from fuelgrid.plans import extract
from fuelgrid.plans.warehouse import Raw
from tests.builders import raw_frame


def _raw(spark) -> Raw:
    rows = {
        "station_products": [{"line_id": 1, "source_file": "a.xlsx", "uf": "XX"}, {"line_id": 2, "source_file": "a.xlsx", "uf": "SP"}],
        "tank_snapshots": [
            {"line_id": i, "source_file": "2025/tancagem_01.csv", "data": f"0{i}/01/2025", "cnpj": "11222333000181", "uf": "SP", "tag": "T1"}
            for i in (1, 2)
        ],
    }
    return Raw(tables={name: raw_frame(spark, name, rows.get(name, [])) for name in Raw.NAMES})


def test_digits_of_a_cleaned_tax_id_are_taken_out_once(spark):
    cases = {
        "11.222.333/0001-81": "11222333000181", "191": "00000000000191", "a1\nb2": "00000000000012", "1" * 13: "0" + "1" * 13,
        "1" * 14: None, "11.111.111/1111-11": None, "1" * 15: None, "0": None, "00-00": None, "none": None, "4.35e+13": None, "1.#IND": None,
    }
    cleaned = spark.createDataFrame([(raw,) for raw in cases], "raw string").select("raw", clean_tax_id(F.col("raw")).alias("cnpj"))
    assert {r.raw: r.cnpj for r in cleaned.collect()} == cases
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") <= 1


def test_labels_of_superseded_tank_rows_are_not_cleaned(spark):
    tanks = _raw(spark).tank_snapshots.repartition(2)
    plan = extract.clean_tanks(tanks)._jdf.queryExecution().optimizedPlan().toString()
    picked, read = plan.split("Window [", 1)
    assert "translate(" in picked and "translate(" not in read
    assert [(r.tag, r.line_id) for r in extract.clean_tanks(tanks).collect()] == [("T1", 2)]
