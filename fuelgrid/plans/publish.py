"""Publishing: conform the model to the serving schema, check it, then replace all
serving tables at once or none.

Serving tables are written as a new numbered version of all six tables; a row naming that
version is appended last. Readers use the newest version named, so a stop mid-way leaves the
previous version live and untouched.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelgrid.plans import quality
from fuelgrid.sources.store import TableStore

log = logging.getLogger(__name__)

# Short descriptions carried as column comments on the serving tables.
COLUMN_DESCRIPTIONS = {
    "uf": "State code (two letters)",
    "nome_estado": "State name as written in the population report",
    "regiao": "Region of the state",
    "populacao_estimada": "Estimated population",
    "cnpj": "Company tax id, 14 digits",
    "codigo_agente": "Regulator agent code",
    "codigo_isimp": "Station id in the station-product system",
    "nome_reduzido": "Short (brand) name",
    "nome_reduzido_norm": "Short name folded for matching",
    "razao_social": "Legal name",
    "municipio": "City",
    "municipio_norm": "City folded for matching",
    "cep": "Postal code, 8 digits",
    "endereco": "Street address",
    "complemento": "Address complement",
    "bairro": "District",
    "situacao": "Authorization status, folded",
    "is_ativa": "Status counts as an active authorization",
    "inicio_situacao": "Start date of the status",
    "data_publicacao": "Publication date",
    "tipo_autorizacao": "Authorization type",
    "numero_autorizacao": "Authorization number",
    "bandeira": "Station brand as registered",
    "vinculacao_distribuidor": "Supplier linked to the station",
    "vinculacao_distribuidor_norm": "Supplier folded for matching",
    "latitude": "Latitude, decimal degrees",
    "longitude": "Longitude, decimal degrees",
    "status_pmqc": "Fuel-quality programme status",
    "data_vinculacao": "Date the station joined its brand",
    "cod_instalacao": "Installation code",
    "tag": "Tank tag within the installation",
    "data": "Snapshot date of the tank row",
    "nome_empresarial": "Owner legal name",
    "segmento": "Installation segment, folded",
    "detalhe_instalacao": "Installation detail, folded",
    "tipo_unidade": "Storage unit type, folded",
    "grupo_produtos": "Product group, folded",
    "tancagem_m3": "Storage capacity in cubic metres",
    "is_distribuicao": "Installation belongs to fuel distribution",
    "qtd_tanques": "Number of tanks",
    "tancagem_total_m3": "Total capacity in cubic metres",
    "tancagem_media_m3": "Mean capacity per tank in cubic metres",
    "data_referencia": "Newest snapshot date of the group",
    "produto": "Product label",
    "produto_norm": "Product label folded for matching",
    "qtde_bico": "Number of nozzles",
}

_KINDS = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "bool": T.BooleanType(),
    "date": T.DateType(),
    "text": T.StringType(),
}


def serving_columns(table: str, prefix: str = "") -> list[Column]:
    """The columns of a model table in their serving types; ``prefix`` leads to them, such as ``row.``.

    Decimals round half away from zero. A value too wide for its type becomes null here and is reported
    by the checks, which run on the unconformed values.
    """
    cols = []
    for c in quality.SERVING_SCHEMA[table]:
        value = F.col(prefix + c.name)
        if c.kind == "decimal":
            p, s = c.precision
            value = F.round(value.cast("double"), s).try_cast(T.DecimalType(p, s))
        else:
            value = value.cast(_KINDS[c.kind])
        cols.append(value.alias(c.name, metadata={"comment": COLUMN_DESCRIPTIONS.get(c.name, c.name)}))
    return cols


def conform(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Casts each model table to its serving types."""
    return {table: tables[table].select(*serving_columns(table)) for table in quality.SERVING_SCHEMA}


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: column, key and enforced-link violations summed."""
    cols = quality.check_columns(tables).select("table_name", "row_count")
    keys = quality.check_primary_keys(tables).select(
        "table_name", (F.col("null_keys") + F.col("duplicate_rows")).alias("row_count")
    )
    links = quality.check_foreign_keys(tables, enforced_only=True).select(
        F.split("child", r"\.").getItem(0).alias("table_name"), F.col("orphans").alias("row_count")
    )
    return cols.unionByName(keys).unionByName(links).groupBy("table_name").agg(
        F.sum("row_count").cast("long").alias("violations")
    )


def live_version(store: TableStore) -> int:
    """The newest version whose tables are all written; 0 before the first."""
    if not store.has("serving", "_live"):
        return 0
    return store.read("serving", "_live").agg(F.max("version")).first()[0] or 0


def publish_tables(spark: SparkSession, model_tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Checks the model and, only if every check passes, publishes all six tables.

    The model is stored first, so that it's worked out once and the rows checked are those published.
    """
    model_tables = {name: store.write(df, "checked", name) for name, df in model_tables.items()}
    bad = {r.table_name: r.violations for r in violations(model_tables).collect()}
    counts = {name: df.count() for name, df in model_tables.items()}
    ok = all(v == 0 for v in bad.values())
    if ok:
        version = live_version(store) + 1
        for name, df in conform(model_tables).items():
            store.write(df, "serving", f"v{version:06d}/{name}")
        pointer = spark.createDataFrame([(version,)], "version long")
        store.append(pointer, "serving", "_live")
    rows = [(name, counts[name], int(bad.get(name, 0)), ok) for name in quality.SERVING_SCHEMA]
    return spark.createDataFrame(rows, "table_name string, row_count long, violations long, published boolean")


def serving_table(store: TableStore, name: str) -> DataFrame:
    """A table of the live serving version."""
    return store.read("serving", f"v{live_version(store):06d}/{name}")


# Rows per INSERT statement of the database sink.
DATABASE_BATCH_ROWS = 2000


def _column_type(c: quality.ServingColumn) -> str:
    if c.kind == "text":
        return f"VARCHAR({c.length})" if c.length else "TEXT"
    if c.kind == "decimal":
        return f"NUMERIC({c.precision[0]},{c.precision[1]})"
    return {"bigint": "BIGINT", "int": "INTEGER", "bool": "BOOLEAN", "date": "DATE"}[c.kind]


def load_to_database(
    spark: SparkSession, model_tables: dict[str, DataFrame], url: str, properties: dict[str, str]
) -> DataFrame:
    """Copies the six serving tables into a relational database over JDBC.

    The connection is checked with ``SELECT 1`` before anything is dropped. Each table is
    then recreated with the serving column types and filled in batches of
    ``DATABASE_BATCH_ROWS`` rows, dimensions before facts (the order of the serving
    schema). Every executor task writes its own partition, so the copy is parallel and no
    rows pass through the driver. Returns the rows written per table.
    """
    spark.read.jdbc(url, "(SELECT 1 AS ok) probe", properties=properties).collect()
    counts = []
    for name, df in conform(model_tables).items():
        types = ", ".join(f"{c.name} {_column_type(c)}" for c in quality.SERVING_SCHEMA[name])
        started = time.perf_counter()
        rows = df.count()
        (
            df.write.mode("overwrite")
            .option("truncate", "false")
            .option("batchsize", DATABASE_BATCH_ROWS)
            .option("createTableColumnTypes", types)
            .jdbc(url, name, properties=properties)
        )
        log.info("loaded %s: %d rows in %.1f s", name, rows, time.perf_counter() - started)
        counts.append((name, rows))
    return spark.createDataFrame(counts, "table_name string, row_count long")
