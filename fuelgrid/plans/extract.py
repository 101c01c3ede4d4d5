"""Extract jobs: clean each raw export into its interim table.

Every source has a ``*_rows`` function that cleans all raw rows and tags each with the
first rule it fails (``reason``, null when it passes), and a ``clean_*`` function that
keeps the passing rows and applies the source's survivorship rule. The audits and the
quarantine job reuse the ``*_rows`` functions, so counts and kept rows never drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions import (
    STATE_CODES,
    STATE_NAMES,
    clean_postal_code,
    clean_tax_id,
    fold_text,
    null_tokens_to_null,
    pad_postal_code,
    parse_coordinate,
    parse_date_dmy,
    parse_decimal,
    parse_month,
    parse_number,
    parse_snapshot_date,
    region_of,
    state_code_of_name,
    trim_ws,
    upper_trim,
)
from fuelgrid.operators.counts import RowCounts, take
from fuelgrid.operators.relational import count_where, latest_per_key
from fuelgrid.schemas import (
    DISTRIBUTORS_COLUMNS,
    FUEL_SALES_COLUMNS,
    POPULATION_COLUMNS,
    STATION_PRODUCTS_COLUMNS,
    STATIONS_COLUMNS,
    TANKS_COLUMNS,
)

REASON = "reason"
NOT_INFORMED_GROUP = "NAO INFORMADO"

# Rule reasons per source, in the order the extract jobs test them.
RULES = {
    "station_registry": ("invalid_cnpj", "invalid_uf"),
    "distributor_registry": ("invalid_cnpj", "invalid_uf"),
    "tank_snapshots": ("null_date", "invalid_cnpj", "invalid_uf"),
    "station_products": ("invalid_uf",),
    "population_report": ("not_state",),
    "fuel_sales": ("null_month", "invalid_cnpj", "null_volume", "invalid_uf"),
}


def _t(name: str) -> Column:
    """A raw text column with the missing-value tokens turned into null."""
    return null_tokens_to_null(F.col(name))


def _bad_state(uf: Column) -> Column:
    return uf.isNotNull() & ~uf.isin(*STATE_CODES)


def _survivors(rows: DataFrame, keys, order: list[Column]) -> DataFrame:
    """The first passing row per key under ``order``; keys with no passing row drop out.

    Passing rows sort first within each key and the rejected ones are dropped after the
    window. Filtering first would be pushed below the cleaning projection and evaluate
    every rule twice per row; the window's partial limit still forwards at most one row
    per key from each map task.
    """
    best = latest_per_key(rows, keys, [F.col(REASON).isNotNull(), *order])
    return best.where(F.col(REASON).isNull())


def _by_rule(rows: DataFrame, source: str, counts: RowCounts | None) -> DataFrame:
    """Counts the rows read, those that each rule drops, and those that pass all rules."""
    reason = F.col(REASON)
    dropped = {rule: count_where(reason == rule) for rule in RULES[source]}
    return take(counts, rows, read=F.count("*"), **dropped, passed=count_where(reason.isNull()))


def _kept(rows: DataFrame, counts: RowCounts | None) -> DataFrame:
    return take(counts, rows, kept=F.count("*"))


def _fold_in_place(df: DataFrame, names: list[str]) -> DataFrame:
    """Replaces text columns with their folded form, in a projection of its own.

    Folding refers to its input several times; over a column reference the plan stays
    small, where folding the cleaning expression itself would copy that expression into
    every reference.
    """
    return df.withColumns({n: fold_text(F.col(n)) for n in names})


def _id_state_reason() -> Column:
    """invalid_cnpj, else invalid_uf, else null, over already cleaned columns.

    The reason is built from the output columns in a second projection; building it from
    the cleaning expressions would evaluate each of them twice per row.
    """
    return F.when(F.col("cnpj").isNull(), F.lit("invalid_cnpj")).when(
        _bad_state(F.col("uf")), F.lit("invalid_uf")
    )


# Station register -----------------------------------------------------------------

def station_rows(raw: DataFrame, *carried: str) -> DataFrame:
    """Every register row cleaned, with ``reason`` invalid_cnpj or invalid_uf (or null)."""
    cnpj = clean_tax_id(F.col("cnpj"))
    uf = upper_trim(_t("uf"))
    municipio = trim_ws(_t("municipio"))
    rows = raw.select(
        *carried,
        "line_id",
        _t("codigoisimp").alias("codigo_isimp"),
        _t("autorizacao").alias("autorizacao"),
        parse_date_dmy(F.col("datapublicacao")).alias("data_publicacao"),
        _t("razaosocial").alias("razao_social"),
        cnpj.alias("cnpj"),
        _t("endereco").alias("endereco"),
        _t("complemento").alias("complemento"),
        _t("bairro").alias("bairro"),
        pad_postal_code(F.col("cep")).alias("cep"),
        uf.alias("uf"),
        municipio.alias("municipio"),
        municipio.alias("municipio_norm"),
        _t("bandeira").alias("bandeira"),
        parse_date_dmy(F.col("datavinculacao")).alias("data_vinculacao"),
    )
    rows = _fold_in_place(rows, ["municipio_norm"])
    return rows.withColumn(REASON, _id_state_reason())


def station_order() -> list[Column]:
    """Survivor order of the register: newest publication, null dates last, then position."""
    return [F.col("data_publicacao").desc_nulls_last(), F.col("line_id").asc()]


def clean_stations(raw: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """One row per clean tax id: the newest publication, null dates last, then smallest
    position. Carries ``line_id`` after the interim columns for lineage."""
    rows = _by_rule(station_rows(raw), "station_registry", counts)
    best = _survivors(rows, ["cnpj"], station_order())
    return _kept(best.select(*STATIONS_COLUMNS, "line_id"), counts)


# Distributor report ---------------------------------------------------------------

def distributor_rows(raw: DataFrame, *carried: str) -> DataFrame:
    """Every report row cleaned, with ``reason`` invalid_cnpj or invalid_uf (or null)."""
    cnpj = clean_tax_id(F.col("cnpj"))
    uf = upper_trim(_t("uf"))
    municipio = trim_ws(_t("municipio"))
    rows = raw.select(
        *carried,
        _t("codigo_agente").alias("codigo_agente"),
        _t("codigo_agente_isimp").alias("codigo_isimp"),
        cnpj.alias("cnpj"),
        _t("nome_reduzido").alias("nome_reduzido"),
        _t("nome_reduzido").alias("nome_reduzido_norm"),
        _t("razao_social").alias("razao_social"),
        _t("endereco_matriz").alias("endereco"),
        _t("bairro").alias("bairro"),
        clean_postal_code(F.col("cep")).alias("cep"),
        uf.alias("uf"),
        municipio.alias("municipio"),
        municipio.alias("municipio_norm"),
        _t("situacao").alias("situacao"),
        parse_date_dmy(F.col("inicio_situacao")).alias("inicio_situacao"),
        parse_date_dmy(F.col("data_publicacao")).alias("data_publicacao"),
        _t("tipo_ato").alias("tipo_ato"),
        _t("tipo_autorizacao").alias("tipo_autorizacao"),
        _t("numero_autorizacao").alias("numero_autorizacao"),
        "line_id",
    )
    rows = _fold_in_place(rows, ["nome_reduzido_norm", "municipio_norm", "situacao"])
    return rows.withColumn(REASON, _id_state_reason())


def clean_distributors(raw: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """Every status row that passes the rules, exact copies kept once.

    Rows equal in all interim columns (nulls equal) collapse into one; ``line_id`` is the
    smallest position among the copies, which later tie-breaks use.
    """
    passed = _by_rule(distributor_rows(raw), "distributor_registry", counts).where(F.col(REASON).isNull())
    return _kept(passed.groupBy(*DISTRIBUTORS_COLUMNS).agg(F.min("line_id").alias("line_id")), counts)


# Tank snapshots -------------------------------------------------------------------

TANK_KEY = ("cnpj", "cod_instalacao", "tag")

# Raw columns that don't decide which row of a tank stays.
_TANK_DETAILS = (
    "nome_empresarial", "municipio", "segmento", "detalhe_instalacao", "tipo_da_unidade", "grupo_de_produtos", "tancagem_m3",
)


def tank_order() -> list[Column]:
    """Survivor order of a tank: newest snapshot date, then the largest position."""
    return [F.col("data").desc(), F.col("line_id").desc()]


def _keyed_tanks(raw: DataFrame, *carried: str) -> DataFrame:
    """The snapshot rows with their date, tank, state and ``reason`` cleaned, and the other columns as they are."""
    rows = raw.select(
        *carried,
        parse_snapshot_date(F.col("data")).alias("data"),
        clean_tax_id(F.col("cnpj")).alias("cnpj"),
        upper_trim(_t("uf")).alias("uf"),
        _t("cod_instalacao").alias("cod_instalacao"),
        _t("tag").alias("tag"),
        *(F.col(name).alias(f"raw_{name}") for name in _TANK_DETAILS),
        "line_id",
        "source_file",
    )
    return rows.withColumn(
        REASON,
        F.when(F.col("data").isNull(), F.lit("null_date")).otherwise(_id_state_reason()),
    )


def _detailed_tanks(keyed: DataFrame, *carried: str) -> DataFrame:
    """Cleans the columns that ``_keyed_tanks`` leaves as they are."""
    municipio = trim_ws(_t("raw_municipio"))
    rows = keyed.select(
        *carried,
        "data",
        "cnpj",
        _t("raw_nome_empresarial").alias("nome_empresarial"),
        "uf",
        municipio.alias("municipio"),
        municipio.alias("municipio_norm"),
        "cod_instalacao",
        _t("raw_segmento").alias("segmento"),
        _t("raw_detalhe_instalacao").alias("detalhe_instalacao"),
        "tag",
        _t("raw_tipo_da_unidade").alias("tipo_unidade"),
        _t("raw_grupo_de_produtos").alias("grupo_produtos"),
        parse_number(F.col("raw_tancagem_m3")).alias("tancagem_m3"),
        "line_id",
        "source_file",
        REASON,
    )
    return _fold_in_place(
        rows, ["municipio_norm", "segmento", "detalhe_instalacao", "tipo_unidade", "grupo_produtos"]
    )


def tank_rows(raw: DataFrame, *carried: str) -> DataFrame:
    """Every snapshot row cleaned, with ``reason`` null_date, invalid_cnpj or invalid_uf."""
    return _detailed_tanks(_keyed_tanks(raw, *carried), *carried)


def clean_tanks(raw: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """Current tanks: per (cnpj, cod_instalacao, tag), nulls equal, the newest snapshot,
    ties to the largest position. A tank missing from the newest file keeps its older row.

    Every snapshot repeats most tanks, so the columns that don't decide which row stays are
    cleaned only in the rows that do.
    """
    best = _survivors(_by_rule(_keyed_tanks(raw), "tank_snapshots", counts), TANK_KEY, tank_order())
    return _kept(_detailed_tanks(best).select(*TANKS_COLUMNS, "line_id"), counts)


# Station-product export -----------------------------------------------------------

def station_product_rows(raw: DataFrame, *carried: str) -> DataFrame:
    """Every product row cleaned, with ``reason`` invalid_uf (or null).

    A row whose tax id does not clean keeps its row with a null ``cnpj``.
    """
    uf = upper_trim(_t("uf"))
    municipio = trim_ws(_t("municipio"))
    rows = raw.select(
        *carried,
        "line_id",
        "source_file",
        trim_ws(_t("codigo_isimp")).alias("codigo_isimp"),
        _t("num_autorizacao").alias("num_autorizacao"),
        parse_date_dmy(F.col("data_publicacao")).alias("data_publicacao"),
        _t("razao_social").alias("razao_social"),
        clean_tax_id(F.col("cnpj")).alias("cnpj"),
        _t("endereco").alias("endereco"),
        _t("complemento").alias("complemento"),
        _t("bairro").alias("bairro"),
        clean_postal_code(F.col("cep")).alias("cep"),
        uf.alias("uf"),
        municipio.alias("municipio"),
        municipio.alias("municipio_norm"),
        _t("vinculacao_distribuidor").alias("vinculacao_distribuidor"),
        _t("vinculacao_distribuidor").alias("vinculacao_distribuidor_norm"),
        parse_date_dmy(F.col("data_vinculacao_distribuidor")).alias(
            "data_vinculacao_distribuidor"
        ),
        _t("produto").alias("produto"),
        _t("produto").alias("produto_norm"),
        parse_number(F.col("tancagem_m3")).alias("tancagem_m3"),
        parse_number(F.col("qtde_bico")).alias("qtde_bico"),
        _t("delivery").alias("delivery"),
        _t("status_pmqc").alias("status_pmqc"),
        parse_coordinate(F.col("latitude")).alias("latitude"),
        parse_coordinate(F.col("longitude")).alias("longitude"),
    )
    rows = _fold_in_place(
        rows, ["municipio_norm", "vinculacao_distribuidor_norm", "produto_norm"]
    )
    return rows.withColumn(REASON, F.when(_bad_state(F.col("uf")), F.lit("invalid_uf")))


def clean_station_products(raw: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """One row per product row whose state is null or valid; no deduplication."""
    rows = _by_rule(station_product_rows(raw), "station_products", counts)
    rows = take(counts, rows, without_valid_cnpj=count_where(F.col("cnpj").isNull()))
    return _kept(rows.where(F.col(REASON).isNull()).select(*STATION_PRODUCTS_COLUMNS), counts)


# Population report ----------------------------------------------------------------

def population_rows(raw: DataFrame, *carried: str) -> DataFrame:
    """Every report row, with ``reason`` not_state for title, total, region and note rows."""
    name = _t("nome_estado")
    folded = fold_text(name)
    pop = trim_ws(_t("populacao_estimada"))
    keep = pop.rlike(r"^[0-9]+\z") & folded.isin(*STATE_NAMES.values())
    uf = state_code_of_name(folded)
    return raw.select(
        *carried,
        "line_id",
        F.when(keep, uf).alias("uf"),
        name.alias("nome_estado"),
        F.when(keep, region_of(uf)).alias("regiao"),
        F.when(keep, pop.try_cast("long")).alias("populacao_estimada"),
        F.when(~F.coalesce(keep, F.lit(False)), F.lit("not_state")).alias(REASON),
    )


def clean_population(raw: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """The state table: code, name as written, region and estimated population."""
    rows = _by_rule(population_rows(raw), "population_report", counts).where(F.col(REASON).isNull())
    return take(counts, _kept(rows.select(*POPULATION_COLUMNS), counts), states=F.count("*"))


# Sales declarations ---------------------------------------------------------------

SALE_KEY = ("mes", "cnpj", "cod_instalacao", "uf", "grupo_produtos")


def fuel_sale_rows(raw: DataFrame) -> DataFrame:
    """Every declaration cleaned, with ``reason`` null_month, invalid_cnpj, null_volume or invalid_uf (or null)."""
    rows = raw.select(
        parse_month(F.col("mes_referencia")).alias("mes"),
        clean_tax_id(F.col("cnpj")).alias("cnpj"),
        _t("cod_instalacao").alias("cod_instalacao"),
        upper_trim(_t("uf_destino")).alias("uf"),
        _t("grupo_de_produtos").alias("grupo_produtos"),
        parse_decimal(F.col("volume_m3")).alias("volume_m3"),
        parse_date_dmy(F.col("data_envio")).alias("data_envio"),
        "line_id",
    )
    rows = _fold_in_place(rows, ["grupo_produtos"]).na.fill(NOT_INFORMED_GROUP, ["grupo_produtos"])
    return rows.withColumn(
        REASON,
        F.when(F.col("mes").isNull(), "null_month").when(F.col("cnpj").isNull(), "invalid_cnpj")
        .when(F.col("volume_m3").isNull(), "null_volume").when(_bad_state(F.col("uf")), "invalid_uf"),
    )


def clean_fuel_sales(raw: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """The latest correction of each declaration: newest date of sending, null dates last, then the last row."""
    rows = _by_rule(fuel_sale_rows(raw), "fuel_sales", counts)
    best = _survivors(rows, SALE_KEY, [F.col("data_envio").desc_nulls_last(), F.col("line_id").desc()])
    return _kept(best.select(*FUEL_SALES_COLUMNS), counts)
