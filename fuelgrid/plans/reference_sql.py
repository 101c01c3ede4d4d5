"""Reference SQL (DuckDB dialect) stating what the jobs return, over the raw tables.

Each constant is one statement over the raw tables registered as views under their own
names (station_registry, station_products, distributor_registry, tank_snapshots,
population_report). All constants share one ``WITH`` prelude that restates the cleaning
rules in SQL; DuckDB inlines the common table expressions, so a query only evaluates
the ones it references. The test suite compares every job with its statement here.
"""

from __future__ import annotations

from fuelgrid.functions.domains import (
    ACTIVE_STATUSES,
    DISTRIBUTION_SEGMENTS,
    REGION_STATES,
    STATE_CODES,
    STATE_NAMES,
)
from fuelgrid.functions.text import NULL_TOKENS


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in_list(values) -> str:
    return ", ".join(_q(v) for v in values)


_TOKENS = _in_list(NULL_TOKENS)
_STATES = _in_list(STATE_CODES)
_WS = r"[\s\x{a0}\x{85}\x{0b}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def nt(c: str) -> str:
    """Missing-value tokens to NULL."""
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def fold(c: str) -> str:
    return trim(f"upper(strip_accents(replace({c}, chr(160), ' ')))")


def digits(c: str) -> str:
    return f"regexp_replace({c}, '[^0-9]', '', 'g')"


def cnpj(c: str) -> str:
    r = nt(c)
    d = digits(r)
    p = f"lpad({d}, 14, '0')"
    return (
        f"(CASE WHEN {r} IS NULL THEN NULL "
        f"WHEN regexp_matches({r}, '[eE]') AND regexp_matches({r}, '[0-9]') THEN NULL "
        f"WHEN {d} = '' THEN NULL WHEN length({d}) > 14 THEN NULL "
        f"WHEN {p} = repeat(substr({p}, 1, 1), 14) THEN NULL ELSE {p} END)"
    )


def dmy(c: str) -> str:
    r = nt(c)
    return (
        f"(CASE WHEN regexp_matches({r}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({r}, '%d/%m/%Y') AS DATE) END)"
    )


def snapshot_date(c: str) -> str:
    r = nt(c)
    return (
        f"(CASE WHEN regexp_matches({r}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({r}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({r}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({r}, '%d/%m/%Y') AS DATE) END)"
    )


def number(c: str) -> str:
    r = nt(c)
    return f"(CASE WHEN regexp_matches({r}, '^[+-]?[0-9]+([.][0-9]+)?$') THEN CAST({r} AS DOUBLE) END)"


def coordinate(c: str) -> str:
    return number(f"replace({nt(c)}, ',', '.')")


def cep_digits(c: str) -> str:
    d = digits(nt(c))
    return f"(CASE WHEN {d} = '' THEN NULL WHEN length({d}) < 8 THEN lpad({d}, 8, '0') ELSE {d} END)"


def cep_pad(c: str) -> str:
    r = nt(c)
    return f"(CASE WHEN length({r}) < 8 THEN lpad({r}, 8, '0') ELSE {r} END)"


def uf(c: str) -> str:
    return trim(f"upper({nt(c)})")


_BAD_UF = "(uf IS NOT NULL AND uf NOT IN ({states}))".format(states=_STATES)
_NAMES = ", ".join(
    f"({_q(code)}, {_q(name)}, {_q(region)})"
    for region, codes in REGION_STATES.items()
    for code in codes
    for name in [STATE_NAMES[code]]
)
_REGIONS = ", ".join(f"({_q(code)}, {_q(region)})" for region, codes in REGION_STATES.items() for code in codes)

PRELUDE = f"""
state_names(code, name, region) AS (VALUES {_NAMES}),
region_of(code, region) AS (VALUES {_REGIONS}),
st_rows AS (
  SELECT line_id, {nt('codigoisimp')} AS codigo_isimp, {nt('autorizacao')} AS autorizacao,
    {dmy('datapublicacao')} AS data_publicacao, {nt('razaosocial')} AS razao_social,
    {cnpj('cnpj')} AS cnpj, {nt('endereco')} AS endereco, {nt('complemento')} AS complemento,
    {nt('bairro')} AS bairro, {cep_pad('cep')} AS cep, {uf('uf')} AS uf,
    {trim(nt('municipio'))} AS municipio, {fold(trim(nt('municipio')))} AS municipio_norm,
    {nt('bandeira')} AS bandeira, {dmy('datavinculacao')} AS data_vinculacao
  FROM station_registry),
st_reason AS (
  SELECT *, CASE WHEN cnpj IS NULL THEN 'invalid_cnpj' WHEN {_BAD_UF} THEN 'invalid_uf' END AS reason
  FROM st_rows),
st_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY data_publicacao DESC NULLS LAST, line_id) AS rn
  FROM st_reason WHERE reason IS NULL),
postos AS (SELECT * EXCLUDE (rn, reason) FROM st_ranked WHERE rn = 1),
sp_rows AS (
  SELECT line_id, source_file, {trim(nt('codigo_isimp'))} AS codigo_isimp,
    {nt('num_autorizacao')} AS num_autorizacao, {dmy('data_publicacao')} AS data_publicacao,
    {nt('razao_social')} AS razao_social, {cnpj('cnpj')} AS cnpj, {nt('endereco')} AS endereco,
    {nt('complemento')} AS complemento, {nt('bairro')} AS bairro, {cep_digits('cep')} AS cep,
    {uf('uf')} AS uf, {trim(nt('municipio'))} AS municipio,
    {fold(trim(nt('municipio')))} AS municipio_norm,
    {nt('vinculacao_distribuidor')} AS vinculacao_distribuidor,
    {fold(nt('vinculacao_distribuidor'))} AS vinculacao_distribuidor_norm,
    {dmy('data_vinculacao_distribuidor')} AS data_vinculacao_distribuidor,
    {nt('produto')} AS produto, {fold(nt('produto'))} AS produto_norm,
    {number('tancagem_m3')} AS tancagem_m3, {number('qtde_bico')} AS qtde_bico,
    {nt('delivery')} AS delivery, {nt('status_pmqc')} AS status_pmqc,
    {coordinate('latitude')} AS latitude, {coordinate('longitude')} AS longitude
  FROM station_products),
simp_postos AS (SELECT * FROM sp_rows WHERE NOT {_BAD_UF}),
first_sp AS (
  SELECT codigo_isimp, latitude, longitude, vinculacao_distribuidor,
    vinculacao_distribuidor_norm, status_pmqc
  FROM (SELECT *, row_number() OVER (PARTITION BY codigo_isimp ORDER BY line_id) AS rn
        FROM simp_postos WHERE codigo_isimp IS NOT NULL) WHERE rn = 1),
dim_postos AS (
  SELECT p.codigo_isimp, p.cnpj, p.razao_social, p.bandeira, f.vinculacao_distribuidor,
    f.vinculacao_distribuidor_norm, p.uf, p.municipio, p.municipio_norm, p.cep, p.endereco,
    p.complemento, p.bairro, f.latitude, f.longitude, f.status_pmqc, p.data_publicacao,
    p.data_vinculacao
  FROM postos p LEFT JOIN first_sp f ON p.codigo_isimp = f.codigo_isimp),
dr_rows AS (
  SELECT line_id, {nt('codigo_agente')} AS codigo_agente, {nt('codigo_agente_isimp')} AS codigo_isimp,
    {cnpj('cnpj')} AS cnpj, {nt('nome_reduzido')} AS nome_reduzido,
    {fold(nt('nome_reduzido'))} AS nome_reduzido_norm, {nt('razao_social')} AS razao_social,
    {nt('endereco_matriz')} AS endereco, {nt('bairro')} AS bairro, {cep_digits('cep')} AS cep,
    {uf('uf')} AS uf, {trim(nt('municipio'))} AS municipio,
    {fold(trim(nt('municipio')))} AS municipio_norm, {fold(nt('situacao'))} AS situacao,
    {dmy('inicio_situacao')} AS inicio_situacao, {dmy('data_publicacao')} AS data_publicacao,
    {nt('tipo_ato')} AS tipo_ato, {nt('tipo_autorizacao')} AS tipo_autorizacao,
    {nt('numero_autorizacao')} AS numero_autorizacao
  FROM distributor_registry),
dr_reason AS (
  SELECT *, CASE WHEN cnpj IS NULL THEN 'invalid_cnpj' WHEN {_BAD_UF} THEN 'invalid_uf' END AS reason
  FROM dr_rows),
distribuidores AS (
  SELECT codigo_agente, codigo_isimp, cnpj, nome_reduzido, nome_reduzido_norm, razao_social,
    endereco, bairro, cep, uf, municipio, municipio_norm, situacao, inicio_situacao,
    data_publicacao, tipo_ato, tipo_autorizacao, numero_autorizacao, min(line_id) AS line_id
  FROM dr_reason WHERE reason IS NULL
  GROUP BY ALL),
dim_distribuidores AS (
  SELECT cnpj, codigo_agente, codigo_isimp, nome_reduzido, nome_reduzido_norm, razao_social, uf,
    regiao, municipio, municipio_norm, cep, endereco, bairro, situacao, is_ativa,
    inicio_situacao, data_publicacao, tipo_autorizacao, numero_autorizacao
  FROM (
    SELECT d.*, coalesce(d.situacao IN ({_in_list(ACTIVE_STATUSES)}), false) AS is_ativa,
      r.region AS regiao,
      row_number() OVER (PARTITION BY d.cnpj ORDER BY d.data_publicacao DESC NULLS LAST, d.line_id) AS rn
    FROM distribuidores d LEFT JOIN region_of r ON d.uf = r.code)
  WHERE rn = 1),
tk_rows AS (
  SELECT line_id, source_file, {snapshot_date('data')} AS data, {cnpj('cnpj')} AS cnpj,
    {nt('nome_empresarial')} AS nome_empresarial, {uf('uf')} AS uf,
    {trim(nt('municipio'))} AS municipio, {fold(trim(nt('municipio')))} AS municipio_norm,
    {nt('cod_instalacao')} AS cod_instalacao, {fold(nt('segmento'))} AS segmento,
    {fold(nt('detalhe_instalacao'))} AS detalhe_instalacao, {nt('tag')} AS tag,
    {fold(nt('tipo_da_unidade'))} AS tipo_unidade, {fold(nt('grupo_de_produtos'))} AS grupo_produtos,
    {number('tancagem_m3')} AS tancagem_m3
  FROM tank_snapshots),
tk_reason AS (
  SELECT *, CASE WHEN data IS NULL THEN 'null_date' WHEN cnpj IS NULL THEN 'invalid_cnpj'
    WHEN {_BAD_UF} THEN 'invalid_uf' END AS reason
  FROM tk_rows),
tancagem AS (
  SELECT * EXCLUDE (rn, reason) FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj, cod_instalacao, tag ORDER BY data DESC, line_id DESC) AS rn
    FROM tk_reason WHERE reason IS NULL) WHERE rn = 1),
fct_tancagem_tanques AS (
  SELECT cnpj, cod_instalacao, tag, data, nome_empresarial, uf, municipio, municipio_norm,
    segmento, detalhe_instalacao, tipo_unidade, coalesce(grupo_produtos, 'NAO INFORMADO') AS grupo_produtos,
    tancagem_m3, coalesce(segmento IN ({_in_list(DISTRIBUTION_SEGMENTS)}), false) AS is_distribuicao
  FROM tancagem),
fct_tancagem_agregada AS (
  SELECT cnpj, segmento, grupo_produtos, is_distribuicao,
    arg_min(nome_empresarial, struct_pack(d := -epoch_ms(data), a := cod_instalacao IS NULL, b := cod_instalacao, c := tag IS NULL, e := tag)) FILTER (WHERE nome_empresarial IS NOT NULL) AS nome_empresarial,
    arg_min(uf, struct_pack(d := -epoch_ms(data), a := cod_instalacao IS NULL, b := cod_instalacao, c := tag IS NULL, e := tag)) FILTER (WHERE uf IS NOT NULL) AS uf,
    arg_min(municipio, struct_pack(d := -epoch_ms(data), a := cod_instalacao IS NULL, b := cod_instalacao, c := tag IS NULL, e := tag)) FILTER (WHERE municipio IS NOT NULL) AS municipio,
    CAST(count(tag) AS INTEGER) AS qtd_tanques, coalesce(sum(tancagem_m3), 0.0) AS tancagem_total_m3,
    avg(tancagem_m3) AS tancagem_media_m3, max(data) AS data_referencia
  FROM fct_tancagem_tanques GROUP BY cnpj, segmento, grupo_produtos, is_distribuicao),
fct_simp_postos AS (
  SELECT codigo_isimp, produto, produto_norm, coalesce(sum(tancagem_m3), 0.0) AS tancagem_m3,
    coalesce(sum(qtde_bico), 0.0) AS qtde_bico
  FROM simp_postos
  WHERE codigo_isimp IN (SELECT codigo_isimp FROM dim_postos WHERE codigo_isimp IS NOT NULL)
  GROUP BY codigo_isimp, produto, produto_norm),
pop_rows AS (
  SELECT line_id, {nt('nome_estado')} AS nome_estado, {fold(nt('nome_estado'))} AS folded,
    {trim(nt('populacao_estimada'))} AS pop
  FROM population_report),
dim_populacao_uf AS (
  SELECT s.code AS uf, p.nome_estado, s.region AS regiao, CAST(p.pop AS BIGINT) AS populacao_estimada
  FROM pop_rows p JOIN state_names s ON p.folded = s.name
  WHERE regexp_matches(p.pop, '^[0-9]+$'))
"""


def _with(body: str) -> str:
    return f"WITH {PRELUDE.strip()}\n{body.strip()}"


# Stations per state and per 100,000 inhabitants (exact, rounded half away from zero).
STATION_DENSITY = _with("""
SELECT pop.uf, pop.regiao, pop.nome_estado, c.total_postos, pop.populacao_estimada,
  (CASE WHEN 2 * ((c.total_postos * 1000000) % pop.populacao_estimada) >= pop.populacao_estimada
        THEN (c.total_postos * 1000000) // pop.populacao_estimada + 1
        ELSE (c.total_postos * 1000000) // pop.populacao_estimada END) / 10.0 AS postos_por_100k
FROM (SELECT uf, count(*) AS total_postos FROM dim_postos WHERE uf IS NOT NULL GROUP BY uf) c
JOIN dim_populacao_uf pop ON c.uf = pop.uf
ORDER BY c.total_postos DESC
""")

# Interim and model tables.
CLEAN_STATIONS = _with("""
SELECT codigo_isimp, autorizacao, data_publicacao, razao_social, cnpj, endereco, complemento,
  bairro, cep, uf, municipio, municipio_norm, bandeira, data_vinculacao
FROM postos
""")

CLEAN_DISTRIBUTORS = _with("""
SELECT codigo_agente, codigo_isimp, cnpj, nome_reduzido, nome_reduzido_norm, razao_social, endereco,
  bairro, cep, uf, municipio, municipio_norm, situacao, inicio_situacao, data_publicacao, tipo_ato,
  tipo_autorizacao, numero_autorizacao
FROM distribuidores
""")

CURRENT_TANKS = _with("""
SELECT data, cnpj, nome_empresarial, uf, municipio, municipio_norm, cod_instalacao, segmento,
  detalhe_instalacao, tag, tipo_unidade, grupo_produtos, tancagem_m3
FROM tancagem
""")

CLEAN_STATION_PRODUCTS = _with("SELECT * FROM simp_postos")

STATE_POPULATION = _with("SELECT uf, nome_estado, regiao, populacao_estimada FROM dim_populacao_uf")

DIM_STATIONS = _with("SELECT * FROM dim_postos")

DIM_DISTRIBUTORS = _with("SELECT * FROM dim_distribuidores")

FACT_TANKS = _with("SELECT * FROM fct_tancagem_tanques")

FACT_TANK_CAPACITY = _with("SELECT * FROM fct_tancagem_agregada")

FACT_STATION_PRODUCTS = _with("SELECT * FROM fct_simp_postos")

# Analytical queries.
NETWORK_KPIS = _with("""
SELECT t.total_postos, t.dist_ativas, t.capacidade_m3, t.postos_com_coord,
  100.0 * t.postos_com_coord / nullif(t.total_postos, 0) AS pct_com_coord
FROM (SELECT
  (SELECT count(*) FROM dim_postos) AS total_postos,
  (SELECT count(*) FROM dim_distribuidores WHERE is_ativa) AS dist_ativas,
  (SELECT coalesce(sum(tancagem_total_m3), 0.0) FROM fct_tancagem_agregada WHERE is_distribuicao) AS capacidade_m3,
  (SELECT count(latitude) FROM dim_postos) AS postos_com_coord) t
""")

TOP_BRANDS = _with("""
SELECT coalesce(bandeira, 'Não informado') AS bandeira, total_postos
FROM (SELECT bandeira, count(*) AS total_postos FROM dim_postos GROUP BY bandeira)
ORDER BY total_postos DESC, bandeira ASC NULLS FIRST LIMIT 12
""")

_LOCATIONS = """
SELECT codigo_isimp, uf, coalesce(razao_social, 'Não informado') AS razao_social,
  coalesce(bandeira, 'Bandeira Branca') AS bandeira, municipio, latitude, longitude,
  coalesce(status_pmqc, 'Não informado') AS status_pmqc,
  coalesce(vinculacao_distribuidor, 'Não informado') AS distribuidor
FROM dim_postos WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

STATION_LOCATIONS = _with(_LOCATIONS)

# Map centre and coverage for the state SP without a supplier list.
SP_CENTROID = _with(f"""
SELECT coalesce(avg(latitude), -15.0) AS centro_lat, coalesce(avg(longitude), -51.0) AS centro_lon
FROM ({_LOCATIONS}) WHERE uf = 'SP'
""")

SP_COVERAGE = _with(f"""
SELECT 'SP' AS area, r.n AS postos_cadastrados, m.n AS postos_com_coord,
  100.0 * m.n / nullif(r.n, 0) AS pct_com_coord
FROM (SELECT count(*) AS n FROM dim_postos WHERE uf = 'SP' AND uf IN (SELECT uf FROM dim_populacao_uf)) r,
     (SELECT count(*) AS n FROM ({_LOCATIONS}) WHERE uf = 'SP') m
""")

TOP_STORAGE_COMPANIES = _with("""
SELECT nome_empresarial AS empresa, sum(tancagem_total_m3) AS capacidade_m3,
  CAST(sum(qtd_tanques) AS BIGINT) AS qtd_tanques, max(uf) AS uf
FROM fct_tancagem_agregada WHERE is_distribuicao
GROUP BY nome_empresarial ORDER BY capacidade_m3 DESC, empresa ASC NULLS FIRST LIMIT 20
""")

CAPACITY_BY_SEGMENT = _with("""
SELECT segmento, sum(tancagem_total_m3) AS capacidade_m3, CAST(sum(qtd_tanques) AS BIGINT) AS qtd_tanques
FROM fct_tancagem_agregada GROUP BY segmento ORDER BY capacidade_m3 DESC
""")

CAPACITY_BY_PRODUCT = _with("""
SELECT grupo_produtos AS produto, sum(tancagem_total_m3) AS capacidade_m3
FROM fct_tancagem_agregada WHERE grupo_produtos IS NOT NULL AND grupo_produtos <> 'NAO INFORMADO'
GROUP BY grupo_produtos ORDER BY capacidade_m3 DESC
""")

_MARKET = """
SELECT g.nome_reduzido AS distribuidora, g.regiao,
  CAST(coalesce(s.n, 0) AS BIGINT) AS postos_vinculados, g.cap AS capacidade_m3
FROM (
  SELECT d.nome_reduzido, d.regiao, max(d.nome_reduzido_norm) AS norm, coalesce(sum(c.cap), 0.0) AS cap
  FROM dim_distribuidores d
  LEFT JOIN (SELECT cnpj, sum(tancagem_total_m3) AS cap FROM fct_tancagem_agregada
             WHERE is_distribuicao GROUP BY cnpj) c ON d.cnpj = c.cnpj
  WHERE d.is_ativa GROUP BY d.nome_reduzido, d.regiao) g
LEFT JOIN (SELECT vinculacao_distribuidor_norm AS norm, count(DISTINCT codigo_isimp) AS n
           FROM dim_postos WHERE codigo_isimp IS NOT NULL GROUP BY 1) s ON g.norm = s.norm
WHERE coalesce(s.n, 0) > 10
"""

MARKET_VS_CAPACITY = _with(_MARKET)

MARKET_RANKING = _with(f"""
SELECT * FROM ({_MARKET})
ORDER BY postos_vinculados DESC, distribuidora ASC NULLS FIRST, regiao ASC NULLS FIRST LIMIT 15
""")

_BY_REGION = f"""
SELECT regiao, CAST(sum(postos_vinculados) AS BIGINT) AS postos_vinculados
FROM ({_MARKET}) WHERE regiao IS NOT NULL GROUP BY regiao
"""

MARKET_BY_REGION = _with(_BY_REGION)

REGION_SHARE = _with(f"""
SELECT regiao, postos_vinculados, 100.0 * postos_vinculados / nullif(sum(postos_vinculados) OVER (), 0) AS pct
FROM ({_BY_REGION})
""")

DISTRIBUTOR_NAMES = _with("""
SELECT DISTINCT vinculacao_distribuidor FROM dim_postos
WHERE vinculacao_distribuidor IS NOT NULL AND vinculacao_distribuidor <> 'Não informado'
ORDER BY 1
""")

PRODUCT_COVERAGE = _with("""
SELECT produto, count(DISTINCT codigo_isimp) AS postos, sum(tancagem_m3) AS tancagem_total_m3,
  sum(qtde_bico) AS total_bicos
FROM fct_simp_postos WHERE produto IS NOT NULL GROUP BY produto
ORDER BY postos DESC, produto LIMIT 16
""")

SEGMENT_SHARE = _with("""
SELECT segmento, capacidade_m3, 100.0 * capacidade_m3 / nullif(sum(capacidade_m3) OVER (), 0) AS pct
FROM (SELECT segmento, sum(tancagem_total_m3) AS capacidade_m3 FROM fct_tancagem_agregada GROUP BY segmento)
""")

PRODUCT_SHARE = _with("""
SELECT produto, capacidade_m3, 100.0 * capacidade_m3 / nullif(sum(capacidade_m3) OVER (), 0) AS pct
FROM (SELECT grupo_produtos AS produto, sum(tancagem_total_m3) AS capacidade_m3 FROM fct_tancagem_agregada
      WHERE grupo_produtos IS NOT NULL AND grupo_produtos <> 'NAO INFORMADO' GROUP BY grupo_produtos)
""")

STORAGE_RANKING_LABELS = _with("""
SELECT nome_empresarial AS empresa, printf('%.1f', sum(tancagem_total_m3) / 1000.0) || ' mil m³' AS capacidade_label,
  replace(format('{:,}', CAST(sum(qtd_tanques) AS BIGINT)), ',', '.') AS tanques_label
FROM fct_tancagem_agregada WHERE is_distribuicao
GROUP BY nome_empresarial ORDER BY sum(tancagem_total_m3) DESC, empresa ASC NULLS FIRST LIMIT 20
""")
