"""Reference SQL (DuckDB dialect) for the questions about sales, tank history and companies.

Like ``reference_sql``, each constant is one statement over the raw tables registered as views.
"""

from __future__ import annotations

from fuelgrid.functions import DISTRIBUTION_SEGMENTS
from fuelgrid.plans.reference_sql import PRELUDE, _BAD_UF, _in_list, cnpj, dmy, fold, nt, number, snapshot_date, uf

_MONTH = nt("mes_referencia")
_MARKET = f"""
sale_rows AS (
  SELECT line_id, {cnpj('cnpj')} AS cnpj, {nt('cod_instalacao')} AS cod_instalacao, {uf('uf_destino')} AS uf,
    coalesce({fold(nt('grupo_de_produtos'))}, 'NAO INFORMADO') AS grupo_produtos,
    {number(f"replace({nt('volume_m3')}, ',', '.')")} AS volume_m3, {dmy('data_envio')} AS data_envio,
    CAST(CASE WHEN regexp_matches({_MONTH}, '^[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_strptime('1/' || {_MONTH}, '%d/%m/%Y')
              WHEN regexp_matches({_MONTH}, '^[0-9]{{4}}-[0-9]{{2}}$') THEN try_strptime({_MONTH} || '-01', '%Y-%m-%d') END AS DATE) AS mes
  FROM fuel_sales),
vendas AS (
  SELECT mes, cnpj, cod_instalacao, uf, grupo_produtos, volume_m3, data_envio FROM sale_rows
  WHERE mes IS NOT NULL AND cnpj IS NOT NULL AND volume_m3 IS NOT NULL AND coalesce(NOT {_BAD_UF}, true)
  QUALIFY row_number() OVER (PARTITION BY mes, cnpj, cod_instalacao, uf, grupo_produtos
                             ORDER BY data_envio DESC NULLS LAST, line_id DESC) = 1),
standing AS (
  SELECT cnpj || '|' || coalesce(cod_instalacao, '~') || '|' || coalesce(tag, '~') AS tank, cnpj, cod_instalacao, tag,
    tancagem_m3, CAST(date_trunc('month', data) AS DATE) AS month
  FROM tk_reason WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY cnpj, cod_instalacao, tag, date_trunc('month', data) ORDER BY line_id DESC) = 1),
months AS (SELECT month, row_number() OVER (ORDER BY month) AS i FROM (SELECT DISTINCT month FROM standing)),
seen AS (SELECT s.*, m.i FROM standing s JOIN months m USING (month)),
spans AS (SELECT tank, min(i) AS a, max(i) AS b FROM seen GROUP BY tank)
"""


def _with(body: str) -> str:
    return f"WITH {PRELUDE.strip()},\n{_MARKET.strip()}\n{body.strip()}"


FUEL_SALES = _with("SELECT * FROM vendas")

# Absent months are listed one by one, and consecutive ones grouped.
TANK_GAPS = _with("""
, absent AS (
  SELECT p.tank, m.i, m.i - row_number() OVER (PARTITION BY p.tank ORDER BY m.i) AS run
  FROM spans p JOIN months m ON m.i > p.a ANTI JOIN seen s ON s.tank = p.tank AND s.i = m.i),
runs AS (SELECT tank, min(i) AS a, count(*) AS n FROM absent GROUP BY tank, run)
SELECT s.cnpj, s.cod_instalacao, s.tag, s.month AS last_seen, f.month AS missing_from, r.n AS months_missing,
  b.month AS back_on, b.month IS NOT NULL AS is_gap, s.tancagem_m3
FROM runs r JOIN seen s ON s.tank = r.tank AND s.i = r.a - 1 JOIN months f ON f.i = r.a LEFT JOIN months b ON b.i = r.a + r.n
""")

CAPACITY_EVOLUTION = _with("""
, grid AS (
  SELECT substr(p.tank, 1, 8) AS root, m.month, p.tank,
    (SELECT arg_max(s.tancagem_m3, s.i) FROM seen s WHERE s.tank = p.tank AND s.i <= m.i AND s.tancagem_m3 IS NOT NULL) AS m3
  FROM spans p JOIN months m ON m.i BETWEEN p.a AND p.b
  WHERE substr(p.tank, 1, 8) IN (SELECT substr(cnpj, 1, 8) FROM dim_distribuidores)),
totals AS (SELECT root, month, count(*) AS tanques, sum(coalesce(m3, 0.0)) AS m3 FROM grid GROUP BY root, month)
SELECT t.root, t.month AS snapshot_month, t.tanques, t.m3 AS capacidade_m3,
  CASE WHEN f.m3 <> 0 THEN 100 * t.m3 / f.m3 END AS indice
FROM totals t JOIN (SELECT root, arg_min(m3, month) AS m3 FROM totals GROUP BY root) f USING (root)
""")

VOLUME_SHARES = _with("""
, sold AS (SELECT mes, grupo_produtos, substr(cnpj, 1, 8) AS root, sum(volume_m3) AS v FROM vendas GROUP BY ALL),
totals AS (SELECT mes, grupo_produtos, sum(v) AS v FROM sold GROUP BY ALL),
shares AS (SELECT s.*, CASE WHEN t.v > 0 THEN 100 * s.v / t.v END AS pct FROM sold s JOIN totals t USING (mes, grupo_produtos))
SELECT s.mes, s.grupo_produtos, s.root,
  (SELECT nullif(arg_min(nome_reduzido, cnpj), '~') FROM (SELECT coalesce(nome_reduzido, '~') AS nome_reduzido, cnpj FROM dim_distribuidores) d
   WHERE substr(d.cnpj, 1, 8) = s.root) AS distribuidora,
  s.v AS volume_m3, s.pct, b.pct AS pct_ano_anterior
FROM shares s LEFT JOIN shares b
  ON b.root = s.root AND b.grupo_produtos = s.grupo_produtos AND b.mes = CAST(s.mes - INTERVAL 12 MONTH AS DATE)
""")

SEASONALITY = _with("""
, sold AS (
  SELECT r.region AS regiao, grupo_produtos, year(mes) AS y, month(mes) AS m, volume_m3
  FROM vendas JOIN region_of r ON r.code = uf),
years AS (SELECT y FROM sold GROUP BY y HAVING count(DISTINCT m) = 12),
means AS (
  SELECT p.regiao, p.grupo_produtos, CAST(c.m AS INTEGER) AS m,
    coalesce((SELECT sum(volume_m3) FROM sold s WHERE s.regiao = p.regiao AND s.grupo_produtos = p.grupo_produtos
              AND s.m = c.m AND s.y IN (FROM years)), 0) / (SELECT count(*) FROM years) AS v
  FROM (SELECT DISTINCT regiao, grupo_produtos FROM sold WHERE y IN (FROM years)) p, range(1, 13) c(m))
SELECT regiao, grupo_produtos, m AS mes_do_ano, v AS volume_medio_m3,
  CASE WHEN avg(v) OVER pair > 0 THEN v / avg(v) OVER pair END AS indice
FROM means WINDOW pair AS (PARTITION BY regiao, grupo_produtos)
""")

STORAGE_COVER = _with("""
, stored AS (SELECT uf, grupo_produtos, sum(tancagem_m3) AS c FROM fct_tancagem_tanques WHERE is_distribuicao GROUP BY ALL),
sold AS (
  SELECT uf, grupo_produtos, sum(volume_m3) AS v FROM vendas
  WHERE mes >= (SELECT max(mes) FROM vendas) - INTERVAL 11 MONTH GROUP BY ALL)
SELECT uf, grupo_produtos, coalesce(c, 0.0) AS capacidade_m3, coalesce(v, 0.0) AS volume_12m_m3,
  CASE WHEN v > 0 THEN 365 * coalesce(c, 0.0) / v END AS dias_cobertura
FROM stored FULL JOIN sold USING (uf, grupo_produtos)
WHERE uf IS NOT NULL AND grupo_produtos <> 'NAO INFORMADO'
""")

# Stations and companies are paired one by one; the library's plan avoids that.
STORAGE_BY_ROOT = _with(f"""
, branch AS (
  SELECT {cnpj('cnpj')} AS cnpj, {nt('cod_instalacao')} AS c, {nt('tag')} AS t, {uf('uf')} AS uf, {snapshot_date('data')} AS d,
    {fold(nt('segmento'))} AS segmento, {number('tancagem_m3')} AS tancagem_m3, line_id
  FROM branch_tanks),
tanks AS (
  SELECT cnpj, tancagem_m3 FROM fct_tancagem_tanques WHERE is_distribuicao
  UNION ALL SELECT cnpj, tancagem_m3 FROM (
    SELECT * FROM branch WHERE d IS NOT NULL AND cnpj IS NOT NULL AND coalesce(NOT {_BAD_UF}, true)
    QUALIFY row_number() OVER (PARTITION BY cnpj, c, t ORDER BY d DESC, line_id DESC) = 1)
  WHERE segmento IN ({_in_list(DISTRIBUTION_SEGMENTS)})),
active AS (SELECT substr(cnpj, 1, 8) AS root, * FROM dim_distribuidores WHERE is_ativa),
companies AS (
  SELECT root, nullif(arg_min(coalesce(nome_reduzido, '~'), cnpj), '~') AS name, count(*) AS n FROM active GROUP BY root),
linked AS (
  SELECT root, count(DISTINCT p.codigo_isimp) AS n
  FROM active a JOIN dim_postos p ON p.vinculacao_distribuidor_norm = a.nome_reduzido_norm GROUP BY root),
stored AS (SELECT substr(cnpj, 1, 8) AS root, sum(tancagem_m3) AS m3 FROM tanks GROUP BY ALL)
SELECT c.root, c.name AS distribuidora, c.n AS distribuidoras_ativas, coalesce(s.m3, 0.0) AS capacidade_m3,
  100 * coalesce(s.m3, 0.0) / nullif((SELECT sum(tancagem_m3) FROM tanks), 0) AS pct_capacidade,
  coalesce(l.n, 0) AS postos_vinculados,
  100 * coalesce(l.n, 0) / nullif((SELECT count(DISTINCT codigo_isimp) FROM dim_postos), 0) AS pct_postos
FROM companies c LEFT JOIN stored s USING (root) LEFT JOIN linked l USING (root)
""")

BRAND_CHANGES = _with(f"""
, published AS (
  SELECT {cnpj('cnpj')} AS cnpj, {uf('uf')} AS uf, {fold(nt('bandeira'))} AS brand, {dmy('datapublicacao')} AS d,
    {dmy('datavinculacao')} AS joined, archived, line_id
  FROM (SELECT cnpj, uf, bandeira, datapublicacao, datavinculacao, 0 AS archived, line_id FROM station_registry
        UNION ALL SELECT cnpj, uf, bandeira, datapublicacao, datavinculacao, 1, line_id FROM station_archive)),
standing_rows AS (
  SELECT * FROM published WHERE cnpj IS NOT NULL AND coalesce(NOT {_BAD_UF}, true) AND brand <> '' AND d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cnpj, d ORDER BY archived, line_id) = 1)
SELECT n.cnpj, n.uf, o.brand AS from_brand, n.brand AS to_brand, o.d AS previous_date, n.d AS change_date, n.joined AS data_vinculacao
FROM standing_rows n ASOF JOIN standing_rows o ON n.cnpj = o.cnpj AND n.d > o.d
WHERE n.brand <> o.brand
""")

SOURCE_RECONCILIATION = _with(f"""
, s AS (SELECT trim(codigo_isimp) AS id, cnpj, uf, municipio_norm AS city, {fold('bandeira')} AS brand FROM postos),
p AS (SELECT codigo_isimp AS id, cnpj, uf, municipio_norm AS city, vinculacao_distribuidor_norm AS brand FROM simp_postos),
sets AS (
  SELECT id, any_value(a.n) IS NOT NULL AS in_register, any_value(b.n) IS NOT NULL AS in_products,
    any_value(a.cnpjs) AS c1, any_value(b.cnpjs) AS c2, any_value(a.ufs) AS u1, any_value(b.ufs) AS u2,
    any_value(a.cities) AS m1, any_value(b.cities) AS m2, any_value(a.brands) AS b1, any_value(b.brands) AS b2
  FROM (SELECT id, count(*) AS n, list(cnpj) FILTER (cnpj IS NOT NULL) AS cnpjs, list(uf) FILTER (uf IS NOT NULL) AS ufs,
          list(city) FILTER (city IS NOT NULL) AS cities, list(brand) FILTER (brand IS NOT NULL) AS brands FROM s WHERE id <> '' GROUP BY id) a
  FULL JOIN (SELECT id, count(*) AS n, list(cnpj) FILTER (cnpj IS NOT NULL) AS cnpjs, list(uf) FILTER (uf IS NOT NULL) AS ufs,
          list(city) FILTER (city IS NOT NULL) AS cities, list(brand) FILTER (brand IS NOT NULL) AS brands FROM p WHERE id <> '' GROUP BY id) b
  USING (id) GROUP BY id),
compared AS (
  SELECT id AS codigo_isimp, in_register, in_products, list_has_any(c1, c2) AS same_cnpj, list_has_any(u1, u2) AS same_uf,
    list_has_any(m1, m2) AS same_city, list_has_any(b1, b2) AS same_brand FROM sets)
SELECT * FROM compared WHERE NOT (in_register AND in_products AND coalesce(same_cnpj, true) AND coalesce(same_uf, true)
  AND coalesce(same_city, true) AND coalesce(same_brand, true))
""")
