-- dashboard_cube: cases, types and agencies by every subset of load month, type and agency.
WITH c AS (
  SELECT {'ano': ano, 'mes': mes} AS m, tipo_manifestacao AS t, nome_orgao AS o, tipo_manifestacao AS type_name, nome_orgao AS agency_name
  FROM d LEFT JOIN dim_tempo USING (sk_tempo)
)
SELECT grouping(m) = 0 AS by_month, grouping(t) = 0 AS by_type, grouping(o) = 0 AS by_agency, m.ano AS ano, m.mes AS mes,
  t AS tipo_manifestacao, o AS nome_orgao, count(*) AS cases, count(DISTINCT type_name) AS types, count(DISTINCT agency_name) AS agencies
FROM c GROUP BY CUBE (m, t, o)
