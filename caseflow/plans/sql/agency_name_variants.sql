-- agency_name_variants: expected result in DuckDB over the shared case chain.
WITH names AS (
  SELECT nome_orgao, count(*) AS rows, lower(strip_accents(nome_orgao)) AS folded_name FROM trusted WHERE nome_orgao IS NOT NULL GROUP BY nome_orgao
), groups AS (SELECT folded_name, count(*) AS variants FROM names GROUP BY folded_name HAVING count(*) >= 2)
SELECT folded_name, nome_orgao, rows, variants FROM names JOIN groups USING (folded_name)
