SELECT c.razao_social, c.ano, c.trimestre, c.despesa, b.despesa AS base,
    CASE WHEN b.despesa <> 0 THEN CAST(c.despesa - b.despesa AS DOUBLE) / CAST(b.despesa AS DOUBLE) * 100 END AS variacao
FROM (SELECT razao_social, ano, trimestre, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
     FROM fact GROUP BY razao_social, ano, trimestre) c
JOIN (SELECT razao_social, ano, trimestre, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
     FROM fact GROUP BY razao_social, ano, trimestre) b
  ON b.razao_social = c.razao_social AND b.trimestre = c.trimestre
 AND TRY_CAST(b.ano AS INTEGER) + 1 = TRY_CAST(c.ano AS INTEGER)
