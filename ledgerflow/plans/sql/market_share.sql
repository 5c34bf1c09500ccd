SELECT t.razao_social, t.ano, t.trimestre, t.despesa,
    CASE WHEN q.s <> 0 THEN CAST(t.despesa AS DOUBLE) / CAST(q.s AS DOUBLE) END AS participacao
FROM (SELECT razao_social, ano, trimestre, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
     FROM fact GROUP BY razao_social, ano, trimestre) t
JOIN (SELECT ano, trimestre, sum(despesa) AS s FROM (SELECT razao_social, ano, trimestre, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
     FROM fact GROUP BY razao_social, ano, trimestre) t2 WHERE despesa IS NOT NULL GROUP BY ano, trimestre) q
  USING (ano, trimestre)
WHERE t.despesa IS NOT NULL
