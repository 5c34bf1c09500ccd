SELECT ano, trimestre, avg(CAST(despesa AS DOUBLE)) AS media_geral, count(despesa) AS companies
FROM (SELECT razao_social, ano, trimestre, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
     FROM fact GROUP BY razao_social, ano, trimestre) t GROUP BY ano, trimestre
