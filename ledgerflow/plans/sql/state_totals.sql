SELECT ano, trimestre, uf, total_despesas_uf, operadoras, media_por_operadora FROM (SELECT ano, trimestre, uf, CAST(sum(sub) AS DECIMAL(25,2)) AS total_despesas_uf, count(*) AS operadoras,
        avg(CAST(sub AS DOUBLE)) AS media_por_operadora
    FROM (SELECT ano, trimestre, uf, razao_social, sum(valor_despesas) AS sub FROM fact GROUP BY ano, trimestre, uf, razao_social) s
    GROUP BY ano, trimestre, uf) t
