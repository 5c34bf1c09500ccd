SELECT CAST(row_number() OVER (ORDER BY total_despesas_uf DESC NULLS FIRST, uf ASC NULLS LAST) AS INTEGER) AS posicao,
    uf, total_despesas_uf, media_por_operadora
FROM (SELECT uf, CAST(sum(sub) AS DECIMAL(25,2)) AS total_despesas_uf, count(*) AS operadoras,
        avg(CAST(sub AS DOUBLE)) AS media_por_operadora
    FROM (SELECT uf, razao_social, sum(valor_despesas) AS sub FROM fact GROUP BY uf, razao_social) s
    GROUP BY uf) t
ORDER BY total_despesas_uf DESC NULLS FIRST, uf ASC NULLS LAST LIMIT 5
