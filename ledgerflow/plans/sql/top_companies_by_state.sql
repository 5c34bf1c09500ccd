SELECT uf, posicao, razao_social, total FROM (
    SELECT uf, razao_social, total,
        CAST(row_number() OVER (PARTITION BY uf ORDER BY total DESC NULLS LAST, razao_social ASC) AS INTEGER) AS posicao
    FROM (SELECT uf, razao_social, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS total FROM fact
          WHERE razao_social IS NOT NULL AND uf IS NOT NULL GROUP BY uf, razao_social) t) r
WHERE posicao <= 3
