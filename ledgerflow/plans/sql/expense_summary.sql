SELECT CAST(row_number() OVER (ORDER BY total_despesas DESC NULLS LAST, razao_social ASC NULLS LAST, uf ASC NULLS LAST) AS BIGINT) AS posicao,
    razao_social, uf, total_despesas, media_trimestral, desvio_padrao
FROM (SELECT razao_social, uf,
        CAST(round_even(sum(valor_despesas), 2) AS DECIMAL(15,2)) AS total_despesas,
        CAST(CASE WHEN count(valor_despesas) > 0 THEN
            sign(sum(CAST(valor_despesas * 100 AS HUGEINT))) * (
                abs(sum(CAST(valor_despesas * 100 AS HUGEINT))) // count(valor_despesas)
                + CASE WHEN 2 * (abs(sum(CAST(valor_despesas * 100 AS HUGEINT))) % count(valor_despesas)) > count(valor_despesas)
                         OR (2 * (abs(sum(CAST(valor_despesas * 100 AS HUGEINT))) % count(valor_despesas)) = count(valor_despesas)
                             AND (abs(sum(CAST(valor_despesas * 100 AS HUGEINT))) // count(valor_despesas)) % 2 = 1)
                       THEN 1 ELSE 0 END) / 100.0 END AS DECIMAL(15,2)) AS media_trimestral,
        CAST(round_even(stddev_samp(CAST(valor_despesas AS DOUBLE)), 2) AS DECIMAL(15,2)) AS desvio_padrao
    FROM fact
    WHERE razao_social IS NOT NULL AND uf IS NOT NULL
    GROUP BY razao_social, uf) s
