-- Rows written to each final table: the rows that break none of its rules.
SELECT 'dados_cadastrais' AS table_name, count(*) AS row_count
FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r
WHERE reg_op IS NOT NULL AND cnpj IS NOT NULL AND razao_social IS NOT NULL
  AND reg_op NOT IN (SELECT reg_op FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) x WHERE reg_op IS NOT NULL GROUP BY reg_op HAVING count(*) > 1)
  AND cnpj NOT IN (SELECT cnpj FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) y WHERE cnpj IS NOT NULL GROUP BY cnpj HAVING count(*) > 1)
  AND coalesce(length(reg_op) <= 50, true) AND coalesce(length(cnpj) <= 30, true)
  AND coalesce(length(razao_social) <= 150, true) AND coalesce(length(uf) <= 2, true)
  AND coalesce(length(regiao_comercializacao) <= 15, true)
UNION ALL
SELECT 'consolidado_despesas', count(*) FROM fact
WHERE coalesce(length(reg_ans) <= 10, true) AND coalesce(length(cnpj) <= 14, true) AND coalesce(length(uf) <= 2, true)
  AND coalesce(length(ano) <= 15, true) AND coalesce(length(trimestre) <= 2, true)
UNION ALL
SELECT 'despesas_agregadas', count(*) FROM (SELECT CAST(row_number() OVER (ORDER BY total_despesas DESC NULLS LAST, razao_social ASC NULLS LAST, uf ASC NULLS LAST) AS BIGINT) AS posicao,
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
    GROUP BY razao_social, uf) s) s
WHERE razao_social IS NOT NULL AND coalesce(length(uf) <= 2, true)
