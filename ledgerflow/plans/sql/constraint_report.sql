SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'dados_cadastrais' AS table_name, 'not_null(reg_op)' AS rule, count(*) FILTER (WHERE reg_op IS NULL) AS violations FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r
UNION ALL
SELECT 'dados_cadastrais', 'unique(reg_op)', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT reg_op, count(*) AS n FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r WHERE reg_op IS NOT NULL GROUP BY reg_op) g
UNION ALL
SELECT 'dados_cadastrais' AS table_name, 'not_null(cnpj)' AS rule, count(*) FILTER (WHERE cnpj IS NULL) AS violations FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r
UNION ALL
SELECT 'dados_cadastrais', 'unique(cnpj)', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT cnpj, count(*) AS n FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r WHERE cnpj IS NOT NULL GROUP BY cnpj) g
UNION ALL
SELECT 'dados_cadastrais' AS table_name, 'not_null(razao_social)' AS rule, count(*) FILTER (WHERE razao_social IS NULL) AS violations FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r
UNION ALL
SELECT 'dados_cadastrais', 'max_length(reg_op,50)', count(*) FILTER (WHERE length(reg_op) > 50) FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r
UNION ALL
SELECT 'dados_cadastrais', 'max_length(cnpj,30)', count(*) FILTER (WHERE length(cnpj) > 30) FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r
UNION ALL
SELECT 'dados_cadastrais', 'max_length(razao_social,150)', count(*) FILTER (WHERE length(razao_social) > 150) FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r
UNION ALL
SELECT 'dados_cadastrais', 'max_length(uf,2)', count(*) FILTER (WHERE length(uf) > 2) FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r
UNION ALL
SELECT 'dados_cadastrais', 'max_length(regiao_comercializacao,15)', count(*) FILTER (WHERE length(regiao_comercializacao) > 15) FROM (SELECT regans AS reg_op, cnpj, coalesce(razao_social, 'SEM NOME') AS razao_social, uf, regiao_de_comercializacao AS regiao_comercializacao FROM registry) r
UNION ALL
SELECT 'consolidado_despesas', 'max_length(reg_ans,10)', count(*) FILTER (WHERE length(reg_ans) > 10) FROM fact
UNION ALL
SELECT 'consolidado_despesas', 'max_length(cnpj,14)', count(*) FILTER (WHERE length(cnpj) > 14) FROM fact
UNION ALL
SELECT 'consolidado_despesas', 'max_length(uf,2)', count(*) FILTER (WHERE length(uf) > 2) FROM fact
UNION ALL
SELECT 'consolidado_despesas', 'max_length(ano,15)', count(*) FILTER (WHERE length(ano) > 15) FROM fact
UNION ALL
SELECT 'consolidado_despesas', 'max_length(trimestre,2)', count(*) FILTER (WHERE length(trimestre) > 2) FROM fact
UNION ALL
SELECT 'despesas_agregadas' AS table_name, 'not_null(razao_social)' AS rule, count(*) FILTER (WHERE razao_social IS NULL) AS violations FROM (SELECT CAST(row_number() OVER (ORDER BY total_despesas DESC NULLS LAST, razao_social ASC NULLS LAST, uf ASC NULLS LAST) AS BIGINT) AS posicao,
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
UNION ALL
SELECT 'despesas_agregadas', 'max_length(uf,2)', count(*) FILTER (WHERE length(uf) > 2) FROM (SELECT CAST(row_number() OVER (ORDER BY total_despesas DESC NULLS LAST, razao_social ASC NULLS LAST, uf ASC NULLS LAST) AS BIGINT) AS posicao,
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
) v
