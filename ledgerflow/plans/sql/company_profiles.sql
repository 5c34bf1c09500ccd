WITH quarters AS (
    SELECT cnpj, CAST(ano AS INTEGER) * 10 + CAST(regexp_replace(trimestre, '[^0-9]', '', 'g') AS INTEGER) AS periodo,
        CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
    FROM fact WHERE cnpj IS NOT NULL GROUP BY ALL
)
SELECT r.cnpj, r.regans, r.razao_social, r.modalidade, r.uf, NOT r.cnpj_ok AS cnpj_invalido,
    (SELECT CAST(sum(valor_despesas) AS DECIMAL(25,2)) FROM fact f WHERE f.cnpj = r.cnpj) AS despesa_total,
    coalesce((SELECT list({'periodo': periodo, 'despesa': despesa, 'linhas': linhas} ORDER BY periodo)
        FROM quarters q WHERE q.cnpj = r.cnpj), []) AS historico
FROM registry_checked r WHERE r.cnpj IS NOT NULL
