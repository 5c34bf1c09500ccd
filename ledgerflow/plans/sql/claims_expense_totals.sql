SELECT reg_ans, razao_social, ano, trimestre, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa_eventos, count(*) AS linhas
FROM fact
WHERE coalesce(regexp_matches(descricao_gastos,
    '(?i)despesas[\s\pZ\x0B\x{85}]+com[\s\pZ\x0B\x{85}]+eventos[\s\pZ\x0B\x{85}]*/[\s\pZ\x0B\x{85}]*sinistros'), false)
GROUP BY reg_ans, razao_social, ano, trimestre
