SELECT ano, trimestre, situacao, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
FROM (SELECT *, CASE WHEN cnpj IS NULL THEN 'unmatched' WHEN cnpj_invalido THEN 'invalid' ELSE 'valid' END AS situacao FROM fact) f
GROUP BY ano, trimestre, situacao
