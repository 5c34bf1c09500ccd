SELECT ano, trimestre, regiao_comercializacao, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
FROM fact GROUP BY ano, trimestre, regiao_comercializacao
