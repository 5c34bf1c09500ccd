SELECT ano, modalidade, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa,
    count(DISTINCT cnpj) AS operadoras, count(*) AS linhas
FROM fact GROUP BY ano, modalidade
