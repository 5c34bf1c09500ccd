SELECT razao_social, ano, count(*) AS linhas, count(*) FILTER (WHERE valor_suspeito) AS suspeitas,
    CAST(count(*) FILTER (WHERE valor_suspeito) AS DOUBLE) / count(*) AS taxa,
    CAST(coalesce(sum(valor_despesas) FILTER (WHERE valor_despesas < 0), 0) AS DECIMAL(25,2)) AS soma_suspeita
FROM fact GROUP BY razao_social, ano
