SELECT count(*) AS qtd_operadoras FROM (SELECT t.razao_social, count(*) AS trimestres_acima_media
    FROM (SELECT razao_social, ano, trimestre, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
     FROM fact GROUP BY razao_social, ano, trimestre) t
    JOIN (SELECT ano, trimestre, sum(despesa) AS s, count(despesa) AS n FROM (SELECT razao_social, ano, trimestre, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
     FROM fact GROUP BY razao_social, ano, trimestre) t2 GROUP BY ano, trimestre) m
      USING (ano, trimestre)
    WHERE t.despesa * m.n > m.s
    GROUP BY t.razao_social) a WHERE trimestres_acima_media >= 2
