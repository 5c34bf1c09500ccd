-- The newest quarter's rows of its registration with the most lines (ties to
-- the smallest number), matched with leading zeros removed.
SELECT f.ano, f.trimestre, f.reg_ans, f.cnpj, f.cd_conta_contabil, f.descricao_gastos, f.valor_despesas, f.valor_suspeito
FROM fact f
JOIN (SELECT ano, trimestre FROM fact GROUP BY ano, trimestre ORDER BY ano DESC, trimestre DESC LIMIT 1) q USING (ano, trimestre)
WHERE ltrim(f.reg_ans, '0') = (
    SELECT ltrim(reg_ans, '0') FROM fact
    WHERE (ano, trimestre) = (SELECT (ano, trimestre) FROM fact GROUP BY ano, trimestre ORDER BY ano DESC, trimestre DESC LIMIT 1)
      AND reg_ans IS NOT NULL
    GROUP BY reg_ans ORDER BY count(*) DESC, reg_ans LIMIT 1)
