SELECT u.reg_ans_key, u.linhas, u.despesa,
    coalesce(u.reg_ans_key IN (
        SELECT ltrim(trim(registro_operadora), '0') FROM operators_raw
        WHERE nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') IS NOT NULL
          AND ltrim(trim(registro_operadora), '0') NOT IN (SELECT ltrim(regans, '0') FROM registry)), false) AS superseded
FROM (SELECT ltrim(reg_ans, '0') AS reg_ans_key, count(*) AS linhas, CAST(sum(valor_despesas) AS DECIMAL(25,2)) AS despesa
      FROM fact WHERE cnpj IS NULL GROUP BY ltrim(reg_ans, '0')) u
