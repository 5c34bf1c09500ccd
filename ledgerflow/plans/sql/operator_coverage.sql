SELECT reg_ans_key, primeiro, ultimo, trimestres,
    CAST((ultimo // 10) * 4 + ultimo % 10 - ((primeiro // 10) * 4 + primeiro % 10) + 1 - trimestres AS BIGINT) AS lacunas
FROM (SELECT reg_ans_key, CAST(min(periodo) AS INTEGER) AS primeiro, CAST(max(periodo) AS INTEGER) AS ultimo, count(DISTINCT periodo) AS trimestres
      FROM (SELECT ltrim(reg_ans, '0') AS reg_ans_key,
              CAST(ano AS INTEGER) * 10 + CAST(regexp_replace(trimestre, '[^0-9]', '', 'g') AS INTEGER) AS periodo
            FROM fact WHERE reg_ans IS NOT NULL) k
      GROUP BY reg_ans_key) c
