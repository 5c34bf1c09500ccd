SELECT p.cnpj, p.regans, p.data_registro_ans, p.regans = w.regans AS kept
FROM (SELECT cnpj, regans, max(d) AS data_registro_ans FROM (
        SELECT nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS cnpj, trim(registro_operadora) AS regans,
               (CASE
    WHEN regexp_full_match(data_registro_ans, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_registro_ans, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(data_registro_ans, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data_registro_ans, '%d/%m/%Y') AS DATE) END) AS d
        FROM operators_raw) r
      WHERE cnpj IS NOT NULL GROUP BY cnpj, regans) p
JOIN (SELECT cnpj, regans FROM (
        SELECT cnpj, regans, count(*) OVER (PARTITION BY cnpj) AS n,
            row_number() OVER (PARTITION BY cnpj ORDER BY data_registro_ans IS NOT NULL DESC, data_registro_ans DESC, regans DESC) AS rn
        FROM (SELECT cnpj, regans, max(d) AS data_registro_ans FROM (
                SELECT nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS cnpj, trim(registro_operadora) AS regans,
                       (CASE
    WHEN regexp_full_match(data_registro_ans, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_registro_ans, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(data_registro_ans, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data_registro_ans, '%d/%m/%Y') AS DATE) END) AS d
                FROM operators_raw) r2
              WHERE cnpj IS NOT NULL GROUP BY cnpj, regans) g) x
      WHERE rn = 1 AND n > 1) w USING (cnpj)
