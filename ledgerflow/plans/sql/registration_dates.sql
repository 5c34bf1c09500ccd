SELECT registro_operadora, data_registro_ans AS data_raw, d AS data_registro_ans,
    CASE WHEN d IS NOT NULL THEN 'ok' WHEN data_registro_ans IS NULL OR trim(data_registro_ans) = '' THEN 'missing' ELSE 'invalid' END AS status
FROM (SELECT *, (CASE
    WHEN regexp_full_match(data_registro_ans, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_registro_ans, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(data_registro_ans, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data_registro_ans, '%d/%m/%Y') AS DATE) END) AS d FROM operators_raw) r
