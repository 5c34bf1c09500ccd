SELECT file_path, reg_ans, campo, valor FROM (
    SELECT file_path, reg_ans, 'vl_saldo_inicial' AS campo, vl_saldo_inicial AS valor FROM ledger_lines
    UNION ALL
    SELECT file_path, reg_ans, 'vl_saldo_final' AS campo, vl_saldo_final AS valor FROM ledger_lines) b
WHERE valor IS NOT NULL AND trim(valor) <> '' AND (CASE WHEN valor IS NULL OR trim(valor) = '' THEN CAST(0 AS DECIMAL(15,2))
     WHEN regexp_full_match(replace(replace(regexp_replace(trim(valor), 'R\$ ?', '', 'g'), '.', ''), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(replace(replace(regexp_replace(trim(valor), 'R\$ ?', '', 'g'), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END) IS NULL
