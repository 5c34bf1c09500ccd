SELECT registro_operadora, cnpj_raw, cnpj, motivo IS NULL AS valido, motivo FROM (
  SELECT registro_operadora, cnpj_raw, cnpj,
    CASE WHEN cnpj IS NULL THEN 'missing'
         WHEN length(cnpj) <> 14 THEN 'length'
         WHEN cnpj = repeat(substr(cnpj, 1, 1), 14) THEN 'repeated'
         WHEN TRY_CAST(substr(cnpj, 13, 1) AS INTEGER) = (CASE WHEN d1 % 11 < 2 THEN 0 ELSE 11 - d1 % 11 END)
          AND TRY_CAST(substr(cnpj, 14, 1) AS INTEGER) = (CASE WHEN d2 % 11 < 2 THEN 0 ELSE 11 - d2 % 11 END) THEN NULL
         ELSE 'check_digit' END AS motivo
  FROM (SELECT registro_operadora, cnpj_raw, cnpj,
      CASE WHEN length(cnpj) = 14 THEN
        5 * TRY_CAST(substr(cnpj, 1, 1) AS INTEGER) + 4 * TRY_CAST(substr(cnpj, 2, 1) AS INTEGER)
        + 3 * TRY_CAST(substr(cnpj, 3, 1) AS INTEGER) + 2 * TRY_CAST(substr(cnpj, 4, 1) AS INTEGER)
        + 9 * TRY_CAST(substr(cnpj, 5, 1) AS INTEGER) + 8 * TRY_CAST(substr(cnpj, 6, 1) AS INTEGER)
        + 7 * TRY_CAST(substr(cnpj, 7, 1) AS INTEGER) + 6 * TRY_CAST(substr(cnpj, 8, 1) AS INTEGER)
        + 5 * TRY_CAST(substr(cnpj, 9, 1) AS INTEGER) + 4 * TRY_CAST(substr(cnpj, 10, 1) AS INTEGER)
        + 3 * TRY_CAST(substr(cnpj, 11, 1) AS INTEGER) + 2 * TRY_CAST(substr(cnpj, 12, 1) AS INTEGER) END AS d1,
      CASE WHEN length(cnpj) = 14 THEN
        6 * TRY_CAST(substr(cnpj, 1, 1) AS INTEGER) + 5 * TRY_CAST(substr(cnpj, 2, 1) AS INTEGER)
        + 4 * TRY_CAST(substr(cnpj, 3, 1) AS INTEGER) + 3 * TRY_CAST(substr(cnpj, 4, 1) AS INTEGER)
        + 2 * TRY_CAST(substr(cnpj, 5, 1) AS INTEGER) + 9 * TRY_CAST(substr(cnpj, 6, 1) AS INTEGER)
        + 8 * TRY_CAST(substr(cnpj, 7, 1) AS INTEGER) + 7 * TRY_CAST(substr(cnpj, 8, 1) AS INTEGER)
        + 6 * TRY_CAST(substr(cnpj, 9, 1) AS INTEGER) + 5 * TRY_CAST(substr(cnpj, 10, 1) AS INTEGER)
        + 4 * TRY_CAST(substr(cnpj, 11, 1) AS INTEGER) + 3 * TRY_CAST(substr(cnpj, 12, 1) AS INTEGER)
        + 2 * TRY_CAST(substr(cnpj, 13, 1) AS INTEGER) END AS d2
    FROM (SELECT registro_operadora, cnpj AS cnpj_raw, nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS cnpj FROM operators_raw) a) b) c
