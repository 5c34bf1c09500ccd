SELECT ano, trimestre, periodo, CAST(row_number() OVER (ORDER BY periodo, ano, trimestre) AS INTEGER) AS ordem, linhas
FROM (SELECT ano, trimestre,
        CAST(CAST(ano AS INTEGER) * 10 + CAST(regexp_replace(trimestre, '[^0-9]', '', 'g') AS INTEGER) AS INTEGER) AS periodo,
        count(*) AS linhas
      FROM fact GROUP BY ano, trimestre) p
