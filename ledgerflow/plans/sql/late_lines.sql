SELECT ano, trimestre, data_quarter, kind, count(*) AS linhas FROM (
    SELECT f.year_folder AS ano, f.quarter_folder AS trimestre,
        CAST(year(d) * 10 + quarter(d) AS INTEGER) AS data_quarter,
        CASE WHEN d < make_date(CAST(f.year_folder AS INTEGER), (CAST(substr(f.quarter_folder, 1, 1) AS INTEGER) - 1) * 3 + 1, 1) THEN 'late'
             WHEN d >= make_date(CAST(f.year_folder AS INTEGER), (CAST(substr(f.quarter_folder, 1, 1) AS INTEGER) - 1) * 3 + 1, 1) + INTERVAL 3 MONTH THEN 'early' END AS kind
    FROM (SELECT file_path, CASE
            WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(data, 1, 10), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS d
          FROM ledger_lines) l
    JOIN ledger_files f USING (file_path)
    WHERE regexp_full_match(f.year_folder, '[0-9]{4}') AND regexp_full_match(f.quarter_folder, '[1-4]T') AND d IS NOT NULL) k
WHERE kind IS NOT NULL GROUP BY ALL
