SELECT f.file_path, f.year_folder AS ano, f.quarter_folder AS trimestre,
    f.file_path IN (SELECT file_path FROM candidates) AS candidato,
    coalesce(c.n, 0) AS linhas,
    CASE WHEN f.file_path IN (SELECT file_path FROM candidates) THEN f.file_path IN (SELECT file_path FROM passing) END AS aprovado
FROM ledger_files f LEFT JOIN (SELECT file_path, count(*) AS n FROM ledger_lines GROUP BY file_path) c USING (file_path)
