SELECT file_path, CAST(position AS INTEGER) AS position, raw,
    replace(lower(trim(regexp_replace(trim(raw), '^"(.*)"$', '\1'))), '_', '') AS normalizado
FROM (SELECT file_path, unnest(names) AS raw, unnest(range(1, len(names) + 1)) AS position FROM (
        SELECT file_path, string_split(header, CASE WHEN suffix(file_name, '.txt') THEN chr(9) ELSE ';' END) AS names
        FROM ledger_files WHERE header IS NOT NULL) h) e
