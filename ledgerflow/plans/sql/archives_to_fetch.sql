roots AS (
    SELECT p.url FROM listing_pages p
    WHERE NOT EXISTS (SELECT 1 FROM listing_pages q WHERE NOT starts_with(q.url, p.url))
),
archives AS (
    SELECT DISTINCT left(right(l.url, 5), 4) AS ano, left(l.href, 2) AS trimestre, l.href AS file_name, l.url || l.href AS url
    FROM links l JOIN roots r ON starts_with(l.url, r.url)
    WHERE regexp_full_match(substr(l.url, length(r.url) + 1), '[0-9]{4}/') AND suffix(l.href, '.zip')
)
SELECT a.ano, a.trimestre, a.file_name, a.url, count(f.file_path) AS arquivos, count(f.file_path) = 0 AS baixar
FROM archives a LEFT JOIN ledger_files f
    ON f.year_folder = a.ano AND f.quarter_folder = a.trimestre
    AND regexp_replace(f.file_name, '\.[^.]*$', '') = left(a.file_name, length(a.file_name) - 4)
GROUP BY ALL
