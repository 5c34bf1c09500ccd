WITH RECURSIVE rows AS (
    SELECT DISTINCT ltrim(trim(registro_operadora), '0') AS node,
        nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS tax_id
    FROM operators_raw
),
links AS (
    SELECT a.node AS a, b.node AS b FROM rows a JOIN rows b ON a.tax_id = b.tax_id
    UNION
    SELECT node, node FROM rows
),
reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
lineage AS (
    -- Zero-padded digit strings compare as numbers.
    SELECT a AS regans, min(lpad(b, 40, '0')) AS padded, count(DISTINCT b) AS tamanho
    FROM reach GROUP BY a
)
SELECT regans, ltrim(padded, '0') AS lineage_id, tamanho FROM lineage
