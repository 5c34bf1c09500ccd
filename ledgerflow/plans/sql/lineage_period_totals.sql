lineage_rows AS (
    SELECT DISTINCT ltrim(trim(registro_operadora), '0') AS node,
        nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS tax_id
    FROM operators_raw
),
lineage_links AS (
    SELECT a.node AS a, b.node AS b FROM lineage_rows a JOIN lineage_rows b ON a.tax_id = b.tax_id
    UNION
    SELECT node, node FROM lineage_rows
),
reach(a, b) AS (
    SELECT a, b FROM lineage_links
    UNION
    SELECT r.a, l.b FROM reach r JOIN lineage_links l ON r.b = l.a
),
lineage AS (
    -- Zero-padded digit strings compare as numbers.
    SELECT a AS regans, ltrim(min(lpad(b, 40, '0')), '0') AS lineage_id FROM reach GROUP BY a
)
SELECT coalesce(l.lineage_id, f.k) AS lineage_id, f.ano, f.trimestre,
    CAST(sum(f.valor_despesas) AS DECIMAL(25,2)) AS despesa, count(*) AS linhas
FROM (SELECT ltrim(reg_ans, '0') AS k, ano, trimestre, valor_despesas FROM fact) f
LEFT JOIN lineage l ON l.regans = f.k
GROUP BY coalesce(l.lineage_id, f.k), f.ano, f.trimestre
