WITH lines AS (
    SELECT cd_conta_contabil AS code,
        nullif(trim(regexp_replace(descricao_gastos, '[\s\pZ\x0B\x{85}]+', ' ', 'g')), '') AS text,
        CAST(ano AS INTEGER) * 10 + CAST(regexp_replace(trimestre, '[^0-9]', '', 'g') AS INTEGER) AS period
    FROM ledger WHERE cd_conta_contabil <> ''
),
ranked AS (
    SELECT code, text, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, text) AS place
    FROM lines WHERE text IS NOT NULL GROUP BY code, text
),
codes AS (SELECT code, min(period) AS first, max(period) AS last, count(*) AS n FROM lines GROUP BY code)
SELECT c.code AS cd_conta_contabil,
    (SELECT text FROM ranked r WHERE r.code = c.code AND r.place = 1) AS descricao,
    (SELECT count(*) FROM ranked r WHERE r.code = c.code) AS variantes,
    (SELECT max(p.code) FROM codes p WHERE starts_with(c.code, p.code) AND p.code <> c.code) AS conta_pai,
    c.first AS primeiro, c.last AS ultimo, c.n AS linhas
FROM codes c
