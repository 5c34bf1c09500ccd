WITH lines AS (
    SELECT regexp_replace(reg_ans, '^0+', '') AS reg, ano, trimestre, cd_conta_contabil AS code, vl_saldo_final AS v
    FROM ledger WHERE reg_ans IS NOT NULL AND regexp_full_match(cd_conta_contabil, '[0-9]+')
),
accounts AS (SELECT DISTINCT reg, ano, trimestre, code FROM lines),
topmost AS (
    SELECT * FROM accounts a WHERE NOT EXISTS (
        SELECT 1 FROM accounts p
        WHERE p.reg = a.reg AND p.ano = a.ano AND p.trimestre = a.trimestre
            AND starts_with(a.code, p.code) AND p.code <> a.code
    )
),
sums AS (
    SELECT l.reg, l.ano, l.trimestre,
        sum(v) FILTER (t.code LIKE '1%') AS ativo,
        sum(v) FILTER (t.code LIKE '2%') AS passivo,
        sum(v) FILTER (t.code LIKE '3%') AS receitas,
        sum(v) FILTER (t.code LIKE '4%') AS despesas
    FROM lines l LEFT JOIN topmost t USING (reg, ano, trimestre, code)
    GROUP BY ALL
)
SELECT reg AS reg_ans_key, ano, trimestre,
    CAST(ativo AS DECIMAL(25, 2)) AS ativo, CAST(passivo AS DECIMAL(25, 2)) AS passivo,
    CAST(receitas AS DECIMAL(25, 2)) AS receitas, CAST(despesas AS DECIMAL(25, 2)) AS despesas,
    CAST(receitas - despesas AS DECIMAL(25, 2)) AS resultado
FROM sums
