WITH texts AS (
    SELECT row_number() OVER () AS line, file_path, nullif(trim(reg_ans), '') AS reg_ans,
        trim(vl_saldo_inicial) AS ti, trim(vl_saldo_final) AS tf,
        replace(replace(regexp_replace(trim(vl_saldo_inicial), 'R\$ ?', '', 'g'), '.', ''), ',', '.') AS ci,
        replace(replace(regexp_replace(trim(vl_saldo_final), 'R\$ ?', '', 'g'), '.', ''), ',', '.') AS cf
    FROM ledger_lines
),
amounts AS (
    SELECT line, file_path, reg_ans, TRY_CAST(
        CASE WHEN coalesce(ti, '') = '' THEN 0
             WHEN regexp_full_match(ci, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(ci AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END
        - CASE WHEN coalesce(tf, '') = '' THEN 0
             WHEN regexp_full_match(cf, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(cf AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END
        AS DECIMAL(15,2)) AS valor
    FROM texts
),
followed AS (
    SELECT a.line, a.file_path, any_value(a.valor) AS valor,
        any_value(c.file_path) IS NULL AS unread, any_value(p.file_path) IS NULL AS gated,
        count(*) FILTER (WHERE coalesce(length(a.reg_ans), 0) <= 10 AND coalesce(length(r.cnpj), 0) <= 14 AND coalesce(length(r.uf), 0) <= 2
            AND length(c.ano) <= 15 AND length(c.trimestre) <= 2) AS rows_written
    FROM amounts a
    LEFT JOIN candidates c ON c.file_path = a.file_path
    LEFT JOIN passing p ON p.file_path = a.file_path
    LEFT JOIN registry r ON ltrim(r.regans, '0') = ltrim(a.reg_ans, '0')
    GROUP BY a.line, a.file_path
),
ended AS (
    SELECT *, CASE WHEN unread THEN 'not_candidate' WHEN gated THEN 'gate' WHEN rows_written = 0 THEN 'quarantined' ELSE 'loaded' END AS destino
    FROM followed
)
SELECT file_path, destino, count(*) AS linhas, count(*) FILTER (WHERE valor IS NULL) AS sem_valor,
    CAST(sum(valor) AS DECIMAL(25,2)) AS despesa,
    CAST(sum(CASE WHEN destino = 'loaded' THEN rows_written ELSE 0 END) AS BIGINT) AS linhas_fato
FROM ended GROUP BY file_path, destino
