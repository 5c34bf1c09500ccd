-- The expense fact of the landing tree: candidate files (the newest {file_limit}),
-- gated on the claims description, typed, and enriched from the deduplicated
-- registry, as common table expressions (files, candidates, selected, passing,
-- ledger, registry, enriched, fact; enriched also carries each line's file_path and balance texts). Tables: ledger_files, ledger_lines, operators_raw.
files AS (
    SELECT *,
        coalesce(regexp_full_match(year_folder, '[0-9]{4}')
            AND quarter_folder IS NOT NULL AND header IS NOT NULL
            AND (suffix(file_name, '.csv') OR suffix(file_name, '.txt') OR suffix(file_name, '.xlsx')), false) AS is_ledger
    FROM ledger_files
),
candidates AS (
    SELECT f.file_path, f.year_folder AS ano, f.quarter_folder AS trimestre, f.modified_at
    FROM files f
    WHERE f.is_ledger
      AND NOT (f.archive IS NOT NULL AND EXISTS (
          SELECT 1 FROM files x
          WHERE x.is_ledger AND x.archive IS NULL AND x.year_folder = f.year_folder
            AND x.quarter_folder = f.quarter_folder AND x.file_name = f.file_name))
),
selected AS (
    SELECT * FROM candidates
    ORDER BY CAST(ano AS INTEGER) DESC, trimestre DESC, file_path ASC
    LIMIT {file_limit}
),
passing AS (
    SELECT s.* FROM selected s
    WHERE EXISTS (
        SELECT 1 FROM ledger_lines l
        WHERE l.file_path = s.file_path
          AND coalesce(regexp_matches(l.descricao,
              '(?i)despesas[\s\pZ\x0B\x{85}]+com[\s\pZ\x0B\x{85}]+eventos[\s\pZ\x0B\x{85}]*/[\s\pZ\x0B\x{85}]*sinistros'), false))
),
cleaned AS (
    SELECT l.*, p.ano, p.trimestre,
        replace(replace(regexp_replace(trim(l.vl_saldo_inicial), 'R\$ ?', '', 'g'), '.', ''), ',', '.') AS ci,
        replace(replace(regexp_replace(trim(l.vl_saldo_final), 'R\$ ?', '', 'g'), '.', ''), ',', '.') AS cf
    FROM ledger_lines l JOIN passing p USING (file_path)
),
typed AS (
    SELECT
        CASE
            WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                THEN CAST(try_strptime(substr(data, 1, 10), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE)
        END AS data,
        nullif(trim(reg_ans), '') AS reg_ans,
        cd_conta_contabil,
        lower(descricao) AS descricao_gastos,
        CASE WHEN vl_saldo_inicial IS NULL OR trim(vl_saldo_inicial) = '' THEN CAST(0 AS DECIMAL(15,2))
             WHEN regexp_full_match(ci, '[+-]?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(round(TRY_CAST(ci AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END AS vl_saldo_inicial,
        CASE WHEN vl_saldo_final IS NULL OR trim(vl_saldo_final) = '' THEN CAST(0 AS DECIMAL(15,2))
             WHEN regexp_full_match(cf, '[+-]?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(round(TRY_CAST(cf AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END AS vl_saldo_final,
        ano, trimestre, file_path, cleaned.vl_saldo_inicial AS texto_inicial, cleaned.vl_saldo_final AS texto_final
    FROM cleaned
),
ledger AS (
    SELECT data, reg_ans, cd_conta_contabil, descricao_gastos, vl_saldo_inicial, vl_saldo_final,
        TRY_CAST(vl_saldo_inicial - vl_saldo_final AS DECIMAL(15,2)) AS valor_despesas,
        coalesce(vl_saldo_inicial - vl_saldo_final < 0, false) AS valor_suspeito,
        ano, trimestre, file_path, texto_inicial, texto_final
    FROM typed
),
registry_prepared AS (
    SELECT trim(registro_operadora) AS regans,
        nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS cnpj,
        razao_social, nome_fantasia, modalidade, logradouro, numero, complemento, bairro, cidade, uf, cep,
        ddd, telefone, fax, endereco_eletronico, representante, cargo_representante, regiao_de_comercializacao,
        CASE
            WHEN regexp_full_match(data_registro_ans, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(data_registro_ans, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(data_registro_ans, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(data_registro_ans, '%d/%m/%Y') AS DATE)
        END AS data_registro_ans
    FROM operators_raw
),
registry AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY
            data_registro_ans IS NOT NULL DESC, data_registro_ans DESC, regans DESC,
            razao_social DESC NULLS LAST, nome_fantasia DESC NULLS LAST, modalidade DESC NULLS LAST,
            logradouro DESC NULLS LAST, numero DESC NULLS LAST, complemento DESC NULLS LAST,
            bairro DESC NULLS LAST, cidade DESC NULLS LAST, uf DESC NULLS LAST, cep DESC NULLS LAST,
            ddd DESC NULLS LAST, telefone DESC NULLS LAST, fax DESC NULLS LAST,
            endereco_eletronico DESC NULLS LAST, representante DESC NULLS LAST,
            cargo_representante DESC NULLS LAST, regiao_de_comercializacao DESC NULLS LAST) AS rn
        FROM registry_prepared)
    WHERE rn = 1
),
registry_checked AS (
    SELECT *,
        coalesce(length(cnpj) = 14 AND cnpj <> repeat(substr(cnpj, 1, 1), 14)
            AND TRY_CAST(substr(cnpj, 13, 1) AS INTEGER) = (CASE WHEN d1 % 11 < 2 THEN 0 ELSE 11 - d1 % 11 END)
            AND TRY_CAST(substr(cnpj, 14, 1) AS INTEGER) = (CASE WHEN d2 % 11 < 2 THEN 0 ELSE 11 - d2 % 11 END), false) AS cnpj_ok
    FROM (
        SELECT *,
            CASE WHEN length(cnpj) = 14 THEN
                5 * TRY_CAST(substr(cnpj, 1, 1) AS INTEGER) + 4 * TRY_CAST(substr(cnpj, 2, 1) AS INTEGER)
                + 3 * TRY_CAST(substr(cnpj, 3, 1) AS INTEGER) + 2 * TRY_CAST(substr(cnpj, 4, 1) AS INTEGER)
                + 9 * TRY_CAST(substr(cnpj, 5, 1) AS INTEGER) + 8 * TRY_CAST(substr(cnpj, 6, 1) AS INTEGER)
                + 7 * TRY_CAST(substr(cnpj, 7, 1) AS INTEGER) + 6 * TRY_CAST(substr(cnpj, 8, 1) AS INTEGER)
                + 5 * TRY_CAST(substr(cnpj, 9, 1) AS INTEGER) + 4 * TRY_CAST(substr(cnpj, 10, 1) AS INTEGER)
                + 3 * TRY_CAST(substr(cnpj, 11, 1) AS INTEGER) + 2 * TRY_CAST(substr(cnpj, 12, 1) AS INTEGER) END AS d1,
            CASE WHEN length(cnpj) = 14 THEN
                6 * TRY_CAST(substr(cnpj, 1, 1) AS INTEGER) + 5 * TRY_CAST(substr(cnpj, 2, 1) AS INTEGER)
                + 4 * TRY_CAST(substr(cnpj, 3, 1) AS INTEGER) + 3 * TRY_CAST(substr(cnpj, 4, 1) AS INTEGER)
                + 2 * TRY_CAST(substr(cnpj, 5, 1) AS INTEGER) + 9 * TRY_CAST(substr(cnpj, 6, 1) AS INTEGER)
                + 8 * TRY_CAST(substr(cnpj, 7, 1) AS INTEGER) + 7 * TRY_CAST(substr(cnpj, 8, 1) AS INTEGER)
                + 6 * TRY_CAST(substr(cnpj, 9, 1) AS INTEGER) + 5 * TRY_CAST(substr(cnpj, 10, 1) AS INTEGER)
                + 4 * TRY_CAST(substr(cnpj, 11, 1) AS INTEGER) + 3 * TRY_CAST(substr(cnpj, 12, 1) AS INTEGER)
                + 2 * TRY_CAST(substr(cnpj, 13, 1) AS INTEGER) END AS d2
        FROM registry)
),
enriched AS (
SELECT l.*, r.cnpj, r.razao_social, r.nome_fantasia, r.modalidade, r.logradouro, r.numero, r.complemento,
    r.bairro, r.cidade, r.uf, r.cep, r.ddd, r.telefone, r.fax, r.endereco_eletronico, r.representante,
    r.cargo_representante, r.regiao_de_comercializacao AS regiao_comercializacao, r.data_registro_ans,
    coalesce(NOT r.cnpj_ok, true) AS cnpj_invalido
FROM ledger l LEFT JOIN registry_checked r ON ltrim(l.reg_ans, '0') = ltrim(r.regans, '0')
),
fact AS (SELECT * EXCLUDE (file_path, texto_inicial, texto_final) FROM enriched)
