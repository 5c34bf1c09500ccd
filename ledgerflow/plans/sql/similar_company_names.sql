WITH names AS (
    SELECT cnpj, razao_social AS name,
        regexp_replace(strip_accents(upper(razao_social)), '[^\p{L}\p{Nd}]', '', 'g') AS form
    FROM registry WHERE cnpj IS NOT NULL
)
SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, a.name AS nome_a, b.name AS nome_b,
    CAST(levenshtein(a.form, b.form) AS INTEGER) AS distancia
FROM names a JOIN names b ON a.cnpj < b.cnpj
WHERE a.form <> '' AND b.form <> '' AND levenshtein(a.form, b.form) <= 2
