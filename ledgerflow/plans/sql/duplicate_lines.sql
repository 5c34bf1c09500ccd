SELECT data, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial, vl_saldo_final,
    count(*) AS copias, count(DISTINCT file_path) AS arquivos
FROM ledger_lines GROUP BY ALL HAVING count(*) > 1
