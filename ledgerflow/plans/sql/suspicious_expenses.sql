SELECT ano, trimestre, reg_ans, razao_social, cd_conta_contabil, vl_saldo_inicial, vl_saldo_final, valor_despesas
FROM fact WHERE valor_suspeito
