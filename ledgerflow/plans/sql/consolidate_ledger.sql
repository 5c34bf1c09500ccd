SELECT data, reg_ans, cd_conta_contabil, descricao_gastos, vl_saldo_inicial, vl_saldo_final,
    valor_despesas, valor_suspeito, ano, trimestre FROM ledger
