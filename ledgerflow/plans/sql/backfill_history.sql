SELECT data, reg_ans, descricao_gastos, valor_despesas, valor_suspeito, ano, trimestre,
    cnpj, razao_social, uf, cnpj_invalido FROM fact
