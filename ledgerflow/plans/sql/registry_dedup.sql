SELECT regans, cnpj, razao_social, nome_fantasia, modalidade, logradouro, numero, complemento,
    bairro, cidade, uf, cep, ddd, telefone, fax, endereco_eletronico, representante, cargo_representante,
    regiao_de_comercializacao, data_registro_ans FROM registry
