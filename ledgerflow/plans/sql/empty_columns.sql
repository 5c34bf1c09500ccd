SELECT 'registro_operadora' AS coluna, count(registro_operadora) AS preenchidas, count(registro_operadora) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'cnpj' AS coluna, count(cnpj) AS preenchidas, count(cnpj) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'razao_social' AS coluna, count(razao_social) AS preenchidas, count(razao_social) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'nome_fantasia' AS coluna, count(nome_fantasia) AS preenchidas, count(nome_fantasia) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'modalidade' AS coluna, count(modalidade) AS preenchidas, count(modalidade) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'logradouro' AS coluna, count(logradouro) AS preenchidas, count(logradouro) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'numero' AS coluna, count(numero) AS preenchidas, count(numero) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'complemento' AS coluna, count(complemento) AS preenchidas, count(complemento) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'bairro' AS coluna, count(bairro) AS preenchidas, count(bairro) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'cidade' AS coluna, count(cidade) AS preenchidas, count(cidade) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'uf' AS coluna, count(uf) AS preenchidas, count(uf) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'cep' AS coluna, count(cep) AS preenchidas, count(cep) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'ddd' AS coluna, count(ddd) AS preenchidas, count(ddd) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'telefone' AS coluna, count(telefone) AS preenchidas, count(telefone) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'fax' AS coluna, count(fax) AS preenchidas, count(fax) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'endereco_eletronico' AS coluna, count(endereco_eletronico) AS preenchidas, count(endereco_eletronico) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'representante' AS coluna, count(representante) AS preenchidas, count(representante) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'cargo_representante' AS coluna, count(cargo_representante) AS preenchidas, count(cargo_representante) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'regiao_de_comercializacao' AS coluna, count(regiao_de_comercializacao) AS preenchidas, count(regiao_de_comercializacao) = 0 AS vazia FROM operators_raw
UNION ALL
SELECT 'data_registro_ans' AS coluna, count(data_registro_ans) AS preenchidas, count(data_registro_ans) = 0 AS vazia FROM operators_raw
