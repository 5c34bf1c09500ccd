"""Column presets of the ledger, registry, fact and summary tables.

Names are the Portuguese names used by the regulator's files and by the final
tables, so that users of those tables find the columns they already know.
"""

from __future__ import annotations

# Six data fields of a quarterly ledger line, in file order.
LEDGER_FIELDS = [
    "data",
    "reg_ans",
    "cd_conta_contabil",
    "descricao",
    "vl_saldo_inicial",
    "vl_saldo_final",
]

# The twenty columns of the registry export, in export order.
REGISTRY_RAW_COLUMNS = [
    "registro_operadora",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cidade",
    "uf",
    "cep",
    "ddd",
    "telefone",
    "fax",
    "endereco_eletronico",
    "representante",
    "cargo_representante",
    "regiao_de_comercializacao",
    "data_registro_ans",
]

# Registry columns copied from the kept row, between cnpj and the date.
REGISTRY_TEXT_COLUMNS = REGISTRY_RAW_COLUMNS[2:19]

# The deduplicated registry (the enrichment dimension).
REGISTRY_DEDUP_COLUMNS = ["regans", "cnpj", *REGISTRY_TEXT_COLUMNS, "data_registro_ans"]

# The consolidated ledger: ten columns.
LEDGER_COLUMNS = [
    "data",
    "reg_ans",
    "cd_conta_contabil",
    "descricao_gastos",
    "vl_saldo_inicial",
    "vl_saldo_final",
    "valor_despesas",
    "valor_suspeito",
    "ano",
    "trimestre",
]

# Registry columns as they appear in the fact, after cnpj.
FACT_REGISTRY_COLUMNS = [
    *REGISTRY_TEXT_COLUMNS[:-1],
    "regiao_comercializacao",
    "data_registro_ans",
]

# The enriched fact, consolidado_despesas: 30 columns.
FACT_COLUMNS = [*LEDGER_COLUMNS, "cnpj", *FACT_REGISTRY_COLUMNS, "cnpj_invalido"]

# The columns a history query returns.
HISTORY_COLUMNS = [
    "data",
    "reg_ans",
    "descricao_gastos",
    "valor_despesas",
    "valor_suspeito",
    "ano",
    "trimestre",
    "cnpj",
    "razao_social",
    "uf",
    "cnpj_invalido",
]

# The summary table, despesas_agregadas, without its id.
SUMMARY_COLUMNS = [
    "razao_social",
    "uf",
    "total_despesas",
    "media_trimestral",
    "desvio_padrao",
]

# The final registry table, dados_cadastrais, without its id.
REGISTRY_TABLE_COLUMNS = [
    "reg_op",
    "cnpj",
    *REGISTRY_TEXT_COLUMNS[:-1],
    "regiao_comercializacao",
    "data_registro_ans",
]

MONEY_TYPE = "decimal(15,2)"
SUM_TYPE = "decimal(25,2)"

# The name given to registry rows whose legal name is missing.
MISSING_NAME = "SEM NOME"


def fact_schema():
    """StructType of the 30-column fact, used to read written tables back exactly.

    Partition columns would otherwise come back with inferred types (a year
    folder reads as an integer).
    """
    from pyspark.sql import types as T

    money = T.DecimalType(15, 2)
    special = {
        "data": T.DateType(),
        "vl_saldo_inicial": money,
        "vl_saldo_final": money,
        "valor_despesas": money,
        "valor_suspeito": T.BooleanType(),
        "data_registro_ans": T.DateType(),
        "cnpj_invalido": T.BooleanType(),
    }
    return T.StructType([T.StructField(c, special.get(c, T.StringType())) for c in FACT_COLUMNS])
