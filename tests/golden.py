"""A small landing tree and registry whose results can be checked by hand.

Every name, number and tax ID here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgerflow.schema import LEDGER_FIELDS, REGISTRY_RAW_COLUMNS
from ledgerflow.sources.tables import LandingTables

HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"

REGISTRY = [
    ("100001", "11222333000181", "ALFA", "SP", "2010-01-15"),
    ("100002", "01234567000195", "BETA", "SP", "2012-05-20"),
    ("100003", "11444777000161", "GAMA ANTIGA", "RJ", "2005-03-01"),
    ("100004", "11.444.777/0001-61", "GAMA", "RJ", "2020-06-30"),
    ("100005", "11222333000182", "DELTA", "MG", "2018-09-10"),
]

# (folder, reg_ans, description, opening, closing)
LEDGER = [
    ("2024/3T", "100001", "Despesas com Eventos/Sinistros", "9.999,00", "0,00"),
    ("2024/4T", "100001", "Despesas com Eventos / Sinistros", "R$ 1.500,00", "500,00"),
    ("2024/4T", "100001", "Outras", "500,50", ""),
    ("2024/4T", "100002", "Outras", "200", "0"),
    ("2024/4T", "100004", "Outras", "50,00", "100,00"),
    ("2024/4T", "999999", "Outras", "900,00", "0,00"),
    ("2025/1T", "100001", "DESPESAS COM EVENTOS/SINISTROS", "1.200,00", "0,00"),
    ("2025/1T", "100002", "Outras", "300,00", "0,00"),
    ("2025/1T", "100003", "Outras", "100,00", "0,00"),
    ("2025/1T", "100004", "Outras", "400,00", "0,00"),
    ("2025/2T", "100001", "despesas  com eventos /sinistros", "R$1.800,60", "0,00"),
    ("2025/2T", "100002", "Outras", "400,00", "-100,00"),
    ("2025/2T", "100004", "Outras", "2.000,00", "0,00"),
    ("2025/2T", "100005", "Outras", "70,00", "0,00"),
    ("2025/2T", "999999", "Outras", "3.000,00", "0,00"),
]


def _path(folder: str) -> str:
    year, quarter = folder.split("/")
    return f"Trimestres/{folder}/{quarter}{year}.csv"


def _first_day(folder: str) -> str:
    year, quarter = folder.split("/")
    return f"{year}-{(int(quarter[0]) - 1) * 3 + 1:02d}-01"


def golden_tables(spark) -> LandingTables:
    folders = sorted({row[0] for row in LEDGER})
    files = [
        (
            _path(f),
            f.split("/")[0],
            f.split("/")[1],
            _path(f).rsplit("/", 1)[1],
            None,
            HEADER,
            dt.datetime(int(f[:4]), 12, 1),
        )
        for f in folders
    ]
    ledger_files = spark.createDataFrame(
        files,
        "file_path string, year_folder string, quarter_folder string, file_name string, "
        "archive string, header string, modified_at timestamp",
    )
    lines = [(_path(f), _first_day(f), reg, "411", desc, o, c) for f, reg, desc, o, c in LEDGER]
    ledger_lines = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in ["file_path", *LEDGER_FIELDS]))
    raw = []
    for reg, cnpj, name, uf, date in REGISTRY:
        row = dict.fromkeys(REGISTRY_RAW_COLUMNS)
        row.update(registro_operadora=reg, cnpj=cnpj, razao_social=name, uf=uf, data_registro_ans=date)
        raw.append(tuple(row[c] for c in REGISTRY_RAW_COLUMNS))
    operators_raw = spark.createDataFrame(raw, ", ".join(f"{c} string" for c in REGISTRY_RAW_COLUMNS))
    return LandingTables(ledger_files, ledger_lines, operators_raw)
