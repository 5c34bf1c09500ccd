"""Scans over trees of real files that the tests write. All rows are made up."""

from __future__ import annotations

import time
import zipfile
from ledgerflow.sources.typed_csv import scan_typed_csv

HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"
REGISTRY = "REGISTRO_OPERADORA;CNPJ;RAZAO_SOCIAL\n100001;11222333000181;ALFA\n"


LINES = [("2024-01-01", "7", "411", "Despesas com Eventos / Sinistros", "10,50", "0,25"), ("2024-01-01", "7", "", None, None, "1.000,00")]


def _delimited(sep, rows=LINES, header=HEADER):
    fields = [["" if v is None else f'"{v}"' if v == "" else v for v in row] for row in rows]
    return "\n".join([header.replace(";", sep), *(sep.join(row) for row in fields)]) + "\n"


def _workbook(path):
    def cell(value, number=False):
        return "<c/>" if value is None else f"<c><v>{value}</v></c>" if number else f'<c t="inlineStr"><is><t>{value}</t></is></c>'

    rows = [HEADER.split(";")] + [list(row) for row in LINES]
    xml = "".join(f"<row>{''.join(cell(v) for v in row[:4])}" + "".join(
        cell(v.replace(".", "").replace(",", ".") if v and k else v, number=k > 0) for v in row[4:]
    ) + "</row>" for k, row in enumerate(rows))
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{xml}</sheetData></worksheet>')


def _folder(root, kind):
    quarter = root / "2024" / "1T"
    quarter.mkdir(parents=True)
    (root / "Relatorio_cadop.csv").write_text("CNPJ;REGISTRO_OPERADORA;Razao_Social;UF\n11222333000181;000007;ALFA;SP\n")
    (quarter / "leiame.pdf").write_text("x")
    (quarter / "vazio.csv").write_text("")
    old = root / "2024-old" / "1T"
    old.mkdir(parents=True)
    (old / "1T2024.csv").write_text(_delimited(";"))
    if kind == "csv":
        (quarter / "1T2024.csv").write_text(_delimited(";"))
    elif kind == "txt":
        (quarter / "1T2024.txt").write_text(_delimited("\t"))
    elif kind == "xlsx":
        _workbook(quarter / "1T2024.xlsx")
    else:
        with zipfile.ZipFile(quarter / "1T2024.zip", "w") as archive:
            archive.writestr("1T2024.csv", _delimited(";"))
    return str(root)


def test_quoted_empty_fields_are_texts(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a;b\n"";1\n;2\n')
    assert [tuple(r) for r in scan_typed_csv(spark, str(tmp_path), "a string, b int").orderBy("b").collect()] == [("", 1), (None, 2)]
