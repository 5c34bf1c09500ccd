"""Financial statements and companies with similar names. All accounts and names are made up for the tests."""

from __future__ import annotations

import random
from decimal import Decimal

from ledgerflow.plans.accounts import financial_statements
from ledgerflow.plans.names import _near_forms, similar_company_names

LEDGER = "reg_ans string, ano string, trimestre string, cd_conta_contabil string, vl_saldo_final decimal(15,2)"


def _statements(spark, rows):
    frame = spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4])) for r in rows], LEDGER)
    return {tuple(r)[:3]: tuple(None if v is None else int(v) for v in tuple(r)[3:]) for r in financial_statements(frame).collect()}


def test_only_topmost_accounts_count(spark):
    rows = [
        ("0012", "2024", "1T", "4", 10), ("12", "2024", "1T", "4", 5), ("12", "2024", "1T", "41", 100),
        ("12", "2024", "1T", "4199", 100), ("12", "2024", "1T", "311", 70), ("12", "2024", "1T", "3112", 1),
        ("12", "2024", "1T", "312", 8), ("12", "2024", "1T", "32", None), ("12", "2024", "1T", "1", None),
        ("12", "2024", "2T", "41", 3), ("7", "2024", "1T", "9", 3), (None, "2024", "1T", "4", 3),
        ("8", "2024", "1T", "", 3), ("8", "2024", "1T", None, 3), ("8", "2024", "1T", "4\n", 3),
    ]
    expected = {
        ("12", "2024", "1T"): (None, None, 78, 15, 63),
        ("12", "2024", "2T"): (None, None, None, 3, None),
        ("7", "2024", "1T"): (None, None, None, None, None),
    }
    assert _statements(spark, rows) == expected
    # Further lines of an account with a parent change nothing.
    assert _statements(spark, [*rows, ("12", "2024", "1T", "42", 999), ("12", "2024", "1T", "3110", 999)]) == expected
    assert _statements(spark, []) == {}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_pair_of_near_names(spark):
    rng = random.Random(5)
    names = ["", "A", "B", "AB", "CDE", "X" * 150, "X" * 148]
    for _ in range(25):
        base = "".join(rng.choices("ABC", k=rng.randint(1, 9)))
        names += [base, base + "A", base[1:], base[:3] + "C" + base[4:]]
    rows = [(f"{k:014d}", name) for k, name in enumerate(names)]
    expected = sorted(
        (i, j, n, m, _edits(n, m)) for i, n in rows for j, m in rows if i < j and n and m and _edits(n, m) <= 2
    )
    registry = spark.createDataFrame(rows, "cnpj string, razao_social string")
    assert sorted(map(tuple, similar_company_names(registry).collect())) == expected
    exact = [r for r in expected if r[4] == 0]
    assert sorted(map(tuple, similar_company_names(registry, edits=0).collect())) == exact


def test_case_accents_and_punctuation_do_not_matter(spark):
    rows = [("2", "Saúde S/A"), ("1", "SAUDE S.A."), ("3", "saude  s a ltda"), ("4", " -. "), ("5", None), (None, "SAUDE SA")]
    registry = spark.createDataFrame(rows, "cnpj string, razao_social string")
    assert [tuple(r) for r in similar_company_names(registry).collect()] == [("1", "2", "SAUDE S.A.", "Saúde S/A", 0)]
    assert similar_company_names(registry.limit(0)).collect() == []


def test_shortened_names_are_never_broadcast(spark, capsys):
    forms = spark.createDataFrame([("SAUDE",), ("SAUDES",)], "form string")
    _near_forms(forms, 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
