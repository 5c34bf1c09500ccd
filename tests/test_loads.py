"""Writing loads: full ETL, quarantine, backfill, incremental loads, registry merge, lookup, export."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from compare import diff
from ledgerflow.plans.reconciliation import load_reconciliation


def _fresh(tmp_path_factory, name: str) -> str:
    return str(tmp_path_factory.mktemp(f"{name}-{uuid.uuid4().hex[:6]}"))


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.mark.parametrize("bad", ["1,5", "abc"])
def test_typed_csv_fails_on_a_bad_value(spark, tmp_path_factory, bad):
    from ledgerflow.sources.typed_csv import scan_typed_csv, validate

    path = _fresh(tmp_path_factory, "typed")
    with open(f"{path}/t.csv", "w") as f:
        f.write("id;valor\n1;10.50\n2;" + bad + "\n")
    with pytest.raises(Exception):
        validate(scan_typed_csv(spark, path, "id bigint, valor decimal(15,2)"))
    with open(f"{path}/t.csv", "w") as f:
        f.write("id;valor\n1;10.50\n2;3\n")
    assert validate(scan_typed_csv(spark, path, "id bigint, valor decimal(15,2)")) == 2
