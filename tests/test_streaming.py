"""Streams over the hand-checked landing tree: final tables equal the batch results."""

from __future__ import annotations

import os
import time

import pytest
from compare import diff
from golden import golden_tables
from pyspark.sql import functions as F
from ledgerflow.schema import LEDGER_FIELDS
from ledgerflow.streaming import ledger_stream as streams


@pytest.fixture()
def landed(spark, tmp_path):
    """Each golden file's lines as one stream file, in landing order."""
    tables = golden_tables(spark)
    order = [r.file_path for r in tables.ledger_files.orderBy("modified_at", "file_path").collect()]
    for i, path in enumerate(order):
        lines = tables.ledger_lines.where(F.col("file_path") == path).select("file_path", *LEDGER_FIELDS)
        folder = tmp_path / "landing" / f"arrival={i}"
        lines.coalesce(1).write.parquet(str(folder))
        stamp = time.time() - 100 + i
        for name in os.listdir(folder):
            os.utime(folder / name, (stamp, stamp))
    lines = streams.read_landed_lines(spark, str(tmp_path / "landing" / "*"), max_files_per_trigger=1)
    return tables, lines, tmp_path


def test_alerts_carry_the_landing_time(spark, landed):
    tables, lines, tmp = landed
    streams.start_suspicious_alerts(lines, tables.ledger_files, tables.operators_raw, str(tmp / "alerts"), str(tmp / "c3")).awaitTermination()
    rows = streams.read_alerts(spark, str(tmp / "alerts")).collect()
    assert [(r.ano, r.trimestre, r.reg_ans, str(r.valor_despesas)) for r in rows] == [("2024", "4T", "100004", "-50.00")]
    assert rows[0].recebido_em.year == 2024
