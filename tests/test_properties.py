"""Properties: dedup is idempotent, the join keeps rows on unique keys, partitioning never matters."""

from __future__ import annotations

from compare import diff
from pyspark.sql import functions as F

from ledgerflow.plans import analyses, etl
from ledgerflow.schema import REGISTRY_RAW_COLUMNS
from ledgerflow.sources.tables import LandingTables


def test_registry_dedup_is_idempotent(spark, small_dir):
    raw = LandingTables.read(spark, small_dir).operators_raw
    once = etl.registry_dedup(raw)
    as_raw = once.select(
        *[
            F.col("regans").alias(c) if c == "registro_operadora"
            else F.date_format("data_registro_ans", "yyyy-MM-dd").alias(c) if c == "data_registro_ans"
            else F.col(c)
            for c in REGISTRY_RAW_COLUMNS
        ]
    )
    a, b = diff(etl.registry_dedup(as_raw).collect(), once.collect())
    assert not a and not b


def test_join_keeps_row_count_when_registry_keys_are_unique(spark, small_dir):
    t = LandingTables.read(spark, small_dir)
    registry = etl.registry_dedup(t.operators_raw)
    key = F.regexp_replace("regans", "^0+", "")
    unique_keys = registry.withColumn("_k", key).groupBy("_k").count().where("count = 1").select("_k")
    registry = registry.withColumn("_k", key).join(unique_keys, "_k", "left_semi").drop("_k")
    ledger = etl.consolidate_ledger(t.ledger_files, t.ledger_lines, None)
    assert etl.enrich_ledger(ledger, registry).count() == ledger.count()


def test_partitioning_never_changes_a_result(spark, small_dir):
    t = LandingTables.read(spark, small_dir)
    fact = etl.build_fact(t.ledger_files, t.ledger_lines, t.operators_raw, None)
    base = analyses.period_totals(fact).collect()
    for n in (1, 7):
        a, b = diff(analyses.period_totals(fact.repartition(n)).collect(), base)
        assert not a and not b
    shuffled = etl.build_fact(t.ledger_files, t.ledger_lines.repartition(5, "reg_ans"), t.operators_raw, None)
    a, b = diff(etl.expense_summary(shuffled).collect(), etl.expense_summary(fact).collect())
    assert not a and not b
