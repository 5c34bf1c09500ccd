"""Company lineages: registrations linked through shared tax IDs.

An operator that re-registers under a new number keeps its tax ID, so the
registrations of one company form a connected component of the graph
"registration -- tax ID". Components are found by label propagation over the
bipartite graph: each round, a tax ID takes the smallest label of its
registrations and each registration the smallest label of its tax IDs; then it
takes its label's own label, so a long chain needs few rounds. Each
round is two grouped minimums (partial aggregation, so a placeholder tax ID
shared by many operators is combined map-side), and the labels are
checkpointed to the session's checkpoint folder to keep the plan short. The
loop ends when no label changes; it runs as many rounds as the widest
component needs, and only a change count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import digits_only, strip_leading_zeros
from ledgerflow.schema import SUM_TYPE


def _numeric_label(node: F.Column) -> F.Column:
    # Digit strings without leading zeros compare as numbers by (length, text).
    return F.struct(F.length(node).alias("len"), node.alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a node--group edge list with its component's smallest node.

    ``edges`` has columns ``node`` and ``group``; two nodes sharing a group are
    linked. Returns (node, label) for every node in ``edges``.
    """
    edges = edges.select("node", "group").distinct()
    labels = edges.select("node").distinct().withColumn("label", _numeric_label(F.col("node")))
    labels = labels.checkpoint()
    while True:
        group_label = edges.join(labels, "node").groupBy("group").agg(F.min("label").alias("label"))
        reached = edges.join(group_label, "group").select("node", "label")
        lowest = reached.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        further = labels.select(F.col("node").alias("_root"), F.col("label").alias("_further"))
        jumped = lowest.join(further, F.col("label.node") == F.col("_root"), "left")
        updated = jumped.select("node", F.least("label", "_further").alias("label")).checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        )
        labels = updated
        if changed.limit(1).count() == 0:
            break
    return labels.select("node", F.col("label.node").alias("label"))


def registration_lineage(operators_raw: DataFrame) -> DataFrame:
    """One row per registration: regans, lineage_id (smallest linked number), tamanho."""
    rows = operators_raw.select(
        strip_leading_zeros(F.trim(F.col("registro_operadora"))).alias("node"),
        digits_only(F.col("cnpj")).alias("group"),
    )
    nodes = rows.select("node").distinct()
    linked = rows.where(F.col("group").isNotNull())
    labels = connected_components(linked)
    all_nodes = nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("label"), F.col("node")).alias("lineage_id")
    )
    sizes = all_nodes.groupBy("lineage_id").agg(F.count(F.lit(1)).alias("tamanho"))
    return all_nodes.join(sizes, "lineage_id").select(F.col("node").alias("regans"), "lineage_id", "tamanho")


def lineage_period_totals(fact: DataFrame, lineage: DataFrame) -> DataFrame:
    """Expense and lines per (lineage_id, ano, trimestre).

    Registrations missing from the registry are their own lineage; a NULL
    registration stays NULL.
    """
    keyed = fact.select(
        strip_leading_zeros(F.col("reg_ans")).alias("regans"), "ano", "trimestre", "valor_despesas"
    )
    mapped = keyed.join(lineage.select("regans", "lineage_id"), "regans", "left").withColumn(
        "lineage_id", F.coalesce(F.col("lineage_id"), F.col("regans"))
    )
    return mapped.groupBy("lineage_id", "ano", "trimestre").agg(
        F.sum("valor_despesas").cast(SUM_TYPE).alias("despesa"), F.count(F.lit(1)).alias("linhas")
    )
