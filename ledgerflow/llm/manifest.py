"""Merkle trees over the rows of a table: one tree per group, one root above all groups.

Anyone who holds the root can check a single row with the digests beside its
way up, its path. Rows are numbered in order across the whole table, so each
group is a run of numbers and no group has to fit in one task. A group is cut
into blocks of equal size. Windows over a block give every node its siblings:
the nodes a fixed distance before and after it, as far as its place in its run
and the length of the run allow. The first node of a run hashes the parent. The
blocks' roots are the leaves of the next round, until one block is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.operators.ranking import with_row_numbers

# Nodes of a block at most; a block is the most that one window holds.
BLOCK_NODES = 1024


def digest(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts, one after another."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for a null, else the length in UTF-8 bytes, ``:`` and the value."""

    def sized(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[sized(value) for value in values])


def folded(start: Column, path: Column) -> Column:
    """The root that a leaf's digest gives with the siblings of its path."""
    return F.aggregate(path, start, lambda node, step: digest(step["left"], node, step["right"]))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up, each level from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def _levels(arity: int) -> int:
    levels = 1
    while arity ** (levels + 1) <= BLOCK_NODES:
        levels += 1
    return levels


def _climbed(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with their block, their path within it, and ``top``, the block's root.

    ``nodes`` has tree, place (from 0 in each tree), width (nodes of the tree)
    and digest. Levels above a tree's own root change nothing.
    """
    size = arity ** _levels(arity)
    block = Window.partitionBy("tree", "block").orderBy("place")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = nodes.withColumn("block", F.floor(F.col("place") / size)).withColumn("node", F.col("digest"))
    place, node = F.col("place"), F.col("node")
    for level in range(_levels(arity)):
        step = arity**level
        slot = F.floor(place / step) % arity
        before = [F.when(slot >= k, F.lag(node, k * step).over(block)) for k in range(arity - 1, 0, -1)]
        after = [F.when(slot + k < arity, F.lead(node, k * step).over(block)) for k in range(1, arity)]
        rows = rows.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})
        # Nodes of this level stand in the rows of their first leaves; trees that ended below have none to add.
        has_siblings = (place % step == 0) & (F.col("width") > step)
        parent = F.when(F.col("width") > step, digest(node, F.col("right"))).otherwise(node)
        rows = rows.withColumns({
            f"step_{level}": F.when(has_siblings, F.struct("left", "right")),
            "node": F.when(place % (step * arity) == 0, parent),
        })
    steps = [F.last(f"step_{level}", ignorenulls=True).over(so_far) for level in range(_levels(arity))]
    path = F.filter(F.array(*steps), lambda step: step.isNotNull())
    return rows.select(*nodes.columns, "block", path.alias("path"), F.first("node").over(block).alias("top"))


def _rooted(nodes: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """The nodes with their whole path, and (tree, root) of every tree."""
    size = arity ** _levels(arity)
    climbed = _climbed(nodes, arity)
    first = F.col("place") == F.col("block") * size
    tops = stored(climbed.where(first).select("tree", F.col("block").alias("place"), "width", F.col("top").alias("digest")), "manifest-blocks")
    if tops.where("place > 0").isEmpty():
        return climbed.drop("block", "top"), tops.select("tree", F.col("digest").alias("root"))
    above, roots = _rooted(tops.withColumn("width", F.ceil(F.col("width") / size)), arity)
    above = above.select("tree", F.col("place").alias("block"), F.col("path").alias("path_above"))
    joined = climbed.join(above, ["tree", "block"])
    return joined.withColumn("path", F.concat("path", "path_above")).select(*nodes.columns, "path"), roots


def merkle_manifest(
    rows: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), group_col: str = "lang",
    id_col: str = "doc_id", carry: dict[str, Column] | None = None, arity: int = 2,
) -> DataFrame:
    """One leaf for each row, a tree for each group, and a root over the groups' roots.

    A leaf is the digest of the row's ``columns``. In a group, leaves ascend by
    ``id_col``, null first; groups ascend by ``group_col``, null first, as UTF-8
    bytes. On each level every ``arity`` consecutive nodes become one, the last
    run with what is left, until one node remains.

    Returns per row: the id, leaf, the ``carry`` expressions (over the columns
    of ``rows``), subroot, root and path, an array of (left, right): the joined
    digests before and after the node on each level. ``folded(leaf, path)`` is
    the root again.

    Any value can be null. Rows that repeat an id are leaves of their own, in
    order of their digests, so equal rows may trade places and nothing else
    changes. A text of any length counts whole. An empty table gives no rows.
    """
    carry = carry or {}
    names = [f"carried_{k}" for k in range(len(carry))]
    leaves = stored(
        rows.select(
            F.col(f"`{group_col}`").alias("tree_key"),
            F.col(f"`{id_col}`").alias("id"),
            row_digest(*[F.col(f"`{c}`") for c in columns]).alias("digest"),
            *[value.alias(name) for name, value in zip(names, carry.values())],
        ),
        "manifest-leaves",
    )
    numbered = with_row_numbers(leaves, [F.col(c).asc_nulls_first() for c in ("tree_key", "id", "digest")], "number", start=0)
    trees = numbered.groupBy("tree_key").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("width"))
    trees = stored(trees.withColumnRenamed("tree_key", "key"), "manifest-trees")
    nodes = numbered.join(broadcast_if_small(trees), F.col("tree_key").eqNullSafe(F.col("key")))
    nodes = nodes.select("tree", (F.col("number") - F.col("tree")).alias("place"), "width", "digest", "id", *names)
    paths, subroots = _rooted(nodes, arity)

    # A tree's number is that of its first row, so trees ascend like their groups.
    tops = with_row_numbers(subroots.withColumnRenamed("tree", "of"), [F.col("of")], "place", start=0)
    tops = tops.select("of", F.lit(0).cast("long").alias("tree"), "place", F.lit(trees.count()).alias("width"), F.col("root").alias("digest"))
    tops, roots = _rooted(tops, arity)
    above = tops.join(roots, "tree").select(
        F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("path_above")
    )
    return paths.join(broadcast_if_small(stored(above, "manifest-subroots")), "tree").select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"),
        *[F.col(name).alias(c) for name, c in zip(names, carry)],
        "subroot", "root", F.concat("path", "path_above").alias("path"),
    )
