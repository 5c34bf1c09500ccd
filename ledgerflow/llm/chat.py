"""Turn reply trees into training conversations, one for each chosen branch.

Messages know only the message they answer. Paths from every last reply up to
the first message come from self-joins that double their reach: one table
holds each message's ancestor 1 step up, the next 2, then 4 and so on. Adding
each table once, from the farthest to the nearest, lists every ancestor of a
leaf exactly once. A path of n messages takes about 2 log2(n) joins.

A formatted turn is ``[INST]role<|text|>text[/INST]``, or for the assistant
``<|text|>text</s>``. A backslash is put into any control string inside a role
or text, so a formatted conversation can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

ASSISTANT = "assistant"
PROMPT, PROMPT_END, TEXT, ANSWER_END = "[INST]", "[/INST]", "<|text|>", "</s>"
# The first character of each control string, and the rest of it.
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|\|)"


def escaped(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?s>|/?INST\]|\|)", "$1$2$3")


def _formatted_turn(role: Column, text: Column) -> Column:
    prompt = F.concat(F.lit(PROMPT), escaped(role), F.lit(TEXT), escaped(text), F.lit(PROMPT_END))
    return F.when(role == ASSISTANT, F.concat(F.lit(TEXT), escaped(text), F.lit(ANSWER_END))).otherwise(prompt)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text, loss).

    ``loss`` is true for the texts that a model is trained to write.
    """
    pieces = F.split(formatted, r"\[/INST\]|</s>")

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|text\|>", 2)
        prompt = F.startswith(piece, F.lit(PROMPT))
        role = F.when(prompt, unescaped(F.substr(F.get(parts, F.lit(0)), F.lit(len(PROMPT) + 1)))).otherwise(F.lit(ASSISTANT))
        return F.struct(role.alias("role"), unescaped(F.get(parts, F.lit(1))).alias("text"), (~prompt).alias("loss"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def _paths(messages: DataFrame) -> DataFrame:
    """(leaf, id, depth): every message on the way from a leaf up to its first message."""
    known = messages.select(F.col("id").alias("parent"))
    up = stored(messages.where(F.col("parent").isNotNull()).select("id", "parent").join(known, "parent", "left_semi").select("id", "parent"), "replies")
    steps = [up]
    total = messages.count()
    # Replies in a circle never end; no path is longer than the number of messages.
    while not steps[-1].isEmpty() and 1 << len(steps) <= 2 * total:
        last = steps[-1]
        further = last.join(last.toDF("parent", "further"), "parent").select("id", F.col("further").alias("parent"))
        steps.append(stored(further, "replies"))
    leaves = messages.select("id").join(up.select(F.col("parent").alias("id")), "id", "left_anti")
    leaves = leaves.join(steps[-1].select("id"), "id", "left_anti")  # what is left there runs in a circle
    paths = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("depth"))
    for k in reversed(range(len(steps))):
        here = F.struct("id", "depth")
        above = F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("id"), (F.col("depth") + (1 << k)).alias("depth")))
        both = F.explode(F.array_compact(F.array(here, above))).alias("step")
        paths = paths.join(steps[k].toDF("id", "above"), "id", "left").select("leaf", both).select("leaf", "step.*")
    return stored(paths, "paths")


def format_branches(
    messages: DataFrame, id_col: str = "id", parent_col: str = "parent", role_col: str = "role", text_col: str = "text",
    score_col: str | None = None, branches: int = 1,
) -> DataFrame:
    """Format the best ``branches`` paths of every reply tree, each as one conversation.

    A branch's score is the mean of its messages' scores (a missing score
    counts as 0); of equal branches the one with the smaller leaf id comes
    first. Returns root, leaf, score and formatted.

    A message that answers an unknown one starts a tree. Of rows with one id,
    the first by parent, role and text counts. Null ids, and replies that run in
    a circle, belong to no tree. Null roles and texts are empty. Other columns
    are not read.
    """
    score = F.coalesce(F.col(f"`{score_col}`").cast("double"), F.lit(0.0)) if score_col else F.lit(0.0)
    given = messages.select(
        F.col(f"`{id_col}`").alias("id"),
        F.struct(
            F.col(f"`{parent_col}`").alias("parent"),
            F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"),
            F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
            score.alias("score"),
        ).alias("message"),
    )
    known = stored(given.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("message").alias("message")).select("id", "message.*"), "messages")
    paths = _paths(known.select("id", "parent"))
    scored = paths.join(known.select("id", "score"), "id").groupBy("leaf").agg(
        F.avg("score").alias("score"), F.max_by("id", "depth").alias("root")
    )
    best = Window.partitionBy("root").orderBy(F.col("score").desc(), "leaf")
    chosen = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    turns = paths.join(chosen, "leaf").join(known.select("id", "role", "text"), "id")
    in_order = F.array_sort(F.collect_list(F.struct((-F.col("depth")).alias("at"), _formatted_turn(F.col("role"), F.col("text")).alias("turn"))))
    return turns.groupBy("root", "leaf", "score").agg(F.array_join(F.transform(in_order, lambda t: t["turn"]), "").alias("formatted"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text): conv_id and formatted.

    Every turn answers the one before it; turns with one number follow each
    other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
    messages = placed.select(
        F.struct("conv_id", "place").alias("id"),
        F.when(F.col("place") > 1, F.struct("conv_id", (F.col("place") - 1).alias("place"))).alias("parent"),
        "role",
        "text",
    )
    return format_branches(messages).select("root.conv_id", "formatted")
