"""Conversations for training from trees of replies.

A tree of messages holds a conversation per leaf: the path from its root.
Paths are found by self-joins over ids alone. Each round knows the ancestors
of all messages twice as many steps up as the round before, so a path of n
messages takes log2(n) rounds. The branches of a tree are ranked by score, and
each path chosen is formatted as one text, in segments that say what to learn.

A turn reads ``### role: text</turn>`` and a line feed. Where a role or text
holds one of these marks, a backslash breaks it, and backslashes are doubled,
so the marks stand only where turns begin and end, and reading restores all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tolltally.session import stage

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without the marks that begin and end turns; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("### "), F.lit("#\\## ")), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_segments(role: Column, text: Column) -> Column:
    """A turn's mark and role, its text and its end; ``label`` is true for text to learn."""
    head = F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit(ROLE_END), F.lit(":\\ ")), F.lit(ROLE_END))
    parts = [(F.lit(False), head), (F.coalesce(role == LEARNED_ROLE, F.lit(False)), escape(text)), (F.lit(False), F.lit(TURN_END))]
    return F.array(*[F.struct(label.alias("label"), part.alias("text")) for label, part in parts])


def formatted_text(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text to learn, as it was before formatting, without anything between."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["label"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    turns = F.split(formatted, TURN_END)

    def turn(t: Column) -> Column:
        role_end = F.call_function("instr", t, F.lit(ROLE_END))
        role = F.substring(t, F.lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1)
        text = F.substring(t, role_end + len(ROLE_END), F.length(t))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def replies_in_order(turns: DataFrame, tree_col: str = "conv_id", order_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Plain conversations as trees in which each turn replies to the one before.

    Turns that share a place are ordered by role and text, null first;
    repeated rows stay, each as a turn of its own.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = turns.select(F.col(tree_col).alias("tree"), F.col(order_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text"))
    numbered = stage(rows.withColumn("message", F.row_number().over(order)).drop("turn"), "turns")
    return numbered.withColumn("parent", F.expr("nullif(message, 1) - 1")).withColumn("score", F.lit(0.0))


def reply_paths(messages: DataFrame) -> DataFrame:
    """A row (``leaf``, ``node``, ``back``: steps from the leaf) per message of each path from a leaf to its root.

    ``messages`` holds ``node`` and ``above``, the message it replies to, null at a root.
    """
    nodes = messages.select("node")
    up = stage(messages.where("above is not null").join(nodes.toDF("known"), F.col("above") == F.col("known"), "left_semi"), "replies")
    leaves = nodes.join(up.select("above"), F.col("node") == F.col("above"), "left_anti")
    parts = [stage(leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("back")), "leaves")]
    steps, most = 1, messages.count()
    while not up.isEmpty():
        if steps > most:
            raise ValueError("messages reply to each other in a circle")
        known = reduce(DataFrame.union, parts)
        parts.append(stage(known.join(up, "node").select("leaf", F.col("above").alias("node"), (F.col("back") + steps).alias("back")), "paths"))
        up = stage(up.join(up.toDF("middle", "top"), F.col("above") == F.col("middle")).select("node", F.col("top").alias("above")), "replies")
        steps *= 2
    return reduce(DataFrame.union, parts)


def format_reply_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """The conversations in trees of replies: ``tree``, ``branch``, ``score``, ``n_turns`` and ``segments``.

    ``messages`` holds ``tree``, ``message`` (its id in the tree), ``parent``
    (null or unknown: the message starts a path), ``role``, ``text`` and
    ``score``. A branch's score is the sum over its messages, null as 0; its
    number ``branch`` counts from 1 at the highest, ties by the leaf's id.
    With ``best`` only so many branches of each tree are kept. Null roles and
    texts are formatted as empty ones. A message given twice counts once.
    """
    node = F.struct("tree", "message").alias("node")
    links = stage(messages.groupBy(node).agg(F.min("parent").alias("parent"), F.max("score").alias("score"))
                  .select("node", F.when(F.col("parent").isNotNull(), F.struct("node.tree", F.col("parent").alias("message"))).alias("above"),
                          F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    paths = reply_paths(links.select("node", "above"))
    scores = paths.join(links.select("node", "score"), "node").groupBy("leaf").agg(F.sum("score").alias("score"))
    ranked = scores.withColumn("branch", F.row_number().over(Window.partitionBy("leaf.tree").orderBy(F.desc("score"), "leaf.message")))
    chosen = stage(ranked if best is None else ranked.where(F.col("branch") <= best), "branches")
    contents = messages.groupBy(node).agg(F.min(F.struct("role", "text")).alias("content"))
    turns = paths.join(chosen, "leaf").join(contents, "node").select(
        "leaf", "branch", "score", (-F.col("back")).alias("place"), turn_segments(F.col("content.role"), F.col("content.text")).alias("turn"))
    formatted = turns.groupBy("leaf", "branch", "score").agg(F.array_sort(F.collect_list(F.struct("place", "turn"))).alias("turns"))
    return formatted.select("leaf.tree", "branch", "score", F.size("turns").cast("long").alias("n_turns"),
                            F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments"))
