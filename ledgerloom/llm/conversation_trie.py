"""Conversations that begin alike, as a weighted prefix tree.

Training on conversations that share their first turns can compute those turns
once.  The tree has a node for every different beginning.  Identical
conversations are collapsed into one sequence with a weight first, and those
sequences that are beginnings of others are told from the leaves by an
anti-join.  Then only different sequences are cut into their beginnings, and
each node adds up the weights of the sequences through it.

A beginning is known by a hash in which every turn takes part together with
its position, so no text is shuffled, and neither a long conversation nor a
first turn that many conversations share is ever collected.  Sums over a
node's subtree need no walk: each node belongs to the smallest conversation
through it, the nodes that a conversation owns are the last ones of its path,
and so a subtree is the sum of what its conversations own below the node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.digests import joined_sha256
from ledgerloom.operators.joins import split_hot_join
from ledgerloom.scratch import Scratch

HOT_SHARE = 0.01  # parents with this share of all branches are joined by broadcast, so at most 100 of them
BLOCK_BITS = 12   # ids of equal conversations are joined in blocks of 4,096 possible ids


def _beginnings(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row for every turn of every conversation, and one at depth 0.

    ``node`` and ``parent`` name the beginning up to this turn and to the turn
    before; ``left`` counts the characters from this turn on.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("real"), F.col("turn").alias("turn"),
        role.alias("role"), F.xxhash64(role, text).alias("x"), F.xxhash64(text, role).alias("y"),
        F.length(text).cast("long").alias("chars"))
    kind = turns.schema["turn"].dataType
    tops = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("real"), F.lit(None).cast(kind).alias("turn"), F.lit("").alias("role"),
        *(F.lit(0).cast("long").alias(c) for c in ("x", "y", "chars")))
    inside = Window.partitionBy("conv_id")
    order = inside.orderBy("real", F.col("turn").asc_nulls_first(), "role", "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.union(tops).withColumn("depth", F.row_number().over(order) - 1)
    own = [F.when(F.col("depth") > 0, h).otherwise(F.lit(0).cast("long"))
           for h in (F.xxhash64("depth", "x", "y"), F.xxhash64("y", "x", "depth"))]
    return placed.select("*", own[0].alias("own_a"), own[1].alias("own_b")).select(
        "conv_id", "depth", F.bit_xor("own_a").over(so_far).alias("a"), F.bit_xor("own_b").over(so_far).alias("b"),
        "own_a", "own_b",
        (F.sum("chars").over(inside) - F.sum("chars").over(so_far) + F.col("chars")).alias("left"),
        F.lead("depth").over(order).isNull().alias("last")).select(
        "conv_id", "depth", F.struct("a", "b").alias("node"),
        F.struct(F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b")).alias("parent"),
        "left", "last")


def conversation_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for every different beginning of the conversations.

    ``conversations`` has (conv_id, turn, role, text), ordered by turn, NULL
    first; turns of one number follow their role and then a hash.  A NULL role
    or text is empty; rows without conv_id are ignored, as are other columns.
    Repeated rows are repeated turns.  ``conv_ids`` may name further
    conversations, which have no turns and so end at the root.

    * conv_id: the smallest conversation that begins this way; with depth, it names the node
    * depth: number of turns; the root, with none, is there if any conversation is
    * parent_conv_id: conv_id of the node one turn before; NULL for the root
    * n_convs, n_children, n_leaves: conversations that begin this way, next
      turns, and nodes without children in the subtree
    * saved_tokens: characters that need no second reading in the subtree
    * ends_sha256: digest of the conversations that end here, in ascending order, joined by commas
    """
    with Scratch(conversations.sparkSession) as scratch:
        beginnings = scratch.table(_beginnings(conversations, conversations if conv_ids is None else conv_ids))
        ends = beginnings.where("last").select("node", "conv_id")
        whole = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
        whole = scratch.table(whole)
        inner = scratch.table(beginnings.where("not last").select("node").distinct())
        leaves = whole.join(inner, "node", "left_anti").withColumn("leaf", F.lit(1))
        others = whole.join(inner, "node", "left_semi").withColumn("leaf", F.lit(0))
        paths = scratch.table(beginnings.join(leaves.union(others).drop("node"), "conv_id"))

        owned = scratch.table(paths.groupBy("node").agg(
            F.min(F.struct("conv_id", "depth", "left", "parent")).alias("own")).select("node", "own.*"))
        tops = scratch.table(owned.groupBy("conv_id").agg(F.min(F.struct("depth", "left", "parent")).alias("top")).select(
            "conv_id", F.col("top.depth").alias("top_depth"), F.col("top.left").alias("top_left"),
            F.col("top.parent").alias("top_parent")))
        owned_left = F.when(F.col("top_depth") <= F.col("depth"), F.col("left")).otherwise(
            F.coalesce("top_left", F.lit(0).cast("long")))
        totals = paths.join(tops.drop("top_parent"), "conv_id", "left").groupBy("node").agg(
            F.sum("weight").alias("n_convs"),
            F.count(F.when(~F.col("last") & (F.col("top_depth") <= F.col("depth") + 1), 1)).alias("n_children"),
            F.sum("leaf").cast("long").alias("n_leaves"),
            F.sum(F.col("weight") * F.col("left") - owned_left).alias("saved_tokens"))

        names = owned.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
        branches = split_hot_join(tops.where("top_depth > 0").select("conv_id", "top_depth", "top_parent"), names,
                                  "top_parent", "above", HOT_SHARE, int(1 / HOT_SHARE))
        digests = _end_digests(ends, whole)
        parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
        return scratch.result(
            owned.select("node", "conv_id", "depth").join(totals, "node").join(digests, "node", "left").join(
                branches.select("conv_id", F.col("top_depth").alias("depth"), "parent_conv_id"),
                ["conv_id", "depth"], "left").select(
                "conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"), "n_convs",
                "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def _end_digests(ends: DataFrame, whole: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the nodes at which conversations end.

    The ids are joined block by block, so that only the blocks of a popular
    conversation meet in one task, not its copies.
    """
    blocks = ends.groupBy("node", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    named = blocks.join(whole.select("node", "conv_id"), "node")
    return joined_sha256(named, "conv_id", "block", "ids", ",").join(whole.select("node", "conv_id"), "conv_id").select(
        "node", F.col("sha256").alias("ends_sha256"))
