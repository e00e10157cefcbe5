"""Bring conversations into alternating order with the cheapest edits.

A repaired conversation is empty or has an optional system turn and then pairs
of a user and an assistant turn.  Turns can be kept, given another role,
deleted or inserted, each at its price.

What the edits cost depends only on the turns' roles and faults, so a
conversation is first reduced to a signature of one character a turn.  Many
conversations end alike.  Their signatures form an automaton that shares
endings: Spark sorts the different signatures from their ends, so that those
with a common ending follow each other, and each task computes the remaining
cost and the best edits once for every node and state of the role order.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import split_hot_join
from ledgerloom.scratch import Scratch

HOT_SHARE = 0.01  # signatures of this share of all conversations are joined by broadcast, so at most 100 of them
SPACES = r"\x20\x09-\x0D"

# State of the role order -> role that may follow -> next state.
ORDER = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "pair"}, "pair": {"u": "user"}}
FINAL = {"start", "pair"}


@dataclasses.dataclass(frozen=True)
class Prices:
    """What each edit costs; ``truncated`` is added for a cut-off turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def with_inserts(best: dict, prices: Prices) -> dict:
    """The cheapest (cost, edits) of every state when turns may first be inserted."""
    while True:
        better = dict(best)
        for state, following in ORDER.items():
            for role, after in following.items():
                if role != "s" and after in best:
                    cost, edits = best[after]
                    offer = cost + prices.insert, "I" + edits
                    better[state] = min(better.get(state, offer), offer)
        if better == best:
            return best
        best = better


def before_turn(symbol: str, best: dict, prices: Prices) -> dict:
    """(cost, edits) of every state in front of a turn, from those behind it.

    ``symbol`` is the turn's role initial, a capital if the turn is cut off,
    or ``x`` if it has to go.
    """
    found = {}
    for state, following in ORDER.items():
        cost, edits = best[state]
        offers = [(cost + prices.delete, "D" + edits)]
        if symbol != "x":
            extra = prices.truncated if symbol.isupper() else 0
            for role, after in following.items():
                cost, edits = best[after]
                if role == symbol.lower():
                    offers.append((cost + extra, "K" + edits))
                if role != "s":
                    offers.append((cost + extra + prices.rerole, "R" + edits))
        found[state] = min(offers)
    return with_inserts(found, prices)


def repaired_roles(audit: str, signature: str) -> Iterator[tuple[int, str | None]]:
    """(number of the turn, new role) for each turn that the edits leave; an
    inserted turn has number 0, and a kept one has no new role."""
    state, number = "start", 0
    for edit in audit:
        number += edit != "I"
        if edit == "D":
            continue
        role = signature[number - 1].lower() if edit == "K" else "a" if state == "user" else "u"
        state = ORDER[state][role]
        yield (0 if edit == "I" else number), (None if edit == "K" else "assistant" if role == "a" else "user")


def _solved(signatures: DataFrame, prices: Prices) -> DataFrame:
    """(backwards, cost, audit, turns) for every different signature, written from its end."""
    turn = pa.struct([("number", pa.int32()), ("role", pa.string())])
    fields = pa.schema([("backwards", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(turn))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # nodes[k] is the automaton's node for the last k turns of the current signature.
        nodes, before = [with_inserts({state: (0, "") for state in FINAL}, prices)], ""
        for batch in batches:
            found = []
            for signature in batch.column(0).to_pylist():
                shared = 0
                while shared < min(len(before), len(signature)) and before[shared] == signature[shared]:
                    shared += 1
                del nodes[shared + 1:]
                for symbol in signature[shared:]:
                    nodes.append(before_turn(symbol, nodes[-1], prices))
                cost, audit = nodes[-1]["start"]
                turns = [{"number": n, "role": r} for n, r in repaired_roles(audit, signature[::-1])]
                found.append((signature, cost, audit, turns))
                before = signature
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), fields)], schema=fields)

    return signatures.repartitionByRange("backwards").sortWithinPartitions("backwards").mapInArrow(
        run, "backwards string, cost long, audit string, turns array<struct<number:int,role:string>>")


def _judged(conversations: DataFrame) -> DataFrame:
    """Every turn with its number in the conversation and its first fault."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = turns.select("*", F.row_number().over(order).alias("number"), F.xxhash64("role", "text").alias("x"),
                            F.xxhash64("text", "role").alias("y"), F.substring("role", 1, 1).alias("initial"))
    pair = F.concat(F.lag("initial").over(order), "initial")
    same = Window.partitionBy("conv_id", "x", "y").orderBy("number")
    fault = (F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank")
             .when(F.col("again") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), "truncated"))
    return numbered.withColumn("illegal", (F.col("number") > 1) & ~pair.isin("su", "ua", "au")).withColumn(
        "again", F.row_number().over(same)).select(
        "conv_id", "turn", "number", "role", "text", "initial", "illegal", fault.alias("fault"))


def _reports(judged: DataFrame) -> DataFrame:
    """One row a conversation with its counts and its signature from the end."""
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(
        F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    fault = F.col("fault")
    span = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(F.count(F.when(fault == name, 1)).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count(F.when(F.col("illegal"), 1)).alias("illegal"))
    signatures = judged.select("conv_id", F.struct("number", symbol.alias("symbol")).alias("at")).groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("at"), asc=False), lambda t: t["symbol"]), "").alias("backwards"))
    return counts.join(signatures, "conv_id")


def repair_conversations(conversations: DataFrame, prices: Prices = Prices()) -> tuple[DataFrame, DataFrame]:
    """(reports, repaired turns) of conversations with (conv_id, turn, role, text).

    Turns are taken by turn number, NULL first, then role and text.  Each has
    at most one fault, the first of: blank, duplicate (an earlier turn of the
    conversation has its role and text), truncated (no full stop, exclamation
    or question mark at the end).  Blank and duplicate turns are deleted.
    NULL roles and texts are empty; rows without conv_id and other columns are
    ignored.  One character a turn is collected for each conversation, as the
    list of edits has them too; texts are not.

    Reports: conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours in wrong order), cost, and audit, the
    cheapest edits in order: K keeps a turn, R gives it the other role, D
    deletes it and I inserts an empty one.  Of equally cheap edits the first
    in the alphabet is taken.

    Repaired turns: conv_id, turn (numbered from 1), role, text.
    """
    with Scratch(conversations.sparkSession) as scratch:
        judged = scratch.table(_judged(conversations))
        reports = scratch.table(_reports(judged))
        solved = scratch.table(_solved(reports.select("backwards").distinct(), prices).withColumnRenamed("backwards", "key"))
        planned = scratch.table(split_hot_join(reports, solved, "backwards", "key", HOT_SHARE, int(1 / HOT_SHARE)))
        edits = planned.select("conv_id", F.posexplode("turns")).select(
            "conv_id", (F.col("pos") + 1).alias("turn"), "col.number", F.col("col.role").alias("new_role"))
        texts = judged.select("conv_id", "number", "role", "text")
        repaired = edits.join(texts, ["conv_id", "number"], "left").select(
            "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        return scratch.result(planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                                             "audit")), scratch.result(repaired)
