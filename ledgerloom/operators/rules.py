"""Rule sets in long form: one output row per (entity, matching rule).

A rule is a predicate plus the constant labels it writes.  Several rules over
the same input are evaluated in one projection that builds an array of the
matching labels and explodes it, so the input is scanned once however many
rules there are.
"""

from __future__ import annotations

import dataclasses
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class Rule:
    labels: tuple  # constant output values, in label-column order
    predicate: Column


def apply_rules(df: DataFrame, keys: dict[str, Column], rules: Sequence[Rule],
                label_columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` times matching rules, as ``keys`` then ``label_columns``.

    ``keys`` maps each output key name to its expression over ``df``.  A NULL
    predicate counts as no match.
    """
    key_cols = [expr.alias(name) for name, expr in keys.items()]

    def labels(rule: Rule) -> list[Column]:
        return [F.lit(v).alias(n) for v, n in zip(rule.labels, label_columns)]

    if len(rules) == 1:
        rule = rules[0]
        return df.where(F.coalesce(rule.predicate, F.lit(False))).select(*key_cols, *labels(rule))
    structs = [
        F.when(F.coalesce(r.predicate, F.lit(False)), F.struct(*labels(r))) for r in rules
    ]
    matched = F.filter(F.array(*structs), lambda s: s.isNotNull())
    return (
        df.select(*key_cols, matched.alias("_matched"))
        .where(F.size("_matched") > 0)
        .select(*keys.keys(), F.explode("_matched").alias("_rule"))
        .select(*keys.keys(), *[F.col(f"_rule.{n}").alias(n) for n in label_columns])
    )
