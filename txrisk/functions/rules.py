"""Additive rule scores compiled to column expressions.

A score is a list of *steps*. Each step is an ordered list of rules
``(condition, weight, reason)``; within a step only the first rule whose
condition holds counts. The score starts at 0.0, adds the matching weight of
each step in order as doubles, and is clamped to [0, 1]. Adding in order
matters: some weight sums land just below a cut (0.49999999999999994) and
must stay there, as they do when the same weights are added one by one.
A condition that evaluates to null (a missing input) counts as false.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    condition: Column
    weight: float
    reason: Column | None = None


Step = list[Rule]


def _holds(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def step_weight(step: Step) -> Column:
    """Weight of the first matching rule of a step, else 0.0."""
    expr = None
    for rule in step:
        expr = (F.when(_holds(rule.condition), F.lit(float(rule.weight))) if expr is None
                else expr.when(_holds(rule.condition), F.lit(float(rule.weight))))
    return expr.otherwise(F.lit(0.0))


def additive_score(steps: list[Step]) -> Column:
    """Clamped sum of step weights, added in step order."""
    total = F.lit(0.0)
    for step in steps:
        total = total + step_weight(step)
    return F.least(F.greatest(total, F.lit(0.0)), F.lit(1.0))


def step_reason(step: Step) -> Column:
    """Reason text of the first matching rule of a step, else null."""
    expr = None
    for rule in step:
        text = rule.reason if rule.reason is not None else F.lit(None).cast("string")
        expr = (F.when(_holds(rule.condition), text) if expr is None
                else expr.when(_holds(rule.condition), text))
    return expr


def reason_texts(steps: list[Step]) -> list[Column]:
    """One nullable reason column per step, in step order."""
    return [step_reason(s) for s in steps]
