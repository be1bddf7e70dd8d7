"""Named row-level rules: validation, violation counts and first-match policy evaluation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from brewline.functions.columns import true_condition_names

# A rule is a condition that valid rows satisfy. A null result counts as a violation.
Rules = Mapping[str, Column]

FAILED_RULES = "failed_rules"
DECISIONS = ("ALLOW", "DENY", "ASK")


class AuditResult(NamedTuple):
    good: DataFrame
    bad: DataFrame
    violations: DataFrame


class PolicyRule(NamedTuple):
    name: str
    decision: str
    condition: Column


def _violation_conditions(rules: Rules) -> dict[str, Column]:
    return {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row violates, in rule order, or null if all pass."""
    return true_condition_names(_violation_conditions(rules)).alias(FAILED_RULES)


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Compute ``rows_checked`` and ``violations`` for every ``rule`` in one pass, including zero counts."""
    counts = [
        struct(
            lit(name).alias("rule"),
            count("*").alias("rows_checked"),
            count_if(violated).alias("violations"),
        )
        for name, violated in _violation_conditions(rules).items()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def audit_rows(df: DataFrame, rules: Rules) -> AuditResult:
    """Return the valid rows, the invalid rows with their ``failed_rules``, and the violation counts."""
    checked = df.select("*", failed_rules(rules))
    is_valid = col(FAILED_RULES).isNull()
    return AuditResult(
        checked.filter(is_valid).drop(FAILED_RULES),
        checked.filter(~is_valid),
        count_violations(df, rules),
    )


def apply_policy(df: DataFrame, rules: Sequence[PolicyRule]) -> DataFrame:
    """Add the ``decision`` and ``rule_name`` of the first matching rule, defaulting to ALLOW and null."""
    unknown_decisions = [
        rule.decision for rule in rules if rule.decision not in DECISIONS
    ]
    if unknown_decisions:
        raise ValueError(
            f"unknown decision {unknown_decisions[0]!r}; use one of {', '.join(DECISIONS)}"
        )

    def build_decision(decision: str, name: str | None) -> Column:
        return struct(
            lit(decision).alias("decision"), lit(name).cast("string").alias("rule_name")
        )

    matched = [
        when(rule.condition, build_decision(rule.decision, rule.name)) for rule in rules
    ]
    return df.select(
        "*", inline(array(coalesce(*matched, build_decision("ALLOW", None))))
    )
