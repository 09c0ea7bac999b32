"""Data quality rules: named conditions that rows are expected to meet."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlake.functions.numeric import is_true


@dataclass(frozen=True)
class Rule:
    """A SQL condition. Rows where it is false or null count as violations and may be dropped."""

    name: str
    condition: str
    on_violation: Literal["warn", "drop"] = "warn"

    def __post_init__(self) -> None:
        if self.on_violation not in ("warn", "drop"):
            raise ValueError(
                f"rule {self.name} must 'warn' or 'drop', not {self.on_violation!r}"
            )

    @property
    def drops(self) -> bool:
        """Whether rows that fail this rule are dropped."""
        return self.on_violation == "drop"

    def passes(self) -> Column:
        """Return a non-null predicate that is true for rows satisfying the rule."""
        return is_true(F.expr(self.condition))


CORRECT_SCHEMA = Rule("correct_schema", "rescued_data IS NULL")
VALID_ID = Rule("valid_id", "id IS NOT NULL")


def passes_drop_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows passing every 'drop' rule."""
    return reduce(and_, [rule.passes() for rule in rules if rule.drops], F.lit(True))


def count_rule_results(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ()
) -> DataFrame:
    """Count `passed` and `failed` rows per key and `rule_name`. `df` may be streaming."""
    counts = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count_if(rule.passes()).alias("passed"),
            F.count_if(~rule.passes()).alias("failed"),
        )
        for rule in rules
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*counts).alias("rules"))
        .select(*keys, F.inline("rules"))
    )
