"""Row validation rules, shared by filters, failure reasons and counts to keep them consistent."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from waybill.functions.dates import to_date_key_literal


@dataclass(frozen=True)
class Rule:
    """A condition that a row must meet, and the failure reason to report if it is false or null."""

    reason: str
    condition: Column

    @property
    def broken(self) -> Column:
        return ~coalesce(self.condition, lit(False))


def not_null(name: str) -> Rule:
    """Require a non-null value. Empty strings pass."""
    return Rule(f"missing_{name}", col(name).isNotNull())


def positive(name: str) -> Rule:
    """Require a value greater than zero. NaN passes because Spark orders it above all numbers."""
    return Rule(f"bad_{name}", col(name) > 0)


def not_negative(name: str) -> Rule:
    """Require a value greater than or equal to zero. NaN passes."""
    return Rule(f"bad_{name}", col(name) >= 0)


def one_of(name: str, allowed: Iterable[str]) -> Rule:
    """Require a value in `allowed`. An empty list rejects every row."""
    return Rule(f"bad_{name}", col(name).isin(sorted(set(allowed))))


def within_dates(name: str, start_date: date, end_date: date) -> Rule:
    """Require a yyyyMMdd key within the inclusive date range, compared as an integer.

    The key is not validated as a calendar date, so 20250230 falls between February and March.
    """
    return Rule(
        f"{name}_out_of_range",
        col(name).between(
            to_date_key_literal(start_date), to_date_key_literal(end_date)
        ),
    )


def passes_all(rules: Iterable[Rule]) -> Column:
    """Return a condition that is true if a row passes all rules, otherwise false or null."""
    return reduce(and_, [rule.condition for rule in rules], lit(True))


def fails_any(rules: Iterable[Rule]) -> Column:
    """Return a non-null condition that is true if a row fails at least one rule."""
    return Rule("any", passes_all(rules)).broken


def filter_by_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return the rows that pass all rules."""
    return df.filter(passes_all(rules))


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason of the first rule that a row fails, or null if it passes all of them."""
    return coalesce(*[when(rule.broken, rule.reason) for rule in rules])


def count_stages_passed(stages: Sequence[Sequence[Rule]]) -> Column:
    """Count the stages that a row passes before its first failure."""
    failed_indices = [
        when(fails_any(rules), i) for i, rules in enumerate(stages) if rules
    ]
    return coalesce(*failed_indices, lit(len(stages)))
