"""Row-level validation rules and the rulesets applied to each table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, length, lit, when

from reelhouse.schema import HIGHEST_RATING, LOWEST_RATING, PAYMENT_STATUSES, TableSpec

PASS = "pass"
FAIL = "fail"

NOT_NULL = "not_null"
RANGE = "range"
ACCEPTED_VALUES = "accepted_values"
MAX_LENGTH = "max_length"


@dataclass(frozen=True)
class Rule:
    """A rule that counts one violation per row where `is_faulty` is true for any of `columns`."""

    kind: str
    columns: tuple[str, ...]
    is_faulty: Callable[[Column], Column]

    def faults(self) -> dict[str, Column]:
        """Return a non-null violation flag for each column."""
        return {
            name: coalesce(self.is_faulty(col(name)), lit(False))
            for name in self.columns
        }

    def broken(self) -> Column:
        return reduce(or_, self.faults().values())


RulesByTable = Mapping[str, Sequence[Rule]]


def not_null(*columns: str) -> Rule:
    """Require all `columns` to be non-null. Empty strings are allowed."""
    return Rule(NOT_NULL, columns, isnull)


def in_range(column: str, min_value: float, max_value: float) -> Rule:
    """Require values within an inclusive range. Nulls are allowed."""
    return Rule(RANGE, (column,), lambda value: ~value.between(min_value, max_value))


def accepted_values(column: str, values: Sequence[str]) -> Rule:
    """Require an exact match with one of `values`. Nulls are allowed."""
    return Rule(ACCEPTED_VALUES, (column,), lambda value: ~value.isin(*values))


def max_length(column: str, limit: int) -> Rule:
    """Require a length of at most `limit` code points. Nulls are allowed."""
    return Rule(MAX_LENGTH, (column,), lambda value: length(value) > limit)


def declared_rules(spec: TableSpec) -> list[Rule]:
    """Build a single-column rule for each of a table's not-null and length constraints."""
    not_null_rules = [not_null(field.name) for field in spec.fields if field.required]
    length_limited_fields = [
        field for field in spec.fields if field.max_length is not None
    ]
    return not_null_rules + [
        max_length(field.name, field.max_length) for field in length_limited_fields
    ]


def violates_any_rule(rules: Sequence[Rule], *kinds: str) -> Column:
    """Return whether a row violates any rule of the given kinds."""
    return reduce(
        or_, (rule.broken() for rule in rules if rule.kind in kinds), lit(False)
    )


def status(violations: Column) -> Column:
    """Return 'pass' for zero violations and 'fail' otherwise, including for a null count."""
    return when(violations == 0, PASS).otherwise(FAIL)


VALID_RATING = in_range("user_rating", LOWEST_RATING, HIGHEST_RATING)
VALID_STATUS = accepted_values("payment_status", PAYMENT_STATUSES)

# Any violation of these rules blocks publishing.
GATE_RULES: RulesByTable = {
    "users": (not_null("first_name", "last_name", "email"),),
    "films": (not_null("title", "user_rating"), VALID_RATING),
}
# The scorecard adds non-blocking checks on two more columns.
SCORECARD_RULES: RulesByTable = {
    **GATE_RULES,
    "film_category": (not_null("category_name"),),
    "actors": (not_null("actor_name"),),
}
# Rows that violate these rules are reported for repair at the source.
REPAIR_RULES: RulesByTable = {**SCORECARD_RULES, "ticket_orders": (VALID_STATUS,)}
# These rules are applied to change events at ingestion.
ARRIVAL_RULES: RulesByTable = {
    **SCORECARD_RULES,
    "ticket_orders": (not_null("number_of_tickets", "total_price"), VALID_STATUS),
}
