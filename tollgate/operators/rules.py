"""Data-quality rules as Spark column expressions.

A rule looks at one field of a parsed record and yields its message when the
record breaks it, else NULL. Rules never stop each other: every rule runs on
every record. A ``RuleSet`` groups the messages by quality dimension in the
order the dimensions first appear.

``LISTING_RULES`` is the ready-made set for securities listing records.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETENESS = "Completeness"
VALIDITY = "Validity"

_VALUE = "{value}"


def _render(template: str, value: Column) -> Column:
    """Fill ``{value}`` placeholders of ``template`` with ``value``, unescaped."""
    parts = template.split(_VALUE)
    pieces: list[Column] = [F.lit(parts[0])]
    for part in parts[1:]:
        pieces.extend([value, F.lit(part)])
    return F.concat(*pieces)


@dataclass(frozen=True)
class Rule:
    """One check of one record field.

    ``violation(text, missing)`` receives the field's text and a flag telling
    whether the field is missing, and returns the message or NULL.
    """

    name: str
    dimension: str
    field: str

    def violation(self, text: Column, missing: Column) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class Required(Rule):
    """Completeness: the field must be present (see ``is_missing``)."""

    name: str = "required"
    dimension: str = COMPLETENESS
    field: str = ""
    message: str = "Missing required field: {field}"

    def violation(self, text: Column, missing: Column) -> Column:
        return F.when(missing, F.lit(self.message.format(field=self.field)))


@dataclass(frozen=True)
class AllowedValues(Rule):
    """Validity: a present field must equal one of ``values`` exactly."""

    name: str = "allowed_values"
    dimension: str = VALIDITY
    field: str = ""
    values: tuple[str, ...] = ()
    message: str = "'{value}' is not an allowed value."

    def violation(self, text: Column, missing: Column) -> Column:
        return F.when(~missing & ~text.isin(*self.values), _render(self.message, text))


@dataclass(frozen=True)
class LengthBetween(Rule):
    """Validity: a present field must have ``low`` to ``high`` characters
    (Unicode code points), inclusive."""

    name: str = "length"
    dimension: str = VALIDITY
    field: str = ""
    low: int = 1
    high: int = 1
    message: str = "'{value}' has a length outside the valid range."

    def violation(self, text: Column, missing: Column) -> Column:
        return F.when(
            ~missing & ~F.length(text).between(self.low, self.high),
            _render(self.message, text),
        )


@dataclass(frozen=True)
class Matches(Rule):
    """Validity: a present field must match the Java regular expression
    ``pattern`` (anchor it with ``\\A`` and ``\\z`` for a whole-text match)."""

    name: str = "pattern"
    dimension: str = VALIDITY
    field: str = ""
    pattern: str = ""
    message: str = "'{value}' does not match the expected format."

    def violation(self, text: Column, missing: Column) -> Column:
        return F.when(~missing & ~text.rlike(self.pattern), _render(self.message, text))


@dataclass(frozen=True)
class RuleSet:
    """Ordered rules, grouped by dimension in order of first appearance."""

    rules: Sequence[Rule] = dc_field(default_factory=tuple)

    @property
    def dimensions(self) -> tuple[str, ...]:
        seen: list[str] = []
        for rule in self.rules:
            if rule.dimension not in seen:
                seen.append(rule.dimension)
        return tuple(seen)

    @property
    def fields(self) -> tuple[str, ...]:
        seen: list[str] = []
        for rule in self.rules:
            if rule.field not in seen:
                seen.append(rule.field)
        return tuple(seen)

    def of_dimension(self, dimension: str) -> list[Rule]:
        return [rule for rule in self.rules if rule.dimension == dimension]


# Allowed listing currencies, as ISO 4217 codes.
VALID_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "CAD", "CHF", "AUD", "CNY")

# A FIGI is twelve upper-case letters or digits; one trailing line feed is
# tolerated, as a line-end anchor would.
FIGI_PATTERN = r"\A[A-Z0-9]{12}\n?\z"

LISTING_RULES = RuleSet(
    (
        Required(field="symbol"),
        Required(field="description"),
        Required(field="currency"),
        Required(field="type"),
        AllowedValues(
            field="currency",
            values=VALID_CURRENCIES,
            message="Currency '{value}' is not in the set of valid currencies.",
        ),
        LengthBetween(
            field="symbol",
            low=1,
            high=10,
            message="Symbol '{value}' length is outside the valid range (1-10 chars).",
        ),
        Matches(
            field="figi",
            pattern=FIGI_PATTERN,
            message="FIGI '{value}' does not match the expected format.",
        ),
    )
)
