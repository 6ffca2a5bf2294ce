"""Tokenize an equation into ordered, typed parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    format_string,
    lit,
    transform,
    when,
)

from boxtally.functions import notation, sql_text
from boxtally.functions.columns import extract_all_matches
from boxtally.functions.notation import WHITESPACE, BRACKET, NUMBER, OPERATOR, REFERENCE

# Regex pattern for each published part type. Any other text is "Unknown".
PART_PATTERNS = {
    "Subquery": REFERENCE,
    "ParenthesisExpression": rf"\((?:[^)\[]++|{BRACKET}|\[)*+\)",
    "Constant": NUMBER,
    "Operator": OPERATOR,
}

# Published template for a part's mapping lookup. Takes the table name and the quoted box code.
PART_LOOKUP_FORMAT = "(SELECT * FROM %s where box_code IN (%s))"

_TYPED_PART = "|".join(PART_PATTERNS.values())
_UNTYPED_TOKEN = rf"(?!{_TYPED_PART})(?:{BRACKET}|[^ \t\r\n])"
_PART = rf"{_TYPED_PART}|{_UNTYPED_TOKEN}(?:{WHITESPACE}{_UNTYPED_TOKEN})*+"


def split_equation(equation: Column | str) -> Column:
    """Split an equation into ordered, trimmed parts. Bracketed text is never split."""
    return extract_all_matches(equation, _PART)


def classify_part(part: Column) -> Column:
    """Return the type label of a part."""
    labels = [
        when(part.rlike(f"^{pattern}"), name) for name, pattern in PART_PATTERNS.items()
    ]
    return coalesce(*labels, lit("Unknown"))


def extract_part_groups(part: Column) -> Column:
    """Extract the bank groups of a part's references in order, including duplicates."""
    return array_compact(transform(notation.references(part), notation.reference_group))


def build_part_sql(part: Column, mapping_table: str) -> Column:
    """Replace each reference in a part with its mapping lookup. Return null for non-operands."""

    def render_token(token: Column) -> Column:
        box_literal = sql_text.literal(notation.extract_reference_box(token))
        lookup_sql = format_string(PART_LOOKUP_FORMAT, lit(mapping_table), box_literal)
        return when(token.rlike(f"^{REFERENCE}"), lookup_sql).otherwise(token)

    tokens = extract_all_matches(part, rf"{REFERENCE}|{BRACKET}|[^\[]++|\[")
    is_operand = ~classify_part(part).isin("Operator", "Unknown")
    return when(is_operand, array_join(transform(tokens, render_token), ""))
