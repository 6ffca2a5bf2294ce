"""Generate and parse the SQL text of scripts. It is treated as data here and never executed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    concat,
    forall,
    lit,
    lower,
    regexp_extract,
    replace,
    struct,
    transform,
    when,
)

from boxtally.functions.columns import extract_all_matches
from boxtally.functions.notation import WHITESPACE

# Table and measure column names used in scripts.
MAPPING_TABLE = "box_mapping"
POSITIONS_TABLE = "bank_positions"
MEASURE = "POSITION_VALUE"

_STRING = r"'(?:[^']++|'')*+'"
_DATE_STRING = r"'(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _build_phrase_pattern(phrase: str) -> str:
    """Build a regex for the space-separated tokens of ``phrase``, with any whitespace after each."""
    return "".join(
        (rf"{token}(?!\w)" if token.isidentifier() else rf"\{token}") + WHITESPACE
        for token in phrase.split()
    )


_IN_LIST = rf"{_build_phrase_pattern('IN (')}{_STRING}{WHITESPACE}(?:,{WHITESPACE}{_STRING}{WHITESPACE})*+{_build_phrase_pattern(')')}"
_LOOKUP = rf"(?i)^{_build_phrase_pattern(f'SELECT * FROM {MAPPING_TABLE} WHERE box_code')}{_IN_LIST};\z"
_SUM_QUERY_PREFIX = _build_phrase_pattern(
    f"SELECT SUM ( {MEASURE} ) as aggregate_result FROM {POSITIONS_TABLE} WHERE"
)


def _build_clause_pattern(dimensions: Sequence[str]) -> str:
    """Build a regex for one predicate, or a parenthesized OR of predicates on a single column."""
    column = rf"(?:bank|{'|'.join(dimensions)})(?!\w){WHITESPACE}"
    predicate = (
        rf"(?:{column}(?:={WHITESPACE}{_STRING}{WHITESPACE}|{_build_phrase_pattern('IS NULL')}|{_IN_LIST})"
        rf"|{_build_phrase_pattern('reporting_date =')}{_DATE_STRING}{WHITESPACE})"
    )
    disjunction = rf"(?=(?<column>\w++)){predicate}(?:{_build_phrase_pattern('OR')}(?=\k<column>(?!\w)){predicate})*+"
    return rf"(?:{predicate}|{_build_phrase_pattern('(')}{disjunction}{_build_phrase_pattern(')')})"


def literal(value: Column | str) -> Column:
    """Render a value as a SQL string literal with quotes escaped, or ``NULL``. Never null."""
    quote = lit("'")
    return coalesce(concat(quote, replace(value, quote, lit("''")), quote), lit("NULL"))


def portable_literal(value: Column) -> Column:
    """Like ``literal``, but avoid backslashes, which SQL dialects interpret differently."""
    return replace(literal(value), lit("\\"), lit("' || chr(92) || '"))


def literal_expression(column: str) -> str:
    """Return the SQL equivalent of ``literal`` for a column, to embed in a larger expression."""
    return rf"coalesce('\'' || replace({column}, '\'', '\'\'') || '\'', 'NULL')"


def extract_string_literals(statement: Column | str) -> Column:
    """Extract the unescaped values of a statement's single-quoted strings, in order."""
    return transform(
        extract_all_matches(statement, r"'((?:[^']++|''(?=[^']*+'))*+)'", 1),
        lambda text: replace(text, lit("''"), lit("'")),
    )


def statements(reply_text: Column | str, prompt_stage: Column) -> Column:
    """Extract the SQL statements from a model response, including their trailing semicolons.

    A mapping lookup starts at ``SELECT`` and a position filter at ``SELECT *``.
    """
    return when(
        prompt_stage == "lookup", extract_all_matches(reply_text, r"SELECT[^;]*+;")
    ).otherwise(extract_all_matches(reply_text, r"SELECT \*[^;]*+;"))


def is_mapping_lookup(statement: Column) -> Column:
    """Check whether a statement only selects the mapping rows for a list of box codes."""
    return statement.rlike(_LOOKUP)


def is_supported_sum(script: Column, dimensions: Sequence[str]) -> Column:
    """Check whether a script sums positions filtered by single-column clauses joined by AND.

    Date literals must be valid calendar dates. Other strings are matched only to skip them.
    """
    clauses = rf"(?:{_build_clause_pattern(dimensions)}(?:{_build_phrase_pattern('AND')}(?!\z)|\z))++"
    dates = extract_all_matches(
        script,
        rf"(?i){_build_phrase_pattern('reporting_date =')}'([^']*+)'|{_STRING}",
        1,
    )
    return script.rlike(rf"(?i)^{WHITESPACE}{_SUM_QUERY_PREFIX}{clauses}\z") & forall(
        array_remove(dates, ""), lambda text: text.try_cast("date").isNotNull()
    )


def parse_script_clauses(script: Column, dimensions: Sequence[str]) -> Column:
    """Parse each clause of a supported script into its column and allowed literals."""

    def parse_clause(clause: Column) -> Column:
        literals = transform(
            extract_all_matches(clause, rf"(?i){_STRING}|NULL"),
            lambda text: when(text.startswith("'"), text).otherwise("NULL"),
        )
        return struct(
            lower(regexp_extract(clause, r"\w++", 0)).alias("column"),
            array_distinct(literals).alias("literals"),
        )

    return transform(
        extract_all_matches(script, f"(?i){_build_clause_pattern(dimensions)}"),
        parse_clause,
    )


def get_allowed_literals(clauses: Column, column: Column) -> Column:
    """Return the literals that satisfy every clause on ``column``, or null if it is unfiltered."""
    return aggregate(
        F.filter(clauses, lambda clause: clause["column"] == column),
        lit(None).cast("array<string>"),
        lambda acc, clause: coalesce(
            array_intersect(acc, clause["literals"]), clause["literals"]
        ),
    )
