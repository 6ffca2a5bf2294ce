"""The equation notation, read with built-in expressions.

``[B.RETAIL][BX.KD1]KDSTOCK`` is a *reference*: an optional bank group, a box and an optional
suffix. Equations combine references and numbers with ``+ - * /`` and parentheses. Whatever stands
inside a bracket is a name, so the hyphen in ``[B.NON-RESIDENT]`` is no operator. Null text is
read as an empty equation.

Repeated groups in the patterns are possessive. Java matches those in a loop instead of by
recursion, so an equation of any length cannot overflow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    create_map,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substring_index,
    translate,
    when,
)

from boxtally.functions.columns import extract_all_matches, sorted_distinct

WHITESPACE = r"[ \t\r\n]*+"
BRACKET = r"\[[^\]]++\]"
SCOPED_BOX = r"(?:\[B\.[^\]]*+\])?+\[BX\.[^\]]*+\]"
REFERENCE = rf"{SCOPED_BOX}[A-Za-z]*+"
NUMBER = r"[0-9]++(?:\.[0-9]++)?+"
OPERATOR = r"[-+*/]"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Words that mark an equation as a flow.
FLOW_MARKERS = ("flow", "BTFLOW", "BNFLOW")

# Class labels: by the equation's only operator, for several operators, and for none.
OPERATOR_CLASSES = {
    "+": "summation",
    "-": "subtraction",
    "*": "multiplication",
    "/": "division",
}
MIXED_CLASS = "see execution order"
SINGLE_BOX_CLASS = "single box code Aggregate"

# Skips to a "[" that opens a bracket: the first one after a "]" or after the previous match.
_NON_BRACKET_PREFIX = r"(?:\G|(?<=\]))[^\[\]]*+"
_OPTIONAL_MINUS = rf"(?:-{WHITESPACE})?+"
_OPERAND = rf"(?:\({WHITESPACE}{_OPTIONAL_MINUS})*+(?:{REFERENCE}|{NUMBER}){WHITESPACE}(?:\){WHITESPACE})*+"
_ARITHMETIC = (
    rf"^{WHITESPACE}{_OPTIONAL_MINUS}{_OPERAND}(?:{OPERATOR}{WHITESPACE}{_OPERAND})*+\z"
)


def _coalesce_empty(equation: Column | str) -> Column:
    return coalesce(equation, lit(""))


def box_codes(equation: Column | str) -> Column:
    """Codes of the ``[BX.code]`` brackets in order, repeats kept."""
    return extract_all_matches(equation, rf"{_NON_BRACKET_PREFIX}\[BX\.([^\]]*+)\]", 1)


def bank_groups(equation: Column | str) -> Column:
    """Distinct, sorted names of the ``[B.name]`` brackets."""
    return sorted_distinct(
        extract_all_matches(equation, rf"{_NON_BRACKET_PREFIX}\[B\.([^\]]*+)\]", 1)
    )


def references(equation: Column | str) -> Column:
    """Text of each reference in order, repeats kept."""
    return extract_all_matches(equation, rf"{_NON_BRACKET_PREFIX}({REFERENCE})", 1)


def reference_group(reference: Column | str) -> Column:
    """Bank group of one reference; null stands for all banks."""
    return get(extract_all_matches(reference, r"^[^\[]*+\[B\.([^\]]*+)", 1), 0)


def extract_reference_box(reference: Column | str) -> Column:
    """Box code of one reference."""
    return regexp_extract(reference, r"^[^\[]*+(?:\[B\.[^\]]*+\])?+\[BX\.([^\]]*+)", 1)


def extract_reference_suffix(reference: Column | str) -> Column:
    """Letters after the box of one reference, or null."""
    return nullif(substring_index(reference, "]", -1), lit(""))


def operators(equation: Column | str) -> Column:
    """Distinct, sorted operators outside brackets."""
    return sorted_distinct(
        extract_all_matches(regexp_replace(equation, BRACKET, ""), OPERATOR)
    )


def extract_function_names(equation: Column | str) -> Column:
    """Distinct, sorted words that stand directly before an opening parenthesis."""
    return sorted_distinct(
        extract_all_matches(
            equation, rf"(?<![{WORD_CHARACTERS}])([{WORD_CHARACTERS}]++)\(", 1
        )
    )


def extract_flow_markers(equation: Column | str) -> Column:
    """The flow markers that occur anywhere in the text, sorted."""
    return sorted_distinct(extract_all_matches(equation, "|".join(FLOW_MARKERS)))


def extract_flow_tags(equation: Column | str) -> Column:
    """Routing tags for the flow markers. Both suffix markers share the tag ``BTFLOW``."""
    return extract_flow_markers(replace(equation, lit("BNFLOW"), lit("BTFLOW")))


def classify_equation(distinct_operators: Column) -> Column:
    """The class label that routes an equation with these operators."""
    labels = create_map(
        *(lit(item) for pair in OPERATOR_CLASSES.items() for item in pair)
    )
    return when(size(distinct_operators) > 1, MIXED_CLASS).otherwise(
        coalesce(labels[get(distinct_operators, 0)], lit(SINGLE_BOX_CLASS))
    )


def _has_none_outside_brackets(equation: Column | str, characters: str) -> Column:
    """Whether no character of a regex class stands outside the brackets."""
    return _coalesce_empty(equation).rlike(
        rf"^(?:[^{characters}\[]++|{BRACKET}|\[)*+\z"
    )


def is_summation(equation: Column | str) -> Column:
    """Whether there is no operator but ``+``. Single boxes and faulty text qualify too."""
    return _has_none_outside_brackets(equation, "-*/")


def is_additive(equation: Column | str) -> Column:
    """Whether there is no operator but ``+`` and ``-``."""
    return _has_none_outside_brackets(equation, "*/")


def has_minus(equation: Column | str) -> Column:
    """Whether ``-`` occurs as an operator."""
    return ~_has_none_outside_brackets(equation, "-")


def has_number(equation: Column | str) -> Column:
    """Whether a number stands outside the brackets."""
    return ~_has_none_outside_brackets(equation, "0-9")


def has_decimal_constant(equation: Column | str) -> Column:
    """Whether a decimal such as 0.024 occurs that touches no letter, digit or underscore."""
    return _coalesce_empty(equation).rlike(
        rf"(?:^|[^{WORD_CHARACTERS}])[0-9]++\.[0-9]++(?![{WORD_CHARACTERS}])"
    )


def has_function_or_flow(equation: Column | str) -> Column:
    """Whether a function or a flow marker occurs."""
    return _coalesce_empty(equation).rlike(
        "|".join((rf"[{WORD_CHARACTERS}]\(", *FLOW_MARKERS))
    )


def is_blank(equation: Column | str) -> Column:
    """Whether the equation is null or holds only blanks."""
    return _coalesce_empty(equation).rlike(rf"^{WHITESPACE}\z")


def is_balanced(equation: Column | str) -> Column:
    """Whether the parentheses outside brackets pair up."""
    parentheses = regexp_replace(equation, rf"(?:[^()\[]++|{BRACKET}|\[)++", "")
    depth = aggregate(
        extract_all_matches(parentheses, "."),
        lit(0),
        lambda depth, mark: when((mark == "(") & (depth >= 0), depth + 1).otherwise(
            depth - 1
        ),
    )
    return depth == 0


def is_well_formed(equation: Column | str) -> Column:
    """Whether the text is ordinary arithmetic over numbers and at least one reference."""
    text = _coalesce_empty(equation)
    return text.contains("[") & text.rlike(_ARITHMETIC) & is_balanced(equation)


def is_plain_arithmetic(equation: Column | str) -> Column:
    """Whether the text is well-formed and has neither function nor flow marker."""
    return is_well_formed(equation) & ~has_function_or_flow(equation)


def has_only_references(equation: Column | str) -> Column:
    """Whether the text is plain arithmetic in which every operand is a reference."""
    return is_plain_arithmetic(equation) & ~has_number(equation)


def to_formula_template(equation: Column | str) -> Column:
    """The shape of a well-formed equation: ``#`` for each reference, and no blanks."""
    return translate(regexp_replace(equation, REFERENCE, "#"), " \t\r\n", "")
