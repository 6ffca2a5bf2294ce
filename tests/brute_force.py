"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

import ast
import re
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from functools import cache, cached_property

from boxtally.plans.common_sql import COMMON_CTES
from boxtally.schemas import DIMENSIONS
from tests.sql_checks import table_to_rows, run_sql


@dataclass
class Equation:
    """An aggregate's latest definition. Well-formed equations are parsed with Python's ``ast``."""

    name: str
    marks: list[str]
    shape: str
    codes: list[str]
    arithmetic: bool
    computable: bool

    @cached_property
    def references(self) -> list[tuple[str | None, str]]:
        """The bank group and box code of each reference."""
        matches = (
            re.match(r"(?:\[B\.([^\]]*)\])?\[BX\.([^\]]*)\]", token)
            for token in self.marks
        )
        return [match.groups() for match in matches if match]

    @cached_property
    def tree(self) -> ast.expr:
        """The AST, with references named ``r0``, ``r1``, ... and numbers as string literals."""
        reference_indices = iter(range(len(self.references)))
        python_tokens = (
            (
                f"r{next(reference_indices)}"
                if token_type == "R"
                else repr(token) if token_type == "N" else token
            )
            for token_type, token in zip(self.shape, self.marks)
        )
        return ast.parse(" ".join(python_tokens), mode="eval").body

    def value(self, box_totals: dict, reporting_date: date) -> float | None:
        """Evaluate the equation for a reporting date."""
        bindings = {
            f"r{i}": box_totals.get((*reference, reporting_date))
            for i, reference in enumerate(self.references)
        }
        result = evaluate(self.tree, bindings)
        return None if result is None else float(result)


@cache
def book(data_dir: str) -> list[Equation]:
    """Load the latest definition of each aggregate."""
    columns = (
        "aggregate_name, marks, shape, codes, "
        "well_formed AND len(functions || markers) = 0, computable"
    )
    return [
        Equation(*row)
        for row in table_to_rows(
            run_sql(f"{COMMON_CTES} SELECT {columns} FROM book", data_dir)
        )
    ]


@cache
def totals(data_dir: str) -> dict:
    """Return the non-null totals keyed by bank group, box code and reporting date."""
    sql = f"{COMMON_CTES} SELECT bank_group, box_code, reporting_date, box_total FROM totals"
    return {
        row[:3]: Fraction(row[3])
        for row in table_to_rows(run_sql(sql, data_dir))
        if row[3] is not None
    }


def dates(data_dir: str) -> list[date]:
    """Return the reporting dates."""
    return [
        day
        for (day,) in table_to_rows(
            run_sql(f"{COMMON_CTES} SELECT * FROM dates", data_dir)
        )
    ]


def evaluate(node: ast.expr, bindings: dict, strict: bool = False) -> Fraction | None:
    """Evaluate an AST. A single null operand of + or - counts as 0, or propagates if ``strict``."""
    match node:
        case ast.Name(name):
            return bindings[name]
        case ast.Constant(literal):
            return Fraction(literal)
        case ast.UnaryOp(_, operand):
            value = evaluate(operand, bindings, strict)
            return None if value is None else -value
    left = evaluate(node.left, bindings, strict)
    right = evaluate(node.right, bindings, strict)
    null_count = [left, right].count(None)
    match node.op:
        case ast.Add() | ast.Sub() if null_count == 2 or (null_count and strict):
            return None
        case ast.Add():
            return (left or Fraction()) + (right or 0)
        case ast.Sub():
            return (left or Fraction()) - (right or 0)
        case ast.Mult():
            return None if null_count else left * right
    return None if null_count or right == 0 else left / right


def contains_reference(node: ast.expr) -> bool:
    """Return whether the AST contains a reference."""
    return any(isinstance(subnode, ast.Name) for subnode in ast.walk(node))


def is_linear(tree: ast.expr) -> bool:
    """Return True if no product has references on both sides and no divisor has a reference."""
    mul_div_nodes = (
        node
        for node in ast.walk(tree)
        if isinstance(getattr(node, "op", None), (ast.Mult, ast.Div))
    )
    return not any(
        contains_reference(node.right)
        and (isinstance(node.op, ast.Div) or contains_reference(node.left))
        for node in mul_div_nodes
    )


def coefficients(
    node: ast.expr, factor: Fraction | None = Fraction(1)
) -> list[Fraction | None]:
    """Return each reference's coefficient in a linear AST, propagating ``factor`` top-down."""
    negated = None if factor is None else -factor
    match node:
        case ast.Name():
            return [factor]
        case ast.UnaryOp(_, operand):
            return coefficients(operand, negated)
        case ast.BinOp(left, ast.Add(), right):
            return coefficients(left, factor) + coefficients(right, factor)
        case ast.BinOp(left, ast.Sub(), right):
            return coefficients(left, factor) + coefficients(right, negated)
        case ast.BinOp(left, operator, right) if contains_reference(node):
            terms, constant = (
                (left, right) if contains_reference(left) else (right, left)
            )
            scaled = ast.BinOp(ast.Name("factor"), operator, constant)
            return coefficients(
                terms, evaluate(scaled, {"factor": factor}, strict=True)
            )
    return []


def is_supported_script(script: str) -> bool:
    """Check whether a script matches the supported grammar by reducing its tokens step by step."""

    def normalize_token(token: str) -> str:
        if len(token) < 2 or token[0] != "'":
            return token.lower()
        try:
            return (
                "DATE"
                if date.fromisoformat(token[1:-1]).isoformat() == token[1:-1]
                else "TEXT"
            )
        except ValueError:
            return "TEXT"

    normalized = " ".join(
        map(normalize_token, re.findall(r"'(?:[^']|'')*'|\w+|[^ \t\r\n]", script))
    )
    literal_pattern = "(?:TEXT|DATE)"
    predicate_pattern = rf"\b(bank|{'|'.join(DIMENSIONS)}) (?:= {literal_pattern}|is null\b|in \( {literal_pattern}(?: , {literal_pattern})* \))"
    normalized = re.sub(predicate_pattern, r"<\1>", normalized).replace(
        " reporting_date = DATE", " <date>"
    )
    normalized = re.sub(r"\( (<\w+>)(?: or \1)* \)", r"\1", normalized)
    select_prefix = re.escape(
        "select sum ( position_value ) as aggregate_result from bank_positions where"
    )
    return bool(re.fullmatch(rf"{select_prefix} <\w+>(?: and <\w+>)*", normalized))


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]
