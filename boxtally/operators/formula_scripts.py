"""Generate SQL scripts for equations other than pure sums or pure differences.

Each script lists the equation's steps as rows and folds them left to right, tracking a sum and a
running product per nesting level. Nested SQL would exceed Spark's limits on deep equations.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    regexp_extract,
    size,
    transform,
    when,
)

from boxtally.functions import notation, sql_text
from boxtally.functions.columns import extract_all_matches
from boxtally.functions.notation import WHITESPACE, NUMBER, OPERATOR, SCOPED_BOX
from boxtally.functions.sql_text import MAPPING_TABLE, MEASURE, POSITIONS_TABLE
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.terms import with_computable

_STEP_PATTERN = rf"(?:{OPERATOR}{WHITESPACE})?+(?:\(|{SCOPED_BOX}|{NUMBER})|\)"

_SCRIPT_TEMPLATE = """\
WITH steps (step, op, kind, constant, bank_group, box_code) AS (VALUES %s),
cells AS (
  SELECT DISTINCT s.step, s.bank_group, {cell}
  FROM steps AS s JOIN {mapping} AS m ON m.box_code = s.box_code
),
totals AS (
  SELECT c.step, SUM(p.{measure}) AS total
  FROM cells AS c
  JOIN {positions} AS p ON {same_cell}
  LEFT JOIN (SELECT DISTINCT bank_group, bank FROM bank_group_members) AS g
    ON g.bank_group = c.bank_group AND g.bank = p.bank
  WHERE p.reporting_date = DATE '{day}' AND (c.bank_group IS NULL OR g.bank IS NOT NULL)
  GROUP BY c.step
)
SELECT aggregate(
  sort_array(collect_list(struct(step, op, kind, coalesce(constant, DOUBLE(total)) AS value))),
  array({outermost}),
  (levels, s) -> CASE s.kind
    WHEN '(' THEN array({opened}) || levels
    WHEN ')' THEN array({closed}) || slice(levels, 3, size(levels))
    ELSE array({applied}) || slice(levels, 2, size(levels)) END,
  levels -> {result}
) AS aggregate_result
FROM steps LEFT JOIN totals USING (step)"""


def _level_sql(total: str, product: str, op: str) -> str:
    """Build SQL for a nesting level: its running sum, current term and preceding operator."""
    return f"named_struct('total', {total}, 'product', {product}, 'op', {op})"


def _level_value_sql(level: str) -> str:
    """Build SQL for a level's value. Terms that cancel within floating-point error return 0."""
    total = f"{level}.total"
    product = f"{level}.product"
    return f"if(abs({total} + {product}) < 1e-14 * abs({total}), 0D, coalesce({total} + {product}, {total}, {product}))"


def _apply_operator_sql(level: str, op: str, operand: str) -> str:
    """Build SQL that applies an operator and operand to a nesting level."""
    total = f"if({op} IN ('+', '-'), {_level_value_sql(level)}, {level}.total)"
    factor = f"CASE {op} WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE {level}.product END"
    product = (
        f"if({op} = '/', try_divide({level}.product, {operand}), {factor} * {operand})"
    )
    return _level_sql(total, product, f"{level}.op")


def _render_step_row(step: Column, number: Column) -> Column:
    def extract_token(pattern: str) -> Column:
        return nullif(regexp_extract(step, pattern, 0), lit(""))

    box_code = when(step.endswith("]"), notation.extract_reference_box(step))
    return format_string(
        "(%d, '%s', '%s', DOUBLE(%s), STRING(%s), STRING(%s))",
        number,
        coalesce(extract_token(f"^{OPERATOR}"), lit("+")),
        coalesce(extract_token(r"[()]\z"), lit("operand")),
        sql_text.literal(extract_token(rf"{NUMBER}\z")),
        sql_text.portable_literal(notation.reference_group(step)),
        sql_text.portable_literal(box_code),
    )


def render_formula_scripts(
    definitions: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
    reporting_date: date,
) -> DataFrame:
    """Render a Spark SQL script for each equation with a number, a ``*`` or ``/``, or both + and -.

    Non-computable equations get ``valid`` false and a null script.
    """
    has_mixed_operators = size(notation.operators("equation")) > 1
    formulas = definitions.filter(
        notation.has_number("equation")
        | ~notation.is_additive("equation")
        | has_mixed_operators
    )
    null_sql = "DOUBLE(NULL)"
    template = _SCRIPT_TEMPLATE.format(
        mapping=MAPPING_TABLE,
        positions=POSITIONS_TABLE,
        measure=MEASURE,
        day=reporting_date.isoformat(),
        cell=", ".join(f"m.{name}" for name in mapping.dimensions),
        same_cell=" AND ".join(f"p.{name} <=> c.{name}" for name in mapping.dimensions),
        outermost=_level_sql(null_sql, null_sql, "'+'"),
        opened=_level_sql(null_sql, null_sql, "s.op"),
        closed=_apply_operator_sql(
            "levels[1]", "levels[0].op", _level_value_sql("levels[0]")
        ),
        applied=_apply_operator_sql("levels[0]", "s.op", "s.value"),
        result=_level_value_sql("levels[0]"),
    )
    step_rows = array_join(
        transform(extract_all_matches("equation", _STEP_PATTERN), _render_step_row),
        ", ",
    )
    validated = with_computable(
        formulas, mapping, groups, notation.is_plain_arithmetic("equation")
    )
    return validated.select(
        "aggregate_name",
        col("equation").alias("original_equation"),
        col("computable").alias("valid"),
        when(col("computable"), format_string(template, step_rows)).alias("sql_query"),
    )
